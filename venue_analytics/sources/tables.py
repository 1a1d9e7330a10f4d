"""Reading the input tables of a venue chain.

Every table is read with its declared schema from ``<folder>/<name>.parquet``
(a file or a directory of parquet parts), so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from venue_analytics import schemas


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    @cached_property
    def clubs(self) -> DataFrame:
        return self._read("clubs")

    @cached_property
    def tenant_rules(self) -> DataFrame:
        return self._read("tenant_rules")

    @cached_property
    def api_calls(self) -> DataFrame:
        return self._read("api_calls")

    @cached_property
    def raw_visits(self) -> DataFrame:
        return self._read("raw_visits")

    @cached_property
    def visit_overrides(self) -> DataFrame:
        return self._read("visit_overrides")

    @cached_property
    def client_registry(self) -> DataFrame:
        return self._read("client_registry")

    @cached_property
    def sale_docs(self) -> DataFrame:
        return self._read("sale_docs")

    @cached_property
    def refund_docs(self) -> DataFrame:
        return self._read("refund_docs")

    @cached_property
    def feed_responses(self) -> DataFrame:
        return self._read("feed_responses")
