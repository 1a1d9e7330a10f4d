"""Feed quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.operators import quality
from venue_analytics.sources.tables import Tables


def late_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.late_arrival_lag(t.raw_visits, t.sale_docs, t.refund_docs)


def visit_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.visit_quality_daily(Tables(spark, folder).raw_visits)


def duplicate_visit_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_visit_report(Tables(spark, folder).raw_visits)


def override_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.override_audit(t.visit_overrides, t.raw_visits)
