"""The daily sales load as a stream over arriving slice files.

Each micro-batch stores the deliveries it brings, one partition for each file
and slice, named by a fingerprint of its rows.  A replayed batch, or a file that
is delivered again, rewrites the same partitions and adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics import schemas
from venue_analytics.operators import flatten
from venue_analytics.plans import loads as L
from venue_analytics.sources import store
from venue_analytics.streaming.common import DELIVERY, deliveries, paths, slice_stream


def start_sales_load(spark: SparkSession, sale_source: str, refund_source: str, root: str,
                     max_files_per_trigger: int | None = None):
    """Stream the sales load: two queries (sales and refunds) writing per-slice tables."""
    def sales_batch(batch: DataFrame, batch_id: int) -> None:
        new = deliveries(batch).checkpoint()
        for name, build in L.FACT_TABLES.items():
            store.overwrite_slices(build(new, DELIVERY), os.path.join(root, name), list(DELIVERY))
        products = flatten.extract_products(new)
        if store.latest_version(spark, root, "products") is not None:
            products = (store.read_committed(spark, root, "products", schemas.PRODUCTS)
                        .unionByName(products).distinct())
        store.commit_table(products, root, "products")

    def refunds_batch(batch: DataFrame, batch_id: int) -> None:
        store.overwrite_slices(flatten.flatten_refunds(deliveries(batch), DELIVERY), os.path.join(root, "refunds"),
                               list(DELIVERY))

    started = []
    for name, source, schema, fn in [("sales_load", sale_source, schemas.SALE_DOCS, sales_batch),
                                     ("refunds_load", refund_source, schemas.REFUND_DOCS, refunds_batch)]:
        _, checkpoint = paths(root, name)
        stream = slice_stream(spark, source, schema, max_files_per_trigger).withColumn(
            "_file", F.input_file_name())
        started.append(stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
                       .trigger(availableNow=True).start())
    return started
