"""Flattening of nested sale and refund documents into stored tables.

One ``explode`` (never the ``_outer`` variant: a document without lines
yields no line) turns each document into its rows in a single linear pass.
All steps are narrow: they run inside the scan's stage with no shuffle, except
``extract_products`` and ``distinct_documents``, which need a distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.time import event_ts


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Documents made distinct on every column but the delivering ``slice_day``.

    A document delivered twice (an exact copy or a re-delivery in a later
    slice) counts once.
    """
    return docs.drop("slice_day").dropDuplicates()


def flatten_bills(sale_docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One bill (receipt header) per sale document row.

    ``carry`` names document columns kept at the end (a load keeps the slice).
    """
    return sale_docs.select(
        "sale_id", "client_id",
        event_ts("datetime").alias("dt"),
        "total_discount",
        F.col("total_amount").alias("total_payment_amount"),
        "club_id", *carry)


def flatten_sale_lines(sale_docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per product line of each sale document row."""
    lines = sale_docs.select(
        "sale_id", event_ts("datetime").alias("dt"), "club_id", *carry,
        F.explode("products").alias("line"))
    return lines.select(
        "sale_id", "dt", "club_id",
        F.col("line.product.product_id").alias("product_id"),
        F.col("line.count").alias("count"),
        F.col("line.discount").alias("discount"),
        F.col("line.price").alias("price"),
        F.col("line.total").alias("total_piece"), *carry)


def flatten_payments(sale_docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per payment of each sale document row, with its own time."""
    pays = sale_docs.select("sale_id", "club_id", *carry, F.explode("payments").alias("p"))
    return pays.select(
        "sale_id", "club_id",
        F.col("p.payment_id").alias("payment_id"),
        event_ts(F.col("p.datetime")).alias("dt_payment"),
        F.col("p.payment_amount").alias("payment_amount"),
        F.col("p.type").alias("type_payment"), *carry)


def extract_products(sale_docs: DataFrame) -> DataFrame:
    """Distinct product records seen on sale lines (text compared exactly)."""
    return (sale_docs
            .select(F.inline(F.col("products.product")))
            .select("product_id", "division", "agent_name", "agent_inn")
            .distinct())


def flatten_refunds(refund_docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Refund lines carrying their header's totals.

    The header columns ride along the single ``explode`` instead of being
    joined back, so a refund without lines yields no row.
    """
    lines = refund_docs.select(
        "refund_id", "sale_id", "client_id",
        event_ts("datetime").alias("dt_refund"),
        "total_discount",
        F.col("total_amount").alias("total_payment_amount"),
        "club_id", *carry,
        F.explode("products").alias("line"))
    return lines.select(
        "refund_id", "sale_id", "client_id", "dt_refund", "total_discount",
        "total_payment_amount", "club_id",
        F.col("line.product.product_id").alias("product_id"),
        F.col("line.count").alias("count"),
        F.col("line.discount").alias("discount"),
        F.col("line.price").alias("price"),
        F.col("line.total").alias("total_piece"), *carry)
