"""Corrections of tenant settlements: what reached the books only after a month was settled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.operators import revenue
from venue_analytics.operators.flatten import flatten_refunds, flatten_sale_lines


def _in_time(lines: DataFrame, time: str) -> DataFrame:
    """Lines delivered by the last day of their own month; their product is then looked up as it was known in that month."""
    month = F.trunc(F.to_date(time), "month")
    return (lines.where(F.col("slice_day") <= F.last_day(F.to_date(time)))
            .withColumn("product_id", F.struct("product_id", month.alias("month"))).drop("slice_day"))


def _products_by_month(sale_docs: DataFrame, months: DataFrame) -> DataFrame:
    """Product records known at the end of each of ``months``; one row per record and month."""
    records = (sale_docs.select("slice_day", F.inline("products.product"))
               .groupBy("product_id", "division", "agent_name", "agent_inn").agg(F.min("slice_day").alias("since")))
    known = records.join(months, F.col("since") <= F.last_day("month"))
    return revenue.normalize_division(known.select(F.struct("product_id", "month").alias("product_id"), "division"))


def settled_in_time(sale_docs: DataFrame, refund_docs: DataFrame, rules: DataFrame) -> DataFrame:
    """The settlement of every month as it stood on the month's last day.

    Only sales, refunds and product records delivered by then count.
    """
    lines = _in_time(flatten_sale_lines(sale_docs, ("slice_day",)), "dt")
    refunds = _in_time(flatten_refunds(refund_docs, ("slice_day",)), "dt_refund")
    months = lines.select("product_id.month").union(refunds.select("product_id.month")).distinct()
    products = _products_by_month(sale_docs, months)
    refunded = revenue.daily_refunds(revenue.classify_refund_lines(refunds, products, rules))
    return revenue.tenant_settlement_monthly(revenue.classify_sale_lines(lines, products, rules), refunded, rules)


def settlement_corrections(settled: DataFrame, final: DataFrame) -> DataFrame:
    """Settlements whose net has changed since; ``correction`` is what the tenant is still owed (negative: owes)."""
    key = ["club_id", "month", "category"]
    side = lambda rows, name: rows.where(F.col("month").isNotNull() & F.col("club_id").isNotNull()).select(
        *key, F.col("net").alias(f"{name}_net"), F.col("tenant_due").alias(f"{name}_due"))
    both = side(settled, "settled").join(side(final, "final"), key, "full")
    money, due = (lambda c: F.coalesce(c, F.lit(0)).cast(revenue.MONEY).alias(c)), (lambda c: F.coalesce(c, F.lit(0.0)).alias(c))
    return (both.select(*key, money("settled_net"), money("final_net"), due("settled_due"), due("final_due"))
            .where("settled_net != final_net").withColumn("correction", F.col("final_due") - F.col("settled_due")))
