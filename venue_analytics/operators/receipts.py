"""Analyses of sale and refund documents: checks, mixes, rankings, buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.text import fold_payment_type
from venue_analytics.functions.time import event_ts, month_start
from venue_analytics.operators.flatten import distinct_documents

MONEY = "decimal(18,2)"


def _array_money_sum(arr: Column, field: str) -> Column:
    zero = F.lit(0).cast("decimal(28,2)")
    return F.aggregate(F.coalesce(arr, F.array()), zero,
                       lambda acc, x: (acc + F.coalesce(x[field], zero)).cast("decimal(28,2)")).cast(MONEY)


def bill_line_mismatch(sale_docs: DataFrame) -> DataFrame:
    """Documents whose header total differs from the sum of their line totals."""
    docs = distinct_documents(sale_docs)
    out = docs.select("club_id", "sale_id", "total_amount",
                      _array_money_sum(F.col("products"), "total").alias("lines_total"),
                      F.size("products").cast("long").alias("n_lines"))
    return out.where(~F.col("total_amount").eqNullSafe(F.col("lines_total")))


def payment_reconciliation(sale_docs: DataFrame) -> DataFrame:
    """Documents whose payments do not add up to the document total."""
    docs = distinct_documents(sale_docs)
    paid = _array_money_sum(F.col("payments"), "payment_amount")
    out = docs.select("club_id", "sale_id", "total_amount", paid.alias("paid"),
                      F.size("payments").cast("long").alias("n_payments"))
    out = out.where(~F.col("paid").eqNullSafe(F.col("total_amount")))
    return out.select("club_id", "sale_id", "total_amount", "paid",
                      (F.col("paid") - F.col("total_amount")).cast(MONEY).alias("difference"),
                      "n_payments")


def product_division_variants(products: DataFrame) -> DataFrame:
    """Product ids seen with more than one record, and their division spellings."""
    return (products.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.array_sort(F.collect_set("division")).alias("divisions"))
            .where(F.col("n_records") > 1))


def payment_mix_daily(sale_docs: DataFrame) -> DataFrame:
    """Takings per club, day and folded payment method."""
    pays = distinct_documents(sale_docs).select("club_id", F.explode("payments").alias("p"))
    return (pays.groupBy("club_id",
                         F.to_date(event_ts(F.col("p.datetime"))).alias("day"),
                         fold_payment_type(F.col("p.type")).alias("method"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("p.payment_amount").cast(MONEY).alias("amount")))


def basket_pair_counts(sale_docs: DataFrame) -> DataFrame:
    """Receipts holding both divisions of an unordered pair, and their support.

    A basket is the set of distinct divisions of a receipt, so its pairs are
    bounded by the division catalogue, not by the data.
    """
    docs = distinct_documents(sale_docs)
    basket = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.col("products"), lambda x: x["product"]["division"]),
        lambda d: d.isNotNull())))
    baskets = docs.select(basket.alias("b")).where(F.size("b") > 0)
    pairs = baskets.where(F.size("b") >= 2).select(F.explode(F.expr(
        "flatten(transform(sequence(0, size(b) - 2), "
        "i -> transform(slice(b, i + 2, size(b) - i - 1), y -> named_struct('a', b[i], 'b', y))))"
    )).alias("pair"))
    counts = (pairs.groupBy(F.col("pair.a").alias("division_a"), F.col("pair.b").alias("division_b"))
              .agg(F.count(F.lit(1)).alias("documents")))
    n_baskets = baskets.count()
    return counts.withColumn(
        "support", F.col("documents").cast("double") / F.lit(float(n_baskets) if n_baskets else None))


def top_products_monthly(sale_docs: DataFrame, top_n: int = 5) -> DataFrame:
    """The best-selling products per club and calendar month by line revenue."""
    docs = distinct_documents(sale_docs)
    lines = docs.select("club_id", month_start(event_ts("datetime")).alias("month"),
                        F.explode("products").alias("l"))
    revenue = (lines.groupBy("club_id", "month", F.col("l.product.product_id").alias("product_id"))
               .agg(F.sum("l.total").cast(MONEY).alias("revenue")))
    w = Window.partitionBy("club_id", "month").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (revenue.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_n)
            .select("club_id", "month", "rank", "product_id", "revenue"))


def sales_by_hour(sale_docs: DataFrame) -> DataFrame:
    """Receipts and takings per club, weekday (1 = Monday) and hour of day."""
    docs = distinct_documents(sale_docs).withColumn("ts", event_ts("datetime"))
    return (docs.groupBy("club_id", (F.weekday("ts") + 1).alias("weekday"),
                         F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.sum("total_amount").cast(MONEY).alias("amount")))


def client_lifetime_value(sale_docs: DataFrame, refund_docs: DataFrame) -> DataFrame:
    """Receipts, gross, refunds, net and purchase span per identified buyer."""
    docs = distinct_documents(sale_docs).where(F.col("client_id").isNotNull())
    buys = (docs.groupBy("client_id")
            .agg(F.countDistinct("sale_id").alias("documents"),
                 F.sum("total_amount").alias("gross"),
                 F.min(F.to_date(event_ts("datetime"))).alias("first_purchase"),
                 F.max(F.to_date(event_ts("datetime"))).alias("last_purchase")))
    refunds = (distinct_documents(refund_docs).where(F.col("client_id").isNotNull())
               .groupBy("client_id").agg(F.sum("total_amount").alias("refunded")))
    out = buys.join(refunds, "client_id", "left")
    refunded = F.coalesce(F.col("refunded"), F.lit(0))
    return out.select("client_id", "documents", F.col("gross").cast(MONEY).alias("gross"),
                      refunded.cast(MONEY).alias("refunded"),
                      (F.col("gross") - refunded).cast(MONEY).alias("net"),
                      "first_purchase", "last_purchase")


def top_products_by_lines(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Most frequently sold products per club by number of sale lines.

    Counts are exact: the per-product counters are combined map-side, so the
    aggregation stays small however many lines there are.
    """
    counts = lines.groupBy("club_id", "product_id").agg(F.count(F.lit(1)).alias("lines_est"))
    w = Window.partitionBy("club_id").orderBy(F.col("lines_est").desc(), F.col("product_id"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_n)
            .select("club_id", "rank", "product_id", "lines_est"))
