"""Both daily revenue reports, kept current while sale and refund slices stream in.

A micro-batch changes the days of its documents and, if it brings a new record of
a product, all days on which that product was sold or refunded.  Only those
days are summed up again, and only the months with their names are reported again, since a
report row carries the total of its month's name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics import schemas
from venue_analytics.operators import flatten, revenue
from venue_analytics.session import ensure_checkpoint_dir
from venue_analytics.sources.parts import PartTable, values
from venue_analytics.streaming.common import DELIVERY, deliveries, paths, slice_stream

DELIVERED = [T.StructField("slice_day", T.DateType()), T.StructField("delivery", T.LongType())]
REFUND_LINES = T.StructType(list(schemas.REFUNDS.fields) + DELIVERED)
DAY_SUMS = "club_id string, sale_date date, category string, is_tenant boolean, amount decimal(28,2)"
DAY_REFUNDS = "club_id string, category string, refund_date date, amount decimal(18,2)"
REPORT = ("club_id string, date date, category string, is_tenant boolean, gross decimal(18,2), "
          "refunds decimal(18,2), net decimal(18,2), month_net decimal(18,2), club_revenue double")


def both_reports(lines: DataFrame, refunds: DataFrame, rules: DataFrame) -> DataFrame:
    """The own and the tenant daily report as one table; ``is_tenant`` tells their rows apart."""
    own = revenue.own_daily_report(lines, refunds).select(
        "club_id", "date", "category", F.lit(False).alias("is_tenant"), F.col("sum_pay").alias("gross"),
        F.col("total_payment_amount").alias("refunds"), F.col("with_refunds").alias("net"),
        F.col("month_with_refunds").alias("month_net"), F.col("with_refunds").cast("double").alias("club_revenue"))
    tenant = revenue.tenant_daily_report(lines, refunds, rules).select(
        "club_id", "date", "category", F.lit(True).alias("is_tenant"),
        (F.col("sum_pay") + F.col("total_payment_amount")).cast(revenue.MONEY).alias("gross"),
        F.col("total_payment_amount").alias("refunds"), F.col("sum_pay").alias("net"),
        F.col("sum_pay_month").alias("month_net"), F.col("sub_revenue").alias("club_revenue"))
    return own.unionByName(tenant)


class RevenueReports:
    """The stored tables below ``root``, and how a micro-batch changes them."""

    def __init__(self, spark: SparkSession, root: str, rules: DataFrame):
        table = lambda name, schema: PartTable(spark, root, name, schema)
        self.products = table("products", schemas.PRODUCTS)
        self.sales, self.refunds = table("sale_lines", schemas.SALES), table("refund_lines", REFUND_LINES)
        self.day_sums, self.day_refunds = table("day_sums", DAY_SUMS), table("day_refunds", DAY_REFUNDS)
        self.report = table("report", REPORT)
        self.rules = revenue.validate_rules(rules)

    def _known_products(self, docs: DataFrame, batch: int) -> tuple[DataFrame, DataFrame]:
        """All product records up to this batch, and the ids that have a new one."""
        stored = self.products.read(before=batch)
        seen = flatten.extract_products(docs)
        fresh = seen.subtract(stored).checkpoint()
        known = stored.unionByName(fresh).checkpoint()
        if not fresh.isEmpty():
            self.products.replace(known.withColumn("part", F.lit("all")), ["all"], batch)
        return revenue.normalize_division(known), fresh.select("product_id").distinct()

    def _changed_days(self, table: PartTable, new: DataFrame, day: str, renewed: DataFrame, batch: int) -> tuple[list[str], list[str]]:
        """Days that get new lines, and all days to be summed up again."""
        own = values(new.where(F.col(day).isNotNull()).select(F.to_date(day).cast("string").alias("part")))
        sold = table.read(before=batch).where(F.col(day).isNotNull()).join(renewed, "product_id", "left_semi")
        return own, sorted({*own, *values(sold.select(F.to_date(day).cast("string").alias("part")))})

    def apply(self, docs: DataFrame, batch: int) -> None:
        """Take in the documents of a micro-batch (``kind`` is sale or refund)."""
        sale_docs = docs.where("kind = 'sale'")
        products, renewed = self._known_products(sale_docs, batch)
        part = lambda rows, day: rows.where(F.col(day).isNotNull()).withColumn("part", F.to_date(day).cast("string"))

        # equal lines of one receipt count once in the reports, so they are stored once
        lines = flatten.flatten_sale_lines(sale_docs).distinct().checkpoint()
        own, sale_days = self._changed_days(self.sales, lines, "dt", renewed, batch)
        merged = self.sales.read(own, before=batch).unionByName(lines).distinct()
        self.sales.replace(part(merged, "dt"), own, batch)
        sums = (revenue.classify_sale_lines(self.sales.read(sale_days), products, self.rules)
                .groupBy("club_id", "sale_date", "category", "is_tenant").agg(F.sum("amount").cast("decimal(28,2)").alias("amount")))
        self.day_sums.replace(part(sums, "sale_date"), sale_days, batch)

        # refund lines all count, but those of a file that came before replace themselves
        refunds = flatten.flatten_refunds(docs.where("kind = 'refund'"), DELIVERY).checkpoint()
        own, refund_days = self._changed_days(self.refunds, refunds, "dt_refund", renewed, batch)
        again = refunds.select(*DELIVERY).distinct()
        merged = self.refunds.read(own, before=batch).join(again, list(DELIVERY), "left_anti").unionByName(refunds)
        self.refunds.replace(part(merged, "dt_refund"), own, batch)
        by_day = revenue.daily_refunds(revenue.classify_refund_lines(self.refunds.read(refund_days), products, self.rules))
        self.day_refunds.replace(part(by_day, "refund_date"), refund_days, batch)

        month = lambda day: day[5:7]
        months = {month(d) for d in (*sale_days, *refund_days)}
        days = lambda table: [d for d in table.parts() if month(d) in months]
        report = both_reports(self.day_sums.read(days(self.day_sums)), self.day_refunds.read(days(self.day_refunds)), self.rules)
        self.report.replace(report.withColumn("part", F.date_format("date", "MM")), sorted(months), batch)


def start_revenue_reports(spark: SparkSession, sale_source: str, refund_source: str, root: str, rules: DataFrame,
                          max_files_per_trigger: int | None = None):
    """Keep the reports below ``root`` current with the slice files that arrive in both sources."""
    ensure_checkpoint_dir(spark)
    stream = lambda source, schema, kind: (slice_stream(spark, source, schema, max_files_per_trigger)
                                           .withColumn("kind", F.lit(kind)).withColumn("_file", F.input_file_name()))
    docs = stream(sale_source, schemas.SALE_DOCS, "sale").unionByName(
        stream(refund_source, schemas.REFUND_DOCS, "refund"), allowMissingColumns=True)
    reports = RevenueReports(spark, root, rules)
    return (docs.writeStream.foreachBatch(lambda batch, n: reports.apply(deliveries(batch).checkpoint(), n))
            .option("checkpointLocation", paths(root, "revenue_reports")[1]).trigger(availableNow=True).start())


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report rows as of the last micro-batch."""
    return PartTable(spark, os.fspath(root), "report", REPORT).read()
