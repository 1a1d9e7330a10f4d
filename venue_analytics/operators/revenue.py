"""Revenue classification and the daily and monthly revenue reports.

A sale line belongs to a tenant (concession holder) when its product division
matches a tenant rule's pattern; otherwise it is the venue's own revenue.  The
venue keeps ``revenue_share`` percent of a tenant's net takings.

Rule matching is a theta join, but never against the lines themselves: the
distinct divisions (bounded by the product catalogue) are matched against the
rule table once, and lines then take the result through an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.text import matches
from venue_analytics.functions.time import month_name, month_start
from venue_analytics.operators.flatten import (
    extract_products, flatten_refunds, flatten_sale_lines)

# Divisions containing this marker (any case) are reported under one name.
PEPTIDE_MARKER = "пептид"
PEPTIDE_DIVISION = "Пептиды"
# The bar's own sales are reported as the café, which is a tenant category.
BAR_DIVISION = "Бар"
CAFE_CATEGORY = "Кафе"

MONEY = "decimal(18,2)"


def money_sum(c: Column | str) -> Column:
    """Sum of a money column, kept at the stored money type."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY)


def validate_rules(rules: DataFrame) -> DataFrame:
    """Reject categories given two different shares.

    The share is looked up by category, so two shares would duplicate report rows.
    """
    conflicts = (rules.groupBy("category")
                 .agg(F.countDistinct("revenue_share").alias("shares"))
                 .where(F.col("shares") > 1)
                 .limit(5).collect())
    if conflicts:
        names = ", ".join(r["category"] for r in conflicts)
        raise ValueError(f"tenant rules give categories two revenue shares: {names}")
    return rules


def normalize_division(products: DataFrame) -> DataFrame:
    """Report every peptide division under one name."""
    return products.withColumn(
        "division",
        F.when(matches("division", PEPTIDE_MARKER, ignore_case=True), F.lit(PEPTIDE_DIVISION))
        .otherwise(F.col("division")))


def report_products(sale_docs: DataFrame) -> DataFrame:
    """Product records as the reports use them (peptide divisions renamed)."""
    return normalize_division(extract_products(sale_docs))


def division_rule_matches(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (division, rule) pair whose case-sensitive pattern is found in the division.

    Columns: division, rule_order, pattern, category, revenue_share.  Null
    divisions match nothing.
    """
    divisions = products.select("division").where(F.col("division").isNotNull()).distinct()
    rule_cols = rules.select("rule_order", "pattern", "category", "revenue_share")
    return divisions.join(rule_cols, F.regexp_like(F.col("division"), F.col("pattern")), "inner")


def classify_sale_lines(lines: DataFrame, products: DataFrame, rules: DataFrame,
                        dedupe_lines: bool = True) -> DataFrame:
    """Own or tenant category and revenue share of every sale line.

    ``lines`` is the stored sale-line table; ``products`` the report products.
    Lines of unknown products drop; a product id with two records gives two
    rows.  A line matching rules of several categories gives one row per
    distinct (category, share).  The bar's division is reported as the café,
    and every café row is a tenant row.  With ``dedupe_lines`` rows equal in
    every output column collapse, as the published reports do.

    Categories are settled per product record.  The lines, many more than
    products, are made distinct sale by sale before they take them, so no task
    holds more than its share of the sales, however few products they name.
    """
    tenant_map = (division_rule_matches(products, rules)
                  .select("division", F.col("category").alias("rule_category"),
                          F.col("revenue_share").alias("rule_share"))
                  .distinct())
    joined = products.select("product_id", "division").join(tenant_map, "division", "left")
    matched = F.col("rule_category").isNotNull()
    category = F.when(matched, F.col("rule_category")).otherwise(F.col("division"))
    category = F.when(F.col("division") == F.lit(BAR_DIVISION), F.lit(CAFE_CATEGORY)).otherwise(category)
    categories = joined.select(
        "product_id", "division", category.alias("category"),
        F.when(matched, F.col("rule_share")).otherwise(F.lit(100)).cast("int").alias("revenue_share"),
        (matched | F.coalesce(category == F.lit(CAFE_CATEGORY), F.lit(False))).alias("is_tenant"))
    sold = lines.select("club_id", "sale_id", "dt", "product_id", "count", "discount", "price", "total_piece")
    if dedupe_lines:
        sold, categories = sold.repartition("sale_id").distinct(), categories.distinct()
    return sold.join(categories, "product_id").select(
        "club_id", "sale_id",
        F.to_date("dt").alias("sale_date"),
        "dt", "product_id", "division", "count", "discount", "price",
        F.col("total_piece").alias("amount"),
        "category", "revenue_share", "is_tenant")


def sale_line_categories(sale_docs: DataFrame, rules: DataFrame) -> DataFrame:
    """Classified sale lines straight from sale documents."""
    return classify_sale_lines(flatten_sale_lines(sale_docs), report_products(sale_docs), rules)


def classify_refund_lines(refunds: DataFrame, products: DataFrame, rules: DataFrame) -> DataFrame:
    """Division and report category of each refund line; the last matching rule wins.

    Refund lines left-join every product record of their product id.  Bar
    refunds keep their own category (they are not renamed to the café).
    """
    last_rule = (division_rule_matches(products, rules)
                 .groupBy("division")
                 .agg(F.max_by("category", "rule_order").alias("rule_category")))
    joined = (refunds.join(products.select("product_id", "division"), "product_id", "left")
              .join(last_rule, "division", "left"))
    return joined.select(
        "refund_id", "sale_id", "club_id", "product_id",
        F.to_date("dt_refund").alias("refund_date"),
        "division",
        F.coalesce(F.col("rule_category"), F.col("division")).alias("category"),
        "total_payment_amount", "total_piece")


def refund_categories(refund_docs: DataFrame, sale_docs: DataFrame, rules: DataFrame) -> DataFrame:
    return classify_refund_lines(flatten_refunds(refund_docs), report_products(sale_docs), rules)


def daily_refunds(refund_lines: DataFrame, refund_amount: str = "header") -> DataFrame:
    """Refunded money per club, category and day.

    By default each line carries its refund header's total, so a refund with
    three lines counts its total three times, exactly as the daily reports
    subtract it.  ``refund_amount='line'`` sums line totals instead.
    """
    amount = "total_payment_amount" if refund_amount == "header" else "total_piece"
    return (refund_lines
            .where(F.col("category").isNotNull() & F.col("club_id").isNotNull())
            .groupBy("club_id", "category", "refund_date")
            .agg(money_sum(amount).alias("amount")))


def _daily_gross(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("club_id", F.col("sale_date").alias("date"), "category")
            .agg(F.sum("amount").alias("gross"))
            .withColumn("month_name", month_name("date")))


def _with_day_refunds(daily: DataFrame, refunds_by_day: DataFrame) -> DataFrame:
    r = refunds_by_day.select("club_id", "category", F.col("refund_date").alias("date"),
                              F.col("amount").alias("day_refunds"))
    return (daily.join(r, ["club_id", "date", "category"], "left")
            .withColumn("total_payment_amount",
                        F.coalesce(F.col("day_refunds"), F.lit(0)).cast(MONEY)))


def own_daily_report(lines: DataFrame, refunds_by_day: DataFrame) -> DataFrame:
    """The venue's own revenue by day and category.

    ``sum_pay`` is the day's gross; the month figures cover every date with the
    same month name, in any year, and subtract only that day's refunds.
    Refunds of a day or category without own lines do not appear.
    """
    own = lines.where(~F.col("is_tenant") & F.col("category").isNotNull())
    month_w = Window.partitionBy("club_id", "category", "month_name")
    daily = _daily_gross(own).withColumn("month_gross", F.sum("gross").over(month_w))
    daily = _with_day_refunds(daily, refunds_by_day)
    tpa = F.col("total_payment_amount")
    return daily.select(
        "club_id", "date", "category",
        (F.col("gross") - tpa).cast(MONEY).alias("with_refunds"),
        (F.col("month_gross") - tpa).cast(MONEY).alias("month_with_refunds"),
        F.col("gross").cast(MONEY).alias("sum_pay"),
        F.col("month_gross").cast(MONEY).alias("sum_pay_month"),
        tpa.alias("total_payment_amount"),
        "month_name",
        F.col("date").cast("timestamp_ntz").alias("dt"))


def category_shares(rules: DataFrame) -> DataFrame:
    """The venue's share per tenant category (rules validated beforehand)."""
    return rules.select("category", "revenue_share").distinct()


def tenant_daily_report(lines: DataFrame, refunds_by_day: DataFrame, rules: DataFrame) -> DataFrame:
    """Tenants' net takings by day and category and the venue's cut of them."""
    tenant = lines.where(F.col("is_tenant") & F.col("category").isNotNull())
    month_w = Window.partitionBy("club_id", "category", "month_name")
    daily = _daily_gross(tenant).withColumn("month_gross", F.sum("gross").over(month_w))
    daily = _with_day_refunds(daily, refunds_by_day)
    daily = daily.join(category_shares(rules), "category", "left")
    share = F.coalesce(F.col("revenue_share"), F.lit(100)).cast("int")
    tpa = F.col("total_payment_amount")
    net = (F.col("gross") - tpa).cast(MONEY)
    net_month = (F.col("month_gross") - tpa).cast(MONEY)
    return daily.select(
        "club_id", "date", "category",
        (net * share / F.lit(100)).cast("double").alias("sub_revenue"),
        net.alias("sum_pay"),
        (net_month * share / F.lit(100)).cast("double").alias("sub_revenue_month"),
        net_month.alias("sum_pay_month"),
        tpa.alias("total_payment_amount"),
        share.alias("revenue_share"),
        "month_name",
        F.col("date").cast("timestamp_ntz").alias("dt"))


def _monthly_refunds(refunds_by_day: DataFrame) -> DataFrame:
    return (refunds_by_day
            .groupBy("club_id", "category", month_start("refund_date").alias("month"))
            .agg(F.sum("amount").alias("month_refunds")))


def _monthly(lines: DataFrame, refunds_by_day: DataFrame) -> DataFrame:
    gross = (lines.groupBy("club_id", month_start("sale_date").alias("month"), "category")
             .agg(F.sum("amount").alias("gross_sum")))
    out = gross.join(_monthly_refunds(refunds_by_day), ["club_id", "month", "category"], "left")
    return out.select(
        "club_id", "month", "category",
        F.col("gross_sum").cast(MONEY).alias("gross"),
        F.coalesce(F.col("month_refunds"), F.lit(0)).cast(MONEY).alias("refunds"),
        (F.col("gross_sum") - F.coalesce(F.col("month_refunds"), F.lit(0))).cast(MONEY).alias("net"))


def own_monthly_report(lines: DataFrame, refunds_by_day: DataFrame) -> DataFrame:
    """Own revenue per calendar month and category less all refunds of that month."""
    own = lines.where(~F.col("is_tenant") & F.col("category").isNotNull())
    return _monthly(own, refunds_by_day)


def tenant_settlement_monthly(lines: DataFrame, refunds_by_day: DataFrame,
                              rules: DataFrame) -> DataFrame:
    """Monthly settlement per tenant category: net, the venue's cut, the tenant's due."""
    tenant = lines.where(F.col("is_tenant") & F.col("category").isNotNull())
    out = _monthly(tenant, refunds_by_day).join(category_shares(rules), "category", "left")
    share = F.coalesce(F.col("revenue_share"), F.lit(100)).cast("int")
    cut = (F.col("net") * share / F.lit(100)).cast("double")
    return out.select(
        "club_id", "month", "category", "gross", "refunds", "net",
        share.alias("revenue_share"),
        cut.alias("club_cut"),
        (F.col("net").cast("double") - cut).alias("tenant_due"))


def unmatched_refunds(refunds_by_day: DataFrame, own_daily: DataFrame,
                      tenant_daily: DataFrame) -> DataFrame:
    """Refunds the daily reports lose: no report row of that club, category and day."""
    keys = (own_daily.select("club_id", "category", F.col("date").alias("refund_date"))
            .unionByName(tenant_daily.select("club_id", "category",
                                             F.col("date").alias("refund_date"))))
    return (refunds_by_day.join(keys, ["club_id", "category", "refund_date"], "left_anti")
            .select("club_id", "category", "refund_date", "amount"))


def refund_rate_monthly(lines: DataFrame, refund_lines: DataFrame) -> DataFrame:
    """Refunded share of sales per club, month and category, refunds by line amount.

    Both sides are stacked and summed in one aggregation instead of a full
    outer join.
    """
    sold = lines.select("club_id", month_start("sale_date").alias("month"), "category",
                        F.col("amount").alias("sold"), F.lit(None).cast(MONEY).alias("refunded"))
    refunded = refund_lines.select("club_id", month_start("refund_date").alias("month"), "category",
                                   F.lit(None).cast(MONEY).alias("sold"),
                                   F.col("total_piece").alias("refunded"))
    both = (sold.unionByName(refunded)
            .where(F.col("club_id").isNotNull() & F.col("category").isNotNull())
            .groupBy("club_id", "month", "category")
            .agg(F.coalesce(F.sum("sold"), F.lit(0)).cast(MONEY).alias("sold"),
                 F.coalesce(F.sum("refunded"), F.lit(0)).cast(MONEY).alias("refunded")))
    return both.withColumn(
        "rate", F.when(F.col("sold") == 0, F.lit(None))
        .otherwise(F.col("refunded").cast("double") / F.col("sold").cast("double")))


def tenant_division(lines: DataFrame, products: DataFrame, rules: DataFrame) -> DataFrame:
    """Per club and rule, the division of the first sale line the rule matches.

    First means smallest sale time, then sale id, then division.
    """
    rule_hits = division_rule_matches(products, rules).select("division", "rule_order", "pattern")
    hits = (lines.select("club_id", "dt", "sale_id", "product_id")
            .join(products.select("product_id", "division").join(rule_hits.select("division").distinct(), "division"), "product_id"))
    # times are compared first, which needs no sorting; only lines of a division's first moment go on
    earliest = (hits.groupBy(F.col("club_id").alias("_club"), F.col("division").alias("_division"))
                .agg(F.max(F.col("dt").isNull()).alias("_unknown"), F.min("dt").alias("_dt"))
                .select("_club", "_division", F.when(~F.col("_unknown"), F.col("_dt")).alias("_dt")))
    at_first = (F.col("club_id").eqNullSafe(F.col("_club")) & (F.col("division") == F.col("_division"))
                & F.col("dt").eqNullSafe(F.col("_dt")))
    first = (hits.join(F.broadcast(earliest), at_first, "left_semi").join(rule_hits, "division")
             .groupBy("club_id", "rule_order", "pattern")
             .agg(F.min(F.struct("dt", "sale_id", "division")).alias("first")))
    return first.select("club_id", "rule_order", "pattern", F.col("first.division").alias("division"))


def agent_line_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines with a known division per tenant agent (products with a tax number)."""
    joined = lines.join(products, "product_id", "inner")
    return (joined.where(F.col("agent_inn").isNotNull() & F.col("agent_name").isNotNull())
            .groupBy("club_id", "agent_name")
            .agg(F.count("division").alias("lines")))
