"""The weekly KPI report: revenue, visits, client base, hours and tenant mix.

Weeks run Monday to Sunday and are keyed by their Monday.  Every window here
is partitioned by club over weekly rows, whose number is bounded by the
calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.text import visit_type
from venue_analytics.functions.time import floor_div, week_start

VISIT_TYPES = ["full", "hours", "season"]
MONEY = "decimal(18,2)"
# Visits before this day are left out of the weekly visit figures.
DEFAULT_SINCE = dt.date(2024, 8, 1)


def weekly_revenue(own_daily: DataFrame, tenant_daily: DataFrame) -> DataFrame:
    """Own net revenue plus the venue's cut of tenant takings, on weeks with own revenue.

    A week without tenant rows shows revenue 0, as the published report does.
    """
    own = (own_daily.groupBy("club_id", week_start("date").alias("week"))
           .agg(F.sum("with_refunds").cast(MONEY).alias("own_net")))
    cut = (tenant_daily.groupBy("club_id", week_start("date").alias("week"))
           .agg(F.sum("sub_revenue").alias("cut")))
    out = own.join(cut, ["club_id", "week"], "left")
    has_tenant = F.col("cut").isNotNull()
    return out.select(
        "club_id", "week", "own_net",
        F.coalesce(F.col("cut"), F.lit(0.0)).alias("tenant_cut"),
        F.when(has_tenant, F.col("own_net").cast("double") + F.col("cut")).otherwise(F.lit(0.0))
        .alias("revenue"))


def weekly_tenant_mix(tenant_daily: DataFrame) -> DataFrame:
    """Tenant takings per week and category, and the category's percentage of the week."""
    per_cat = (tenant_daily.groupBy("club_id", week_start("date").alias("week"), "category")
               .agg(F.sum("sum_pay").cast(MONEY).alias("category_net")))
    total = F.sum("category_net").over(Window.partitionBy("club_id", "week")).cast(MONEY)
    out = per_cat.withColumn("tenant_total", total)
    pct = F.when(F.col("tenant_total") == 0, F.lit(None)).otherwise(
        F.lit(100.0) * F.col("category_net").cast("double") / F.col("tenant_total").cast("double"))
    return out.withColumn("pct", pct)


def weekly_visit_kpis(visits: DataFrame, clients: DataFrame,
                      since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Weekly visits, first visits, client base and growth, and whole hours by type.

    Visits join every client row of their client id, as the published report
    does.  Both sides are pre-aggregated before the join (visits per client,
    day and type; client rows per first-contact date), so repeated client
    variants multiply counts, not rows, and a hot client is a handful of rows.
    """
    v = (visits.where(F.col("dt_entry") >= F.lit(since).cast("timestamp_ntz"))
         .groupBy(F.col("id_club").alias("club_id"), F.col("id_client").alias("client_id"),
                  F.to_date("dt_entry").alias("entry_date"),
                  visit_type("nomenklature_name").alias("type"))
         .agg(F.count(F.lit(1)).alias("n"), F.sum("duration").alias("minutes")))
    c = clients.groupBy("client_id", "first_contact").agg(F.count(F.lit(1)).alias("copies"))
    j = v.join(c, "client_id", "inner")
    rows = F.col("n") * F.col("copies")
    mins = F.col("minutes") * F.col("copies")
    first = F.when(F.col("entry_date") == F.col("first_contact"), rows).otherwise(F.lit(0))
    agg = [F.sum(rows).alias("rows"), F.sum(first).alias("first_visits"),
           F.sum(mins).alias("minutes")]
    agg += [F.sum(F.when(F.col("type") == t, mins)).alias(f"minutes_{t}") for t in VISIT_TYPES]
    weekly = j.groupBy("club_id", week_start("entry_date").alias("week")).agg(*agg)
    w = Window.partitionBy("club_id").orderBy("week")
    has_first = F.col("first_visits") > 0
    weekly = weekly.withColumn(
        "client_base",
        F.when(has_first, F.sum(F.when(has_first, F.col("first_visits")).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, 0))).otherwise(F.lit(0)))
    prev_base = F.lag("client_base").over(w)
    prev_first = F.lag("first_visits").over(w)
    growth = F.when(prev_base.isNotNull() & has_first & (prev_first > 0),
                    F.col("client_base") - prev_base).otherwise(F.lit(0))
    hours = lambda c: F.coalesce(floor_div(c, 60), F.lit(0)).cast("long")
    return weekly.select(
        "club_id", "week",
        F.when(has_first, F.col("rows")).otherwise(F.lit(0)).cast("long").alias("visits"),
        F.col("first_visits").cast("long"),
        F.col("client_base").cast("long"),
        growth.cast("long").alias("client_growth"),
        hours(F.col("minutes")).alias("hours_total"),
        hours(F.col("minutes_full")).alias("hours_full"),
        hours(F.col("minutes_hours")).alias("hours_hourly"),
        hours(F.col("minutes_season")).alias("hours_season"))


def report_categories(rules: DataFrame) -> list[str]:
    """Tenant categories in rule order (configuration, a handful of rows)."""
    rows = (rules.groupBy("category").agg(F.min("rule_order").alias("o"))
            .orderBy("o", "category").collect())
    return [r["category"] for r in rows]


def tenant_matrix(mix: DataFrame, categories: list[str]) -> DataFrame:
    """One row per club and week; revenue and percentage columns per category."""
    piv = (mix.groupBy("club_id", "week").pivot("category", categories)
           .agg(F.first("category_net").alias("revenue"), F.first("pct").alias("pct")))
    cols = [F.col("club_id"), F.col("week")]
    for c in categories:
        cols.append(F.col(f"`{c}_revenue`").alias(f"revenue_{c}"))
        cols.append(F.col(f"`{c}_pct`").alias(f"pct_{c}"))
    return piv.select(*cols)


def weekly_kpi_report(revenue: DataFrame, visit_kpis: DataFrame, mix: DataFrame,
                      categories: list[str], fill_before_kpis: bool = False) -> DataFrame:
    """The 34-column weekly report per club, on weeks with own revenue.

    Growth of the client base is taken on the report's rows, after weeks are
    aligned, and is 0 in a week without first visits and in the one after it.  The average bill is revenue floor-divided by visits.  Expenses,
    profit and margin are placeholders (0).  The tenant total is the sum over
    categories.  Nulls become 0 at the end.
    """
    totals = mix.groupBy("club_id", "week").agg(F.sum("category_net").alias("tenant_total"))
    rep = (revenue.join(visit_kpis, ["club_id", "week"], "left")
           .join(totals, ["club_id", "week"], "left")
           .join(tenant_matrix(mix, categories), ["club_id", "week"], "left"))
    if fill_before_kpis:
        rep = rep.fillna(0, subset=["visits", "client_base"])
    w = Window.partitionBy("club_id").orderBy("week")
    before = F.lag("client_base").over(w)  # 0 in a week without first visits
    growth = F.when((F.col("client_base") > 0) & (before > 0), F.col("client_base") - before).otherwise(0)
    avg_bill = F.floor(F.try_divide(F.col("revenue"), F.col("visits").cast("double")))
    cols = [
        F.col("club_id"), F.col("week"),
        F.col("revenue").cast("double").alias("revenue"),
        F.lit(0.0).alias("expenses"), F.lit(0.0).alias("profit"), F.lit(0.0).alias("margin"),
        avg_bill.cast("double").alias("avg_bill"),
        F.col("visits").cast("double").alias("visits"),
        F.col("client_base").cast("double").alias("client_base"),
        growth.cast("double").alias("client_growth"),
        F.col("hours_total").cast("double").alias("hours_total"),
        F.col("hours_full").cast("double").alias("hours_full"),
        F.col("hours_hourly").cast("double").alias("hours_hourly"),
        F.col("hours_season").cast("double").alias("hours_season"),
        F.col("tenant_total").cast("double").alias("tenant_total"),
    ]
    for c in categories:
        cols.append(F.col(f"`revenue_{c}`").cast("double").alias(f"revenue_{c}"))
        cols.append(F.col(f"`pct_{c}`").cast("double").alias(f"pct_{c}"))
    out = rep.select(*cols)
    return out.fillna(0.0)


def transpose_report(report: DataFrame, weeks: list) -> DataFrame:
    """One row per club and metric, one column per week (``weeks`` are the columns)."""
    metrics = [c for c in report.columns if c not in ("club_id", "week")]
    long = report.unpivot(["club_id", "week"], metrics, "metric", "value")
    labels = [w.isoformat() for w in weeks]
    long = long.withColumn("week_label", F.date_format("week", "yyyy-MM-dd"))
    wide = long.groupBy("club_id", "metric").pivot("week_label", labels).agg(F.first("value"))
    order = {m: i for i, m in enumerate(metrics)}
    order_expr = F.create_map(*[x for m, i in order.items() for x in (F.lit(m), F.lit(i))])
    return (wide.withColumn("metric_order", order_expr[F.col("metric")])
            .select("club_id", "metric_order", "metric", *[F.col(f"`{l}`") for l in labels]))
