"""Visit activity metrics over stored visits (``id_club``, ``id_client``, times, duration).

Everything here is a hash aggregation (combined map-side, so a hot client or
club never lands whole in one task) or a window over already aggregated rows
whose size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.text import visit_type
from venue_analytics.functions.time import floor_div, month_start


def with_visit_keys(visits: DataFrame) -> DataFrame:
    return visits.select(
        F.col("id_club").alias("club_id"), F.col("id_client").alias("client_id"),
        "dt_entry", "dt_exit", "duration", "nomenklature_name",
        F.to_date("dt_entry").alias("date"))


def distinct_clients_monthly(visits: DataFrame, approximate: bool = False,
                             rsd: float = 0.01) -> DataFrame:
    """Distinct clients and visits per club and calendar month."""
    v = with_visit_keys(visits)
    clients = (F.approx_count_distinct("client_id", rsd).cast("double").alias("clients_est")
               if approximate else F.countDistinct("client_id").alias("clients"))
    return (v.groupBy("club_id", month_start("date").alias("month"))
            .agg(clients, F.count(F.lit(1)).alias("visits")))


def _nearest_rank(counts: DataFrame, keys: list[str], q: float, name: str) -> DataFrame:
    """Smallest value whose cumulative count reaches ``q`` of the group (exact)."""
    w = Window.partitionBy(*keys).orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum", F.sum("cnt").over(w)).withColumn(
        "n", F.sum("cnt").over(Window.partitionBy(*keys)))
    pct = int(round(q * 100))
    return (cum.where(F.col("cum") * 100 >= F.col("n") * pct)
            .groupBy(*keys).agg(F.min("duration").alias(name)))


def duration_stats(visits: DataFrame) -> DataFrame:
    """Exact count, mean, median and 90th percentile of stay per club and ticket type.

    Percentiles come from a histogram of durations (one row per distinct
    minute count), so the ordered window runs over a few thousand rows per
    group whatever the data size.
    """
    v = with_visit_keys(visits).withColumn("type", visit_type("nomenklature_name"))
    keys = ["club_id", "type"]
    counts = v.groupBy(*keys, "duration").agg(F.count(F.lit(1)).alias("cnt"))
    stats = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("duration").alias("mean"))
    return (stats.join(_nearest_rank(counts, keys, 0.5, "p50"), keys)
            .join(_nearest_rank(counts, keys, 0.9, "p90"), keys)
            .select("club_id", "type", "n", "mean", "p50", "p90"))


def approx_duration_quantiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stay per club (mergeable sketch)."""
    v = with_visit_keys(visits)
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    out = v.groupBy("club_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("club_id", "n", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"),
                      F.col("q")[2].cast("long").alias("p99"))


def ticket_mix_monthly(visits: DataFrame) -> DataFrame:
    """Visits per club, month and ticket type with the type's share of the month."""
    v = with_visit_keys(visits)
    counts = (v.groupBy("club_id", month_start("date").alias("month"),
                        visit_type("nomenklature_name").alias("type"))
              .agg(F.count(F.lit(1)).alias("visits")))
    total = F.sum("visits").over(Window.partitionBy("club_id", "month"))
    return counts.withColumn("share", F.col("visits") / total)


def cross_club_clients(visits: DataFrame) -> DataFrame:
    """Clients visiting at least two clubs, with their home club (most visits)."""
    per_club = (with_visit_keys(visits).groupBy("client_id", "club_id")
                .agg(F.count(F.lit(1)).alias("cnt"), F.min("date").alias("first_date")))
    per_client = (per_club.groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("n_clubs"), F.sum("cnt").alias("visits"),
                       F.min("first_date").alias("first_visit"),
                       F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("club_id"))).alias("home")))
    return (per_client.where(F.col("n_clubs") >= 2)
            .select("client_id", "n_clubs", "visits", "first_visit",
                    F.col("home.club_id").alias("home_club")))


def cohort_retention(visits: DataFrame) -> DataFrame:
    """Of clients first seen in a month, how many visit k months later (per club)."""
    active = (with_visit_keys(visits)
              .select("club_id", "client_id", month_start("date").alias("month")).distinct())
    cohorts = active.groupBy("club_id", "client_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("club_id", "cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    k = F.months_between("month", "cohort").cast("int")
    counts = (active.join(cohorts, ["club_id", "client_id"])
              .groupBy("club_id", "cohort", k.alias("k"))
              .agg(F.count(F.lit(1)).alias("active")))
    return counts.join(sizes, ["club_id", "cohort"]).select(
        "club_id", "cohort", "k", "active", "cohort_size")


def first_visit_return_rate(visits: DataFrame, within_days: int = 30) -> DataFrame:
    """Share of a month's new clients returning to the club within ``within_days``."""
    days = with_visit_keys(visits).select("club_id", "client_id", "date").distinct()
    firsts = days.groupBy("club_id", "client_id").agg(F.min("date").alias("first_day"))
    returned = (days.join(firsts, ["club_id", "client_id"])
                .where((F.col("date") > F.col("first_day"))
                       & (F.col("date") <= F.date_add("first_day", within_days)))
                .select("club_id", "client_id").distinct()
                .withColumn("came_back", F.lit(1)))
    flagged = firsts.join(returned, ["club_id", "client_id"], "left")
    out = (flagged.groupBy("club_id", month_start("first_day").alias("month"))
           .agg(F.count(F.lit(1)).alias("new_clients"),
                F.count("came_back").alias("returned")))
    return out.withColumn("rate", F.col("returned") / F.col("new_clients"))


def club_daily_kpis(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Daily overview per club: visits, distinct clients, whole hours, gross sales.

    The two sides are aggregated separately and stacked, which avoids a full
    outer join.
    """
    v = (with_visit_keys(visits).groupBy("club_id", "date")
         .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("client_id").alias("clients"),
              F.sum("duration").alias("minutes")))
    s = (lines.groupBy("club_id", F.col("sale_date").alias("date"))
         .agg(F.sum("amount").alias("gross")))
    stacked = (v.withColumn("gross", F.lit(None).cast("decimal(28,2)"))
               .unionByName(s, allowMissingColumns=True)
               .where(F.col("club_id").isNotNull() & F.col("date").isNotNull()))
    out = stacked.groupBy("club_id", "date").agg(
        F.coalesce(F.sum("visits"), F.lit(0)).cast("long").alias("visits"),
        F.coalesce(F.sum("clients"), F.lit(0)).cast("long").alias("clients"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("long").alias("minutes"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(18,2)").alias("gross_sales"))
    return out.select("club_id", "date", "visits", "clients",
                      floor_div("minutes", 60).alias("hours"), "gross_sales")


def daily_visit_counts(visits: DataFrame, until=None) -> DataFrame:
    """Visits per club and day on a complete calendar from each club's first visit.

    Days without visits count 0.  The calendar ends at ``until`` or, when not
    given, at the last visit day over all clubs (one scalar aggregate).
    """
    counts = (with_visit_keys(visits).groupBy("club_id", "date")
              .agg(F.count(F.lit(1)).alias("visits")))
    if until is None:
        until = counts.agg(F.max("date")).first()[0]
    bounds = counts.groupBy("club_id").agg(F.min("date").alias("first"))
    grid = bounds.where(F.col("first") <= F.lit(until)).select(
        "club_id", F.explode(F.sequence("first", F.lit(until).cast("date"))).alias("date"))
    return (grid.join(counts, ["club_id", "date"], "left")
            .select("club_id", "date", F.coalesce("visits", F.lit(0)).alias("visits")))


def visit_anomaly_days(visits: DataFrame, weeks: int = 8, min_days: int = 4,
                       threshold: float = 3.0) -> DataFrame:
    """Club-days whose visits deviate from the same weekday of the previous weeks.

    The baseline is the counts 7, 14, ... days earlier, on or after the club's
    first visit day; a day needs ``min_days`` of them, a positive sample
    standard deviation and ``|z| >= threshold``.
    """
    daily = daily_visit_counts(visits)
    w = Window.partitionBy("club_id").orderBy("date")
    lags = [F.lag("visits", 7 * k).over(w) for k in range(1, weeks + 1)]
    with_lags = daily.withColumn("base", F.filter(F.array(*lags), lambda x: x.isNotNull()))
    n = F.size("base").cast("double")
    mean = F.try_divide(F.aggregate("base", F.lit(0.0), lambda acc, x: acc + x), n)
    stats = (with_lags.withColumn("bn", n).withColumn("baseline_mean", mean)
             .withColumn("ss", F.aggregate("base", F.lit(0.0),
                                           lambda acc, x: acc + (x - F.col("baseline_mean")) ** 2))
             .withColumn("baseline_std", F.sqrt(F.try_divide(F.col("ss"), F.col("bn") - 1))))
    z = (F.col("visits") - F.col("baseline_mean")) / F.col("baseline_std")
    return (stats.where((F.col("bn") >= min_days) & (F.col("baseline_std") > 0))
            .withColumn("z", z)
            .where(F.abs(F.col("z")) >= threshold)
            .select("club_id", "date", F.col("visits").cast("long").alias("visits"),
                    "baseline_mean", "baseline_std", "z"))
