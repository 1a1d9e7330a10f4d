"""Data-quality reports on the raw feeds.

Whole-row duplicate counts use two aggregation levels (rows grouped by every
column first, then by the report key) so no set of rows is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.text import TEST_ACCOUNT_PATTERN, matches
from venue_analytics.functions.time import event_ts, parse_local_ts
from venue_analytics.operators.visits import MAX_VISIT_MINUTES


def late_arrival_lag(raw_visits: DataFrame, sale_docs: DataFrame, refund_docs: DataFrame) -> DataFrame:
    """Rows per club, feed and days between the event day and the delivering slice."""
    visits = raw_visits.select("club_id", F.lit("visits").alias("feed"), "slice_day",
                               F.to_date(parse_local_ts("date_of_arrival")).alias("event_day"))
    sales = sale_docs.select("club_id", F.lit("sales").alias("feed"), "slice_day",
                             F.to_date(event_ts("datetime")).alias("event_day"))
    refunds = (refund_docs.where(F.col("club_id").isNotNull())
               .select("club_id", F.lit("refunds").alias("feed"), "slice_day",
                       F.to_date(event_ts("datetime")).alias("event_day")))
    rows = visits.unionByName(sales).unionByName(refunds).where(F.col("event_day").isNotNull())
    return (rows.groupBy("club_id", "feed", F.datediff("slice_day", "event_day").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def visit_quality_daily(raw_visits: DataFrame, max_minutes: int = MAX_VISIT_MINUTES) -> DataFrame:
    """Quality counters of the visit feed per club and slice day."""
    groups = raw_visits.groupBy(*raw_visits.columns).agg(F.count(F.lit(1)).alias("cnt"))
    d = F.col("duration_min")
    w = F.col("cnt")

    def count_if(cond):
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), w).otherwise(0)).cast("long")

    arrival_day = F.to_date(parse_local_ts("date_of_arrival"))
    return groups.groupBy("club_id", "slice_day").agg(
        F.sum(w).cast("long").alias("n_rows"),
        (F.sum(w) - F.count(F.lit(1))).cast("long").alias("exact_copies"),
        count_if((d <= 0) | (d > max_minutes)).alias("bad_duration"),
        count_if(d.isNull()).alias("null_duration"),
        count_if(parse_local_ts("date_of_departure").isNull()).alias("bad_departure"),
        count_if(F.col("surname").isNull() | F.col("name").isNull()).alias("missing_name"),
        count_if(matches("surname", TEST_ACCOUNT_PATTERN, ignore_case=True)).alias("test_rows"),
        count_if(arrival_day < F.col("slice_day")).alias("late_rows"))


def duplicate_visit_report(raw_visits: DataFrame) -> DataFrame:
    """Visit ids delivered more than once, and how their copies differ."""
    groups = raw_visits.groupBy(*raw_visits.columns).agg(F.count(F.lit(1)).alias("cnt"))
    out = groups.groupBy("club_id", "visit_id").agg(
        F.sum("cnt").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.countDistinct("nomenklature_id").alias("n_tickets"),
        F.countDistinct("slice_day").alias("n_slices"))
    return out.where(F.col("n_rows") > 1)


def override_audit(overrides: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """Status of each hand correction: applied, superseded or naming no visit of its club."""
    known = raw_visits.select("club_id", "visit_id").distinct().withColumn("known", F.lit(True))
    top = F.max("seq").over(Window.partitionBy("club_id", "visit_id"))
    rows = overrides.withColumn("top_seq", top).join(known, ["club_id", "visit_id"], "left")
    status = (F.when(F.col("known").isNull(), F.lit("unknown_visit"))
              .when(F.col("seq") < F.col("top_seq"), F.lit("superseded"))
              .otherwise(F.lit("applied")))
    return rows.select("seq", "club_id", "visit_id", status.alias("status"))
