"""How many visitors are on site: per clock hour, and the daily peak.

A visit is on site during ``[dt_entry, dt_exit)``.  Neither operator expands a
visit into the hours it covers: arrivals and departures become +1/-1 events,
events are summed per instant, and on-site counts are prefix sums.  Prefix
sums run per club over a calendar grid (bounded by the time span, not by the
data) and, for the peak, per club and day (bounded by a venue's daily
capacity), so a busy club never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _one_hour():
    return F.expr("INTERVAL 1 HOUR")


def _valid(visits: DataFrame) -> DataFrame:
    return (visits.where(F.col("dt_exit") > F.col("dt_entry"))
            .select(F.col("id_club").alias("club_id"), "dt_entry", "dt_exit"))


def club_occupancy_hourly(visits: DataFrame) -> DataFrame:
    """Visitors overlapping each clock hour, per club (hours with visitors only)."""
    v = _valid(visits)
    start_h = F.date_trunc("hour", "dt_entry").cast("timestamp_ntz")
    exit_h = F.date_trunc("hour", "dt_exit").cast("timestamp_ntz")
    end_h = F.when(exit_h == F.col("dt_exit"), exit_h).otherwise(exit_h + _one_hour())
    deltas = (v.select("club_id", start_h.alias("hour"), F.lit(1).alias("delta"))
              .unionByName(v.select("club_id", end_h.alias("hour"), F.lit(-1).alias("delta")))
              .groupBy("club_id", "hour").agg(F.sum("delta").alias("delta")))
    bounds = deltas.groupBy("club_id").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = bounds.select("club_id", F.explode(F.sequence("lo", "hi", _one_hour())).alias("hour"))
    w = Window.partitionBy("club_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    counts = (grid.join(deltas, ["club_id", "hour"], "left")
              .withColumn("visitors", F.sum(F.coalesce("delta", F.lit(0))).over(w)))
    return counts.where(F.col("visitors") > 0).select("club_id", "hour", F.col("visitors").cast("long"))


def peak_occupancy_daily(visits: DataFrame) -> DataFrame:
    """Peak simultaneous visitors per club and day, and the first instant it was reached.

    The count at midnight carries over visits from the day before.
    """
    v = _valid(visits)
    events = (v.select("club_id", F.col("dt_entry").alias("ts"), F.lit(1).alias("delta"))
              .unionByName(v.select("club_id", F.col("dt_exit").alias("ts"), F.lit(-1).alias("delta")))
              .withColumn("date", F.to_date("ts")))
    per_instant = events.groupBy("club_id", "date", "ts").agg(F.sum("delta").alias("delta"))
    per_day = per_instant.groupBy("club_id", "date").agg(F.sum("delta").alias("day_delta"))
    bounds = per_day.groupBy("club_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select("club_id", F.explode(F.sequence("lo", "hi")).alias("date"))
    before = Window.partitionBy("club_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carry = (days.join(per_day, ["club_id", "date"], "left")
             .withColumn("carry", F.coalesce(F.sum("day_delta").over(before), F.lit(0)))
             .select("club_id", "date", "carry"))
    midnights = carry.select("club_id", "date", F.col("date").cast("timestamp_ntz").alias("ts"),
                             F.lit(0).alias("delta"))
    instants = (per_instant.unionByName(midnights)
                .groupBy("club_id", "date", "ts").agg(F.sum("delta").alias("delta"))
                .join(carry, ["club_id", "date"]))
    w = Window.partitionBy("club_id", "date").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.withColumn("on_site", F.col("carry") + F.sum("delta").over(w))
    peaks = (running.groupBy("club_id", "date")
             .agg(F.max(F.struct(F.col("on_site"), (-F.unix_micros(F.col("ts").cast("timestamp")))
                                 .alias("neg_ts"))).alias("best")))
    return (peaks.where(F.col("best.on_site") > 0)
            .select("club_id", "date", F.col("best.on_site").cast("long").alias("peak"),
                    F.timestamp_micros(-F.col("best.neg_ts")).cast("timestamp_ntz").alias("peak_at")))
