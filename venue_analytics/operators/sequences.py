"""Ordered scans per client that stay parallel when one client is huge.

A guest card can hold a tenth of all visits, so a window partitioned by client
alone would put it in one task.  Both scans here work in two levels: rows are
ordered inside (client, day) partitions, and only one summary row per client
and day (bounded by the calendar) is ordered per client to carry state across
days, the parallel-prefix pattern.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.time import parse_local_ts
from venue_analytics.session import staged

# Largest pause between visits of one session, in minutes.
SESSION_GAP_MINUTES = 30
DETAILS = ["surname", "name", "patronymic", "birthday", "email", "sex", "phone"]


def visit_sessions(visits: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Merge a client's visits to a club into sessions.

    A visit joins the current session when it enters at most ``gap`` after the
    largest exit of the session so far.  Visits entering at the same instant
    always share a session.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    keys = ["club_id", "client_id"]
    entries = (visits.groupBy(F.col("id_club").alias("club_id"), F.col("id_client").alias("client_id"),
                              "dt_entry")
               .agg(F.max("dt_exit").alias("max_exit"), F.count(F.lit(1)).alias("n"))
               .withColumn("bucket", F.to_date("dt_entry")))
    bucket_keys = keys + ["bucket"]
    in_bucket = Window.partitionBy(*bucket_keys).orderBy("dt_entry")
    buckets = entries.groupBy(*bucket_keys).agg(F.max("max_exit").alias("bucket_exit"))
    earlier_buckets = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("prior_exit", F.max("bucket_exit").over(earlier_buckets))
    rows = entries.join(buckets.select(*bucket_keys, "prior_exit"), bucket_keys)
    prev_in = F.max("max_exit").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("prev_exit", F.greatest(prev_in, F.col("prior_exit")))
    rows = rows.withColumn("is_start", (F.col("prev_exit").isNull()
                                        | (F.col("dt_entry") > F.col("prev_exit") + gap)).cast("long"))
    starts = rows.groupBy(*bucket_keys).agg(F.sum("is_start").alias("bucket_starts"))
    offsets = starts.withColumn(
        "offset", F.coalesce(F.sum("bucket_starts").over(earlier_buckets), F.lit(0)))
    rows = (rows.join(offsets.select(*bucket_keys, "offset"), bucket_keys)
            .withColumn("session", F.col("offset") + F.sum("is_start").over(
                in_bucket.rowsBetween(Window.unboundedPreceding, 0))))
    return (rows.groupBy(*keys, "session")
            .agg(F.min("dt_entry").alias("session_start"), F.max("max_exit").alias("session_end"),
                 F.sum("n").alias("n_visits"))
            .select(*keys, "session_start", "session_end", F.col("n_visits").cast("long")))


def _same(a: list[Column], b: list[Column]) -> Column:
    return reduce(lambda x, y: x & y, [x.eqNullSafe(y) for x, y in zip(a, b)])


def client_history_versions(raw_visits: DataFrame) -> DataFrame:
    """Versioned client details with validity intervals (a new version on every change).

    Rows are ordered by arrival, then visit id (then the details, for a stable
    order); a row whose details differ from the previous row's starts a version.
    Copies of a row lie side by side and never start one, so they can stay.
    """
    rows = (raw_visits.select("client_id", "visit_id", *DETAILS, parse_local_ts("date_of_arrival").alias("arrival"))
            .where(F.col("arrival").isNotNull())
            .withColumn("bucket", F.to_date("arrival")))
    order = ["arrival", "visit_id"] + DETAILS
    in_bucket = Window.partitionBy("client_id", "bucket").orderBy(*order)
    det = F.struct(*DETAILS)
    rows = (rows.withColumn("prev", F.lag(det).over(in_bucket))
            .withColumn("rn", F.row_number().over(in_bucket)))
    summary = (rows.groupBy("client_id", "bucket")
               .agg(F.max_by(det, F.struct(*order)).alias("last_det")))
    earlier = Window.partitionBy("client_id").orderBy("bucket")
    summary = summary.withColumn("prior_det", F.lag("last_det").over(earlier))
    rows = rows.join(summary.select("client_id", "bucket", "prior_det"), ["client_id", "bucket"])
    prev = F.when(F.col("rn") == 1, F.col("prior_det")).otherwise(F.col("prev"))
    rows = rows.withColumn("p", prev)
    changed = F.col("p").isNull() | ~_same([F.col(f"p.{d}") for d in DETAILS], [F.col(d) for d in DETAILS])
    rows = rows.withColumn("is_start", changed.cast("long"))
    starts = rows.groupBy("client_id", "bucket").agg(F.sum("is_start").alias("bucket_starts"))
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.withColumn("offset", F.coalesce(F.sum("bucket_starts").over(before), F.lit(0)))
    rows = (rows.join(offsets.select("client_id", "bucket", "offset"), ["client_id", "bucket"])
            .withColumn("version", (F.col("offset") + F.sum("is_start").over(
                in_bucket.rowsBetween(Window.unboundedPreceding, 0))).cast("int")))
    # stored, as each version is also read as the end of the one before
    versions = staged(rows.where(F.col("is_start") == 1)
                      .select("client_id", "version", *DETAILS, F.col("arrival").alias("valid_from")), "client-versions")
    nxt = versions.select("client_id", (F.col("version") - 1).alias("version"),
                          F.col("valid_from").alias("valid_to"))
    out = versions.join(nxt, ["client_id", "version"], "left")
    return out.select("client_id", "version", *DETAILS, "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))
