"""Streaming counters: visits per arrival hour, daily takings, the slice ledger.

Spark's state store remembers what has arrived, so copies are dropped as they
come, however late.  What is new is added to stored tables, of which a
micro-batch rewrites only the days or months that it changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venue_analytics import schemas
from venue_analytics.functions.time import event_ts, parse_local_ts
from venue_analytics.sources.feeds import OK
from venue_analytics.sources.parts import PartTable, values
from venue_analytics.streaming.common import paths, slice_stream


HOURLY = "club_id string, hour timestamp_ntz, visits long"
TAKINGS = "club_id string, date date, documents long, gross decimal(28,2)"
LEDGER = "club_id string, feed string, day date, attempts long, ok boolean, latest struct<fetched_at timestamp, call_id long, status int>"


def _start(changes: DataFrame, root: str, name: str, schema: str, part: str,
           merge: Callable[[DataFrame], DataFrame], prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows):
    """Merge each micro-batch into the stored table ``name``, in the parts that its rows fall in."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table = PartTable(batch.sparkSession, root, name, schema)
        new = merge(prepare(batch)).withColumn("part", F.expr(part).cast("string")).checkpoint()
        parts = values(new)
        merged = merge(table.read(parts, before=batch_id).unionByName(new.drop("part")))
        table.replace(merged.withColumn("part", F.expr(part).cast("string")), parts, batch_id)

    return (changes.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", paths(root, name)[1]).trigger(availableNow=True).start())


def start_visits_hourly(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
    """Count arriving visits by club and arrival hour, each visit once however often it is delivered."""
    rows = slice_stream(spark, source, schemas.RAW_VISITS, max_files_per_trigger)
    arrival = parse_local_ts("date_of_arrival")
    visits = rows.where(arrival.isNotNull()).select(
        "club_id", F.date_trunc("hour", arrival).cast("timestamp_ntz").alias("hour"), "visit_id").dropDuplicates()
    return _start(visits.withColumn("visits", F.lit(1).cast("long")), root, "visits_hourly", HOURLY, "date(hour)",
                  lambda rows: rows.groupBy("club_id", "hour").agg(F.sum("visits").alias("visits")))


def visits_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visits per club and arrival hour."""
    return PartTable(spark, root, "visits_hourly", HOURLY).read()


def _takings_changes(batch: DataFrame) -> DataFrame:
    """What each document adds to its day, and takes back where an earlier slice's copy now replaces another."""
    copy = lambda s: s["copy"]
    now = F.array_max(F.transform("copies", lambda s: s["seen"]))
    best = F.array_min(F.transform("copies", copy))
    before = F.array_min(F.transform(F.filter("copies", lambda s: s["seen"] < now), copy))
    rows = batch.select(best.alias("new"), before.alias("old")).where(~F.col("new").eqNullSafe(F.col("old")))
    signed = rows.select(F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("c")),
                                           F.struct(F.lit(-1).alias("sign"), F.col("old").alias("c")))).alias("s"))
    return signed.where("s.c.date is not null").select(
        "s.c.club_id", "s.c.date", F.col("s.sign").cast("long").alias("documents"),
        (F.col("s.sign") * F.col("s.c.amount")).cast("decimal(28,2)").alias("gross"))


def start_revenue_running(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
    """Add up arriving sale documents by club and day.

    Of a document's copies the one of the smallest slice counts, in whatever order they
    arrive.  The state holds each document's different copies with the time of their micro-batch.
    """
    docs = slice_stream(spark, source, schemas.SALE_DOCS, max_files_per_trigger)
    copy = F.struct("slice_day", "club_id", F.to_date(event_ts("datetime")).alias("date"), F.col("total_amount").alias("amount"))
    copies = (docs.select("sale_id", copy.alias("copy"), F.current_timestamp().alias("seen"))
              .groupBy("sale_id").agg(F.collect_set(F.struct("copy", "seen")).alias("copies")))
    return _start(copies, root, "revenue_daily", TAKINGS, "trunc(date, 'month')",
                  lambda rows: rows.groupBy("club_id", "date").agg(
                      F.sum("documents").alias("documents"), F.sum("gross").cast("decimal(28,2)").alias("gross")),
                  prepare=_takings_changes)


def revenue_running(spark: SparkSession, root: str) -> DataFrame:
    """Daily takings with the running total over each club's dates."""
    w = Window.partitionBy("club_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    daily = PartTable(spark, root, "revenue_daily", TAKINGS).read().where("documents > 0")
    return daily.select("club_id", "date", F.col("gross").cast("decimal(18,2)").alias("gross"),
                        F.sum("gross").over(w).cast("decimal(18,2)").alias("running_total"))


def start_slice_status(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
    """Merge arriving feed calls into the stored slice ledger; a call logged twice counts once."""
    calls = slice_stream(spark, source, schemas.API_CALLS, max_files_per_trigger).dropDuplicates(["call_id"])
    rows = calls.select("club_id", "feed", "day", F.lit(1).cast("long").alias("attempts"),
                        F.coalesce(F.col("status") == OK, F.lit(False)).alias("ok"),
                        F.struct(F.col("fetched_at").cast("timestamp").alias("fetched_at"), "call_id", "status").alias("latest"))
    return _start(rows, root, "slice_ledger", LEDGER, "trunc(day, 'month')",
                  lambda r: r.groupBy("club_id", "feed", "day").agg(
                      F.sum("attempts").alias("attempts"), F.max("ok").alias("ok"), F.max("latest").alias("latest")))


def slice_status(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger: attempts, success and latest status per club, feed and day."""
    return PartTable(spark, root, "slice_ledger", LEDGER).read().select(
        "club_id", "feed", "day", "attempts", "ok", F.col("latest.status").alias("latest_status"),
        F.col("latest.fetched_at").alias("last_fetched_at"))
