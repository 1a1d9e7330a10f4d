"""Request windows of the venue feeds and the request ledger.

Each club's REST feeds (visits, sales, refunds) are asked for one local day at
a time.  The request windows are generated per club from its opening day, and
the ledger of calls (``api_calls``) says which windows failed or returned
nothing and must be fetched again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEEDS = ["visits", "sales", "refunds"]
# Clubs report in Moscow time; windows are local midnight to midnight.
DEFAULT_OFFSET = "+03:00"
OK = 200


def day_slices(clubs: DataFrame, start: dt.date | None = None, end: dt.date = dt.date(2025, 12, 31),
               offset: str = DEFAULT_OFFSET) -> DataFrame:
    """One request window per club and day from ``start`` (or opening) to ``end`` inclusive.

    Windows are half-open instants ``[day 00:00, next day 00:00)`` at ``offset``.
    A club whose first day is after ``end`` gets none (``sequence`` would
    otherwise count down).
    """
    first = F.col("dt_open") if start is None else F.greatest(F.col("dt_open"), F.lit(start))
    last = F.lit(end).cast("date")
    days = (clubs.select("club_id", first.alias("first"))
            .where(F.col("first") <= last)
            .select("club_id", F.explode(F.sequence("first", last)).alias("day")))
    window_start = F.to_timestamp(F.concat(F.date_format("day", "yyyy-MM-dd"), F.lit("T00:00:00"),
                                           F.lit(offset)))
    return days.select("club_id", "day", window_start.alias("window_start"),
                       (window_start + F.expr("INTERVAL 1 DAY")).alias("window_end"))


def expected_slices(clubs: DataFrame, floor: dt.date, end: dt.date,
                    feeds: list[str] = FEEDS) -> DataFrame:
    """Every (club, feed, day) that should have been fetched."""
    days = day_slices(clubs, floor, end).select("club_id", "day")
    return days.select("club_id", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"), "day")


def failed_slices(api_calls: DataFrame, sale_docs: DataFrame, refund_docs: DataFrame) -> DataFrame:
    """Calls that failed, plus successful sales/refunds calls that delivered nothing."""
    calls = api_calls.dropDuplicates(["call_id"])
    by_status = (calls.where(F.col("status").isNull() | (F.col("status") != OK))
                 .select("call_id", "club_id", "feed", "day", "status",
                         F.lit("status").alias("reason")))
    delivered = (sale_docs.select("club_id", F.col("slice_day").alias("day"), F.lit("sales").alias("feed"))
                 .unionByName(refund_docs.where(F.col("club_id").isNotNull())
                              .select("club_id", F.col("slice_day").alias("day"),
                                      F.lit("refunds").alias("feed")))
                 .distinct())
    ok = (calls.where((F.col("status") == OK) & F.col("feed").isin("sales", "refunds"))
          .groupBy("club_id", "feed", "day").agg(F.max("call_id").alias("call_id")))
    empty = (ok.join(delivered, ["club_id", "feed", "day"], "left_anti")
             .select("call_id", "club_id", "feed", "day", F.lit(OK).cast("int").alias("status"),
                     F.lit("empty").alias("reason")))
    return by_status.unionByName(empty)


def slice_status(api_calls: DataFrame) -> DataFrame:
    """Ledger per (club, feed, day): attempts, success, latest status and time."""
    latest = F.max(F.struct("fetched_at", "call_id", "status")).alias("latest")
    agg = (api_calls.groupBy("club_id", "feed", "day")
           .agg(F.countDistinct("call_id").alias("attempts"),
                F.coalesce(F.max(F.col("status") == OK), F.lit(False)).alias("ok"),
                latest))
    return agg.select("club_id", "feed", "day", "attempts", "ok",
                      F.col("latest.status").alias("latest_status"),
                      F.col("latest.fetched_at").cast("timestamp").alias("last_fetched_at"))


def first_success(api_calls: DataFrame, feed: str) -> DataFrame:
    """Slices of a feed that were fetched, with the day on which a request first succeeded."""
    return (api_calls.where((F.col("feed") == feed) & (F.col("status") == OK)).groupBy("club_id", "day")
            .agg(F.to_date(F.min("fetched_at")).alias("load_day")))


def slices_to_retry(api_calls: DataFrame, clubs: DataFrame, floor: dt.date = dt.date(2024, 1, 1),
                    end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Expected slices never fetched successfully, with their attempts and last status."""
    expected = expected_slices(clubs, floor, end)
    status = slice_status(api_calls)
    out = expected.join(status, ["club_id", "feed", "day"], "left")
    return (out.where(F.col("ok").isNull() | ~F.col("ok"))
            .select("club_id", "feed", "day",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
                    F.col("latest_status").alias("last_status")))
