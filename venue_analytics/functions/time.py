"""Parsing of feed times and calendar helpers.

Visit feeds send day-first wall-clock text (``dd.MM.yyyy HH:mm:ss``, sometimes
without zero padding); sale feeds send ISO 8601 text, with or without an
offset.  Wall clocks are kept as ``timestamp_ntz``; an offset, when present, is
ignored rather than converted.  Unreadable text becomes null instead of failing
the job (ANSI mode is on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first visit times; one-digit day, month and hour are accepted.
VISIT_TS_FORMAT = "d.M.yyyy H:mm:ss"
# Visit dates, optionally followed by a midnight time.
VISIT_DATE_FORMAT = "d.M.yyyy[ H:mm:ss]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_ts(c: Column | str) -> Column:
    """Day-first visit time text to ``timestamp_ntz``; bad text gives null."""
    return F.try_to_timestamp(_col(c), F.lit(VISIT_TS_FORMAT)).cast("timestamp_ntz")


def parse_visit_date(c: Column | str) -> Column:
    """Day-first visit date text (an optional time is ignored) to ``date``."""
    return F.try_to_date(_col(c), VISIT_DATE_FORMAT)


def event_ts(c: Column | str) -> Column:
    """ISO 8601 text to its wall clock as ``timestamp_ntz``; any offset is ignored."""
    return _col(c).try_cast("timestamp_ntz")


def closing_time(arrival_ts: Column | str, time_close: Column | str) -> Column:
    """Closing time of the arrival's day; ``00:00`` means midnight ending that day."""
    day = F.to_date(_col(arrival_ts))
    close = _col(time_close)
    hhmm = F.try_to_timestamp(
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), close),
        F.lit("yyyy-MM-dd H:mm")).cast("timestamp_ntz")
    return F.when(close == F.lit("00:00"), F.date_add(day, 1).cast("timestamp_ntz")).otherwise(hhmm)


def format_local_ts(c: Column | str) -> Column:
    """``timestamp_ntz`` back to the feed's day-first text."""
    return F.date_format(_col(c), "dd.MM.yyyy HH:mm:ss")


def duration_minutes(entry: Column | str, exit_: Column | str) -> Column:
    """Whole minutes from entry to exit, truncated toward zero; may be negative."""
    return F.timestamp_diff("MINUTE", _col(entry), _col(exit_))


def floor_div(numerator: Column | str, divisor: int) -> Column:
    """Exact integer floor division (``-30 // 60 == -1``) of a long column."""
    n = _col(numerator)
    return ((n - F.pmod(n, F.lit(divisor))) / F.lit(divisor)).cast("long")


def month_name(d: Column | str) -> Column:
    """English full month name, without the year."""
    return F.date_format(_col(d), "MMMM")


def month_start(d: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(_col(d)), "month")


def week_start(d: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week."""
    return F.trunc(F.to_date(_col(d)), "week")
