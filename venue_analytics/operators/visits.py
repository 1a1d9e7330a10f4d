"""Cleaning of raw visit records into stored visits, clients and clubs.

The steps run per club, in this order:

1. purge test accounts: every row of a club whose phone text equals the phone
   of a row with a test surname goes, real clients sharing that phone too
   (null phones count as one value);
2. drop rows without a surname or a name;
3. apply hand corrections of arrival times (the latest entry wins);
4. repair departures of rows whose source duration is over the limit or not
   positive: they leave at the club's closing time; other rows of a repaired
   visit are dropped;
5. parse arrival and departure; unreadable rows are kept aside as rejects;
6. compute whole minutes on site.

Shuffles: the purge and the corrections are joins against small derived sets
(adaptive execution broadcasts them); the repair is a window over
``(club_id, visit_id)``, whose groups are a visit's few rows, so hot clients
or clubs never concentrate in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.text import TEST_ACCOUNT_PATTERN, matches
from venue_analytics.functions.time import (
    closing_time, duration_minutes, format_local_ts, parse_local_ts, parse_visit_date)

# A source duration above this many minutes (or not positive) marks a visit
# whose departure was never recorded.
MAX_VISIT_MINUTES = 1000
CLUB_ATTRIBUTES = ["club_name", "dt_open", "region", "time_open", "time_close"]


def attach_club(raw: DataFrame, clubs: DataFrame, how: str = "inner") -> DataFrame:
    """Add the club's name, region, opening date and hours to each row."""
    return raw.join(clubs.select("club_id", *CLUB_ATTRIBUTES), "club_id", how)


def purge_test_accounts(raw: DataFrame, pattern: str = TEST_ACCOUNT_PATTERN,
                        scope: tuple[str, ...] = ("club_id",)) -> DataFrame:
    """Remove every row of a club sharing a phone with a test account of that club.

    ``scope`` names the columns that tell rows cleaned together from others.
    """
    flagged = (raw.where(matches("surname", pattern, ignore_case=True))
               .select(*[F.col(c).alias(f"f_{c}") for c in scope], F.col("phone").alias("f_phone"))
               .distinct())
    cond = F.col("phone").eqNullSafe(F.col("f_phone"))
    for c in scope:
        cond = cond & (F.col(c) == F.col(f"f_{c}"))
    return raw.join(flagged, cond, "left_anti")


def drop_missing_names(raw: DataFrame) -> DataFrame:
    return raw.dropna(subset=["surname", "name"])


def apply_overrides(raw: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace arrival text of corrected visits; the highest ``seq`` wins."""
    latest = (overrides.groupBy("club_id", "visit_id")
              .agg(F.max_by("date_of_arrival", "seq").alias("override_arrival")))
    return (raw.join(latest, ["club_id", "visit_id"], "left")
            .withColumn("date_of_arrival",
                        F.coalesce(F.col("override_arrival"), F.col("date_of_arrival")))
            .drop("override_arrival"))


def repair_departures(raw: DataFrame, max_minutes: int = MAX_VISIT_MINUTES,
                      scope: tuple[str, ...] = ("club_id",)) -> DataFrame:
    """Close visits with an implausible source duration at the club's closing time.

    Needs ``time_close`` (see :func:`attach_club`).  A null duration is
    neither repaired nor dropped.  Rows of a repaired visit that were not
    themselves repaired are dropped.
    """
    d = F.col("duration_min")
    anomalous = F.coalesce((d > max_minutes) | (d <= 0), F.lit(False))
    repaired = format_local_ts(closing_time(parse_local_ts("date_of_arrival"), F.col("time_close")))
    visit_w = Window.partitionBy(*scope, "visit_id")
    return (raw.withColumn("_repair", anomalous)
            .withColumn("_visit_repaired", F.max("_repair").over(visit_w))
            .where(F.col("_repair") | ~F.col("_visit_repaired"))
            .withColumn("date_of_departure",
                        F.when(F.col("_repair"), repaired).otherwise(F.col("date_of_departure")))
            .drop("_repair", "_visit_repaired"))


def parse_visit_times(raw: DataFrame) -> DataFrame:
    """Add ``dt_entry``, ``dt_exit`` and ``duration``; unreadable times stay null."""
    return (raw.withColumn("dt_entry", parse_local_ts("date_of_arrival"))
            .withColumn("dt_exit", parse_local_ts("date_of_departure"))
            .withColumn("duration", duration_minutes("dt_entry", "dt_exit")))


def readable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("dt_entry").isNotNull() & F.col("dt_exit").isNotNull())


def rejected_visits(parsed: DataFrame) -> DataFrame:
    """Rows whose arrival or departure could not be read after repair."""
    bad = parsed.where(F.col("dt_entry").isNull() | F.col("dt_exit").isNull())
    return bad.select(
        "visit_id", "club_id", "client_id", "date_of_arrival", "date_of_departure",
        F.when(F.col("dt_exit").isNull(), F.lit("departure")).otherwise(F.lit("arrival"))
        .alias("reason"))


def prepare_visits(raw: DataFrame, clubs: DataFrame, overrides: DataFrame | None = None,
                   max_minutes: int = MAX_VISIT_MINUTES, scope: tuple[str, ...] = ("club_id",)) -> DataFrame:
    """Steps 1-6: purged, corrected, repaired and parsed rows with client details.

    Rows that differ in a ``scope`` column are cleaned apart from each other.

    Unreadable rows are still present (see :func:`readable` and
    :func:`rejected_visits`); rows of clubs missing from ``clubs`` are left out.
    """
    rows = attach_club(raw, clubs)
    rows = drop_missing_names(purge_test_accounts(rows, scope=scope))
    if overrides is not None:
        rows = apply_overrides(rows, overrides)
    rows = repair_departures(rows, max_minutes, scope)
    return parse_visit_times(rows)


def to_stored_visits(parsed: DataFrame, *carry: str) -> DataFrame:
    """Project readable rows onto the stored visit table, and keep the columns in ``carry``."""
    return readable(parsed).select(
        F.col("club_id").alias("id_club"), F.col("client_id").alias("id_client"),
        "dt_exit", "dt_entry", "duration", "nomenklature_name", "nomenklature_id", *carry)


def cut_backfill(visits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """History backfill keeps visits entering up to ``as_of``."""
    return visits.where(F.col("dt_entry") <= F.lit(as_of).cast("timestamp_ntz"))


def cut_open_day(visits: DataFrame, as_of: dt.datetime, mark: dt.date | None = None) -> DataFrame:
    """Daily load keeps closed visits: entry before ``as_of``, exit before ``as_of`` + 2h.

    With a ``mark`` (the last stored day), visits entering before its
    midnight are already stored and are left out.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    cond = (F.col("dt_entry") < as_of_ts) & (F.col("dt_exit") < as_of_ts + F.expr("INTERVAL 2 HOURS"))
    if mark is not None:
        cond = cond & (F.col("dt_entry") >= F.lit(dt.datetime.combine(mark, dt.time())).cast("timestamp_ntz"))
    return visits.where(cond)


def client_variants(parsed: DataFrame, keep_incomplete_clients: bool = False) -> DataFrame:
    """Club, client details and visit day (``first_contact``) of each readable row.

    Missing email, phone and birthday are ``''``.  Rows with no patronymic or
    sex are left out unless ``keep_incomplete_clients``.
    """
    rows = readable(parsed).fillna("", subset=["email", "phone", "birthday"])
    if not keep_incomplete_clients:
        rows = rows.where(F.col("patronymic").isNotNull() & F.col("sex").isNotNull())
    return rows.select(
        "club_id", "client_id", "surname", "name",
        F.col("patronymic").alias("middle_name"), F.col("birthday").alias("dt_birth"),
        "email", "sex", "phone", parse_visit_date("visit_date").alias("first_contact"))


def history_clients(parsed: DataFrame, keep_incomplete_clients: bool = False) -> DataFrame:
    """One row per club and variant of a client's details, with the first contact.

    The club is dropped from the output, so ``client_id`` is not unique.
    """
    rows = client_variants(parsed, keep_incomplete_clients)
    return (rows.groupBy(*[c for c in rows.columns if c != "first_contact"])
            .agg(F.min("first_contact").alias("first_contact")).drop("club_id"))


def history_clubs(visits: DataFrame, clubs: DataFrame) -> DataFrame:
    """The club dimension, restricted to clubs with stored visits."""
    seen = visits.select(F.col("id_club").alias("club_id")).distinct()
    return clubs.join(seen, "club_id", "left_semi").select(
        F.col("club_id").alias("id"), F.col("club_name").alias("name"),
        "dt_open", "region", "time_open", "time_close")


@dataclass
class CleanHistory:
    """The outputs of one history cleaning, all derived from ``parsed``."""
    parsed: DataFrame
    visits: DataFrame
    clients: DataFrame
    clubs: DataFrame
    rejected: DataFrame


def clean_history(raw: DataFrame, clubs: DataFrame, overrides: DataFrame | None,
                  as_of: dt.datetime, keep_incomplete_clients: bool = False) -> CleanHistory:
    """Clean the whole raw history (lazy; see ``plans.visits`` for the stored job)."""
    parsed = prepare_visits(raw, clubs, overrides)
    visits = cut_backfill(to_stored_visits(parsed), as_of)
    return CleanHistory(
        parsed=parsed,
        visits=visits,
        clients=history_clients(parsed, keep_incomplete_clients),
        clubs=history_clubs(visits, clubs),
        rejected=rejected_visits(parsed))
