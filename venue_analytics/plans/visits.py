"""Visit jobs: history cleaning, client and club tables, visit analytics."""

from __future__ import annotations

import datetime as dt


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics import schemas
from venue_analytics.operators import activity, attendance, club_groups, occupancy, revenue, sequences
from venue_analytics.operators import visits as V
from venue_analytics.session import ensure_checkpoint_dir, run_folder
from venue_analytics.sources import store
from venue_analytics.sources.tables import Tables

# Kinds of venues, told by a word in their name.
CLUB_GROUPS = ["аквапарк", "термы", "фитнес", "spa"]
# The history is cleaned up to this instant (midnight starting the day).
HISTORY_AS_OF = dt.datetime(2026, 1, 1)


def clean(t: Tables, as_of: dt.datetime = HISTORY_AS_OF) -> V.CleanHistory:
    return V.clean_history(t.raw_visits, t.clubs, t.visit_overrides, as_of)


def clean_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits of the cleaned history (lazy, not written)."""
    return clean(Tables(spark, folder)).visits


def clean_history_job(spark: SparkSession, folder: str, out_root: str | None = None,
                      as_of: dt.datetime = HISTORY_AS_OF) -> dict[str, str]:
    """Clean the raw history and replace the stored visits, clients, clubs and rejects.

    The parsed rows are checkpointed once (to the shared checkpoint folder) so
    the four outputs do not each re-run the purge, corrections and repair.
    """
    ensure_checkpoint_dir(spark)
    root = out_root or run_folder(spark, "history")
    t = Tables(spark, folder)
    parsed = V.prepare_visits(t.raw_visits, t.clubs, t.visit_overrides).checkpoint()
    visits = V.cut_backfill(V.to_stored_visits(parsed), as_of)
    store.commit_table(visits, root, "visits")
    stored = store.read_committed(spark, root, "visits", schemas.VISITS)
    store.commit_table(V.history_clients(parsed), root, "clients")
    store.commit_table(V.history_clubs(stored, t.clubs), root, "clubs")
    store.commit_table(V.rejected_visits(parsed), root, "rejected_visits")
    return {"root": root}


def clean_visit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run the history cleaning job and return the stored visits."""
    root = clean_history_job(spark, folder)["root"]
    return store.read_committed(spark, root, "visits", schemas.VISITS)


def history_clients(spark: SparkSession, folder: str) -> DataFrame:
    return clean(Tables(spark, folder)).clients


def history_clubs(spark: SparkSession, folder: str) -> DataFrame:
    return clean(Tables(spark, folder)).clubs


def rejected_visits(spark: SparkSession, folder: str) -> DataFrame:
    return clean(Tables(spark, folder)).rejected


def distinct_clients_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return activity.distinct_clients_monthly(clean_visits(spark, folder))


def approx_distinct_clients_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return activity.distinct_clients_monthly(clean_visits(spark, folder), approximate=True)


def duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return activity.duration_stats(clean_visits(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_duration_quantiles(clean_visits(spark, folder))


def ticket_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return activity.ticket_mix_monthly(clean_visits(spark, folder))


def cross_club_clients(spark: SparkSession, folder: str) -> DataFrame:
    return activity.cross_club_clients(clean_visits(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return activity.cohort_retention(clean_visits(spark, folder))


def first_visit_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return activity.first_visit_return_rate(clean_visits(spark, folder))


def club_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = revenue.sale_line_categories(t.sale_docs, t.tenant_rules)
    return activity.club_daily_kpis(clean(t).visits, lines)


def visit_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    return activity.visit_anomaly_days(clean_visits(spark, folder))


def club_occupancy_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy.club_occupancy_hourly(clean_visits(spark, folder))


def peak_occupancy_daily(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy.peak_occupancy_daily(clean_visits(spark, folder))


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.visit_sessions(clean_visits(spark, folder))


def client_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.client_history_versions(Tables(spark, folder).raw_visits)


def visit_resume_dates(spark: SparkSession, folder: str,
                       as_of: dt.date = dt.date(2026, 1, 10)) -> DataFrame:
    """Per club, the first day the next visit load must fetch."""
    t = Tables(spark, folder)
    last = (clean(t).visits.groupBy(F.col("id_club").alias("club_id"))
            .agg(F.max(F.to_date("dt_entry")).alias("last_day")))
    out = t.clubs.join(last, "club_id", "left").select(
        "club_id", F.coalesce(F.date_add("last_day", 1), F.col("dt_open")).alias("resume_day"))
    return out.where(F.col("resume_day") != F.lit(as_of))


def weekly_client_growth(spark: SparkSession, folder: str) -> DataFrame:
    return attendance.weekly_client_growth(clean_visits(spark, folder))


def visit_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return attendance.visit_spend(clean(t).visits, t.sale_docs)


def club_group_weekly(spark: SparkSession, folder: str, words: list[str] = CLUB_GROUPS) -> DataFrame:
    """Weekly results of the groups of clubs whose names contain the given words."""
    t = Tables(spark, folder)
    return club_groups.club_group_weekly(clean(t).visits, t.sale_docs, t.refund_docs, club_groups.clubs_by_name(t.clubs, words))
