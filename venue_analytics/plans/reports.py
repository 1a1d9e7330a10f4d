"""Weekly report jobs built on the daily revenue reports and the cleaned visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.operators import revenue, weekly
from venue_analytics.operators import visits as V
from venue_analytics.plans.visits import HISTORY_AS_OF
from venue_analytics.session import run_folder
from venue_analytics.sources import store
from venue_analytics.sources.tables import Tables


def _daily(t: Tables) -> tuple[DataFrame, DataFrame]:
    rules = revenue.validate_rules(t.tenant_rules)
    lines = revenue.sale_line_categories(t.sale_docs, rules)
    refunds = revenue.daily_refunds(revenue.refund_categories(t.refund_docs, t.sale_docs, rules))
    return revenue.own_daily_report(lines, refunds), revenue.tenant_daily_report(lines, refunds, rules)


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    own, tenant = _daily(Tables(spark, folder))
    return weekly.weekly_revenue(own, tenant)


def weekly_tenant_mix(spark: SparkSession, folder: str) -> DataFrame:
    _, tenant = _daily(Tables(spark, folder))
    return weekly.weekly_tenant_mix(tenant)


def weekly_visit_kpis(spark: SparkSession, folder: str,
                      since: dt.date = weekly.DEFAULT_SINCE) -> DataFrame:
    t = Tables(spark, folder)
    ch = V.clean_history(t.raw_visits, t.clubs, t.visit_overrides, HISTORY_AS_OF)
    return weekly.weekly_visit_kpis(ch.visits, ch.clients, since)


def tenant_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    _, tenant = _daily(t)
    return weekly.tenant_matrix(weekly.weekly_tenant_mix(tenant), weekly.report_categories(t.tenant_rules))


def weekly_kpi_report(spark: SparkSession, folder: str, since: dt.date = weekly.DEFAULT_SINCE,
                      clubs: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Replace the weekly report stored in ``root`` (a new folder by default) and return it.

    ``clubs`` limits the report to these club ids; their rows are those of the full report.
    """
    t = Tables(spark, folder)
    own, tenant = _daily(t)
    ch = V.clean_history(t.raw_visits, t.clubs, t.visit_overrides, HISTORY_AS_OF)
    visits = ch.visits
    if clubs is not None:
        own, tenant = (d.where(F.col("club_id").isin(clubs)) for d in (own, tenant))
        visits = visits.where(F.col("id_club").isin(clubs))
    report = weekly.weekly_kpi_report(
        weekly.weekly_revenue(own, tenant), weekly.weekly_visit_kpis(visits, ch.clients, since),
        weekly.weekly_tenant_mix(tenant), weekly.report_categories(t.tenant_rules))
    return store.published(report, root or run_folder(spark, "reports"), "weekly_kpi", ["club_id", "week"])


def weekly_kpi_transposed(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly report with one row per club and metric and one column per week.

    The week columns are the weeks of the stored report, so it is computed once.
    """
    report = weekly_kpi_report(spark, folder)
    weeks = [r["week"] for r in report.select("week").distinct().orderBy("week").collect()]
    return weekly.transpose_report(report, weeks)
