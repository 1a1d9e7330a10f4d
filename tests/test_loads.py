"""Loads can be rerun and resumed; large slices and long chains of clients are handled (ids are made up)."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from venue_analytics import schemas
from venue_analytics.operators.ranking import numbered_within
from venue_analytics.operators.weekly import weekly_kpi_report
from venue_analytics.plans import loads as L
from venue_analytics.plans import reports, sales
from venue_analytics.session import run_folder
from venue_analytics.sources import store
from venue_analytics.sources.tables import Tables

TABLES = ("bills", "sales", "payments", "refunds")


def _contents(spark, root):
    out = {name: sorted(map(str, L.read_stored_sales(spark, root, name).collect())) for name in TABLES}
    out["products"] = sorted(map(str, store.read_committed(spark, root, "products", schemas.PRODUCTS).collect()))
    return out


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_sales_load_reruns_and_resumes(spark, small):
    whole, stopped = run_folder(spark, "whole"), run_folder(spark, "stopped")
    L.load_sales(spark, small, whole)
    expected, ledger = _contents(spark, whole), store.read_ledger(spark, os.path.join(whole, "_ledger")).count()
    assert L.load_sales(spark, small, whole).count() == 0
    assert _contents(spark, whole) == expected
    assert store.read_ledger(spark, os.path.join(whole, "_ledger")).count() == ledger
    # a load that stopped after three of the five tables
    days = L.days_between(spark, L.SALES_DEFAULT_START, dt.date(2025, 9, 1))
    L.write_sales_slices(spark, Tables(spark, small), stopped, days, tables=("bills", "sales", "payments"))
    L.load_sales(spark, small, stopped)
    assert _contents(spark, stopped) == expected


def test_days_never_count_down(spark):
    assert L.days_between(spark, dt.date(2026, 1, 2), dt.date(2026, 1, 1)).count() == 0
    assert [r[0] for r in L.days_between(spark, dt.date(2026, 1, 1), dt.date(2026, 1, 2)).collect()] == [
        dt.date(2026, 1, 1), dt.date(2026, 1, 2)]


def test_large_slice_is_written_by_several_tasks(spark):
    path = run_folder(spark, "slices")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.sha1(F.col("id").cast("string")).alias("x"), F.lit(dt.date(2025, 1, 1)).alias("slice_day"))
        store.overwrite_slices(rows, path, ["slice_day"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(glob.glob(f"{path.removeprefix('file://')}/slice_day=2025-01-01/*.parquet")) > 1


def test_numbers_within_a_large_group(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 > 0, "big").alias("g"))
    got = numbered_within(rows, [F.col("g")], [F.col("id").desc()], "at").collect()
    for g in ("big", None):
        mine = sorted((r.at, -r.id) for r in got if r.g == g)
        assert [a for a, _ in mine] == list(range(len(mine))) and mine == sorted(mine, key=lambda x: x[1])


def test_growth_is_zero_around_a_week_without_first_visits(spark):
    weeks = [dt.date(2025, 1, 6) + dt.timedelta(days=7 * i) for i in range(5)]
    base = [10, 14, 0, 15, 19]
    revenue = spark.createDataFrame([("c", w, 100.0) for w in weeks], "club_id string, week date, revenue double")
    kpis = spark.createDataFrame([("c", w, 5, b, 0, 0, 0, 0) for w, b in zip(weeks, base)],
                                 "club_id string, week date, visits long, client_base long, hours_total long, hours_full long, hours_hourly long, hours_season long")
    mix = spark.createDataFrame([("c", weeks[0], "Spa", 50.0, 100.0)], "club_id string, week date, category string, category_net double, pct double")
    report = weekly_kpi_report(revenue, kpis, mix, ["Spa"]).orderBy("week").collect()
    assert [r.client_growth for r in report] == [0, 4, 0, 0, 4]
    assert [r.avg_bill for r in report] == [20] * 5
    assert [r.revenue_Spa for r in report] == [50, 0, 0, 0, 0]


def test_visit_load_resumes_and_keeps_written_slices(spark, small):
    whole, stopped = run_folder(spark, "whole"), run_folder(spark, "stopped")
    assert len(L.load_visits(spark, small, whole)) == 61
    expected = sorted(map(str, L.read_stored_visits(spark, whole).collect()))
    assert expected and L.load_visits(spark, small, whole) == []
    # a load that stopped after some slices, and another write that never got recorded
    t = Tables(spark, small)
    visits = L.batch_visits(L.clean_batch(t.raw_visits, t.clubs, L.VISIT_MARK, L.LOAD_AS_OF), L.VISIT_MARK, L.LOAD_AS_OF)
    first = [dt.date(2025, 11, d) for d in (3, 4, 9)]
    L.write_visit_slices(visits, stopped, first)
    visits.withColumn("part", F.col("slice_day").cast("string")).write.partitionBy("part").parquet(f"{stopped}/visits/v=1-unrecorded")
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{stopped.removeprefix('file:')}/visits/v=0-*/*/*.parquet")}
    assert not set(first) & set(L.load_visits(spark, small, stopped)) and files
    assert sorted(map(str, L.read_stored_visits(spark, stopped).collect())) == expected
    assert files == {f: os.path.getmtime(f) for f in files} and L.visit_table(spark, stopped).read([str(first[0])]).inputFiles()[0].count("v=0-") == 1


def test_published_reports_are_replaced(spark, small):
    root = run_folder(spark, "reports")
    for name, job in [("own_daily", sales.own_daily_report), ("tenant_daily", sales.tenant_daily_report)]:
        first, again = job(spark, small, root).collect(), job(spark, small, root)
        stored = store.read_committed(spark, root, name)
        assert sorted(map(str, first)) == sorted(map(str, again.collect())) == sorted(map(str, stored.collect()))


def test_weekly_report_of_chosen_clubs(spark, small):
    root = run_folder(spark, "reports")
    full = reports.weekly_kpi_report(spark, small, root=root).collect()
    club = min(r.club_id for r in full)
    chosen = reports.weekly_kpi_report(spark, small, clubs=[club], root=root).collect()
    assert sorted(map(str, chosen)) == sorted(str(r) for r in full if r.club_id == club)
    assert store.read_committed(spark, root, "weekly_kpi").count() == len(chosen) < len(full)
