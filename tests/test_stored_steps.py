"""Jobs that read a costly result many times store it once."""

from __future__ import annotations

import datetime as dt

from venue_analytics.operators import models, sequences

DETAILS = "surname string, name string, patronymic string, birthday string, email string, sex string, phone string"
NOON = dt.datetime(2025, 1, 1, 12)


def test_client_versions_are_found_once_and_copies_start_none(spark):
    row = lambda visit, day, name, fetched: ("c1", visit, f"{day}.05.2025 10:00:00", "S", name, None, None, None, None, None, fetched)
    raw = spark.createDataFrame(
        [row("v1", "01", "Old", "a"), row("v1", "01", "Old", "b"), row("v2", "01", "New", "a"), row("v2", "01", "New", "b"), row("v3", "03", "New", "a")],
        f"client_id string, visit_id string, date_of_arrival string, {DETAILS}, fetched string")
    out = sequences.client_history_versions(raw)
    assert sorted((r.version, r.name, r.valid_from.day, r.is_current) for r in out.collect()) == [(1, "Old", 1, False), (2, "New", 1, True)]
    assert out.inputFiles() and all("client-versions" in f for f in out.inputFiles())


def test_churn_scores_read_stored_features(spark):
    visit = lambda client, day: (f"c{client}", "club", NOON + dt.timedelta(days=day), 60 + client, "Полный день")
    visits = spark.createDataFrame([visit(c, d) for c in range(20) for d in (1, 5 + c, 40, *([200] if c % 2 else []))],
                                   "id_client string, id_club string, dt_entry timestamp_ntz, duration int, nomenklature_name string")
    sales = spark.createDataFrame([("s1", "c1", "2025-01-05T10:00:00", 5, "d")],
                                  "sale_id string, client_id string, datetime string, total_amount int, slice_day string")
    out = models.churn_scores(visits, sales, dt.date(2025, 7, 1), models.F.lit(True))
    assert out.count() == 20
    assert out.inputFiles() and all("client-features" in f for f in out.inputFiles())
