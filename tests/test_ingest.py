"""Feed responses, the CSV exchange, loads per club, and reports over cleaned visits."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import pytest
from venue_analytics import schemas
from venue_analytics.operators import responses
from venue_analytics.plans import loads, visits
from venue_analytics.session import run_folder
from venue_analytics.sources import store

FOLDERS = ["sf0.001", "odd"]


def _listed(row, name):
    """What a plain reading of one response gives: its records, or None if it can't be read."""
    if row.status != 200 or row.body is None:
        return None
    try:
        body = json.loads(row.body, parse_float=Decimal)
    except ValueError:
        return None
    found = body.get(name) if isinstance(body, dict) else None
    return found if isinstance(found, list) else None


def test_damaged_responses_give_no_record(spark):
    good = '{"Parameters": [{"visit_id": "a", "phone": 79990000000, "x": 1}, {"visit_id": null}]}'
    # made up for the test: each body after the first is damaged in another way
    bodies = [good, good[:60], good[:-1], good + "}", good + " x", f"[{good}]", '{"Parameters": {}}', '{"data": []}', "", None]
    day = dt.date(2025, 1, 1)
    rows = [(i, "c", "visits", day, 200, b) for i, b in enumerate(bodies)] + [(99, "c", "visits", day, None, good)]
    checked = responses.check_responses(spark.createDataFrame(rows, schemas.FEED_RESPONSES), "Parameters")
    reasons = {r.response_id: r.reason for r in checked.collect()}
    assert reasons == {0: None, **{i: "unreadable" for i in range(1, len(bodies))}, 99: "status"}
    got = responses.visit_records(responses.response_records(checked, "Parameters", responses.VISIT_RECORD)).collect()
    assert [(r.visit_id, r.phone) for r in got] == [("a", "79990000000"), (None, None)]


def test_csv_keeps_every_value(spark):
    # made up for the test: text that CSV files tend to lose
    odd = ["", None, " a ", '"', '""', 'a"b,c', "\\", "\\N", "\\n", "a\\\nb", "\r\n", "\n", "client_id", "#x", " ", "\t", "\\\\", "nan", "+7 (9)"]
    rows = [(a, b, None, "", None, a, b, a, dt.date(1999, 1, 2) if a else None) for a in odd for b in odd]
    df = spark.createDataFrame(rows, schemas.CLIENTS)
    root = run_folder(spark, "csv-test")
    store.commit_csv(df, root, "t")
    store.append_csv(df.limit(40), root, "t")
    got = store.read_csv(spark, root, "t", schemas.CLIENTS)
    assert Counter(map(tuple, got.collect())) == Counter(rows) + Counter(map(tuple, df.limit(40).collect()))


def test_late_slice_is_loaded_once(spark, tmp_path):
    """A request that fails first and succeeds later is loaded on the later day; reruns add nothing."""
    folder, root = str(tmp_path), run_folder(spark, "club-load-test")
    day, at = dt.date(2025, 3, 1), lambda d: dt.datetime(2025, 3, d, 5)

    def save(name, rows):
        spark.createDataFrame(rows, schemas.INPUTS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    def visit(i, club, d):
        return (i, club, "p", "Surname", "Name", None, None, None, None, i, f"0{d}.03.2025", f"0{d}.03.2025 10:00:00",
                f"0{d}.03.2025 11:00:00", 60, "t", "t", dt.date(2025, 3, d))

    save("clubs", [(c, c, day, None, "08:00", "23:00") for c in "ab"])
    save("raw_visits", [visit("1", "a", 1), visit("2", "a", 2), visit("3", "b", 1)])
    calls = [(1, "a", "visits", day, 500, "", at(2)), (2, "a", "visits", dt.date(2025, 3, 2), 200, "", at(3)),
             (3, "b", "visits", day, 200, "", at(2)), (3, "b", "visits", day, 200, "", at(2))]
    stored = lambda: sorted((r.id_club, r.dt_entry.day, r.load_day.day) for r in
                            spark.read.schema(loads.CLUB_VISITS).parquet(f"{root}/visits").collect())
    save("api_calls", calls)
    assert loads.load_visits_by_club(spark, folder, root).count() == 2
    assert stored() == [("a", 2, 3), ("b", 1, 2)]
    assert loads.load_visits_by_club(spark, folder, root).count() == 0
    save("api_calls", calls + [(4, "a", "visits", day, 200, "", at(3))])
    assert loads.load_visits_by_club(spark, folder, root).count() == 1
    assert stored() == [("a", 1, 3), ("a", 2, 3), ("b", 1, 2)]
