"""Requests, slice accounts, CSV files of other tools, part tables, ordered reports (all values made up)."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from venue_analytics import schemas
from venue_analytics.plans import catch_up
from venue_analytics.session import run_folder
from venue_analytics.sources import store
from venue_analytics.sources.feeds import expected_slices

KEY = "club_id string, feed string, day date"


def _good(row):
    """The number of listed records, or None for a body that isn't one object with the list."""
    try:
        body = json.loads(row.body)
    except ValueError:
        return None
    listed = body.get("Parameters" if row.feed == "visits" else "data") if isinstance(body, dict) else None
    return len(listed) if isinstance(listed, list) else None


def _recorded(folder):
    """Answers from files; one club's connection is broken."""
    def ask(club, feed, day):
        if club == "down":
            raise ConnectionError(club)
        path = f"{folder}/{club}-{feed}-{day}.json"
        if not os.path.exists(path):
            return 404, None
        with open(path, encoding="utf-8") as body:
            return 200, body.read()
    return ask


ODD = ["a", None, " a ", '"', '""', 'a"b,c', "\\", "\\N", "a\\\nb", "\n", "\r", "x\r", "#x", " ", "\t", "nan", "NULL", " ", "é漢😀", "\x00", 'a\\"', "007"]


def test_ordered_table_has_one_range_per_file(spark):
    root, name = run_folder(spark, "ordered"), "spark.sql.adaptive.coalescePartitions.enabled"
    df = spark.range(20_000).select(F.hash("id").alias("k"), "id").repartition(5)
    spark.conf.set(name, "false")
    try:
        assert store.published(df, root, "t", ["k"]).count() == 20_000
    finally:
        spark.conf.set(name, "true")
    spans = sorted((s.min, s.max) for f in glob.glob(f"{root}/t/v=*/*.parquet")
                   for s in [pq.ParquetFile(f).metadata.row_group(0).column(0).statistics] if s)
    assert len(spans) > 3 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_clubs_catch_up_from_their_own_day(spark, tmp_path):
    """Two clubs with different marks and a new one; slices that none of them needs can't even be read."""
    folder, root, day = str(tmp_path), run_folder(spark, "catch-up"), lambda d: dt.date(2025, 3, d)

    def visit(i, club, d, late=0):
        return (i, club, i, "Surname", "Name", "P", None, None, "М", i, f"{d:02}.03.2025", f"{d:02}.03.2025 10:00:00",
                f"{d:02}.03.2025 11:00:00", 60, "t", "t", day(d + late))

    def save(table, rows, *parts):
        spark.createDataFrame(rows, schemas.INPUTS[table]).write.mode("overwrite").partitionBy(*parts).parquet(f"{folder}/{table}.parquet")

    save("clubs", [(c, c, day(o), None, "08:00", "23:00") for c, o in (("a", 1), ("b", 1), ("new", 9))])
    save("client_registry", [])
    save("raw_visits", [visit("a1", "a", 1), visit("a9", "a", 9), visit("a8", "a", 8, late=2), visit("b7", "b", 7), visit("b8", "b", 8),
                        visit("b9", "b", 9), visit("n9", "new", 9), visit("n10", "new", 10)], "slice_day")
    for old in glob.glob(f"{folder}/raw_visits.parquet/slice_day=2025-03-01/*.parquet"):
        with open(old, "wb") as broken:
            broken.write(b"no parquet")
    at = lambda d: dt.datetime(2025, 3, d, 10)
    stored = [("a", "old", at(8), at(8), 60, "t", "t"), ("b", "old", at(7), at(7), 60, "t", "t")]
    catch_up.store_history(spark.createDataFrame(stored, schemas.VISITS), root)
    ids = lambda rows: sorted(r.id_client for r in rows.collect())
    assert ids(catch_up.catch_up(spark, folder, root, day(10))) == ["a9", "b8", "b9", "n9"]
    assert ids(catch_up.catch_up(spark, folder, root, day(10))) == ["a9", "b8", "b9", "n9"]
    assert ids(catch_up.catch_up(spark, folder, root, day(11))) == ["n10"]  # a8 is older than its club's mark
    assert len(ids(catch_up.visit_table(spark, root).read())) == 7
    assert {r.client_id for r in catch_up.client_table(spark, root).read().collect()} == {"a8", "a9", "b8", "b9", "n9", "n10"}
