"""Visit load for clubs whose stored visits end on different days.

Each club goes on from its own mark, the day of its latest stored visit, and a
new club starts on its opening day.  All clubs load together.  What a run adds is
stored as one part, known by the run's date: run again, it adds nothing, and a run
that stopped midway leaves nothing behind that readers could see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics import schemas
from venue_analytics.operators import clients as C
from venue_analytics.operators import visits as V
from venue_analytics.plans.loads import batch_clients
from venue_analytics.session import ensure_checkpoint_dir
from venue_analytics.sources.parts import PartTable
from venue_analytics.sources.tables import Tables

SLICES = "club_id string, day date"

#: The part that holds visits stored before the first run.
HISTORY = "history"


def visit_table(spark: SparkSession, root: str) -> PartTable:
    return PartTable(spark, root, "visits", schemas.VISITS)


def client_table(spark: SparkSession, root: str) -> PartTable:
    return PartTable(spark, root, "new_clients", schemas.CLIENTS)


def store_history(visits: DataFrame, root: str) -> None:
    """Take over visits that were loaded by other means; they set the clubs' first marks."""
    visit_table(visits.sparkSession, root).replace(visits.withColumn("part", F.lit(HISTORY)), [HISTORY], 0)


def slices_after_marks(clubs: DataFrame, stored: DataFrame, loaded: DataFrame, last: dt.date) -> DataFrame:
    """(club_id, day, mark): the slices each club lacks up to ``last``; ``mark`` is null for a club without visits."""
    marks = stored.groupBy(F.col("id_club").alias("club_id")).agg(F.to_date(F.max("dt_entry")).alias("mark"))
    first = F.coalesce(F.date_add("mark", 1), F.col("dt_open"))
    return (clubs.select("club_id", "dt_open").join(marks, "club_id", "left").where(first <= F.lit(last))
            .select("club_id", "mark", F.explode(F.sequence(first, F.lit(last))).alias("day"))
            .join(loaded, ["club_id", "day"], "left_anti"))


def catch_up(spark: SparkSession, folder: str, root: str, as_of: dt.date) -> DataFrame:
    """Load what each club lacks up to the day before ``as_of``; returns the visits that this run's date added.

    Each club's batch is cleaned by itself.  Visits entering before the mark's midnight are
    already stored and stay out.  In a raw table that is partitioned by slice, only the needed slices are read.
    """
    ensure_checkpoint_dir(spark)
    t, run, part = Tables(spark, folder), as_of.toordinal(), as_of.isoformat()
    visits, clients = visit_table(spark, root), client_table(spark, root)
    loaded = PartTable(spark, root, "loaded_slices", SLICES)
    slices = slices_after_marks(t.clubs, visits.read(before=run), loaded.read(before=run), as_of - dt.timedelta(days=1)).checkpoint()
    if part not in loaded.parts() and not slices.isEmpty():
        earliest = slices.agg(F.min("day")).first()[0]
        raw = t.raw_visits.where(F.col("slice_day").between(F.lit(earliest), F.lit(as_of - dt.timedelta(days=1))))
        parsed = V.prepare_visits(raw.join(slices.withColumnRenamed("day", "slice_day"), ["club_id", "slice_day"]), t.clubs).checkpoint()
        known = t.client_registry.unionByName(clients.read(before=run))
        clients.replace(C.new_clients(batch_clients(parsed), known).withColumn("part", F.lit(part)), [part], run)
        closed = V.cut_open_day(V.readable(parsed), dt.datetime.combine(as_of, dt.time()))
        fresh = closed.where(F.col("mark").isNull() | (F.col("dt_entry") >= F.col("mark").cast("timestamp_ntz")))
        visits.replace(V.to_stored_visits(fresh).withColumn("part", F.lit(part)), [part], run)
        loaded.replace(slices.select("club_id", "day").withColumn("part", F.lit(part)), [part], run)
    return visits.read([part])
