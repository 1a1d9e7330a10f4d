"""Incremental loads: visits and clients, the five sales tables, request slices.

Loads work on day slices of the feeds.  Fact tables are stored partitioned by
the slice that delivered them and rewritten slice by slice (dynamic partition
overwrite); a ledger row is appended for every slice only after its data is
written.  A rerun skips slices in the ledger, and a restart after a crash
rewrites the unrecorded slices whole, so nothing is lost or duplicated.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics import schemas
from venue_analytics.functions.time import parse_visit_date
from venue_analytics.operators import clients as C
from venue_analytics.operators import flatten
from venue_analytics.operators import visits as V
from venue_analytics.session import ensure_checkpoint_dir, run_folder, staged
from venue_analytics.sources import feeds, store
from venue_analytics.sources.parts import PartTable
from venue_analytics.sources.tables import Tables

# Last stored day of every club before the daily visit load, and the load's
# cut-off instant (midnight starting the current day).
VISIT_MARK = dt.date(2025, 10, 31)
LOAD_AS_OF = dt.datetime(2026, 1, 1)
# First day fetched by a sales load without history.
SALES_DEFAULT_START = dt.date(2025, 6, 1)
# First day the feeds are expected to serve.
FEED_FLOOR = dt.date(2024, 1, 1)

VISIT_COLUMNS = [f.name for f in schemas.VISITS]


def _day(ts: dt.datetime) -> dt.date:
    return ts.date() if isinstance(ts, dt.datetime) else ts


# ---------------------------------------------------------------- visits --

def visit_batch(raw: DataFrame, mark: dt.date, as_of: dt.datetime) -> DataFrame:
    """Raw rows delivered by the slices after ``mark`` up to the day before ``as_of``."""
    first, last = mark + dt.timedelta(days=1), _day(as_of) - dt.timedelta(days=1)
    return raw.where(F.col("slice_day").between(F.lit(first), F.lit(last)))


def clean_batch(raw: DataFrame, clubs: DataFrame, mark: dt.date, as_of: dt.datetime) -> DataFrame:
    """Parsed batch rows (steps 1, 2, 4-6: no hand corrections; purge within the batch)."""
    return V.prepare_visits(visit_batch(raw, mark, as_of), clubs)


def closed_rows(parsed: DataFrame, mark: dt.date, as_of: dt.datetime) -> DataFrame:
    """Readable batch rows kept by the open-day cut, with client details and slice."""
    return V.cut_open_day(V.readable(parsed), as_of, mark)


def batch_visits(parsed: DataFrame, mark: dt.date, as_of: dt.datetime) -> DataFrame:
    rows = closed_rows(parsed, mark, as_of)
    return rows.select(F.col("club_id").alias("id_club"), F.col("client_id").alias("id_client"),
                       "dt_exit", "dt_entry", "duration", "nomenklature_name", "nomenklature_id",
                       "slice_day")


def daily_visit_load_increment(spark: SparkSession, folder: str, mark: dt.date = VISIT_MARK,
                               as_of: dt.datetime = LOAD_AS_OF) -> DataFrame:
    """The cleaned visits a daily load appends (lazy, not written)."""
    t = Tables(spark, folder)
    return batch_visits(clean_batch(t.raw_visits, t.clubs, mark, as_of), mark, as_of).select(*VISIT_COLUMNS)


def batch_clients(parsed: DataFrame) -> DataFrame:
    """Client rows of a batch before its time cut, whole-row duplicates removed."""
    return V.history_clients(parsed).distinct()


def days_between(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row (day) per date from ``first`` to ``last``; none when ``last`` is earlier."""
    days = max(0, (last - first).days + 1)
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))


def visit_table(spark: SparkSession, root: str) -> PartTable:
    """The stored visits, a part for each delivering slice; its log is the load's slice ledger."""
    return PartTable(spark, root, "visits", schemas.VISITS)


def write_visit_slices(visits: DataFrame, root: str, days: list[dt.date]) -> None:
    """Store some slices of a batch and record them, in one step."""
    table = visit_table(visits.sparkSession, root)
    rows = visits.where(F.col("slice_day").isin(days)).withColumn("part", F.col("slice_day").cast("string"))
    table.replace(rows, [str(d) for d in days], table.last_batch() + 1)


def load_visits(spark: SparkSession, folder: str, root: str, mark: dt.date = VISIT_MARK,
                as_of: dt.datetime = LOAD_AS_OF, slices_per_write: int = 16) -> list[dt.date]:
    """Daily visit load into ``root``: new clients first, then the visits of each slice.

    The whole batch is cleaned (the purge and repairs look across its slices),
    but only slices that aren't stored yet are written, a few at a time.  Each write
    appears whole, with its record, or not at all, so a restart goes on with the next slice.
    Returns the slices written by this run.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    done = visit_table(spark, root).written()
    wanted = [mark + dt.timedelta(days=i + 1) for i in range((_day(as_of) - mark).days - 1)]
    todo = [day for day in wanted if str(day) not in done]
    if not todo:
        return []
    parsed = staged(clean_batch(t.raw_visits, t.clubs, mark, as_of), "visit-batch")
    known = store.read_committed(spark, root, "clients", schemas.CLIENTS)
    if store.latest_version(spark, root, "clients") is None:
        known = t.client_registry
    fresh = C.new_clients(batch_clients(parsed), known)
    store.commit_table(known.unionByName(fresh), root, "clients")
    batch = run_folder(spark, "visit-slices")  # by slice, so that each write reads its own slices only
    store.overwrite_slices(batch_visits(parsed, mark, as_of), batch, ["slice_day"])
    visits = spark.read.schema(schemas.with_slice(schemas.VISITS)).parquet(batch)
    for at in range(0, len(todo), slices_per_write):
        write_visit_slices(visits, root, todo[at:at + slices_per_write])
    return todo


def read_stored_visits(spark: SparkSession, root: str) -> DataFrame:
    """The stored visits."""
    return visit_table(spark, root).read()


def daily_visit_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily visit load into a fresh store and return the stored visits."""
    root = run_folder(spark, "visit-load")
    load_visits(spark, folder, root)
    return read_stored_visits(spark, root)


CLUB_VISITS = T.StructType(list(schemas.VISITS.fields) + [T.StructField("load_day", T.DateType())])


def load_visits_by_club(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load each club's slices on the day their request first succeeded; returns the slices recorded now.

    A failed request is no loaded slice, so a day that is fetched late is
    loaded then, even if later days are stored.  What a club received on one
    day is cleaned together.  Load days with a slice that the ledger lacks are
    written whole, and the ledger, kept per club, feed and day, comes last: a
    rerun adds nothing, and a stopped run is completed.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    ledger_path = os.path.join(root, "_ledger")
    done = store.read_ledger(spark, ledger_path).where(F.col("load") == "visits").select("club_id", "day")
    slices = feeds.first_success(t.api_calls, "visits")
    todo = slices.join(done, ["club_id", "day"], "left_anti").checkpoint()
    if todo.isEmpty():
        return todo
    rows = t.raw_visits.join(slices.join(todo.select("load_day").distinct(), "load_day", "left_semi")
                             .withColumnRenamed("day", "slice_day"), ["club_id", "slice_day"])
    parsed = V.readable(V.prepare_visits(rows, t.clubs, scope=("club_id", "load_day")))
    start = F.col("load_day").cast("timestamp_ntz")
    closed = parsed.where((F.col("dt_entry") < start) & (F.col("dt_exit") < start + F.expr("INTERVAL 2 HOURS")))
    store.overwrite_slices(V.to_stored_visits(closed, "load_day"), os.path.join(root, "visits"), ["load_day"])
    counts = t.raw_visits.groupBy("club_id", F.col("slice_day").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    store.append_ledger(todo.join(counts, ["club_id", "day"], "left").fillna(0, ["rows"]), ledger_path, "visits")
    return todo


def visit_load_by_club(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load per club into a fresh store and return the stored visits."""
    root = run_folder(spark, "club-visit-load")
    load_visits_by_club(spark, folder, root)
    path = os.path.join(root, "visits")
    if not store.table_exists(spark, path, CLUB_VISITS):
        return spark.createDataFrame([], CLUB_VISITS)
    return spark.read.schema(CLUB_VISITS).parquet(path)


def daily_new_clients(spark: SparkSession, folder: str, mark: dt.date = VISIT_MARK,
                      as_of: dt.datetime = LOAD_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    parsed = clean_batch(t.raw_visits, t.clubs, mark, as_of)
    return C.new_clients(batch_clients(parsed), t.client_registry)


def registry_batch(parsed: DataFrame, mark: dt.date, as_of: dt.datetime) -> DataFrame:
    rows = closed_rows(parsed, mark, as_of).fillna("", subset=["email", "phone", "birthday"])
    return rows.withColumn("visit_day", parse_visit_date("visit_date"))


def client_registry_upsert(spark: SparkSession, folder: str, mark: dt.date = VISIT_MARK,
                           as_of: dt.datetime = LOAD_AS_OF) -> DataFrame:
    """Merge the daily batch into the client table and commit it atomically."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    parsed = clean_batch(t.raw_visits, t.clubs, mark, as_of)
    merged = C.upsert_registry(t.client_registry, registry_batch(parsed, mark, as_of))
    root = run_folder(spark, "registry")
    store.commit_table(merged, root, "clients")
    return store.read_committed(spark, root, "clients", schemas.CLIENTS)


# ----------------------------------------------------------------- sales --

SLICE = ("slice_day",)
FACT_TABLES = {
    "bills": flatten.flatten_bills,
    "sales": flatten.flatten_sale_lines,
    "payments": flatten.flatten_payments,
}


def sales_resume_day(payments: DataFrame, default: dt.date = SALES_DEFAULT_START) -> DataFrame:
    """One row: the day after the latest stored payment, or ``default`` without history."""
    return payments.agg(F.coalesce(F.date_add(F.max(F.to_date("dt_payment")), 1),
                                   F.lit(default)).alias("resume_day"))


def sales_resume_date(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 1, 10)) -> DataFrame:
    payments = flatten.flatten_payments(Tables(spark, folder).sale_docs)
    return sales_resume_day(payments).where(F.col("resume_day") != F.lit(as_of))


def _stored(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schemas.with_slice(schema)).parquet(os.path.join(root, name))


def write_sales_slices(spark: SparkSession, t: Tables, root: str, todo: DataFrame,
                       tables: tuple[str, ...] = ("bills", "sales", "payments", "refunds", "products")) -> None:
    """Rewrite the given slices of the sales tables (whole slices only)."""
    pick = todo.select(F.col("day").alias("slice_day"))
    first, last = todo.agg(F.min("day"), F.max("day")).first()
    span = F.col("slice_day").between(F.lit(first), F.lit(last))  # reaches the scan, unlike the join
    docs = t.sale_docs.where(span).join(pick, "slice_day", "left_semi")
    for name, build in FACT_TABLES.items():
        if name in tables:
            store.overwrite_slices(build(docs, SLICE), os.path.join(root, name), ["slice_day"])
    if "refunds" in tables:
        refund_docs = t.refund_docs.where(span).join(pick, "slice_day", "left_semi")
        store.overwrite_slices(flatten.flatten_refunds(refund_docs, SLICE),
                               os.path.join(root, "refunds"), ["slice_day"])
    if "products" in tables:
        products = flatten.extract_products(docs)
        if store.latest_version(spark, root, "products") is not None:
            products = (store.read_committed(spark, root, "products", schemas.PRODUCTS)
                        .unionByName(products).distinct())
        store.commit_table(products, root, "products")


def load_sales(spark: SparkSession, folder: str, root: str, start: dt.date = SALES_DEFAULT_START,
               as_of: dt.datetime = LOAD_AS_OF) -> DataFrame:
    """Load sale and refund slices into bills, sales, payments, products and refunds.

    Slices run from ``start`` to the day before ``as_of``; those already in
    the ledger are skipped, so a rerun adds nothing and a load that stopped
    anywhere is completed.  Fact tables
    are partitioned by ``slice_day``; products are merged and committed.  The
    ledger is written last.  Returns the bills of the slices written now.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    ledger_path = os.path.join(root, "_ledger")
    done = store.read_ledger(spark, ledger_path).where(F.col("load") == "sales").select("day")
    wanted = days_between(spark, start, _day(as_of) - dt.timedelta(days=1))
    todo = wanted.join(done, "day", "left_anti").checkpoint()
    if todo.limit(1).count() == 0:
        return spark.createDataFrame([], schemas.BILLS)
    write_sales_slices(spark, t, root, todo)
    counts = (t.sale_docs.groupBy(F.col("slice_day").alias("day"))
              .agg(F.count(F.lit(1)).alias("rows")))
    written = (todo.join(counts, "day", "left")
               .select(F.lit(None).cast("string").alias("club_id"), "day",
                       F.coalesce("rows", F.lit(0)).alias("rows")))
    store.append_ledger(written, ledger_path, "sales")
    bills = _stored(spark, root, "bills", schemas.BILLS)
    return (bills.join(F.broadcast(todo.select(F.col("day").alias("slice_day"))), "slice_day", "left_semi")
            .select(*[f.name for f in schemas.BILLS]))


def read_stored_sales(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = {"bills": schemas.BILLS, "sales": schemas.SALES, "payments": schemas.PAYMENTS,
              "refunds": schemas.REFUNDS}[name]
    return _stored(spark, root, name, schema).select(*[f.name for f in schema])


def daily_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first sales load into a fresh store and return its bills."""
    root = run_folder(spark, "sales-load")
    return load_sales(spark, folder, root)


# ----------------------------------------------------------------- feeds --

def day_slices(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.day_slices(Tables(spark, folder).clubs)


def failed_slices(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feeds.failed_slices(t.api_calls, t.sale_docs, t.refund_docs)


def slices_to_retry(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feeds.slices_to_retry(t.api_calls, t.clubs)


def backfill_raw_visits(spark: SparkSession, folder: str, as_of: dt.datetime = LOAD_AS_OF) -> DataFrame:
    """Extract the raw visit history of every club into a stored raw table.

    Rows are selected by the request slices of each club (from its opening
    day, or the feed's first day, to the day before ``as_of``), enriched with
    the club's attributes and committed; failed slices from the request
    ledger are stored beside them for the next retry.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    slices = feeds.day_slices(t.clubs, FEED_FLOOR, _day(as_of) - dt.timedelta(days=1))
    picked = t.raw_visits.join(
        slices.select("club_id", F.col("day").alias("slice_day")),
        ["club_id", "slice_day"], "left_semi")
    raw = V.attach_club(picked, t.clubs).select(*[f.name for f in schemas.RAW_VISITS], *V.CLUB_ATTRIBUTES)
    root = run_folder(spark, "backfill")
    store.commit_table(raw, root, "raw_visits")
    store.commit_table(feeds.slices_to_retry(t.api_calls, t.clubs, FEED_FLOOR,
                                             _day(as_of) - dt.timedelta(days=1)).where(F.col("feed") == "visits"),
                       root, "failed_visit_slices")
    return store.read_committed(spark, root, "raw_visits")
