"""Stored tables on shared storage, written so that reruns and restarts are safe.

Two write styles cover the loads:

* **Replace** (:func:`commit_table`): the new contents go to a fresh version
  folder, then one row naming that version is appended to the table's commit
  log.  Readers take the latest committed version, so a crash mid-write
  leaves the previous contents visible, and a rerun simply commits again.
* **Per-slice** (:func:`overwrite_slices`): fact tables are partitioned by the
  request slice that delivered them; a slice is rewritten as a whole with
  dynamic partition overwrite, and a ledger row is appended only after its
  data is written.  Rewriting a slice never duplicates it.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType([T.StructField("version", T.StringType()),
                              T.StructField("committed_at", T.TimestampType())])


def _new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def commit_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace a stored table atomically; returns the committed version."""
    spark = df.sparkSession
    version = _new_version()
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(root, name, f"v={version}"))
    _commit(spark, root, name, version)
    return version


def _commit(spark: SparkSession, root: str, name: str, version: str) -> None:
    """Make a written version the one that readers take."""
    log = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(os.path.join(root, name, COMMITS))


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    path = os.path.join(root, name, COMMITS)
    if not _exists(spark, path):
        return None
    row = spark.read.schema(COMMIT_SCHEMA).parquet(path).agg(F.max("version")).first()
    return row[0] if row else None


def read_committed(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The latest committed version of a stored table (empty with ``schema`` if none)."""
    version = latest_version(spark, root, name)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version of {name} under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(os.path.join(root, name, f"v={version}"))


def published(df: DataFrame, root: str, name: str, order: list[str] | None = None) -> DataFrame:
    """Replace the stored table with ``df`` and return what was stored.

    With ``order`` every file holds a range of these keys, in order: a reader that wants
    one club or month skips the other files.
    """
    commit_table(df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df, root, name)
    return read_committed(df.sparkSession, root, name, df.schema)


def _exists(spark: SparkSession, path: str, schema: T.StructType = COMMIT_SCHEMA) -> bool:
    """Whether a parquet folder exists (read with a known schema, no inference)."""
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except Exception as exc:  # the folder was never written
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def table_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    return _exists(spark, path, schema)


def overwrite_slices(df: DataFrame, path: str, slice_cols: list[str]) -> None:
    """Write rows partitioned by their slice, replacing exactly the slices present.

    Rows are rebalanced on the slice first: adaptive execution gives a task
    several small slices and splits a heavy slice over several tasks, by size.
    """
    (df.hint("rebalance", *slice_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*slice_cols).parquet(path))


LEDGER_SCHEMA = T.StructType([
    T.StructField("load", T.StringType()), T.StructField("club_id", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("loaded_at", T.TimestampType())])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Slices already loaded (an empty ledger when none was written)."""
    if not _exists(spark, path, LEDGER_SCHEMA):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def append_ledger(slices: DataFrame, path: str, load: str) -> None:
    """Record loaded slices; called only after their data is written.

    Empty slices are recorded too, since an empty rewrite leaves nothing on
    disk to prove the slice was loaded.
    """
    (slices.select(F.lit(load).alias("load"), "club_id", "day",
                   F.col("rows").cast("long"), F.current_timestamp().alias("loaded_at"))
     .coalesce(1).write.mode("append").parquet(path))


# One record per line, so that large files can be split: line breaks and backslashes in text are escaped, and the
# null mark can't be mistaken for text, whose own backslashes are doubled.  Quotes are doubled.
CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "emptyValue": "", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd"}
CSV_ESCAPES = [("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")]


def _write_csv(df: DataFrame, path: str, mode: str) -> None:
    columns = []
    for field in df.schema:
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            for plain, escaped in CSV_ESCAPES:
                value = F.replace(value, F.lit(plain), F.lit(escaped))
        columns.append(value.alias(field.name))
    df.select(*columns).write.mode(mode).options(**CSV_OPTIONS | {"emptyValue": '""'}).csv(path)


def commit_csv(df: DataFrame, root: str, name: str) -> str:
    """Replace a table stored as CSV with a header; returns the committed version."""
    version = _new_version()
    _write_csv(df, os.path.join(root, name, f"v={version}"), "error")
    _commit(df.sparkSession, root, name, version)
    return version


def append_csv(df: DataFrame, root: str, name: str) -> None:
    """Add rows to the latest version of a CSV table; stored files stay as they are."""
    version = latest_version(df.sparkSession, root, name)
    if version is None:
        commit_csv(df, root, name)
    else:
        _write_csv(df, os.path.join(root, name, f"v={version}"), "append")


def read_csv(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The latest version of a CSV table, every value as it was written."""
    version = latest_version(spark, root, name)
    if version is None:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(os.path.join(root, name, f"v={version}"))
    columns = []
    for field in schema:
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            # a doubled backslash is set aside first, so that what follows it isn't taken for an escape
            parts = F.transform(F.split(value, r"\\\\", -1), lambda part: F.replace(
                F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
            value = F.array_join(parts, "\\")
        columns.append(value.alias(field.name))
    return df.select(*columns)
