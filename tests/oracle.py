"""Comparing a Spark result with a DuckDB query stating the expected rows over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "venue_analytics" / "plans" / "sql"
TABLES = ["clubs", "tenant_rules", "api_calls", "raw_visits", "visit_overrides", "client_registry",
          "sale_docs", "refund_docs"]


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """One comparable form per value: numbers as rounded floats, dates as datetimes."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if hasattr(v, "tolist") and not isinstance(v, (pd.Timestamp,)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None))


def compare(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6) -> tuple[bool, str]:
    """Multiset comparison by column name; floats and decimals are compared rounded."""
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return False, f"expected rows lack columns {missing}"
    got = spark_df.toPandas()
    a, b = _rows(got, cols), _rows(expected, cols)
    if a == b:
        return True, ""
    only_a, only_b = a - b, b - a
    return False, (f"{sum(only_a.values())} rows only in Spark, {sum(only_b.values())} only in expected; "
                   f"e.g. spark={list(only_a)[:2]} expected={list(only_b)[:2]}")
