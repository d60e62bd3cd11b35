"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parent.parent / "pricemarts"
TABLES = ["price_history", "vendor_bars", "fetch_log", "csv_lines", "watchlist"]


def oracle_sql(name: str) -> str:
    """The SQL statement of a query's result, kept beside the query's code."""
    (path,) = PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalised(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def assert_same(spark_df, tables_dir: str, sql: str, places: int = 6):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalised([tuple(r) for r in spark_df.collect()], places)
    want = normalised(expected, places)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
