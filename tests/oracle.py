"""The test tables, and comparison of Spark results with reference SQL run on DuckDB over them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLE_NAMES = (
    "store_images",
    "store_labels",
    "store_issues",
    "issue_types",
    "hub_samples",
    "hub_features",
    "hub_catalog",
    "publications",
)


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, f"sf{scale}")


def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    """A hashable, engine-neutral form of a result value."""
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if hasattr(value, "asDict") and isinstance(value, tuple):
        return tuple(canon(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _coarse(value):
    if isinstance(value, float):
        return f"{value:.4g}"
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _key(row):
    return repr(_coarse(row))


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list:
    return sorted((canon(tuple(r)) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list:
    return sorted((canon(r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str) -> int:
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert same(g, w), f"row differs:\n got  {g}\n want {w}"
    return len(got)
