"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits + 3}g}")
    if isinstance(value, decimal.Decimal):
        return norm(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), repr(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(tables_dir: str, sql: str) -> list[tuple]:
    con = duck(tables_dir)
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def alike(a, b) -> bool:
    """Equal, with room for the last digit that ``norm`` keeps of a float."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(alike, a, b))
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-8)


def assert_same(df, tables_dir: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(tables_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert alike(a, b), f"{a} != {b}"
