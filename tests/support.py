"""Helpers shared by the tests: a session, test-data folders, and a
comparison of Spark results with SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def data_dir(scale: str = "sf0.01") -> str:
    """A folder of test tables under ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, list):
        return tuple(map(_norm, value))
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> Counter:
    return normalized(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), normalized(rel.fetchall())


def compare(df, con, sql: str, check_names: bool = True) -> str | None:
    """None when ``df`` equals the SQL result as a multiset, else a report."""
    names, expected = duck_rows(con, sql)
    if check_names and [c.lower() for c in names] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {names}"
    got = spark_rows(df)
    if got == expected:
        return None
    missing = list((expected - got).items())[:3]
    extra = list((got - expected).items())[:3]
    return (f"rows differ: spark {sum(got.values())}, sql {sum(expected.values())}; "
            f"only in sql {missing}; only in spark {extra}")
