"""Helpers shared by the tests: table registration in DuckDB and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "name_basics", "title_akas", "title_basics", "title_episode", "title_principals",
    "title_ratings", "title_crew", "basics_lines", "rating_updates",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.sql(sql).fetchall()


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in first ({sum((a - b).values())}): {only_a}\nonly in second ({sum((b - a).values())}): {only_b}"
