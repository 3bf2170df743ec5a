"""Numeric profiles of the raw catalogue tables: moments, extremes and quartiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from cinetidy.operators.profiling import (
    approx_quartiles,
    describe,
    exact_quantiles,
    long_values,
    numeric_columns,
)
from cinetidy.plans.schemas import CATALOG_TABLES
from cinetidy.sources.tables import read_raw

# The numeric columns the catalogue's describe and quartile reports cover.
DESCRIBED_COLUMNS = {
    "name_basics": ["birthYear", "deathYear"],
    "title_basics": ["isAdult", "startYear", "endYear", "runtimeMinutes"],
    "title_episode": ["seasonNumber", "episodeNumber"],
    "title_ratings": ["averageRating", "numVotes"],
}

# Tables covered by the full numeric profile (every numeric column of each).
PROFILED_TABLES = (
    "name_basics",
    "title_akas",
    "title_basics",
    "title_episode",
    "title_principals",
    "title_ratings",
    "rating_updates",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric column."""
    frames = [
        describe(read_raw(spark, data_dir, t), t, cols).select(
            "table_name", "column_name", "n_values", "mean", "stddev", "min", "max"
        )
        for t, cols in DESCRIBED_COLUMNS.items()
    ]
    return _union(frames)


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, smallest and largest value of every text column, one pass per table."""
    frames = []
    for table in CATALOG_TABLES:
        df = read_raw(spark, data_dir, table)
        texts = [c for c, kind in df.dtypes if kind == "string"]
        if texts:
            wide = df.agg(*(
                F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n_values"), F.min(c).alias("min"), F.max(c).alias("max")).alias(c)
                for c in texts
            ))
            frames.append(wide.select(F.lit(table).alias("table_name"), F.inline(F.array(*texts))))
    return _union(frames)


def _column_list(spark: SparkSession) -> DataFrame:
    """(table_name, column_name) of every described column: a handful of rows."""
    rows = [(t, c) for t, cols in DESCRIBED_COLUMNS.items() for c in cols]
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING")


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union(
        [long_values(read_raw(spark, data_dir, t), t, cols) for t, cols in DESCRIBED_COLUMNS.items()]
    )


def quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower quartile, median and upper quartile per numeric column."""
    keys = ["table_name", "column_name"]
    q = exact_quantiles(_values(spark, data_dir), keys)
    return _column_list(spark).join(q, keys, "left")


def quartiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per numeric column, rank error within n / accuracy."""
    keys = ["table_name", "column_name"]
    q = approx_quartiles(_values(spark, data_dir), keys, accuracy)
    return _column_list(spark).join(q, keys, "left")


def profile_tables(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """One row per numeric column of every profiled table, from one pass per table."""
    frames = []
    for t in PROFILED_TABLES:
        df = read_raw(spark, data_dir, t)
        frames.append(describe(df, t, numeric_columns(df), approx_quartiles=True, accuracy=accuracy))
    return _union(frames).select(
        "table_name", "column_name", "n_rows", "n_non_null", "n_values", "mean",
        "stddev", "min", "max", "p25", "p50", "p75",
    )


def _describe_sql(table: str, col: str) -> str:
    v = f"CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) END"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, count({v}) AS n_values, "
        f"avg({v}) AS mean, stddev_samp({v}) AS stddev, min({v}) AS min, max({v}) AS max "
        f"FROM {table}"
    )


def _quartile_sql(table: str, col: str) -> str:
    v = f"CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) END"
    ranked = (
        f"SELECT v, count(*) OVER (ORDER BY v) AS n_le, count(*) OVER () AS n "
        f"FROM (SELECT {v} AS v FROM {table}) WHERE v IS NOT NULL"
    )
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
        f"min(v) FILTER (WHERE 4 * n_le >= n) AS p25, "
        f"min(v) FILTER (WHERE 2 * n_le >= n) AS p50, "
        f"min(v) FILTER (WHERE 4 * n_le >= 3 * n) AS p75 FROM ({ranked})"
    )


# The reports stated in SQL (DuckDB dialect) over the raw tables.
DESCRIBE_NUMERIC_COLUMNS_SQL = "\nUNION ALL\n".join(
    _describe_sql(t, c) for t, cols in DESCRIBED_COLUMNS.items() for c in cols
)

QUARTILES_EXACT_SQL = "\nUNION ALL\n".join(
    _quartile_sql(t, c) for t, cols in DESCRIBED_COLUMNS.items() for c in cols
)

