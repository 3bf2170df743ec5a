"""Projections: renames, drops, selections and row-wise column conversions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetidy.functions import columns as fc
from cinetidy.functions.names import snake_case_all


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case in one projection; fail on collisions."""
    return df.toDF(*snake_case_all(df.columns))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Iterable[str], suffix: str = "") -> DataFrame:
    """Keep the named columns, optionally renamed with a suffix (for self-joins)."""
    return df.select([F.col(c).alias(c + suffix) for c in cols])


def split_to_array(df: DataFrame, cols: Iterable[str], pattern: str = ",") -> DataFrame:
    """Turn comma-joined text columns into arrays (see ``functions.split_list``)."""
    cols = list(cols)
    if not cols:
        return df
    return df.withColumns({c: fc.split_list(c, pattern) for c in cols})


def strip_chars(df: DataFrame, col: str, chars: str = fc.CHARACTER_NOISE) -> DataFrame:
    return df.withColumn(col, fc.strip_chars(col, chars))


def cast_flag(df: DataFrame, col: str) -> DataFrame:
    """Lenient integer-to-boolean flag: 0 false, other numbers true."""
    return df.withColumn(col, fc.lenient_flag(col))


def strict_flag(df: DataFrame, col: str) -> DataFrame:
    """Validating integer-to-boolean flag: 1 true, 0 false, anything else null."""
    return df.withColumn(col, fc.strict_flag(col))


def join_arrays(df: DataFrame, cols: Iterable[str], sep: str = ",") -> DataFrame:
    """Inverse of ``split_to_array`` for storage: arrays back to joined text."""
    cols = list(cols)
    if not cols:
        return df
    return df.withColumns({c: F.array_join(c, sep) for c in cols})
