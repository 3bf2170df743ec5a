"""Row filters, sorts and previews."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_nulls(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of the named columns is null."""
    return df.dropna(how="any", subset=list(cols))


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column; NaN counts as missing."""
    return df.dropna(how="any")


def drop_all_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop a row only when every named column is null."""
    cond = None
    for c in cols:
        part = F.col(c).isNull()
        cond = part if cond is None else cond & part
    return df if cond is None else df.where(~cond)


def null_pattern(present: Iterable[str] = (), missing: Iterable[str] = ()) -> Column:
    """Predicate: all of ``present`` are non-null and all of ``missing`` are null."""
    cond = F.lit(True)
    for c in present:
        cond = cond & F.col(c).isNotNull()
    for c in missing:
        cond = cond & F.col(c).isNull()
    return cond


def filter_null_pattern(
    df: DataFrame, present: Iterable[str] = (), missing: Iterable[str] = ()
) -> DataFrame:
    """Select rows by which columns are null (donors, recipients and so on)."""
    return df.where(null_pattern(present, missing))


def filter_equals(df: DataFrame, col: str, other) -> DataFrame:
    """Keep rows where a column equals a literal or another column; null never matches."""
    rhs = other if isinstance(other, Column) else F.lit(other)
    return df.where(F.col(col) == rhs)


def filter_like(df: DataFrame, col: str, pattern: str, regex: bool = False) -> DataFrame:
    """SQL LIKE pattern (or Java regex) filter; null never matches."""
    c = F.col(col)
    return df.where(c.rlike(pattern) if regex else c.like(pattern))


def sort_rows(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Global ascending sort (range-partitioned; no single-task sort)."""
    return df.orderBy(*cols)


def preview(
    df: DataFrame,
    n: int = 20,
    order_by: Sequence[str | Column] | None = None,
    row_no: str | None = None,
) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the result is repeatable.

    Spark plans an ordered limit as a per-partition top-n followed by a merge, so only
    ``n`` rows per partition move. ``row_no`` adds the 1-based position.
    """
    if not order_by:
        return df.limit(n)
    top = df.orderBy(*order_by).limit(n)
    if row_no is None:
        return top
    # The limited result has at most n rows, so this window is bounded by n.
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).alias(row_no), *df.columns)
