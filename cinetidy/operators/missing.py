"""Missing-value repair: constant fills, fallbacks and group-mode imputation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetidy.operators.groups import DEFAULT_MAX_BROADCAST_ROWS, group_mode, lookup_join


def fill_nulls(df: DataFrame, value, cols: Iterable[str]) -> DataFrame:
    """Replace nulls with a constant; columns of another type are left alone."""
    return df.fillna(value, subset=list(cols))


def fill_from(df: DataFrame, target: str, fallback: str) -> DataFrame:
    """Take the fallback column's value where the target is null."""
    return df.withColumn(target, F.coalesce(F.col(target), F.col(fallback)))


def impute_by_group_mode(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    donors: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Fill a null ``target`` with its group's most frequent non-null value.

    Existing values never change; rows with a null key neither vote nor get filled; a
    group with no donor stays null; ties go to the smallest value. Every row stands
    alone (no row key is needed), so repeated rows are neither multiplied nor lost.

    The plan is one partially aggregated pass over the donors for the lookup (one row
    per key), then a map-side join of the whole table with the broadcast lookup when
    its size allows it.
    """
    voters = df if donors is None else donors
    lookup = group_mode(voters, keys, target).select(
        *keys, F.col(target).alias("_mode_value")
    )
    joined = lookup_join(df, lookup, keys, max_broadcast_rows)
    return joined.withColumn(
        target, F.coalesce(F.col(target), F.col("_mode_value"))
    ).select(*df.columns)
