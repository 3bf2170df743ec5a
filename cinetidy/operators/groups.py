"""Grouping, ranking and joining operators.

Every aggregation here is decomposable (counts, minima, maxima), so Spark aggregates
partially inside each map task before the shuffle: a hot key that holds a third of
the rows still sends one partial row per task, never its raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetidy.session import shared_dir

# Largest lookup (in rows) that a join may copy to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
# Largest lookup in bytes, whatever its number of rows.
MAX_BROADCAST_BYTES = 256 << 20


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "n_rows") -> DataFrame:
    """Rows per combination of key values (null is its own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, col: str, name: str = "n_rows") -> DataFrame:
    """Distribution of one column, with null as its own value."""
    return group_counts(df, [col], name)


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per non-null key: the first by ``order_by``.

    With a total order over all columns the choice does not depend on partitioning.
    Spark plans ``row_number() == 1`` with a partial group limit before the shuffle,
    so each map task sends at most one row per key.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        df.where(not_null)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def group_mode(
    df: DataFrame, keys: Sequence[str], value: str, count_name: str = "n_rows"
) -> DataFrame:
    """One row per non-null key with its most frequent non-null value.

    Ties go to the smallest value (binary order for strings). Built as pair counts
    (partially aggregated, so skew-proof) followed by a top-1 per key; the top-1 is
    also limited per map task before its shuffle, so only one candidate per key and
    task moves.
    """
    cond = F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    counts = df.where(cond).groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(*keys).orderBy(F.col(count_name).desc(), F.col(value).asc())
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def with_group_max(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Add the group's maximum of ``col`` to every row of the group."""
    return df.withColumn(out, F.max(col).over(Window.partitionBy(*keys)))


def group_top_ties(
    counts: DataFrame, keys: Sequence[str], count_col: str, tie_name: str = "n_tied"
) -> DataFrame:
    """Rows whose count equals their group's highest count, with the size of the tie."""
    w = Window.partitionBy(*keys)
    top = with_group_max(counts, keys, count_col, "_max").where(
        F.col(count_col) == F.col("_max")
    )
    return top.drop("_max").withColumn(tie_name, F.count(F.lit(1)).over(w).cast("int"))


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row: its text, and sixteen for each column."""
    text = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    return sum(text, F.lit(16 * len(text)))


def bounded_broadcast(lookup: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a derived lookup once and mark it for broadcast if it is small enough.

    The lookup is written to the shared checkpoint folder (which also cuts its lineage
    and survives executor loss) and measured. Within ``max_rows`` and
    ``MAX_BROADCAST_BYTES`` it is broadcast, so the large side of the join is never
    shuffled; beyond them the join stays a shuffle join, where adaptive execution splits
    skewed partitions.
    """
    shared_dir(lookup.sparkSession)
    saved = lookup.checkpoint(eager=True)
    rows, size = saved.agg(F.count(F.lit(1)), F.sum(_row_bytes(saved))).first()
    return F.broadcast(saved) if rows <= max_rows and (size or 0) <= MAX_BROADCAST_BYTES else saved


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join on shared key names, keeping ``df``'s column order first.

    The lookup must hold one row per key. Null keys never match.
    """
    small = bounded_broadcast(lookup, max_broadcast_rows)
    extra = [c for c in lookup.columns if c not in keys]
    return df.join(small, list(keys), "left").select(*df.columns, *extra)


def join_back(
    df: DataFrame, patch: DataFrame, key_pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Left outer join on a composite key whose names differ by side.

    Null keys never match and repeated keys multiply rows, exactly as an equi-join does.
    """
    cond = None
    for left, right in key_pairs:
        part = df[left] == patch[right]
        cond = part if cond is None else cond & part
    return df.join(patch, on=cond, how="left_outer")


def hot_keys(df: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a key (so at most
    1 / min_share keys). The table is read once, for a saved count per key."""
    counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= max(1, int(total * min_share))).select(*keys)


def skew_split_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    min_share: float = 0.001,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join that sends the left side's hot keys through a map-side join.

    Keys holding at least ``min_share`` of the left rows are split off: their left
    rows join a broadcast of the matching right rows (a bounded set when the right
    side has one row per key), so no task receives a hot key's rows; all other rows
    take an ordinary shuffle join. The union is exactly the plain join. The left side is
    saved first, as it is read three times.
    """
    shared_dir(left.sparkSession)
    left = left.checkpoint()
    hot = bounded_broadcast(hot_keys(left, keys, min_share), max_broadcast_rows)
    left_hot = left.join(hot, list(keys), "left_semi")
    left_cold = left.join(hot, list(keys), "left_anti")
    right_hot = bounded_broadcast(right.join(hot, list(keys), "left_semi"), max_broadcast_rows)
    cold = left_cold.join(right, list(keys), how)
    return left_hot.join(right_hot, list(keys), how).unionByName(cold)
