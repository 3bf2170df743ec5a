"""Profiling operators: counts, completeness, moments and quantiles per column.

Each profile of a table is one aggregation over one scan, reshaped afterwards to a
row per column; nothing is computed column by column with separate actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType

from cinetidy.operators.groups import bounded_broadcast

NUMERIC_TYPES = (IntegerType, LongType, FloatType, DoubleType)
QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def row_count(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """All rows of a table as a one-row DataFrame."""
    cols = [F.lit(table_name).alias("table_name")] if table_name is not None else []
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(*cols, "n_rows")


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part / whole)


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, non-null values and their percentage (null for no rows)."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)]
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("n_non_null"))
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.col("_n").alias("n_rows"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "n_rows",
        "n_non_null",
        _pct(F.col("n_non_null"), F.col("n_rows")).alias("pct_non_null"),
    )


def sentinel_counts(
    df: DataFrame, table_name: str, sentinel_cols: Sequence[tuple[str, Column, str]]
) -> DataFrame:
    """Rows equal to each column's placeholder, next to the table's row count.

    ``sentinel_cols`` holds (column name, predicate, sentinel as text).
    """
    wide = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(pred).alias(f"_s{i}") for i, (_, pred, _) in enumerate(sentinel_cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(text).alias("sentinel"),
                F.col(f"_s{i}").alias("n_sentinel"),
            )
            for i, (name, _, text) in enumerate(sentinel_cols)
        ]
    )
    return wide.select(F.col("_n").alias("n_rows"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", "sentinel", "n_sentinel", "n_rows"
    )


def _as_value(df: DataFrame, c: str) -> Column:
    """A numeric column as double with NaN treated as missing."""
    x = F.col(c).cast("double")
    if isinstance(df.schema[c].dataType, (FloatType, DoubleType)):
        return F.when(~F.isnan(x), x)
    return x


def long_values(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """(table_name, column_name, v) for every present, non-NaN value of ``cols``."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _as_value(df, c).alias("v")) for c in cols]
    )
    return (
        df.select(F.inline(entries))
        .where(F.col("v").isNotNull())
        .select(F.lit(table_name).alias("table_name"), "column_name", "v")
    )


def describe(
    df: DataFrame,
    table_name: str,
    cols: Sequence[str] | None = None,
    approx_quartiles: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per numeric column, in one pass: rows, non-null values, and over values taken
    as doubles with nulls and NaN left out, their count, mean, sample standard
    deviation, minimum and maximum; optionally approximate quartiles."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("_n")]
    fields = []
    for i, c in enumerate(cols):
        v = _as_value(df, c)
        aggs += [
            F.count(F.col(c)).alias(f"_nn{i}"),
            F.count(v).alias(f"_nv{i}"),
            F.avg(v).alias(f"_mean{i}"),
            F.stddev_samp(v).alias(f"_sd{i}"),
            F.min(v).alias(f"_min{i}"),
            F.max(v).alias(f"_max{i}"),
        ]
        if approx_quartiles:
            aggs.append(F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"_q{i}"))
        parts = [
            F.lit(c).alias("column_name"),
            F.col(f"_nn{i}").alias("n_non_null"),
            F.col(f"_nv{i}").alias("n_values"),
            F.col(f"_mean{i}").alias("mean"),
            F.col(f"_sd{i}").alias("stddev"),
            F.col(f"_min{i}").alias("min"),
            F.col(f"_max{i}").alias("max"),
        ]
        if approx_quartiles:
            parts += [F.col(f"_q{i}")[k].alias(n) for k, n in enumerate(("p25", "p50", "p75"))]
        fields.append(F.struct(*parts))
    wide = df.agg(*aggs)
    return wide.select(F.col("_n").alias("n_rows"), F.inline(F.array(*fields))).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def approx_quartiles(values: DataFrame, keys: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of ``v`` per group, rank error at most n / accuracy.

    The Greenwald-Khanna sketch is merged across tasks, so no group is gathered.
    """
    q = values.groupBy(*keys).agg(F.percentile_approx("v", list(QUARTILES), accuracy).alias("q"))
    return q.select(*keys, *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] = ("p25", "p50", "p75"),
    accuracy: int = 100_000,
) -> DataFrame:
    """Exact quantiles of ``v`` per group: for p, the smallest value v such that at
    least p * n values are <= v.

    Distributed in two passes instead of sorting each group in one task. Pass one
    merges sketches that bracket each quantile between two values whose ranks are
    within 2n/accuracy of it. Pass two counts the values below each bracket and the
    count of every distinct value inside it; only the bracket contents (about
    4n/accuracy values) are ordered to pick the exact answer.
    """
    eps = 2.0 / accuracy
    lows = [max(p - eps, 0.0) for p in probs]
    highs = [min(p + eps, 1.0) for p in probs]
    sketch = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("v", lows + highs, accuracy).alias("_b"),
    )
    k = len(probs)
    brackets = sketch.select(
        *keys,
        "_n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_pi"),
                        F.ceil(F.lit(p) * F.col("_n")).alias("_rank"),
                        F.col("_b")[i].alias("_lo"),
                        F.col("_b")[k + i].alias("_hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ),
    )
    # One row per group and probability: bounded by the number of groups, which for
    # column profiles is the number of numeric columns.
    tagged = values.join(bounded_broadcast(brackets), list(keys))
    below = tagged.groupBy(*keys, "_pi").agg(F.count_if(F.col("v") < F.col("_lo")).alias("_below"))
    inside = (
        tagged.where((F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi")))
        .groupBy(*keys, "_pi", "_rank", "v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys, "_pi").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.join(below, [*keys, "_pi"]).withColumn(
        "_cum", F.col("_below") + F.sum("_c").over(w)
    )
    picked = ranked.where(F.col("_cum") >= F.col("_rank")).groupBy(*keys, "_pi").agg(
        F.min("v").alias("q")
    )
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_pi") == i, F.col("q"))).alias(n) for i, n in enumerate(names)]
    )
