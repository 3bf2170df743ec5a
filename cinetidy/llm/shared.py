"""Helpers that the text operations share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table (file or folder) of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: costly steps run once, and a lost executor later costs a
    reread instead of a recomputation.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def sha256_of(text: Column) -> Column:
    """Lower-case hex digest of a text column; null counts as empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span of an array column, comma-joined in its order."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` gives for every item of an array and all items before it.

    Each pass combines every item with the one twice as far back as in the pass before,
    so n items take about log2(n) linear passes and no array grows item by item.
    ``combine(earlier, later)`` must not depend on how the items are grouped; null counts
    as no item.
    """
    distances = F.array(*(F.lit(1 << i) for i in range(31)))

    def one_pass(items: Column, distance: Column) -> Column:
        shifted = F.concat(F.transform(F.slice(items, F.lit(1), distance), lambda x: F.when(F.lit(False), x)), F.slice(items, F.lit(1), F.size(items) - distance))
        return F.zip_with(shifted, items, lambda a, b: F.when(a.isNull(), b).when(b.isNull(), a).otherwise(combine(a, b)))

    # A one-element array keeps the values from being computed again at every use.
    return F.transform(F.array(values), lambda v: F.aggregate(F.filter(distances, lambda d: d < F.size(v)), v, one_pass))[0]
