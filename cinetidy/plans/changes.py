"""Compare two saved versions of the cleaned catalogue.

Rows are compared by key. Both versions of a table are summed up together: the digests of
the newer rows count in full and those of the older ones negatively, so whatever is equal
cancels out, in any order and with any number of repeats. That takes one pass over each
version and one shuffle, and a key with very many rows is summed up before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinetidy.plans.catalog import table_dir
from cinetidy.plans.schemas import CATALOG_TABLES, CLEAN_SCHEMAS
from cinetidy.sources import storage
from cinetidy.sources.tsv import read_cleaned

#: What identifies the rows of each cleaned table.
KEYS = {name: ("tconst",) for name in CATALOG_TABLES} | {
    "name_basics": ("nconst",), "title_akas": ("title_id", "ordering"), "title_principals": ("tconst", "ordering"),
}
#: Bits of a digest that count, so that sums over millions of rows stay in range.
_DIGEST_MASK = (1 << 40) - 1


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key whose rows differ: the ``keys``, ``change`` (added, removed or
    changed), ``n_old``, ``n_new``, and ``changed_columns`` of changed ones in order of name.

    Null keys equal each other. Rows can differ although no column does, when values
    changed places; ``changed_columns`` is empty then."""

    def digest(name: str) -> Column:
        # A list as JSON, since digests of lists pass over nulls in them; and null is flagged.
        value = F.to_json(name) if isinstance(old.schema[name].dataType, ArrayType) else F.col(name)
        return F.xxhash64(value, F.isnull(name)).bitwiseAND(_DIGEST_MASK)

    # Rows of one key are equal in it, so only the other columns are summed up.
    digests = {c: f"_{i}" for i, c in enumerate(old.columns) if c not in keys}
    sides = [
        df.select(*keys, *(digest(c).alias(name) for c, name in digests.items()), F.lit(sign).alias("_sign"))
        .withColumn("_row", F.xxhash64(*keys, *digests.values()).bitwiseAND(_DIGEST_MASK))
        for df, sign in ((old, -1), (new, 1))
    ]
    summed = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.count_if(F.col("_sign") == -1).alias("n_old"), F.count_if(F.col("_sign") == 1).alias("n_new"),
        *(F.sum(F.col("_sign") * F.col(name)).alias(name) for name in ("_row", *digests.values())),
    )
    differs = {c: F.col(digests[c]) != 0 if c in digests else F.col("n_old") != F.col("n_new") for c in old.columns}
    columns = F.sort_array(F.array_compact(F.array(*(F.when(differs[c], c) for c in old.columns))))
    change = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").otherwise("changed")
    return summed.where((F.col("_row") != 0) | (F.col("n_old") != F.col("n_new"))).select(
        *keys, change.alias("change"), "n_old", "n_new", F.when(change == "changed", columns).alias("changed_columns")
    )


def read_saved(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A cleaned table from its newest complete copy in a catalogue folder."""
    path = storage.latest_complete_version(spark, table_dir(out_dir, name))
    if path is None:
        raise FileNotFoundError(f"no complete copy of {name} under {out_dir}")
    return read_cleaned(spark, path, CLEAN_SCHEMAS[name])


def catalog_changes_between(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """The changes of all seven tables; ``id`` and ``ordering`` are the key of a row."""

    def of_table(name: str) -> DataFrame:
        found = changed_rows(read_saved(spark, old_dir, name), read_saved(spark, new_dir, name), KEYS[name])
        ordering = F.col("ordering") if "ordering" in KEYS[name] else F.lit(None).cast("int")
        return found.select(
            F.lit(name).alias("table_name"), F.col(KEYS[name][0]).alias("id"), ordering.alias("ordering"),
            "change", "n_old", "n_new", "changed_columns",
        )

    return reduce(DataFrame.unionByName, map(of_table, CATALOG_TABLES))
