"""Tab-separated storage of catalogue tables, as the public dumps are published.

Files carry a header and ``\\N`` for null. Outer spaces are kept on both write and
read, values holding a tab or quote are quoted, and in saved tables backslashes and line
breaks are written as ``\\\\``, ``\\n`` and ``\\r``, so a table read back equals what was
written. List columns are comma-joined on disk and split again on read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cinetidy.operators.columns import join_arrays, split_to_array
from cinetidy.sources import storage

NULL_TOKEN = "\\N"

_WHITESPACE_KEPT = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_value: str = NULL_TOKEN,
    quote: str = '"',
    escape: str = "\\",
) -> DataFrame:
    """Typed TSV scan with a header line; columns bind by position.

    Unparsable numbers become null, short rows are padded with nulls and extra
    fields are ignored. ``quote=""`` turns quoting off, so an unclosed double quote
    cannot swallow the following fields.
    """
    return spark.read.csv(
        path,
        schema=schema,
        sep="\t",
        header=True,
        nullValue=null_value,
        quote=quote,
        escape=escape,
        mode="PERMISSIVE",
        **_WHITESPACE_KEPT,
    )


def _escaped(col: Column) -> Column:
    for raw, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        col = F.replace(col, F.lit(raw), F.lit(written))
    return col


def _unescaped(col: Column) -> Column:
    def line_breaks(part: Column) -> Column:
        part = F.replace(part, F.lit("\\n"), F.lit("\n"))
        return F.replace(part, F.lit("\\r"), F.lit("\r"))

    parts = F.transform(F.split(col, r"\\\\", -1), line_breaks)
    return F.when(col.contains("\\"), F.array_join(parts, "\\")).otherwise(col)


def _on_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(change(F.col(c)).alias(c) if kind == "string" else c for c, kind in df.dtypes))


def write_tsv(df: DataFrame, path: str, array_cols: Sequence[str] = ()) -> None:
    """Write a folder of TSV part files with headers; Spark marks it complete
    (``_SUCCESS``) only after every task has committed."""
    out = _on_text(join_arrays(df, array_cols), _escaped)
    out.write.mode("errorifexists").csv(
        path, sep="\t", header=True, nullValue=NULL_TOKEN, escape='"', **_WHITESPACE_KEPT
    )


def storage_schema(schema: StructType) -> StructType:
    """The on-disk schema: every array column stored as text."""
    return StructType(
        [
            StructField(f.name, StringType(), True)
            if isinstance(f.dataType, ArrayType)
            else f
            for f in schema.fields
        ]
    )


def read_cleaned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a saved cleaned table with its final schema and restore its list columns."""
    arrays = [f.name for f in schema.fields if isinstance(f.dataType, ArrayType)]
    df = _on_text(read_tsv(spark, path, storage_schema(schema), escape='"'), _unescaped)
    return split_to_array(df, arrays)


def load_or_build(
    spark: SparkSession,
    table_dir: str,
    schema: StructType,
    build: Callable[[], DataFrame],
    input_changed_ms: int = 0,
) -> tuple[DataFrame, bool]:
    """Reuse the newest complete saved copy of a table, or build and save a new one.

    A copy counts only when its completion mark exists; a folder left by an
    interrupted write is ignored (never deleted) and a new version is written next
    to it. A copy begun before ``input_changed_ms`` (milliseconds since 1970) is out of
    date and replaced in the same way. Returns the table read back from storage and
    whether it was reused.
    """
    saved = storage.latest_complete_version(spark, table_dir)
    reused = saved is not None and storage.version_started_ms(saved) >= input_changed_ms
    if not reused:
        saved = storage.new_version_path(table_dir)
        arrays = [f.name for f in schema.fields if isinstance(f.dataType, ArrayType)]
        write_tsv(build().select(*schema.fieldNames()), saved, arrays)
    return read_cleaned(spark, saved, schema), reused

