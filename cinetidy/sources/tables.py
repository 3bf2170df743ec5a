"""Raw catalogue tables stored as one Parquet file (or folder) per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cinetidy.plans.schemas import RAW_SCHEMAS
from cinetidy.sources import storage


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema (no inference).

    Parquet keeps column pruning and filter pushdown, so a job that needs two
    columns reads two columns.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail, before anything is written, when any of the inputs is missing."""
    missing = [path for path in paths if not storage.exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing input tables: {', '.join(missing)}")


def require_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """As ``require_paths``, for the named tables of a folder."""
    require_paths(spark, [table_path(data_dir, name) for name in names])
