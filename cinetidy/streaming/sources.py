"""Streaming reads of feeds stored as Parquet files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_feed(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over a folder of Parquet files, or over one file.

    New files in the folder are picked up as they arrive; ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        # A single file: stream it through a glob that matches only itself.
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
