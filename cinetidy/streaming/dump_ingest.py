"""Streaming ingest of raw title dump lines into a typed table and a quarantine.

Each micro-batch is split row by row into good lines (parsed into the typed title
columns) and bad lines (kept whole with their problems). Both outputs are written
once per batch id, so a restart after a stop neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetidy.plans.dump import split_good_and_bad
from cinetidy.plans.schemas import RAW_SCHEMAS
from cinetidy.session import new_run_dir
from cinetidy.sources import storage
from cinetidy.sources.tables import table_path
from cinetidy.streaming.ratings import _run_to_end
from cinetidy.streaming.sources import read_feed


def ingest_dump_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingest every line available at ``source``; good rows go to ``out_dir/good``
    and bad lines with their problems to ``out_dir/quarantine``."""
    lines = read_feed(spark, source, RAW_SCHEMAS["basics_lines"], max_files_per_trigger)
    good_dir, bad_dir = f"{out_dir}/good", f"{out_dir}/quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, bad = split_good_and_bad(batch)
        storage.write_batch_once(good, good_dir, batch_id)
        storage.write_batch_once(bad, bad_dir, batch_id)
        batch.unpersist()

    query = (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)


def read_ingested(spark: SparkSession, out_dir: str, part: str = "good") -> DataFrame:
    paths = storage.batch_paths(spark, f"{out_dir}/{part}")
    if not paths:
        raise FileNotFoundError(f"nothing ingested under {out_dir}/{part}")
    return spark.read.parquet(*paths)


def stream_ingest_basics_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump lines as a stream; return the typed table of good lines."""
    run = new_run_dir(spark, "stream_ingest_basics_dump")
    ingest_dump_stream(spark, table_path(data_dir, "basics_lines"), f"{run}/out", f"{run}/checkpoint")
    return read_ingested(spark, f"{run}/out", "good")
