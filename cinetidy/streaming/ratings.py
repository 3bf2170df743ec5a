"""Streaming jobs over the rating update feed.

* ``clean_updates_stream``: valid updates with exact repeats removed across batches
  (state store) appended to a Parquet folder through the exactly-once file sink.
* ``daily_update_counts``: distinct valid updates and titles per UTC day, computed
  over that de-duplicated folder; late rows land in their own day.
* ``latest_ratings_stream``: the latest valid rating of every title, kept as
  streaming aggregation state; every batch adds the titles it changed, and the reader
  takes the latest row of each title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.plans.ratings import UPDATE_COLUMNS, latest_order, valid_updates
from cinetidy.plans.schemas import RAW_SCHEMAS
from cinetidy.session import new_run_dir
from cinetidy.sources import storage
from cinetidy.sources.tables import table_path
from cinetidy.streaming.sources import read_feed


def _run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_updates_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append valid, de-duplicated updates to ``out_dir`` until the source is drained.

    The de-duplication state and the source offsets live in ``checkpoint``; the file
    sink commits each batch in its log, so a restart neither repeats nor skips rows.
    Each row carries the UTC day of its snapshot as a plain column: a folder per day would
    have every task write a file for every day.
    """
    feed = read_feed(spark, source, RAW_SCHEMAS["rating_updates"], max_files_per_trigger)
    clean = valid_updates(feed).dropDuplicates(UPDATE_COLUMNS).withColumn(
        "day", F.to_date(F.to_utc_timestamp("dump_time", spark.conf.get("spark.sql.session.timeZone")))
    )
    query = (
        clean.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)


def read_clean_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed content of a clean-updates folder (read through the sink log)."""
    return spark.read.parquet(out_dir).select(*UPDATE_COLUMNS)


def daily_update_counts_df(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct valid updates and titles per UTC day of snapshot time."""
    df = spark.read.parquet(out_dir)
    return df.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_updates"), F.count_distinct("tconst").alias("n_titles")
    )


def latest_ratings_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the latest valid update per title and append the changes of each batch.

    The per-title maximum (time, then votes, then rating) is streaming aggregation
    state, partially aggregated before its shuffle. Each batch appends only the titles it
    changed, in a folder named after the batch id: a replayed batch finds its folder
    already written. A late or repeated update changes nothing unless it is later by that
    order.
    """
    feed = read_feed(spark, source, RAW_SCHEMAS["rating_updates"], max_files_per_trigger)
    latest = valid_updates(feed).groupBy("tconst").agg(F.max(latest_order()).alias("_l"))
    changed = latest.select(
        "tconst",
        F.col("_l.average_rating").alias("average_rating"),
        F.col("_l.num_votes").alias("num_votes"),
        F.col("_l.dump_time").alias("dump_time"),
    )

    def write_version(batch: DataFrame, batch_id: int) -> None:
        storage.write_batch_once(batch, table_dir, batch_id)

    query = (
        changed.writeStream.outputMode("update")
        .foreachBatch(write_version)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)


def read_latest_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    paths = storage.batch_paths(spark, table_dir)
    if not paths:
        schema = "tconst STRING, average_rating FLOAT, num_votes INT, dump_time TIMESTAMP"
        return spark.createDataFrame([], schema)
    order = F.struct("dump_time", "num_votes", "average_rating")
    latest = spark.read.parquet(*paths).groupBy("tconst").agg(F.max(order).alias("_l"))
    return latest.select("tconst", "_l.average_rating", "_l.num_votes", "_l.dump_time")


def stream_clean_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a folder of valid, distinct updates; return its content."""
    run = new_run_dir(spark, "stream_clean_rating_updates")
    clean_updates_stream(
        spark, table_path(data_dir, "rating_updates"), f"{run}/updates", f"{run}/checkpoint"
    )
    return read_clean_updates(spark, f"{run}/updates")


def stream_daily_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, then count distinct valid updates and titles per day."""
    run = new_run_dir(spark, "stream_daily_update_counts")
    clean_updates_stream(
        spark, table_path(data_dir, "rating_updates"), f"{run}/updates", f"{run}/checkpoint"
    )
    return daily_update_counts_df(spark, f"{run}/updates")


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the latest-ratings table; return its rows."""
    run = new_run_dir(spark, "stream_latest_ratings")
    latest_ratings_stream(
        spark, table_path(data_dir, "rating_updates"), f"{run}/latest", f"{run}/checkpoint"
    )
    return read_latest_ratings(spark, f"{run}/latest")
