"""Streaming jobs fed in several batches (the feed split into files in arrival
order), including a stop and restart, must give the batch results."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from cinetidy.plans.dump import split_good_and_bad
from cinetidy.plans.ratings import distinct_valid_updates, latest_per_title, valid_updates
from cinetidy.sources.tables import read_raw
from cinetidy.streaming.dump_ingest import ingest_dump_stream, read_ingested
from cinetidy.streaming.ratings import (
    clean_updates_stream,
    daily_update_counts_df,
    latest_ratings_stream,
    read_clean_updates,
    read_latest_ratings,
)


def _split_into_files(spark, df, folder, n_files, order_cols):
    """Write ``df`` as ``n_files`` Parquet files holding consecutive arrival slices."""
    w = Window.orderBy(*order_cols)
    numbered = df.withColumn("_pos", F.row_number().over(w))
    total = df.count()
    step = -(-total // n_files)
    paths = []
    for i in range(n_files):
        part = numbered.where((F.col("_pos") > i * step) & (F.col("_pos") <= (i + 1) * step)).drop("_pos")
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture()
def feed_files(spark, data_root, scratch):
    updates = read_raw(spark, f"{data_root}/odd", "rating_updates").withColumn(
        "_arrival", F.monotonically_increasing_id())
    staged = os.path.join(scratch, "staged")
    paths = _split_into_files(spark, updates.drop("_arrival"), staged, 4, [F.col("dumpTime").asc_nulls_first(), "tconst", "numVotes", "averageRating"])
    return updates.drop("_arrival"), paths


def _landing(scratch, paths, upto):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(landing, os.path.basename(p) + ".parquet")
                if not os.path.exists(target):
                    with open(os.path.join(p, f), "rb") as src, open(target, "wb") as dst:
                        dst.write(src.read())
    return landing


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_ratings_stream_with_restart(spark, scratch, feed_files):
    updates, paths = feed_files
    ck, table = os.path.join(scratch, "ck"), os.path.join(scratch, "latest")
    landing = _landing(scratch, paths, 2)
    latest_ratings_stream(spark, landing, table, ck, max_files_per_trigger=1)
    landing = _landing(scratch, paths, 4)
    latest_ratings_stream(spark, landing, table, ck, max_files_per_trigger=1)
    got = read_latest_ratings(spark, table)
    want = latest_per_title(valid_updates(updates)).select(got.columns)
    assert _same(got, want)


def test_clean_updates_and_daily_counts_with_restart(spark, scratch, feed_files):
    updates, paths = feed_files
    ck, out = os.path.join(scratch, "ck2"), os.path.join(scratch, "clean")
    clean_updates_stream(spark, _landing(scratch, paths, 1), out, ck, max_files_per_trigger=1)
    clean_updates_stream(spark, _landing(scratch, paths, 4), out, ck, max_files_per_trigger=1)
    got = read_clean_updates(spark, out)
    want = distinct_valid_updates(updates)
    assert _same(got, want.select(got.columns))
    daily = daily_update_counts_df(spark, out)
    expected = want.groupBy(F.to_date("dump_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_updates"), F.count_distinct("tconst").alias("n_titles"))
    assert _same(daily, expected)


def test_dump_ingest_in_batches(spark, data_root, scratch):
    lines = read_raw(spark, f"{data_root}/odd", "basics_lines")
    staged = os.path.join(scratch, "lines")
    paths = _split_into_files(spark, lines, staged, 3, ["file", "line_no"])
    landing = _landing(scratch, paths, 3)
    out, ck = os.path.join(scratch, "ingest"), os.path.join(scratch, "ck3")
    ingest_dump_stream(spark, landing, out, ck, max_files_per_trigger=1)
    ingest_dump_stream(spark, landing, out, ck, max_files_per_trigger=1)
    good, bad = split_good_and_bad(lines)
    assert _same(read_ingested(spark, out, "good"), good)
    assert _same(read_ingested(spark, out, "quarantine").select(bad.columns), bad)
