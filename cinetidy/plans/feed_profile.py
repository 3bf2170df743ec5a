"""Profiles of the rating feed over any span of days, from one saved summary per day.

A summary holds the number of updates, a sketch of the distinct titles and a sketch of the
votes. Sketches of several days merge into that of the whole span, so the feed is read once,
and a new day costs one more summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.plans.ratings import distinct_valid_updates
from cinetidy.session import new_run_dir
from cinetidy.sources.tables import read_raw

SPAN_DAYS = 30
#: Sketch sizes: distinct titles within about 1 percent, ranks of votes within about 0.3 percent.
TITLE_SKETCH_BITS = 15
VOTE_SKETCH_SIZE = 1000


def daily_summaries(updates: DataFrame) -> DataFrame:
    """One row per UTC day with valid updates: their number and the two sketches."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("dump_time") / 86400).cast("int"))
    return distinct_valid_updates(updates).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.hll_sketch_agg("tconst", F.lit(TITLE_SKETCH_BITS)).alias("titles"),
        F.kll_sketch_agg_bigint(F.col("num_votes").cast("long"), F.lit(VOTE_SKETCH_SIZE)).alias("votes"),
    )


def trailing_profile(summaries: DataFrame, span_days: int = SPAN_DAYS) -> DataFrame:
    """For every day from the first to the last, the profile of the span that ends with it."""
    days = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    covering = F.explode(F.sequence(F.col("day"), F.date_add("day", span_days - 1)))
    spans = summaries.withColumn("day", covering).groupBy("day").agg(
        F.sum("n_updates").alias("n_updates"),
        F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("approx_titles"),
        F.kll_merge_agg_bigint("votes", F.lit(VOTE_SKETCH_SIZE)).alias("votes"),
    )

    def quartile(share: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("votes", F.lit(share)).cast("int").alias(f"votes_p{int(share * 100)}")

    return days.join(spans, "day", "left").select(
        "day",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_updates", "approx_titles")),
        *map(quartile, (0.25, 0.5, 0.75)),
    )


def rating_updates_trailing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the daily summaries of the feed; profile the last thirty days for every day."""
    path = new_run_dir(spark, "daily-summaries")
    daily_summaries(read_raw(spark, data_dir, "rating_updates")).write.parquet(path)
    return trailing_profile(spark.read.parquet(path))
