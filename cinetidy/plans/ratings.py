"""The rating update feed: valid updates, latest values, point-in-time snapshots,
per-update changes, and merging the feed into the saved ratings table.

"Latest" is a total order: greatest snapshot time, then more votes, then the higher
rating; exact repeats count once. The latest update per title is a max over a struct
in that order, which Spark aggregates partially, so the title holding 5% of the feed
costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetidy.plans.cleaning import cleaned
from cinetidy.session import new_run_dir
from cinetidy.sources import storage
from cinetidy.sources.tables import read_raw

UPDATE_COLUMNS = ["tconst", "average_rating", "num_votes", "dump_time"]


def valid_updates(updates: DataFrame) -> DataFrame:
    """Renamed updates with every value present and a real (non-NaN) rating.

    Exact repeats are not removed here (streams remove them with state).
    """
    df = updates.select(
        "tconst",
        F.col("averageRating").alias("average_rating"),
        F.col("numVotes").alias("num_votes"),
        F.col("dumpTime").alias("dump_time"),
    )
    ok = F.lit(True)
    for c in UPDATE_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok & ~F.isnan("average_rating"))


def distinct_valid_updates(updates: DataFrame) -> DataFrame:
    return valid_updates(updates).distinct()


def latest_order(prefix: str = "") -> Column:
    """The ordering struct that decides which update is latest."""
    return F.struct(
        F.col(f"{prefix}dump_time").alias("dump_time"),
        F.col(f"{prefix}num_votes").alias("num_votes"),
        F.col(f"{prefix}average_rating").alias("average_rating"),
    )


def latest_per_title(valid: DataFrame) -> DataFrame:
    """One row per title with the values of its latest valid update."""
    best = valid.groupBy("tconst").agg(F.max(latest_order()).alias("_l"))
    return best.select(
        "tconst",
        F.col("_l.average_rating").alias("average_rating"),
        F.col("_l.num_votes").alias("num_votes"),
        F.col("_l.dump_time").alias("dump_time"),
    )


def ratings_snapshot_as_of_df(updates: DataFrame, as_of: str) -> DataFrame:
    valid = valid_updates(updates).where(F.col("dump_time") <= F.lit(as_of).cast("timestamp"))
    return latest_per_title(valid)


def ratings_snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2026-04-01T00:00:00Z"
) -> DataFrame:
    """Every title's latest valid rating at ``as_of`` (an ISO time with its offset)."""
    return ratings_snapshot_as_of_df(read_raw(spark, data_dir, "rating_updates"), as_of)


def rating_update_deltas_df(updates: DataFrame) -> DataFrame:
    """Each distinct valid update with the same title's previous update and changes.

    A title's updates are split by UTC day, so even the hottest title is spread over
    many window partitions, and the feed is shuffled once. Within a (title, day)
    partition the updates are ordered by every column, so an exact repeat sits right
    after its twin and is dropped there; the previous update comes from ``lag``. The
    first update of a day takes the last update of the title's previous non-empty
    day, found from a per-(title, day) aggregate that is far smaller than the feed.
    """
    v = valid_updates(updates).withColumn("_day", F.to_date("dump_time"))
    order = [F.col("dump_time"), F.col("num_votes"), F.col("average_rating")]
    in_day = Window.partitionBy("tconst", "_day").orderBy(*order)
    same_as_before = (
        (F.lag("dump_time").over(in_day) == F.col("dump_time"))
        & (F.lag("num_votes").over(in_day) == F.col("num_votes"))
        & (F.lag("average_rating").over(in_day) == F.col("average_rating"))
    )
    distinct = v.withColumn("_repeat", F.coalesce(same_as_before, F.lit(False))).where(
        ~F.col("_repeat")
    )
    distinct = distinct.withColumns(
        {
            "_prev_votes": F.lag("num_votes").over(in_day),
            "_prev_rating": F.lag("average_rating").over(in_day),
            "_first": F.row_number().over(in_day) == 1,
        }
    )
    day_last = v.groupBy("tconst", "_day").agg(F.max(latest_order()).alias("_last"))
    by_day = Window.partitionBy("tconst").orderBy("_day")
    carry = day_last.select(
        "tconst", "_day", F.lag("_last").over(by_day).alias("_carry")
    )
    out = distinct.join(carry, ["tconst", "_day"], "left")
    prev_votes = F.when(F.col("_first"), F.col("_carry.num_votes")).otherwise(F.col("_prev_votes"))
    prev_rating = F.when(F.col("_first"), F.col("_carry.average_rating")).otherwise(
        F.col("_prev_rating")
    )
    out = out.select(
        "tconst", "dump_time", "num_votes", "average_rating",
        prev_votes.alias("prev_num_votes"), prev_rating.alias("prev_average_rating"),
    )
    return out.withColumns(
        {
            "vote_change": (F.col("num_votes").cast("bigint") - F.col("prev_num_votes")),
            "rating_change": (
                F.col("average_rating").cast("double") - F.col("prev_average_rating").cast("double")
            ),
        }
    )


def rating_update_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid update: votes and rating change since the title's previous update."""
    return rating_update_deltas_df(read_raw(spark, data_dir, "rating_updates"))


def merge_ratings(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Base ratings (one per title: most votes, then higher rating) overlaid with the
    latest valid update of each title; ``updated_at`` is the update's time.

    Works the same when ``base`` is an earlier merge result (it carries
    ``updated_at``), so applying the same updates again changes nothing.
    """
    if "updated_at" not in base.columns:
        base = base.withColumn("updated_at", F.lit(None).cast("timestamp"))
    # Base rows compete with updates under the same order; a base row without a time
    # sorts below any update.
    base_best = base.groupBy("tconst").agg(
        F.max(
            F.struct(
                F.col("updated_at").alias("dump_time"),
                F.col("num_votes").alias("num_votes"),
                F.col("average_rating").alias("average_rating"),
            )
        ).alias("_l")
    )
    fresh = valid_updates(updates).groupBy("tconst").agg(
        F.max(latest_order()).alias("_l")
    )
    both = base_best.unionByName(fresh).where(F.col("tconst").isNotNull())
    best = both.groupBy("tconst").agg(F.max("_l").alias("_l"))
    return best.select(
        "tconst",
        F.col("_l.average_rating").alias("average_rating"),
        F.col("_l.num_votes").alias("num_votes"),
        F.col("_l.dump_time").alias("updated_at"),
    )


def upsert_ratings(spark: SparkSession, table_dir: str, base: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the feed into a versioned ratings table and return the new version.

    The table is a folder of versions; readers take the newest complete one. The
    merge reads the current version (or ``base`` when there is none yet), writes the
    result as a new version and marks it complete only after the write succeeds, so
    a failed run leaves the previous version in place.
    """
    current = storage.latest_complete_version(spark, table_dir)
    prior = spark.read.parquet(current) if current else base
    target = storage.new_version_path(table_dir)
    merge_ratings(prior, updates).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def upsert_ratings_from_updates(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Cleaned ratings merged with the update feed, written as the ratings table."""
    table_dir = table_dir or f"{new_run_dir(spark, 'ratings')}/title_ratings"
    return upsert_ratings(
        spark,
        table_dir,
        cleaned(spark, data_dir, "title_ratings"),
        read_raw(spark, data_dir, "rating_updates"),
    )


# ---------------------------------------------------------------- SQL statements

VALID_UPDATES_SQL = """
SELECT DISTINCT tconst, averageRating AS average_rating, numVotes AS num_votes,
       dumpTime AS dump_time
FROM rating_updates
WHERE tconst IS NOT NULL AND averageRating IS NOT NULL AND NOT isnan(averageRating)
  AND numVotes IS NOT NULL AND dumpTime IS NOT NULL
"""

RATINGS_SNAPSHOT_AS_OF_SQL = f"""
SELECT tconst, average_rating, num_votes, dump_time FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst
              ORDER BY dump_time DESC, num_votes DESC, average_rating DESC) AS rn
  FROM ({VALID_UPDATES_SQL}) WHERE dump_time <= TIMESTAMPTZ '2026-04-01 00:00:00+00')
WHERE rn = 1
"""

RATING_UPDATE_DELTAS_SQL = f"""
SELECT tconst, dump_time, num_votes, average_rating,
       lag(num_votes) OVER w AS prev_num_votes,
       lag(average_rating) OVER w AS prev_average_rating,
       CAST(num_votes AS BIGINT) - lag(num_votes) OVER w AS vote_change,
       CAST(average_rating AS DOUBLE) - CAST(lag(average_rating) OVER w AS DOUBLE) AS rating_change
FROM ({VALID_UPDATES_SQL})
WINDOW w AS (PARTITION BY tconst ORDER BY dump_time, num_votes, average_rating)
"""

UPSERT_RATINGS_FROM_UPDATES_SQL = f"""
WITH base AS (
  SELECT tconst, averageRating AS average_rating, numVotes AS num_votes FROM title_ratings
  WHERE tconst IS NOT NULL AND averageRating IS NOT NULL AND NOT isnan(averageRating)
    AND numVotes IS NOT NULL),
b1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst
         ORDER BY num_votes DESC, average_rating DESC) AS rn FROM base) WHERE rn = 1),
u1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst
         ORDER BY dump_time DESC, num_votes DESC, average_rating DESC) AS rn
       FROM ({VALID_UPDATES_SQL})) WHERE rn = 1)
SELECT coalesce(u1.tconst, b1.tconst) AS tconst,
       CASE WHEN u1.tconst IS NOT NULL THEN u1.average_rating ELSE b1.average_rating END
         AS average_rating,
       CASE WHEN u1.tconst IS NOT NULL THEN u1.num_votes ELSE b1.num_votes END AS num_votes,
       u1.dump_time AS updated_at
FROM b1 FULL OUTER JOIN u1 ON b1.tconst = u1.tconst
"""
