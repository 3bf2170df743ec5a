"""Title-level reports over the cleaned catalogue: genres, ratings, years, series.

Aggregations over skewed keys (a genre, a title type, a series holding a few percent
of all episodes) are partial aggregations; per-group winners are found by
ranking within each task before the shuffle, never by sending a whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetidy.operators.groups import dedupe
from cinetidy.operators.missing import impute_by_group_mode
from cinetidy.plans.cleaning import cleaned
from cinetidy.session import new_run_dir


def _genre_items(basics: DataFrame) -> DataFrame:
    """One row per (title, distinct genre item); titles without genres give none."""
    return basics.where(F.col("genres").isNotNull()).withColumn(
        "genre", F.explode(F.array_distinct("genres"))
    )


def genre_title_counts_df(basics: DataFrame) -> DataFrame:
    return (
        _genre_items(basics)
        .groupBy("genre", "title_type")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


def genre_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned titles per genre and title type (a repeated genre item counts once)."""
    return genre_title_counts_df(cleaned(spark, data_dir, "title_basics"))


def best_rating_per_title(ratings: DataFrame) -> DataFrame:
    """One rating row per title: highest average rating, then most votes."""
    return dedupe(
        ratings,
        ["tconst"],
        [F.col("average_rating").desc(), F.col("num_votes").desc()],
    )


def most_voted_rating_per_title(ratings: DataFrame) -> DataFrame:
    """One rating row per title: most votes, then highest average rating."""
    return dedupe(
        ratings,
        ["tconst"],
        [F.col("num_votes").desc(), F.col("average_rating").desc()],
    )


def top_rated_per_genre_df(
    basics: DataFrame, ratings: DataFrame, min_votes: int = 1000
) -> DataFrame:
    """Per genre, every candidate title holding the genre's highest rating (ties kept)."""
    rated = basics.join(best_rating_per_title(ratings), "tconst", "inner").where(
        F.col("num_votes") >= min_votes
    )
    items = _genre_items(rated).select(
        "genre", "tconst", "primary_title", "average_rating", "num_votes"
    )
    # Spark applies this limit within each task too, so only the best titles are shuffled.
    best_first = Window.partitionBy("genre").orderBy(F.col("average_rating").desc())
    return items.withColumn("_rank", F.rank().over(best_first)).where(F.col("_rank") == 1).drop("_rank")


def top_rated_per_genre(spark: SparkSession, data_dir: str, min_votes: int = 1000) -> DataFrame:
    return top_rated_per_genre_df(
        cleaned(spark, data_dir, "title_basics"),
        cleaned(spark, data_dir, "title_ratings"),
        min_votes,
    )


def rating_by_title_type_df(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    pairs = basics.select("tconst", "title_type").join(ratings, "tconst", "inner")
    rating = F.col("average_rating").cast("double")
    total = F.sum(F.col("num_votes").cast("bigint"))
    weighted = F.sum(rating * F.col("num_votes"))
    return pairs.groupBy("title_type").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.avg(rating).alias("mean_rating"),
        total.alias("total_votes"),
        F.when(total > 0, weighted / total).alias("weighted_rating"),
    )


def rating_by_title_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title type: rated titles, plain and vote-weighted mean rating, total votes."""
    return rating_by_title_type_df(
        cleaned(spark, data_dir, "title_basics"), cleaned(spark, data_dir, "title_ratings")
    )


def titles_per_year_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned titles per start year and type, with the adult count and mean runtime."""
    basics = cleaned(spark, data_dir, "title_basics")
    return basics.groupBy("start_year", "title_type").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count_if(F.col("is_adult")).alias("n_adult"),
        F.avg(F.col("runtime_minutes").cast("double")).alias("mean_runtime"),
    )


def impute_runtime_by_title_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing runtimes with the most common runtime of the title's type."""
    basics = cleaned(spark, data_dir, "title_basics")
    return impute_by_group_mode(basics, ["title_type"], "runtime_minutes")


def episodes_per_series_df(episodes: DataFrame, basics: DataFrame) -> DataFrame:
    season = F.col("season_number")
    per_series = (
        episodes.where(F.col("parent_tconst").isNotNull())
        .groupBy("parent_tconst")
        .agg(
            F.count(F.lit(1)).alias("n_episodes"),
            F.count_distinct(F.when(season != -1, season)).alias("n_seasons"),
            F.max("episode_number").alias("max_episode_number"),
        )
    )
    series = basics.select(
        F.col("tconst").alias("parent_tconst"),
        F.col("primary_title").alias("series_title"),
        F.col("title_type").alias("series_type"),
    )
    return per_series.join(series, "parent_tconst", "left")


def episodes_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: episodes, known seasons, highest episode number and its title."""
    return episodes_per_series_df(
        cleaned(spark, data_dir, "title_episode"), cleaned(spark, data_dir, "title_basics")
    )


def series_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the ratings of its episodes: count, mean, total votes, best."""
    episodes = cleaned(spark, data_dir, "title_episode").where(
        F.col("parent_tconst").isNotNull()
    )
    ratings = cleaned(spark, data_dir, "title_ratings")
    pairs = episodes.select("tconst", "parent_tconst").join(ratings, "tconst", "inner")
    return pairs.groupBy("parent_tconst").agg(
        F.count(F.lit(1)).alias("n_rated_episodes"),
        F.avg(F.col("average_rating").cast("double")).alias("mean_rating"),
        F.sum(F.col("num_votes").cast("bigint")).alias("total_votes"),
        F.max("average_rating").alias("best_rating"),
    )


def episode_numbering_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of one series claiming the same known season and episode number."""
    episodes = cleaned(spark, data_dir, "title_episode").where(
        F.col("parent_tconst").isNotNull()
        & (F.col("season_number") != -1)
        & (F.col("episode_number") != -1)
    )
    slots = episodes.groupBy("parent_tconst", "season_number", "episode_number").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.array_sort(F.collect_set("tconst")).alias("episodes"),
    )
    return slots.where(F.col("n_episodes") >= 2)


def possible_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of one name, type, year and series that stand under several ids.

    Names are compared in lower case and with plain spacing. Only ids are gathered, and
    only those of one such group.
    """
    spaced = F.trim(F.regexp_replace("primary_title", r"[ \t\n\r\u00A0]+", " "))
    basics = cleaned(spark, data_dir, "title_basics").withColumn("name", F.lower(spaced))
    series = cleaned(spark, data_dir, "title_episode").select("tconst", "parent_tconst")
    groups = basics.join(series, "tconst", "left").groupBy("name", "title_type", "start_year", "parent_tconst")
    titles = groups.agg(F.array_sort(F.collect_set("tconst")).alias("titles"))
    return titles.where(F.size("titles") > 1).select(
        "name", "title_type", "start_year", "parent_tconst", F.size("titles").cast("long").alias("n_titles"), "titles"
    )


def series_season_gaps_df(episodes: DataFrame) -> DataFrame:
    """Runs of missing episode numbers below the highest of each season.

    Consecutive known numbers are compared, so a gap of any width costs one row.
    """
    known = episodes.where(
        "parent_tconst is not null and season_number != -1 and episode_number >= 1"
    ).select("parent_tconst", "season_number", "episode_number").distinct()
    season = Window.partitionBy("parent_tconst", "season_number")
    before = F.coalesce(F.lag("episode_number").over(season.orderBy("episode_number")), F.lit(0))
    return (
        known.withColumn("first_missing", before + 1)
        .withColumn("max_episode_number", F.max("episode_number").over(season))
        .where("first_missing < episode_number")
        .select(
            "parent_tconst",
            "season_number",
            "first_missing",
            (F.col("episode_number") - 1).alias("last_missing"),
            (F.col("episode_number") - F.col("first_missing")).cast("bigint").alias("n_missing"),
            "max_episode_number",
        )
    )


def series_season_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_season_gaps_df(cleaned(spark, data_dir, "title_episode"))


def title_wide_view_df(
    basics: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    episodes: DataFrame,
    akas: DataFrame,
    credits: DataFrame,
) -> DataFrame:
    """One row per title with its rating, crew, episode placement and child counts.

    Every side is reduced to one row per tconst before joining (a partial aggregate
    or a top-1), so all five joins are on a unique key and share one partitioning.
    """
    rating = most_voted_rating_per_title(ratings).select(
        "tconst", "average_rating", "num_votes"
    )
    crew_one = dedupe(crew, ["tconst"], [F.col("tconst")]).select(
        "tconst", "directors", "writers"
    )
    place = dedupe(
        episodes, ["tconst"], [F.col("parent_tconst"), F.col("season_number"),
                               F.col("episode_number")]
    ).select("tconst", "parent_tconst", "season_number", "episode_number")
    n_akas = akas.groupBy(F.col("title_id").alias("tconst")).agg(
        F.count(F.lit(1)).alias("n_akas")
    )
    n_credits = credits.groupBy("tconst").agg(F.count(F.lit(1)).alias("n_credits"))
    out = (
        basics.select("tconst", "title_type", "primary_title", "start_year", "genres")
        .join(rating, "tconst", "left")
        .join(crew_one, "tconst", "left")
        .join(place, "tconst", "left")
        .join(n_akas, "tconst", "left")
        .join(n_credits, "tconst", "left")
    )
    return out.withColumns(
        {
            "n_akas": F.coalesce("n_akas", F.lit(0).cast("bigint")),
            "n_credits": F.coalesce("n_credits", F.lit(0).cast("bigint")),
        }
    )


def title_wide_view_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide title table as a lazy DataFrame (not written)."""
    return title_wide_view_df(
        cleaned(spark, data_dir, "title_basics"),
        cleaned(spark, data_dir, "title_ratings"),
        cleaned(spark, data_dir, "title_crew"),
        cleaned(spark, data_dir, "title_episode"),
        cleaned(spark, data_dir, "title_akas"),
        cleaned(spark, data_dir, "title_principals"),
    )


def title_wide_view(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the wide title table, write it as Parquet and return the written table."""
    path = out_dir or f"{new_run_dir(spark, 'title_wide_view')}/title_wide_view"
    title_wide_view_build(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- SQL statements

CLEAN_TITLE_BASICS_SQL = r"""
SELECT tconst, titleType AS title_type, primaryTitle AS primary_title,
       originalTitle AS original_title,
       CASE WHEN isAdult = 1 THEN true WHEN isAdult = 0 THEN false END AS is_adult,
       startYear AS start_year, runtimeMinutes AS runtime_minutes,
       string_split(trim(genres, ' '), ',') AS genres
FROM title_basics
"""

CLEAN_TITLE_RATINGS_SQL = """
SELECT tconst, averageRating AS average_rating, numVotes AS num_votes
FROM title_ratings
WHERE tconst IS NOT NULL AND averageRating IS NOT NULL AND NOT isnan(averageRating)
  AND numVotes IS NOT NULL
"""

CLEAN_TITLE_EPISODE_SQL = """
SELECT tconst, parentTconst AS parent_tconst, coalesce(seasonNumber, -1) AS season_number,
       coalesce(episodeNumber, -1) AS episode_number
FROM title_episode
"""

GENRE_TITLE_COUNTS_SQL = f"""
SELECT genre, title_type, count(*) AS n_titles FROM (
  SELECT title_type, unnest(list_distinct(genres)) AS genre
  FROM ({CLEAN_TITLE_BASICS_SQL}) WHERE genres IS NOT NULL)
GROUP BY genre, title_type
"""

RATING_BY_TITLE_TYPE_SQL = f"""
SELECT b.title_type, count(*) AS n_rated, avg(CAST(r.average_rating AS DOUBLE)) AS mean_rating,
       CAST(sum(r.num_votes) AS BIGINT) AS total_votes,
       CASE WHEN sum(r.num_votes) > 0
            THEN sum(CAST(r.average_rating AS DOUBLE) * r.num_votes) / sum(r.num_votes) END
         AS weighted_rating
FROM ({CLEAN_TITLE_BASICS_SQL}) b JOIN ({CLEAN_TITLE_RATINGS_SQL}) r ON b.tconst = r.tconst
GROUP BY b.title_type
"""

TITLES_PER_YEAR_AND_TYPE_SQL = f"""
SELECT start_year, title_type, count(*) AS n_titles,
       count(*) FILTER (WHERE is_adult) AS n_adult,
       avg(CAST(runtime_minutes AS DOUBLE)) AS mean_runtime
FROM ({CLEAN_TITLE_BASICS_SQL}) GROUP BY start_year, title_type
"""

EPISODES_PER_SERIES_SQL = f"""
SELECT e.parent_tconst, e.n_episodes, e.n_seasons, e.max_episode_number,
       b.primaryTitle AS series_title, b.titleType AS series_type
FROM (SELECT parent_tconst, count(*) AS n_episodes,
             count(DISTINCT season_number) FILTER (WHERE season_number <> -1) AS n_seasons,
             max(episode_number) AS max_episode_number
      FROM ({CLEAN_TITLE_EPISODE_SQL}) WHERE parent_tconst IS NOT NULL
      GROUP BY parent_tconst) e
LEFT JOIN title_basics b ON b.tconst = e.parent_tconst
"""

SERIES_RATING_ROLLUP_SQL = f"""
SELECT e.parent_tconst, count(*) AS n_rated_episodes,
       avg(CAST(r.average_rating AS DOUBLE)) AS mean_rating,
       CAST(sum(r.num_votes) AS BIGINT) AS total_votes, max(r.average_rating) AS best_rating
FROM ({CLEAN_TITLE_EPISODE_SQL}) e JOIN ({CLEAN_TITLE_RATINGS_SQL}) r ON e.tconst = r.tconst
WHERE e.parent_tconst IS NOT NULL GROUP BY e.parent_tconst
"""

EPISODE_NUMBERING_CONFLICTS_SQL = f"""
SELECT parent_tconst, season_number, episode_number, count(*) AS n_episodes,
       list_sort(list(DISTINCT tconst)) AS episodes
FROM ({CLEAN_TITLE_EPISODE_SQL})
WHERE parent_tconst IS NOT NULL AND season_number <> -1 AND episode_number <> -1
GROUP BY parent_tconst, season_number, episode_number HAVING count(*) >= 2
"""

TOP_RATED_PER_GENRE_SQL = f"""
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst
                   ORDER BY average_rating DESC, num_votes DESC) AS rn
                 FROM ({CLEAN_TITLE_RATINGS_SQL})) WHERE rn = 1),
items AS (
  SELECT DISTINCT g.genre, b.tconst, b.primary_title, r.average_rating, r.num_votes
  FROM ({CLEAN_TITLE_BASICS_SQL}) b JOIN r ON b.tconst = r.tconst,
       unnest(b.genres) AS g(genre)
  WHERE r.num_votes >= 1000)
SELECT genre, tconst, primary_title, average_rating, num_votes FROM (
  SELECT *, max(average_rating) OVER (PARTITION BY genre) AS best FROM items)
WHERE average_rating = best
"""

IMPUTE_RUNTIME_BY_TITLE_TYPE_SQL = f"""
WITH b AS ({CLEAN_TITLE_BASICS_SQL}),
counts AS (SELECT title_type, runtime_minutes, count(*) AS n FROM b
           WHERE runtime_minutes IS NOT NULL AND title_type IS NOT NULL GROUP BY ALL),
top AS (SELECT title_type, runtime_minutes AS mode_runtime FROM (
  SELECT *, row_number() OVER (PARTITION BY title_type ORDER BY n DESC, runtime_minutes) AS rn
  FROM counts) WHERE rn = 1)
SELECT b.tconst, b.title_type, b.primary_title, b.original_title, b.is_adult, b.start_year,
       coalesce(b.runtime_minutes, top.mode_runtime) AS runtime_minutes, b.genres
FROM b LEFT JOIN top ON b.title_type = top.title_type
"""

POSSIBLE_DUPLICATE_TITLES_SQL = r"""
SELECT lower(trim(regexp_replace(primaryTitle, '[ \t\n\r\x{00A0}]+', ' ', 'g'), ' ')) AS name,
       titleType AS title_type, startYear AS start_year, parentTconst AS parent_tconst,
       count(DISTINCT tconst) AS n_titles, list(DISTINCT tconst ORDER BY tconst) AS titles
FROM title_basics LEFT JOIN title_episode USING (tconst)
GROUP BY ALL HAVING count(DISTINCT tconst) > 1
"""
