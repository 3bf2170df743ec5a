"""People and credit reports: who is credited for what, and how often.

The credits table is skewed (one person holds about a tenth of all credits), so
every per-person figure is a partial aggregation or a distinct-then-count, and
exact-repeat handling never gathers one person's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.functions.columns import NOT_STATED, list_items
from cinetidy.operators.groups import dedupe, skew_split_join
from cinetidy.operators.rows import preview
from cinetidy.plans.cleaning import cleaned
from cinetidy.plans.titles import most_voted_rating_per_title
from cinetidy.session import new_run_dir
from cinetidy.sources.tables import read_raw


def person_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits and distinct titles per (person, role)."""
    credits = cleaned(spark, data_dir, "title_principals")
    return credits.groupBy("nconst", "category").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.count_distinct("tconst").alias("n_titles"),
    )


def known_for_titles_resolved_df(people: DataFrame, basics: DataFrame) -> DataFrame:
    refs = (
        people.select("nconst", F.explode("known_for_titles").alias("tconst"))
        .where(~F.col("tconst").isin(NOT_STATED, ""))
        .distinct()
    )
    titles = basics.select("tconst", "primary_title", "start_year")
    # Lists point at a few very popular titles; those keys join map-side.
    return skew_split_join(refs, titles, ["tconst"], "left").select(
        "nconst", "tconst", "primary_title", "start_year"
    )


def known_for_titles_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's known-for title ids with the titles' names and start years."""
    return known_for_titles_resolved_df(
        cleaned(spark, data_dir, "name_basics"), cleaned(spark, data_dir, "title_basics")
    )


def person_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credited person: name, titles, active years, ratings and most-voted title.

    Credits shrink to distinct (person, title) pairs first, and every figure is then
    aggregated partially, so the busiest person is never gathered in one task.
    """
    pairs = cleaned(spark, data_dir, "title_principals").select("nconst", "tconst").distinct()
    years = cleaned(spark, data_dir, "title_basics").groupBy("tconst").agg(F.min("start_year").alias("year"))
    ratings = most_voted_rating_per_title(cleaned(spark, data_dir, "title_ratings"))
    names = cleaned(spark, data_dir, "name_basics").groupBy("nconst").agg(F.min("primary_name").alias("primary_name"))
    rating, votes = F.col("average_rating").cast("double"), F.col("num_votes").cast("long")
    # The smallest of these is the title with most votes, then the best rating, then the first id.
    ranked = F.when(votes.isNotNull(), F.struct(-votes, -rating, "tconst"))
    careers = (
        pairs.join(years, "tconst", "left")
        .join(ratings, "tconst", "left")
        .groupBy("nconst")
        .agg(
            F.count("tconst").alias("n_titles"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count(votes).alias("n_rated"),
            F.avg(rating).alias("mean_rating"),
            F.sum(votes).alias("total_votes"),
            F.min(ranked)["tconst"].alias("top_tconst"),
        )
    )
    return careers.join(names, "nconst", "left").select(
        "nconst", "primary_name", "n_titles", "first_year", "last_year", "n_rated", "mean_rating", "total_votes", "top_tconst"
    )


def costar_distance_df(credits: DataFrame) -> DataFrame:
    """Fewest co-star steps from every performer to the one with the most titles.

    Widens the circle one step a round until nobody new is found. People are reached over
    their titles, so a large cast never becomes pairs. Neighbours of one circle lie in it,
    in the one before or in the next, so a round looks back at two circles only.
    """
    spark = credits.sparkSession
    run = new_run_dir(spark, "costars")
    credits.where(F.col("category").isin("actor", "actress")).select("nconst", "tconst").distinct().write.parquet(f"{run}/pairs")
    pairs = spark.read.schema("nconst STRING, tconst STRING").parquet(f"{run}/pairs")
    busiest = pairs.groupBy("nconst").agg(F.count("tconst").alias("n")).orderBy(F.desc("n"), "nconst").first()

    def circle(people: DataFrame, step: int) -> DataFrame:
        path = f"{run}/circles/distance={step}"
        people.write.parquet(path)
        return spark.read.schema("nconst STRING").parquet(path)

    before = circle(pairs.select("nconst").limit(0), -1)
    latest = circle(pairs.where(F.col("nconst") == (busiest and busiest["nconst"])).select("nconst").distinct(), 0)
    step = 0
    while not latest.isEmpty():
        step += 1
        titles = pairs.join(latest, "nconst", "left_semi").select("tconst").distinct()
        costars = pairs.join(titles, "tconst", "left_semi").select("nconst").distinct()
        before, latest = latest, circle(costars.join(before.union(latest), "nconst", "left_anti"), step)
    distances = spark.read.schema("nconst STRING, distance INT").parquet(f"{run}/circles")
    return pairs.select("nconst").distinct().join(distances, "nconst", "left")


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return costar_distance_df(cleaned(spark, data_dir, "title_principals"))


def crew_roles(crew: DataFrame) -> DataFrame:
    """Distinct (tconst, nconst, role) from the cleaned director and writer arrays."""
    directed = crew.select(
        "tconst", F.explode("directors").alias("nconst"), F.lit("director").alias("role")
    )
    written = crew.select(
        "tconst", F.explode("writers").alias("nconst"), F.lit("writer").alias("role")
    )
    return directed.unionByName(written).where(F.col("nconst") != "").distinct()


def crew_person_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: titles directed and titles written."""
    roles = crew_roles(cleaned(spark, data_dir, "title_crew"))
    return roles.groupBy("nconst").agg(
        F.count_if(F.col("role") == "director").alias("n_directed"),
        F.count_if(F.col("role") == "writer").alias("n_written"),
    )


def profession_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people per listed profession, 'not stated' included."""
    people = cleaned(spark, data_dir, "name_basics")
    pairs = people.select(
        F.explode("primary_profession").alias("profession"), "nconst"
    ).distinct()
    return pairs.groupBy("profession").agg(F.count(F.lit(1)).alias("n_people"))


def people_without_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """People named in no credit and in no director or writer list."""
    people = read_raw(spark, data_dir, "name_basics")
    credits = read_raw(spark, data_dir, "title_principals").select("nconst")
    crew = read_raw(spark, data_dir, "title_crew")
    listed = crew.select(F.explode(list_items("directors")).alias("nconst")).unionByName(
        crew.select(F.explode(list_items("writers")).alias("nconst"))
    )
    # Distinct first: the hot person collapses to one row per map task before the
    # shuffle, so the anti-join sees each credited id once.
    credited = credits.unionByName(listed).where(F.col("nconst").isNotNull()).distinct()
    return (
        people.select("nconst", F.col("primaryName").alias("primary_name"))
        .join(credited, "nconst", "left_anti")
        .dropDuplicates(["nconst"])
    )


def preview_people(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` cleaned people in id order, with their position."""
    people = cleaned(spark, data_dir, "name_basics")
    return preview(people, n, order_by=[F.col("nconst")], row_no="row_no").withColumn(
        "row_no", F.col("row_no").cast("int")
    )


def characters_with_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw credits whose character text holds a comma (the split may cut them)."""
    credits = read_raw(spark, data_dir, "title_principals")
    return credits.where(F.col("characters").contains(","))


def dedupe_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw credit row per (tconst, ordering), chosen by a total order on all
    columns, so the choice never depends on partitioning."""
    credits = read_raw(spark, data_dir, "title_principals")
    order = [F.col(c).asc_nulls_first() for c in ("nconst", "category", "job", "characters")]
    return dedupe(credits, ["tconst", "ordering"], order)


def approx_distinct_people_per_category(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Exact credits and a HyperLogLog++ estimate of distinct people per category.

    The sketch is a fixed-size, mergeable buffer per category, so the hot person
    costs nothing extra and no distinct set is ever materialised.
    """
    credits = read_raw(spark, data_dir, "title_principals")
    return credits.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.approx_count_distinct("nconst", rsd).alias("approx_people"),
    )


# ---------------------------------------------------------------- SQL statements

CLEAN_NAME_BASICS_SQL = r"""
SELECT nconst, primaryName AS primary_name,
       string_split(trim(coalesce(primaryProfession, 'not stated'), ' '), ',')
         AS primary_profession,
       string_split(trim(coalesce(knownForTitles, 'not stated'), ' '), ',')
         AS known_for_titles
FROM name_basics
"""

CLEAN_TITLE_PRINCIPALS_SQL = r"""
SELECT tconst, ordering, nconst, category,
       string_split(trim(coalesce(translate(characters, '[]"''', ''), 'not stated'), ' '), ',')
         AS characters
FROM title_principals
"""

CLEAN_TITLE_CREW_SQL = r"""
SELECT tconst, string_split(trim(directors, ' '), ',') AS directors,
       string_split(trim(writers, ' '), ',') AS writers
FROM title_crew
"""

PERSON_CREDIT_COUNTS_SQL = """
SELECT nconst, category, count(*) AS n_credits, count(DISTINCT tconst) AS n_titles
FROM title_principals GROUP BY nconst, category
"""

KNOWN_FOR_TITLES_RESOLVED_SQL = f"""
SELECT r.nconst, r.tconst, b.primaryTitle AS primary_title, b.startYear AS start_year
FROM (SELECT DISTINCT nconst, item AS tconst FROM (
        SELECT nconst, unnest(known_for_titles) AS item FROM ({CLEAN_NAME_BASICS_SQL}))
      WHERE item NOT IN ('not stated', '')) r
LEFT JOIN title_basics b ON b.tconst = r.tconst
"""

CREW_PERSON_COUNTS_SQL = f"""
WITH c AS ({CLEAN_TITLE_CREW_SQL}),
roles AS (
  SELECT DISTINCT tconst, nconst, role FROM (
    SELECT tconst, unnest(directors) AS nconst, 'director' AS role FROM c
    UNION ALL SELECT tconst, unnest(writers), 'writer' FROM c) WHERE nconst <> '')
SELECT nconst, count(*) FILTER (WHERE role = 'director') AS n_directed,
       count(*) FILTER (WHERE role = 'writer') AS n_written
FROM roles GROUP BY nconst
"""

PROFESSION_COUNTS_SQL = f"""
SELECT profession, count(DISTINCT nconst) AS n_people FROM (
  SELECT nconst, unnest(primary_profession) AS profession FROM ({CLEAN_NAME_BASICS_SQL}))
GROUP BY profession
"""

PEOPLE_WITHOUT_CREDITS_SQL = """
WITH credited AS (
  SELECT nconst FROM title_principals
  UNION SELECT unnest(string_split(trim(directors, ' '), ',')) FROM title_crew
  UNION SELECT unnest(string_split(trim(writers, ' '), ',')) FROM title_crew)
SELECT DISTINCT nconst, primaryName AS primary_name FROM name_basics
WHERE nconst NOT IN (SELECT nconst FROM credited WHERE nconst IS NOT NULL)
"""

CHARACTERS_WITH_COMMAS_SQL = """
SELECT * FROM title_principals WHERE contains(characters, ',')
"""

PREVIEW_PEOPLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY nconst) AS INTEGER) AS row_no, * FROM (
  SELECT * FROM ({CLEAN_NAME_BASICS_SQL}) ORDER BY nconst LIMIT 20)
"""

DISTINCT_PEOPLE_SQL = f"""
SELECT DISTINCT * FROM ({CLEAN_NAME_BASICS_SQL})
"""

PERSON_CAREER_SUMMARY_SQL = """
WITH rated AS (
  SELECT tconst, averageRating AS rating, numVotes AS votes FROM title_ratings
  WHERE tconst IS NOT NULL AND numVotes IS NOT NULL AND NOT isnan(averageRating)
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC, averageRating DESC) = 1),
credited AS (
  SELECT p.nconst, p.tconst, b.startYear AS year, r.rating, r.votes
  FROM (SELECT DISTINCT nconst, tconst FROM title_principals) p
  LEFT JOIN title_basics b USING (tconst) LEFT JOIN rated r USING (tconst))
SELECT c.nconst, any_value(n.name) AS primary_name, count(*) AS n_titles, min(year) AS first_year,
       max(year) AS last_year, count(votes) AS n_rated, avg(rating::DOUBLE) AS mean_rating,
       sum(votes)::BIGINT AS total_votes,
       first(tconst ORDER BY votes DESC, rating DESC, tconst) FILTER (votes IS NOT NULL) AS top_tconst
FROM credited c LEFT JOIN (SELECT nconst, min(primaryName) AS name FROM name_basics GROUP BY 1) n USING (nconst)
GROUP BY c.nconst
"""
