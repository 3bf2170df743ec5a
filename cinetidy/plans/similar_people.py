"""People who are probably entered twice: equal or slightly different names.

Names that differ by one character become equal once the right character is left out of
both (or of the longer one). So every distinct name is keyed by itself and by all its forms
with one character left out; only names that share such a form are compared. That finds
every pair, and a common first or last name brings no two names together.

Every side of these joins grows with the number of people, and a few megabytes of names
become hundreds once all their forms are listed. Spark would take them for small tables and
send them whole to every executor by way of the driver, so the joins ask for a merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.session import shared_dir
from cinetidy.sources.tables import read_raw

#: Shorter names must be equal, as one other character often makes another person.
MIN_LENGTH = 8


def plain_name(name: str) -> Column:
    """The name in lower case with one space for every run of white space, none at its ends."""
    return F.lower(F.trim(F.regexp_replace(name, r"[ \t\n\r\u00A0]+", " ")))


def similar_names(names: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Pairs (form_a < form_b) of the distinct values of column ``form`` that one inserted,
    removed or replaced character turns into each other."""

    def without(i: Column) -> Column:
        return F.xxhash64(F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, F.length("form"))))

    forms = names.select("form").where(F.length("form") >= min_length).distinct()
    left_out = F.transform(F.sequence(F.lit(1), F.length("form")), without)
    keys = F.array_distinct(F.concat(F.array(F.xxhash64("form")), left_out))
    keyed = forms.select("form", F.explode(keys).alias("key"))
    one, other = keyed.withColumnRenamed("form", "form_a"), keyed.withColumnRenamed("form", "form_b")
    pairs = one.join(other.hint("merge"), "key").where("form_a < form_b and levenshtein(form_a, form_b, 1) = 1")
    return pairs.select("form_a", "form_b").distinct()


def shared_title_counts(pairs: DataFrame, credits: DataFrame) -> DataFrame:
    """For pairs of people that share titles, how many.

    Only the titles of the person with fewer of them are listed and looked up among the
    other's, so someone with very many credits costs no more than their namesakes have.
    """
    people = pairs.select(F.explode(F.array("nconst_a", "nconst_b")).alias("nconst")).distinct()
    links = credits.select("nconst", "tconst").join(people.hint("merge"), "nconst", "left_semi").distinct().checkpoint()
    sizes = links.groupBy("nconst").agg(F.count(F.lit(1)).alias("n"))
    sized = pairs.select("nconst_a", "nconst_b")
    for side in ("a", "b"):
        own = sizes.select(F.col("nconst").alias(f"nconst_{side}"), F.col("n").alias(f"n_{side}"))
        sized = sized.join(own.hint("merge"), f"nconst_{side}")
    a_first = F.col("n_a") <= F.col("n_b")
    listed = sized.select(
        "nconst_a", "nconst_b",
        F.when(a_first, F.col("nconst_a")).otherwise(F.col("nconst_b")).alias("nconst"),
        F.when(a_first, F.col("nconst_b")).otherwise(F.col("nconst_a")).alias("other"),
    ).join(links.hint("merge"), "nconst")
    found = listed.join(links.withColumnRenamed("nconst", "other").hint("merge"), ["other", "tconst"], "left_semi")
    return found.groupBy("nconst_a", "nconst_b").agg(F.count(F.lit(1)).alias("n_shared_titles"))


def possible_duplicate_people_df(people: DataFrame, credits: DataFrame) -> DataFrame:
    """Pairs of people with similar names and no contradicting birth years, and the number
    of titles that credit both. Repeated rows of a person are copies; people without a name
    take no part."""
    shared_dir(people.sparkSession)
    named = people.select("nconst", F.col("primaryName").alias("name"), F.col("birthYear").alias("born"))
    named = named.dropDuplicates(["nconst"]).withColumn("form", plain_name("name")).where("form != ''").checkpoint()

    def side(letter: str) -> DataFrame:
        return named.select(*(F.col(c).alias(f"{c}_{letter}") for c in named.columns))

    same = side("a").join(side("b").hint("merge"), (F.col("form_a") == F.col("form_b")) & (F.col("nconst_a") < F.col("nconst_b")))
    close = side("a").join(similar_names(named).hint("merge"), "form_a").join(side("b").hint("merge"), "form_b").select(same.columns)
    agree = "born_a is null or born_b is null or born_a = born_b"
    swapped = F.col("nconst_a") > F.col("nconst_b")

    def ordered(name: str, first: str, second: str) -> Column:
        return F.when(swapped, F.col(f"{name}_{second}")).otherwise(F.col(f"{name}_{first}")).alias(f"{name}_{first}")

    pairs = same.unionByName(close).where(agree).select(
        *(ordered(name, *sides) for name in ("nconst", "name") for sides in ("ab", "ba")),
        (F.col("form_a") == F.col("form_b")).alias("same_name"),
    ).checkpoint()
    counted = pairs.join(shared_title_counts(pairs, credits).hint("merge"), ["nconst_a", "nconst_b"], "left")
    return counted.select(*pairs.columns, F.coalesce("n_shared_titles", F.lit(0)).alias("n_shared_titles"))


def possible_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who are probably entered twice, with the titles they share as evidence."""
    return possible_duplicate_people_df(
        read_raw(spark, data_dir, "name_basics"), read_raw(spark, data_dir, "title_principals")
    )


POSSIBLE_DUPLICATE_PEOPLE_SQL = r"""
WITH people AS (
  SELECT DISTINCT ON (nconst) nconst, primaryName AS name, birthYear AS born,
         lower(trim(regexp_replace(primaryName, '[ \t\n\r\x{00A0}]+', ' ', 'g'), ' ')) AS form
  FROM name_basics),
pairs AS (
  SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, a.name AS name_a, b.name AS name_b, a.form = b.form AS same_name
  FROM people a JOIN people b ON a.nconst < b.nconst AND abs(length(a.form) - length(b.form)) <= 1
  WHERE a.form <> '' AND (a.born = b.born OR a.born IS NULL OR b.born IS NULL)
    AND (a.form = b.form OR (length(a.form) >= 8 AND length(b.form) >= 8
         AND (a.form[:4] = b.form[:4] OR a.form[-4:] = b.form[-4:])
         AND len(list_filter(range(1, least(length(a.form), length(b.form)) + 2),
             lambda i: a.form[:i - 1] = b.form[:i - 1] AND (a.form[i + 1:] = b.form[i + 1:]
                  OR a.form[i:] = b.form[i + 1:] OR a.form[i + 1:] = b.form[i:]))) > 0))),
credits AS (SELECT DISTINCT nconst, tconst FROM title_principals)
SELECT p.*, (SELECT count(*) FROM credits x JOIN credits y USING (tconst)
             WHERE x.nconst = p.nconst_a AND y.nconst = p.nconst_b) AS n_shared_titles
FROM pairs p
"""
