"""Localised titles: the language repair and the reports that explain it.

The repair fills a missing language with the most common language of the row's
region. Its evidence (pair counts, per-region winners, ties), its effect (recovery
per region, a step-by-step audit) and its variants (region from language, both
directions to a fixpoint, and the original join-back formulation for migration
checks) are all here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.operators import rows as orows
from cinetidy.operators.groups import (
    DEFAULT_MAX_BROADCAST_ROWS,
    bounded_broadcast,
    group_counts,
    group_top_ties,
    join_back,
    lookup_join,
)
from cinetidy.operators.missing import impute_by_group_mode
from cinetidy.plans.cleaning import akas_base, clean_title_akas_df, region_language_lookup
from cinetidy.plans.schemas import CLEAN_SCHEMAS
from cinetidy.session import shared_dir
from cinetidy.sources.tables import read_raw

AKAS_COLUMNS = CLEAN_SCHEMAS["title_akas"].fieldNames()


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "title_akas")


def _donors(base: DataFrame) -> DataFrame:
    return orows.filter_null_pattern(base, present=["region", "language"])


# ---------------------------------------------------------------- repaired counts


def titles_per_region_language_df(clean_akas: DataFrame) -> DataFrame:
    return group_counts(clean_akas, ["region", "language"], "n_titles")


def titles_per_region_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Localised titles per (region, language) after the language repair."""
    return titles_per_region_language_df(clean_title_akas_df(_raw(spark, data_dir)))


# ---------------------------------------------------------------- repair evidence


def region_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donor rows per (region, language), sorted by region then language."""
    base = akas_base(_raw(spark, data_dir))
    return group_counts(_donors(base), ["region", "language"]).orderBy("region", "language")


def region_top_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repair's lookup: each region's most common donor language and its count."""
    return region_language_lookup(akas_base(_raw(spark, data_dir)))


def region_top_language_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every language sharing its region's top donor count, with the size of the tie."""
    base = akas_base(_raw(spark, data_dir))
    counts = group_counts(_donors(base), ["region", "language"])
    return group_top_ties(counts, ["region"], "n_rows").select(
        "region", "language", "n_rows", "n_tied"
    )


def language_recovery_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: rows, donors, rows needing a language, recovered and unresolved."""
    base = akas_base(_raw(spark, data_dir)).where(F.col("region").isNotNull())
    per_region = base.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("language").alias("n_donors")
    )
    top = region_language_lookup(base).select(
        "region", F.col("language").alias("top_language")
    )
    # Both sides hold one row per region, so this join moves aggregates, not rows.
    out = per_region.join(top, "region", "left")
    recipients = F.col("n_rows") - F.col("n_donors")
    recovered = F.when(F.col("top_language").isNotNull(), recipients).otherwise(F.lit(0))
    return out.select(
        "region",
        "n_rows",
        "n_donors",
        recipients.alias("n_recipients"),
        recovered.cast("bigint").alias("n_recovered"),
        (recipients - recovered).cast("bigint").alias("n_unresolved"),
        "top_language",
    )


def akas_cleaning_audit_df(
    raw: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Rows in, dropped and out at each cleaning step, and the languages filled.

    One pass over the raw table, joined map-side with the region lookup.
    """
    lookup = region_language_lookup(akas_base(raw)).select(
        "region", F.col("language").alias("_mode_value")
    )
    flagged = lookup_join(
        raw.select("region", "language", "isOriginalTitle"),
        lookup,
        ["region"],
        max_broadcast_rows,
    )
    flag_ok = F.col("isOriginalTitle").isNotNull()
    neither = F.col("region").isNull() & F.col("language").isNull()
    recipient = flag_ok & F.col("region").isNotNull() & F.col("language").isNull()
    t = flagged.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(~flag_ok).alias("d1"),
        F.count_if(flag_ok & neither).alias("d2"),
        F.count_if(recipient).alias("recipients"),
        F.count_if(recipient & F.col("_mode_value").isNotNull()).alias("filled"),
    )
    s1 = F.col("raw") - F.col("d1")
    s2 = s1 - F.col("d2")
    unresolved = F.col("recipients") - F.col("filled")
    zero = F.lit(0).cast("bigint")
    names = ("step_no", "step", "rows_in", "rows_dropped", "rows_out", "values_filled")

    def step(*values):
        return F.struct(*[v.alias(n) for v, n in zip(values, names)])

    steps = F.array(
        step(F.lit(1), F.lit("drop_null_flag"), F.col("raw"), F.col("d1"), s1, zero),
        step(F.lit(2), F.lit("drop_no_region_no_language"), s1, F.col("d2"), s2, zero),
        step(F.lit(3), F.lit("fill_language"), s2, zero, s2, F.col("filled")),
        step(F.lit(4), F.lit("drop_unresolved_language"), s2, unresolved, s2 - unresolved, zero),
    )
    return t.select(F.inline(steps)).select(
        F.col("step_no").cast("int"),
        "step",
        F.col("rows_in").cast("bigint"),
        F.col("rows_dropped").cast("bigint"),
        F.col("rows_out").cast("bigint"),
        F.col("values_filled").cast("bigint"),
    )


def akas_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return akas_cleaning_audit_df(_raw(spark, data_dir))


def akas_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per combination of missing region, language and original-title flag."""
    raw = _raw(spark, data_dir)
    return raw.groupBy(
        F.col("region").isNull().alias("region_null"),
        F.col("language").isNull().alias("language_null"),
        F.col("isOriginalTitle").isNull().alias("flag_null"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def akas_original_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose cleaned localised titles mark no original title or several."""
    clean = clean_title_akas_df(_raw(spark, data_dir))
    per_title = clean.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_akas"),
        F.count_if(F.col("is_original_title")).alias("n_original"),
    )
    return per_title.where(F.col("n_original") != 1)


# ---------------------------------------------------------------- repair variants


def fill_region_from_language_df(base: DataFrame) -> DataFrame:
    """Fill missing regions from each language's most common region; drop nothing."""
    return impute_by_group_mode(base, ["language"], "region").select(*AKAS_COLUMNS)


def fill_region_from_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_region_from_language_df(akas_base(_raw(spark, data_dir)))


def impute_fixpoint_df(base: DataFrame) -> DataFrame:
    """Alternate language-from-region and region-from-language fills until a round
    fills nothing. Each half-round votes with the rows as they stand at its start.

    What a row is filled with depends only on its region and language, so the rounds
    run on one counted row per (region, language) pair; the table itself is only
    counted once and joined once with the final pairs. Every round but the last fills
    a pair, so the loop ends.
    """
    shared_dir(base.sparkSession)

    def filled(pairs: DataFrame, key: str, value: str) -> DataFrame:
        votes = pairs.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        votes = votes.groupBy(key, value).agg(F.sum("n").alias("n"))
        best = votes.groupBy(key).agg(F.min(F.struct(-F.col("n"), value))[value].alias("_fill"))
        return pairs.join(best, key, "left").withColumn(value, F.coalesce(value, "_fill")).drop("_fill")

    missing = F.count_if(F.col("region").isNull()) + F.count_if(F.col("language").isNull())
    pairs = (
        base.groupBy("region", "language").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_region", F.col("region")).withColumn("_language", F.col("language"))
        .checkpoint(eager=True)
    )
    left, now, rounds = None, pairs.agg(missing.alias("m")).first()["m"], 0
    while now != left:
        pairs = filled(filled(pairs, "region", "language"), "language", "region").checkpoint(eager=True)
        left, now, rounds = now, pairs.agg(missing.alias("m")).first()["m"], rounds + 1
    final = bounded_broadcast(pairs.select("_region", "_language", F.col("region").alias("_r"), F.col("language").alias("_l")))
    same = base["region"].eqNullSafe(final["_region"]) & base["language"].eqNullSafe(final["_language"])
    return (
        base.join(final, same, "left")
        .withColumn("region", F.col("_r")).withColumn("language", F.col("_l"))
        .select(*AKAS_COLUMNS, F.lit(rounds).cast("int").alias("rounds"))
    )


def impute_region_language_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_fixpoint_df(akas_base(_raw(spark, data_dir)))


def join_back_language_repair_df(base: DataFrame) -> DataFrame:
    """The language repair as a patch table joined back by row key, for migration checks.

    The patch holds a (title, position) and the region's usual language for every row
    that lacks one. Rows take the patch of their key, so a key with several patches
    gives several rows, and a row without a full key finds no patch and is dropped.
    """
    usual = region_language_lookup(base).select("region", F.col("language").alias("usual_language"))
    lacking = orows.filter_null_pattern(base, present=["region"], missing=["language"])
    patch = lookup_join(lacking.select("region", "title_id", "ordering"), usual, ["region"]).select(
        F.col("title_id").alias("_title"), F.col("ordering").alias("_position"), "usual_language"
    )
    repaired = join_back(base, patch, [("title_id", "_title"), ("ordering", "_position")]).withColumn(
        "language", F.coalesce("language", "usual_language")
    )
    return orows.drop_nulls(repaired, ["language"]).select(*AKAS_COLUMNS)


def join_back_language_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_back_language_repair_df(akas_base(_raw(spark, data_dir)))


# ---------------------------------------------------------------- SQL statements
# The same results stated in SQL over the raw tables (DuckDB dialect), used by the
# tests as an independent statement of each report.

AKAS_BASE_SQL = """
SELECT titleId AS title_id, ordering, title, region, language,
       CAST(isOriginalTitle <> 0 AS BOOLEAN) AS is_original_title
FROM title_akas
WHERE isOriginalTitle IS NOT NULL AND (region IS NOT NULL OR language IS NOT NULL)
"""

REGION_TOP_LANGUAGE_SQL = f"""
WITH base AS ({AKAS_BASE_SQL}),
counts AS (
  SELECT region, language, count(*) AS n_rows FROM base
  WHERE region IS NOT NULL AND language IS NOT NULL GROUP BY region, language)
SELECT region, language, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY n_rows DESC, language) AS rn
  FROM counts) WHERE rn = 1
"""

CLEAN_TITLE_AKAS_SQL = f"""
WITH base AS ({AKAS_BASE_SQL}), top AS ({REGION_TOP_LANGUAGE_SQL})
SELECT b.title_id, b.ordering, b.title, b.region,
       coalesce(b.language, t.language) AS language, b.is_original_title
FROM base b LEFT JOIN top t ON b.region = t.region
WHERE coalesce(b.language, t.language) IS NOT NULL
"""

TITLES_PER_REGION_LANGUAGE_SQL = f"""
SELECT region, language, count(*) AS n_titles FROM ({CLEAN_TITLE_AKAS_SQL})
GROUP BY region, language
"""

REGION_LANGUAGE_COUNTS_SQL = f"""
SELECT region, language, count(*) AS n_rows FROM ({AKAS_BASE_SQL})
WHERE region IS NOT NULL AND language IS NOT NULL
GROUP BY region, language ORDER BY region, language
"""

REGION_TOP_LANGUAGE_TIES_SQL = f"""
WITH counts AS ({REGION_LANGUAGE_COUNTS_SQL}),
ranked AS (SELECT *, max(n_rows) OVER (PARTITION BY region) AS top FROM counts)
SELECT region, language, n_rows,
       CAST(count(*) OVER (PARTITION BY region) AS INTEGER) AS n_tied
FROM ranked WHERE n_rows = top
"""

LANGUAGE_RECOVERY_BY_REGION_SQL = f"""
WITH base AS ({AKAS_BASE_SQL}), top AS ({REGION_TOP_LANGUAGE_SQL}),
per AS (SELECT region, count(*) AS n_rows, count(language) AS n_donors
        FROM base WHERE region IS NOT NULL GROUP BY region)
SELECT p.region, p.n_rows, p.n_donors, p.n_rows - p.n_donors AS n_recipients,
       CASE WHEN t.language IS NOT NULL THEN p.n_rows - p.n_donors ELSE 0 END AS n_recovered,
       CASE WHEN t.language IS NULL THEN p.n_rows - p.n_donors ELSE 0 END AS n_unresolved,
       t.language AS top_language
FROM per p LEFT JOIN top t ON p.region = t.region
"""

AKAS_CLEANING_AUDIT_SQL = f"""
WITH top AS ({REGION_TOP_LANGUAGE_SQL}),
t AS (
  SELECT count(*) AS raw,
         count(*) FILTER (WHERE a.isOriginalTitle IS NULL) AS d1,
         count(*) FILTER (WHERE a.isOriginalTitle IS NOT NULL AND a.region IS NULL
                          AND a.language IS NULL) AS d2,
         count(*) FILTER (WHERE a.isOriginalTitle IS NOT NULL AND a.region IS NOT NULL
                          AND a.language IS NULL) AS recipients,
         count(*) FILTER (WHERE a.isOriginalTitle IS NOT NULL AND a.region IS NOT NULL
                          AND a.language IS NULL AND top.language IS NOT NULL) AS filled
  FROM title_akas a LEFT JOIN top ON a.region = top.region)
SELECT 1 AS step_no, 'drop_null_flag' AS step, raw AS rows_in, d1 AS rows_dropped,
       raw - d1 AS rows_out, 0 AS values_filled FROM t
UNION ALL SELECT 2, 'drop_no_region_no_language', raw - d1, d2, raw - d1 - d2, 0 FROM t
UNION ALL SELECT 3, 'fill_language', raw - d1 - d2, 0, raw - d1 - d2, filled FROM t
UNION ALL SELECT 4, 'drop_unresolved_language', raw - d1 - d2, recipients - filled,
       raw - d1 - d2 - (recipients - filled), 0 FROM t
"""

AKAS_NULL_PATTERNS_SQL = """
SELECT region IS NULL AS region_null, language IS NULL AS language_null,
       isOriginalTitle IS NULL AS flag_null, count(*) AS n_rows
FROM title_akas GROUP BY ALL
"""

AKAS_ORIGINAL_FLAG_CHECK_SQL = f"""
SELECT title_id, count(*) AS n_akas,
       count(*) FILTER (WHERE is_original_title) AS n_original
FROM ({CLEAN_TITLE_AKAS_SQL}) GROUP BY title_id
HAVING count(*) FILTER (WHERE is_original_title) <> 1
"""

FILL_REGION_FROM_LANGUAGE_SQL = f"""
WITH base AS ({AKAS_BASE_SQL}),
counts AS (
  SELECT language, region, count(*) AS n FROM base
  WHERE region IS NOT NULL AND language IS NOT NULL GROUP BY language, region),
top AS (SELECT language, region FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY n DESC, region) AS rn
  FROM counts) WHERE rn = 1)
SELECT b.title_id, b.ordering, b.title, coalesce(b.region, t.region) AS region,
       b.language, b.is_original_title
FROM base b LEFT JOIN top t ON b.language = t.language
"""
