"""Data-quality reports over the raw and cleaned catalogue tables.

Each table is scanned once per report; per-column figures come out of one wide
aggregation and are reshaped to rows afterwards. Reports over many tables are
unions of such single-pass aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetidy.functions.columns import NOT_STATED, lenient_flag, list_items, strict_flag
from cinetidy.functions.names import snake_case_all
from cinetidy.operators.groups import bounded_broadcast
from cinetidy.operators.profiling import completeness, row_count, sentinel_counts as count_sentinels
from cinetidy.plans.cleaning import cleaned
from cinetidy.plans.schemas import CATALOG_TABLES
from cinetidy.sources.tables import read_raw, table_path

# Raw tables covered by the whole-catalogue counts: the seven tables and two feeds.
ALL_RAW_TABLES = CATALOG_TABLES + ("basics_lines", "rating_updates")

# Implied key of each catalogue table.
IMPLIED_KEYS = {
    "name_basics": ["nconst"],
    "title_akas": ["titleId", "ordering"],
    "title_basics": ["tconst"],
    "title_episode": ["tconst"],
    "title_principals": ["tconst", "ordering"],
    "title_ratings": ["tconst"],
    "title_crew": ["tconst"],
}

# Comma-joined list columns of the raw tables.
LIST_COLUMNS = [
    ("name_basics", "primaryProfession"),
    ("name_basics", "knownForTitles"),
    ("title_basics", "genres"),
    ("title_crew", "directors"),
    ("title_crew", "writers"),
]

# References between tables: (link name, source table, column, is a list, target).
REFERENCES = [
    ("title_akas.titleId", "title_akas", "titleId", False, "title"),
    ("title_episode.tconst", "title_episode", "tconst", False, "title"),
    ("title_episode.parentTconst", "title_episode", "parentTconst", False, "title"),
    ("title_principals.tconst", "title_principals", "tconst", False, "title"),
    ("title_ratings.tconst", "title_ratings", "tconst", False, "title"),
    ("title_crew.tconst", "title_crew", "tconst", False, "title"),
    ("title_principals.nconst", "title_principals", "nconst", False, "person"),
    ("title_crew.directors", "title_crew", "directors", True, "person"),
    ("title_crew.writers", "title_crew", "writers", True, "person"),
    ("name_basics.knownForTitles", "name_basics", "knownForTitles", True, "title"),
]

# Key-like columns whose most frequent values expose skew.
KEY_COLUMNS = [
    ("name_basics", "nconst"),
    ("title_akas", "titleId"),
    ("title_akas", "region"),
    ("title_principals", "tconst"),
    ("title_principals", "nconst"),
    ("title_episode", "parentTconst"),
    ("rating_updates", "tconst"),
]

# Categorical columns whose full distribution is reported.
CATEGORY_COLUMNS = [
    ("title_basics", "titleType"),
    ("title_principals", "category"),
    ("title_principals", "job"),
    ("title_akas", "types"),
    ("title_akas", "region"),
    ("title_akas", "language"),
]

# Tables whose column names are mapped to snake_case, in report order.
NAMED_TABLES = CATALOG_TABLES + ("rating_updates",)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every raw table, repeats and all-null rows included."""
    return _union([row_count(read_raw(spark, data_dir, t), t) for t in ALL_RAW_TABLES])


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values per column of every raw table (NaN and sentinels count)."""
    return _union([completeness(read_raw(spark, data_dir, t), t) for t in ALL_RAW_TABLES])


def cleaned_column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values per column of the seven cleaned tables."""
    return _union([completeness(cleaned(spark, data_dir, t), t) for t in CATALOG_TABLES])


def duplicate_key_report_df(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Null keys, distinct keys, repeated keys and exact repeated rows of one table.

    Rows can only repeat exactly where their key repeats or is null, so keys are counted
    first and whole rows are compared only there. All counts are partial aggregations,
    so no group of rows is ever gathered in one task.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    zero = F.lit(0).cast("bigint")
    totals = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(any_null).alias("n_null_key"),
    ).select("n_rows", "n_null_key", zero.alias("n_keys"), zero.alias("n_repeated_keys"),
             zero.alias("n_exact_repeats"))
    per_key = df.where(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    key_stats = per_key.agg(
        F.count(F.lit(1)).alias("n_keys"), F.count_if(F.col("_c") >= 2).alias("n_repeated_keys")
    ).select(zero.alias("n_rows"), zero.alias("n_null_key"), "n_keys", "n_repeated_keys",
             zero.alias("n_exact_repeats"))
    repeated = per_key.where("_c >= 2").select(*keys)
    suspects = df.where(any_null).unionByName(df.join(repeated, keys, "left_semi"))
    distinct_rows = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("n_exact_repeats")
    ).select(zero.alias("n_rows"), zero.alias("n_null_key"), zero.alias("n_keys"),
             zero.alias("n_repeated_keys"), "n_exact_repeats")
    combined = totals.unionByName(key_stats).unionByName(distinct_rows).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("n_rows", "n_null_key", "n_keys", "n_repeated_keys", "n_exact_repeats")]
    )
    return combined.select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_null_key",
        "n_keys",
        "n_repeated_keys",
        "n_exact_repeats",
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union(
        [duplicate_key_report_df(read_raw(spark, data_dir, t), t, k) for t, k in IMPLIED_KEYS.items()]
    )


def _references(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for link, table, col, is_list, target in REFERENCES:
        src = read_raw(spark, data_dir, table)
        ref = F.explode(list_items(col)) if is_list else F.col(col)
        refs = src.select(ref.alias("ref")).where(F.col("ref").isNotNull())
        if is_list:
            refs = refs.where(F.col("ref") != "")
        frames.append(refs.select(F.lit(link).alias("link"), F.lit(target).alias("target"), "ref"))
    return _union(frames)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link: references, those matching no target id, and distinct such ids.

    References are first counted per distinct value (a partial aggregation that
    collapses hot ids), so the join with the target ids moves distinct values only.
    """
    counted = _references(spark, data_dir).groupBy("link", "target", "ref").agg(
        F.count(F.lit(1)).alias("_n")
    )
    titles = read_raw(spark, data_dir, "title_basics").select(
        F.lit("title").alias("target"), F.col("tconst").alias("ref")
    )
    people = read_raw(spark, data_dir, "name_basics").select(
        F.lit("person").alias("target"), F.col("nconst").alias("ref")
    )
    ids = titles.unionByName(people).where(F.col("ref").isNotNull()).distinct().withColumn(
        "_hit", F.lit(True)
    )
    joined = counted.join(ids, ["target", "ref"], "left")
    missing = F.col("_hit").isNull()
    found = joined.groupBy("link").agg(
        F.sum("_n").cast("bigint").alias("n_refs"),
        F.sum(F.when(missing, F.col("_n"))).cast("bigint").alias("n_missing"),
        F.count_if(missing).alias("n_distinct_missing"),
    )
    links = spark.createDataFrame([(link,) for link, *_ in REFERENCES], "link string")
    return links.join(found, "link", "left").fillna(0)


def list_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, outer spaces, empty and repeated items and lengths of list columns."""
    frames = []
    for table, col in LIST_COLUMNS:
        df = read_raw(spark, data_dir, table)
        v = F.col(col)
        items = list_items(col)
        present = v.isNotNull()
        n_items = F.when(present, F.size(items))
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(~present).alias("n_null"),
                F.count_if(present & (v.startswith(" ") | v.endswith(" "))).alias("n_outer_space"),
                F.count_if(present & F.array_contains(items, "")).alias("n_empty_item"),
                F.count_if(present & (F.size(F.array_distinct(items)) < F.size(items))).alias(
                    "n_repeated_item"
                ),
                F.coalesce(F.sum(n_items), F.lit(0)).cast("bigint").alias("n_items"),
                F.max(n_items).cast("int").alias("max_items"),
            ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "*")
        )
    return _union(frames)


def _value_counts(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    frames = []
    for table, col in columns:
        df = read_raw(spark, data_dir, table)
        frames.append(
            df.groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    "value", "n_rows")
        )
    return _union(frames)


def top_key_shares(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` most frequent values of each key-like column and their share.

    Counts are partial aggregates; the ranking keeps at most ``top_n`` candidates
    per column in every task before its shuffle, so no column's values meet in one
    task.
    """
    keys = ["table_name", "column_name"]
    counts = _value_counts(spark, data_dir, KEY_COLUMNS)
    totals = row_counts(spark, data_dir).withColumnRenamed("n_rows", "_total")
    w = Window.partitionBy(*keys).orderBy(F.col("n_rows").desc(), F.col("value").asc())
    top = (
        counts.where(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
    )
    return top.join(F.broadcast(totals), "table_name").select(
        *keys,
        F.col("rank").cast("int"),
        "value",
        "n_rows",
        (F.col("n_rows") / F.col("_total")).alias("share"),
    )


def value_counts_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full distribution of the categorical columns, null as its own value."""
    return _value_counts(spark, data_dir, CATEGORY_COLUMNS)


def flag_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flag values, their cleaned booleans under each table's rule, and counts."""
    akas = read_raw(spark, data_dir, "title_akas").groupBy(
        F.col("isOriginalTitle").alias("raw_value")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    basics = read_raw(spark, data_dir, "title_basics").groupBy(
        F.col("isAdult").alias("raw_value")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    return akas.select(
        F.lit("title_akas").alias("table_name"), F.lit("isOriginalTitle").alias("column_name"),
        "raw_value", lenient_flag("raw_value").alias("clean_value"), "n_rows",
    ).unionByName(
        basics.select(
            F.lit("title_basics").alias("table_name"), F.lit("isAdult").alias("column_name"),
            "raw_value", strict_flag("raw_value").alias("clean_value"), "n_rows",
        )
    )


def _is_not_stated(c: str) -> Column:
    return F.col(c) == F.array(F.lit(NOT_STATED))


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholders written by the cleaning, per filled column."""
    people = count_sentinels(
        cleaned(spark, data_dir, "name_basics"),
        "name_basics",
        [
            ("primary_profession", _is_not_stated("primary_profession"), NOT_STATED),
            ("known_for_titles", _is_not_stated("known_for_titles"), NOT_STATED),
        ],
    )
    credits = count_sentinels(
        cleaned(spark, data_dir, "title_principals"),
        "title_principals",
        [("characters", _is_not_stated("characters"), NOT_STATED)],
    )
    episodes = count_sentinels(
        cleaned(spark, data_dir, "title_episode"),
        "title_episode",
        [
            ("season_number", F.col("season_number") == -1, "-1"),
            ("episode_number", F.col("episode_number") == -1, "-1"),
        ],
    )
    return people.unionByName(credits).unionByName(episodes)


def snake_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw column name and its snake_case name, per table and position.

    Names are read from the stored tables' own schemas; a collision fails the job.
    """
    rows = []
    for table in NAMED_TABLES:
        names = spark.read.parquet(table_path(data_dir, table)).columns
        for pos, (raw, clean) in enumerate(zip(names, snake_case_all(names)), start=1):
            rows.append((table, pos, raw, clean))
    return spark.createDataFrame(
        rows, "table_name STRING, position INT, raw_name STRING, clean_name STRING"
    )



# ---------------------------------------------------------------- SQL statements


def _count_sql(table: str) -> str:
    return f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"


ROW_COUNTS_SQL = "\nUNION ALL\n".join(_count_sql(t) for t in ALL_RAW_TABLES)

VALUE_COUNTS_CATEGORIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*) AS n_rows FROM {t} GROUP BY {c}"
    for t, c in CATEGORY_COLUMNS
)

FLAG_VALUE_COUNTS_SQL = """
SELECT 'title_akas' AS table_name, 'isOriginalTitle' AS column_name,
       isOriginalTitle AS raw_value, CAST(isOriginalTitle <> 0 AS BOOLEAN) AS clean_value,
       count(*) AS n_rows
FROM title_akas GROUP BY isOriginalTitle
UNION ALL
SELECT 'title_basics', 'isAdult', isAdult,
       CASE WHEN isAdult = 1 THEN true WHEN isAdult = 0 THEN false END, count(*)
FROM title_basics GROUP BY isAdult
"""

LIST_COLUMN_QUALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} LIKE ' %' OR {c} LIKE '% ') AS n_outer_space,
       count(*) FILTER (WHERE list_contains(string_split(trim({c}, ' '), ','), '')) AS n_empty_item,
       count(*) FILTER (WHERE len(list_distinct(string_split(trim({c}, ' '), ',')))
                              < len(string_split(trim({c}, ' '), ','))) AS n_repeated_item,
       coalesce(sum(len(string_split(trim({c}, ' '), ','))), 0) AS n_items,
       CAST(max(len(string_split(trim({c}, ' '), ','))) AS INTEGER) AS max_items
FROM {t}"""
    for t, c in LIST_COLUMNS
)

TOP_KEY_SHARES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{t}' AS table_name, '{c}' AS column_name,
         CAST(row_number() OVER (ORDER BY count(*) DESC, CAST({c} AS VARCHAR)) AS INTEGER) AS rank,
         CAST({c} AS VARCHAR) AS value, count(*) AS n_rows,
         count(*) / (SELECT count(*) FROM {t}) AS share
  FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) WHERE rank <= 10"""
    for t, c in KEY_COLUMNS
)

SENTINEL_COUNTS_SQL = """
SELECT 'name_basics' AS table_name, 'primary_profession' AS column_name,
       'not stated' AS sentinel,
       count(*) FILTER (WHERE primaryProfession IS NULL OR trim(primaryProfession, ' ') = 'not stated')
         AS n_sentinel, count(*) AS n_rows FROM name_basics
UNION ALL
SELECT 'name_basics', 'known_for_titles', 'not stated',
       count(*) FILTER (WHERE knownForTitles IS NULL OR trim(knownForTitles, ' ') = 'not stated'),
       count(*) FROM name_basics
UNION ALL
SELECT 'title_principals', 'characters', 'not stated',
       count(*) FILTER (WHERE characters IS NULL
                        OR trim(translate(characters, '[]"''', ''), ' ') = 'not stated'),
       count(*) FROM title_principals
UNION ALL
SELECT 'title_episode', 'season_number', '-1',
       count(*) FILTER (WHERE coalesce(seasonNumber, -1) = -1), count(*) FROM title_episode
UNION ALL
SELECT 'title_episode', 'episode_number', '-1',
       count(*) FILTER (WHERE coalesce(episodeNumber, -1) = -1), count(*) FROM title_episode
"""
