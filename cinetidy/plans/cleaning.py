"""The seven table cleaning pipelines: pure functions from a raw table to a clean one.

Only ``clean_title_akas`` needs data from other rows (the region's most common
language); the other six are row-wise projections and filters that Spark runs in one
map-only stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetidy.functions.columns import NOT_STATED
from cinetidy.operators import columns as oc
from cinetidy.operators import rows as orows
from cinetidy.operators.groups import DEFAULT_MAX_BROADCAST_ROWS, group_mode
from cinetidy.operators.missing import fill_nulls, impute_by_group_mode
from cinetidy.plans.schemas import CLEAN_SCHEMAS
from cinetidy.session import new_run_dir
from cinetidy.sources.tables import read_raw
from cinetidy.sources.tsv import load_or_build

# Placeholder for unknown season and episode numbers.
UNKNOWN_NUMBER = -1


def clean_name_basics_df(raw: DataFrame) -> DataFrame:
    """People: rename, mark missing lists 'not stated', drop the years, split lists."""
    df = oc.snake_case_columns(raw)
    df = fill_nulls(df, NOT_STATED, ["primary_profession", "known_for_titles"])
    df = oc.drop_columns(df, ["birth_year", "death_year"])
    df = oc.split_to_array(df, ["primary_profession", "known_for_titles"])
    return df.select(*CLEAN_SCHEMAS["name_basics"].fieldNames())


def akas_base(raw: DataFrame) -> DataFrame:
    """Localised titles that the language repair works on.

    Renamed, ``types`` and ``attributes`` dropped, rows with a null flag or with
    neither region nor language dropped, flag made boolean (0 false, else true).
    """
    df = oc.snake_case_columns(raw)
    df = oc.drop_columns(df, ["types", "attributes"])
    df = orows.drop_nulls(df, ["is_original_title"])
    df = orows.drop_all_null(df, ["region", "language"])
    return oc.cast_flag(df, "is_original_title")


def region_language_lookup(base: DataFrame) -> DataFrame:
    """Each region's most common donor language (ties: smallest code) and its count."""
    return group_mode(base, ["region"], "language")


def clean_title_akas_df(
    raw: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Localised titles: base rows with missing languages filled from their region's
    most common language; rows still without a language are dropped."""
    base = akas_base(raw)
    filled = impute_by_group_mode(
        base, ["region"], "language", max_broadcast_rows=max_broadcast_rows
    )
    return orows.drop_nulls(filled, ["language"]).select(
        *CLEAN_SCHEMAS["title_akas"].fieldNames()
    )


def clean_title_basics_df(raw: DataFrame) -> DataFrame:
    """Titles: rename, strict adult flag, drop the end year, split genres."""
    df = oc.snake_case_columns(raw)
    df = oc.strict_flag(df, "is_adult")
    df = oc.drop_columns(df, ["end_year"])
    df = oc.split_to_array(df, ["genres"])
    return df.select(*CLEAN_SCHEMAS["title_basics"].fieldNames())


def clean_title_episode_df(raw: DataFrame) -> DataFrame:
    """Episodes: rename and mark unknown season and episode numbers with -1."""
    df = oc.snake_case_columns(raw)
    df = fill_nulls(df, UNKNOWN_NUMBER, ["season_number", "episode_number"])
    return df.select(*CLEAN_SCHEMAS["title_episode"].fieldNames())


def clean_title_principals_df(raw: DataFrame) -> DataFrame:
    """Credits: drop ``job``; strip brackets and quotes from the character text, mark
    it 'not stated' when missing and split it at commas (not a JSON parse)."""
    df = oc.snake_case_columns(raw)
    df = oc.drop_columns(df, ["job"])
    df = oc.strip_chars(df, "characters")
    df = fill_nulls(df, NOT_STATED, ["characters"])
    df = oc.split_to_array(df, ["characters"])
    return df.select(*CLEAN_SCHEMAS["title_principals"].fieldNames())


def clean_title_ratings_df(raw: DataFrame) -> DataFrame:
    """Ratings: rename and drop rows with any missing value (NaN included)."""
    df = orows.complete_rows(oc.snake_case_columns(raw))
    return df.select(*CLEAN_SCHEMAS["title_ratings"].fieldNames())


def clean_title_crew_df(raw: DataFrame) -> DataFrame:
    """Crews: split the director and writer lists; missing lists stay null."""
    df = oc.split_to_array(oc.snake_case_columns(raw), ["directors", "writers"])
    return df.select(*CLEAN_SCHEMAS["title_crew"].fieldNames())


CLEANERS = {
    "name_basics": clean_name_basics_df,
    "title_akas": clean_title_akas_df,
    "title_basics": clean_title_basics_df,
    "title_episode": clean_title_episode_df,
    "title_principals": clean_title_principals_df,
    "title_ratings": clean_title_ratings_df,
    "title_crew": clean_title_crew_df,
}


def cleaned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from ``data_dir`` and clean it (lazy, nothing is saved)."""
    return CLEANERS[name](read_raw(spark, data_dir, name))


def saved_clean(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Read a cleaned table from its saved copy under ``out_dir``, or clean and save it.

    Without ``out_dir`` the copy goes to a new folder under the shared folder. Only a copy
    that was completely written is reused.
    """
    folder = f"{(out_dir or new_run_dir(spark, 'cleaned')).rstrip('/')}/{name}"
    return load_or_build(spark, folder, CLEAN_SCHEMAS[name], lambda: cleaned(spark, data_dir, name))[0]


def clean_name_basics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return saved_clean(spark, data_dir, "name_basics", out_dir)


def clean_title_akas(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return saved_clean(spark, data_dir, "title_akas", out_dir)


def clean_title_basics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return saved_clean(spark, data_dir, "title_basics", out_dir)


def clean_title_episode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return saved_clean(spark, data_dir, "title_episode", out_dir)


def clean_title_principals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return saved_clean(spark, data_dir, "title_principals", out_dir)


def clean_title_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return saved_clean(spark, data_dir, "title_ratings", out_dir)


def clean_title_crew(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return saved_clean(spark, data_dir, "title_crew", out_dir)


def distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned people with exact repeated rows removed (one row per person)."""
    return cleaned(spark, data_dir, "name_basics").distinct()


