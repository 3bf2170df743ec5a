"""Declared schemas of the catalogue tables: the raw dumps and the cleaned tables.

Raw tables keep the dump's camelCase names and types. Cleaned tables use snake_case
names, booleans for the two flags and arrays for list columns; on disk an array is a
comma-joined string (see ``ARRAY_COLUMNS``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "FLOAT": FloatType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "ARRAY<STRING>": ArrayType(StringType()),
}


def _schema(columns: str) -> StructType:
    """A nullable flat schema from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split(maxsplit=1)
        fields.append(StructField(name, _TYPES[type_name.strip()], True))
    return StructType(fields)

# Raw dump schemas, one per table, in the dumps' column order.
RAW_SCHEMAS: dict[str, StructType] = {
    "name_basics": _schema(
        "nconst STRING, primaryName STRING, birthYear INT, deathYear INT, "
        "primaryProfession STRING, knownForTitles STRING"
    ),
    "title_akas": _schema(
        "titleId STRING, ordering INT, title STRING, region STRING, language STRING, "
        "types STRING, attributes STRING, isOriginalTitle INT"
    ),
    "title_basics": _schema(
        "tconst STRING, titleType STRING, primaryTitle STRING, originalTitle STRING, "
        "isAdult INT, startYear INT, endYear INT, runtimeMinutes INT, genres STRING"
    ),
    "title_episode": _schema(
        "tconst STRING, parentTconst STRING, seasonNumber INT, episodeNumber INT"
    ),
    "title_principals": _schema(
        "tconst STRING, ordering INT, nconst STRING, category STRING, job STRING, "
        "characters STRING"
    ),
    "title_ratings": _schema(
        "tconst STRING, averageRating FLOAT, numVotes INT"
    ),
    "title_crew": _schema("tconst STRING, directors STRING, writers STRING"),
    "localised_titles": _schema(
        "titleId STRING, ordering INT, title STRING, region STRING, language STRING, "
        "types STRING, attributes STRING, isOriginalTitle INT"
    ),
    "basics_lines": _schema("file STRING, line_no BIGINT, line STRING"),
    "rating_updates": _schema(
        "tconst STRING, averageRating FLOAT, numVotes INT, dumpTime TIMESTAMP"
    ),
}

# The seven catalogue tables, in build order.
CATALOG_TABLES = (
    "name_basics",
    "title_akas",
    "title_basics",
    "title_episode",
    "title_principals",
    "title_ratings",
    "title_crew",
)

# Cleaned schemas, as returned to callers.
CLEAN_SCHEMAS: dict[str, StructType] = {
    "name_basics": _schema(
        "nconst STRING, primary_name STRING, primary_profession ARRAY<STRING>, "
        "known_for_titles ARRAY<STRING>"
    ),
    "title_akas": _schema(
        "title_id STRING, ordering INT, title STRING, region STRING, language STRING, "
        "is_original_title BOOLEAN"
    ),
    "title_basics": _schema(
        "tconst STRING, title_type STRING, primary_title STRING, original_title STRING, "
        "is_adult BOOLEAN, start_year INT, runtime_minutes INT, genres ARRAY<STRING>"
    ),
    "title_episode": _schema(
        "tconst STRING, parent_tconst STRING, season_number INT, episode_number INT"
    ),
    "title_principals": _schema(
        "tconst STRING, ordering INT, nconst STRING, category STRING, "
        "characters ARRAY<STRING>"
    ),
    "title_ratings": _schema(
        "tconst STRING, average_rating FLOAT, num_votes INT"
    ),
    "title_crew": _schema(
        "tconst STRING, directors ARRAY<STRING>, writers ARRAY<STRING>"
    ),
}

# List columns of each cleaned table, stored comma-joined on disk.
ARRAY_COLUMNS: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields if f.dataType.typeName() == "array")
    for name, schema in CLEAN_SCHEMAS.items()
}
