"""Reports and saved tables over small hand-written inputs with expected rows."""

import os

import pytest

from cinetidy.plans import akas, cleaning, dump, quality, ratings, stats, titles
from cinetidy.plans.schemas import CATALOG_TABLES, CLEAN_SCHEMAS, RAW_SCHEMAS
from cinetidy.sources import storage
from cinetidy.sources.tables import table_path
from cinetidy.sources.tsv import read_cleaned, write_tsv

ROWS = {
    "title_basics": [("tt1", "movie", "A", "A", 0, 2000, None, 90, "Drama"), ("tt2", "short", "B", "b", 1, None, None, None, None)],
    "title_akas": [("tt1", 1, "A", "US", "en", None, None, 1), ("tt1", 2, "B", "US", None, None, None, 0), ("tt2", 1, "C", "FR", "fr", None, None, 0)],
    "title_principals": [("tt1", 1, "nm1", "actor", None, '["X"]'), ("tt1", 1, "nm1", "actor", None, '["X"]'), ("tt9", 1, "nm9", "self", None, None)],
    "name_basics": [("nm1", "Ann\nLee \\N", None, None, "actor", None), ("nm1", "Ann\nLee \\N", None, None, "actor", None)],
    "title_episode": [("tt2", None, 1, 1)],
    "title_ratings": [("tt1", 7.5, 10)],
    "title_crew": [("tt1", None, None)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_orphans_have_a_row_for_every_link(spark, tables):
    got = {r["link"]: (r["n_refs"], r["n_missing"], r["n_distinct_missing"]) for r in quality.orphan_references(spark, tables).collect()}
    assert set(got) == {link for link, *_ in quality.REFERENCES}
    assert sorted(got.values())[0] == (0, 0, 0)
    assert (3, 1, 1) in got.values()


def test_duplicate_keys(spark, tables):
    got = {r["table_name"]: tuple(r)[1:] for r in quality.duplicate_key_report(spark, tables).collect()}
    assert got["title_principals"] == (3, 0, 2, 1, 1)
    assert got["title_basics"] == (2, 0, 2, 0, 0)


def test_text_columns(spark, tables):
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in stats.describe_text_columns(spark, tables).collect()}
    assert got["title_basics", "originalTitle"] == (2, "A", "b")
    assert got["title_crew", "writers"] == (0, None, None)


def test_column_completeness(spark, tables):
    got = {(r["table_name"], r["column_name"]): r["n_non_null"] for r in quality.cleaned_column_completeness(spark, tables).collect()}
    assert got["title_akas", "language"] == 3 and got["title_crew", "writers"] == 0


def test_season_gaps(spark):
    seen = [("s", 1, 3), ("s", 1, 3), ("s", 1, 4), ("s", 1, 9), ("s", 2, 1), ("s", -1, 5), (None, 1, 7), ("t", 0, 2147483647)]
    df = spark.createDataFrame(seen, "parent_tconst string, season_number int, episode_number int")
    assert rows(titles.series_season_gaps_df(df)) == [
        ("s", 1, 1, 2, 2, 9), ("s", 1, 5, 8, 4, 9), ("t", 0, 1, 2147483646, 2147483646, 2147483647),
    ]


def test_fixpoint_needs_several_rounds(spark):
    """Every fill makes the votes that the next one needs."""
    pairs = [("A", "x"), ("B", None), (None, "x"), ("B", "y"), (None, "y"), ("C", None)]
    base = spark.createDataFrame([("t", i, "n", r, g, True) for i, (r, g) in enumerate(pairs)], CLEAN_SCHEMAS["title_akas"])
    got = {r["ordering"]: (r["region"], r["language"]) for r in akas.impute_fixpoint_df(base).collect()}
    assert got == {0: ("A", "x"), 1: ("B", "y"), 2: ("A", "x"), 3: ("B", "y"), 4: ("B", "y"), 5: ("C", None)}


def test_join_back_repair_rows(spark):
    data = [("t", 1, "a", "R", "x", True), ("t", 2, "b", "R", None, True), ("t", 2, "c", "R", None, False), (None, 3, "d", "R", None, True)]
    base = spark.createDataFrame(data, CLEAN_SCHEMAS["title_akas"])
    got = [(r[1], r[2], r[4]) for r in rows(akas.join_back_language_repair_df(base))]
    assert got == [(1, "a", "x"), (2, "b", "x"), (2, "b", "x"), (2, "c", "x"), (2, "c", "x")]


def test_saved_text_survives(spark, scratch):
    values = ["a\nb", "\\N", "\\", "\\n", "\\\\n\r\n", 'q"u\tote"', " ", "", None, "\\\"", "tail\\"]
    df = spark.createDataFrame([(str(i), v, ["x"], ["y\\", "z\n"]) for i, v in enumerate(values)], CLEAN_SCHEMAS["name_basics"])
    path = os.path.join(scratch, "saved")
    write_tsv(df, path, ["primary_profession", "known_for_titles"])
    assert rows(read_cleaned(spark, path, CLEAN_SCHEMAS["name_basics"])) == rows(df)


@pytest.mark.parametrize("name", CATALOG_TABLES)
def test_cleaned_tables_are_saved_once_and_rebuilt_if_incomplete(spark, tables, scratch, name):
    clean = getattr(cleaning, f"clean_{name}")
    folder = os.path.join(scratch, name)
    os.makedirs(os.path.join(folder, "v-0-unfinished"))
    first = clean(spark, tables, scratch)
    assert rows(first) == rows(cleaning.cleaned(spark, tables, name)) != []
    saved = storage.list_dirs(spark, folder)
    assert len(saved) == 2
    assert rows(clean(spark, tables, scratch)) == rows(first)
    assert storage.list_dirs(spark, folder) == saved


def test_dump_lines_are_parted(spark, scratch):
    header, good = "\t".join("abcdefghi"), "tt1\tmovie\tA\tA\t0\t2000\t\\N\t90\tDrama"
    lines = [("f", 1, header), ("f", 2, good), ("f", 3, good.replace("\t0\t", "\t7\t")), ("f", 4, "tt2\tx")]
    spark.createDataFrame(lines, RAW_SCHEMAS["basics_lines"]).write.parquet(table_path(scratch, "basics_lines"))
    problems = dump.validate_basics_dump(spark, scratch, f"{scratch}/out")
    assert rows(problems) == [("f", 3, "bad_flag"), ("f", 4, "field_count")]
    assert spark.read.parquet(f"{scratch}/out/good").count() == 1
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == [3, 4]


def test_merging_the_same_updates_again_changes_nothing(spark, data_root, scratch):
    from cinetidy.sources.tables import read_raw

    updates = read_raw(spark, f"{data_root}/sf0.001", "rating_updates")
    base = cleaning.cleaned(spark, f"{data_root}/sf0.001", "title_ratings")
    once = rows(ratings.upsert_ratings(spark, f"{scratch}/ratings", base, updates))
    assert once and rows(ratings.upsert_ratings(spark, f"{scratch}/ratings", base, updates)) == once
