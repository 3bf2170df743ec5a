"""The catalogue from dump files, its Parquet copies, and its refresh after new data."""

import os
import time

import pytest
from helpers import norm_rows, spark_rows

from cinetidy.plans import catalog
from cinetidy.plans.cleaning import cleaned
from cinetidy.plans.schemas import CATALOG_TABLES, RAW_SCHEMAS


def write_dumps(folder: str, lines: dict[str, list[str]]) -> None:
    for name, file in catalog.DUMP_FILES.items():
        header = "\t".join(RAW_SCHEMAS[name].fieldNames())
        with open(os.path.join(folder, file), "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in [header, *lines.get(name, [])]))


def test_dump_fields_are_taken_as_they_stand(spark, scratch):
    """The lines are made up: an unclosed quote, a backslash, outer spaces, empty fields."""
    rows = [
        'tt1\tmovie\t"Open quote\t back\\slash \t1\t1999\t\\N\t90\tDrama,Comedy',
        "tt2\tshort\t\t#\t7\t\\N\t\\N\tx\t",
    ]
    write_dumps(scratch, {"title_basics": rows})
    tables = catalog.load_catalog_from_dumps(spark, scratch, os.path.join(scratch, "out"))
    assert sorted(spark_rows(tables["title_basics"].clean)) == [
        ("tt1", "movie", '"Open quote', " back\\slash ", True, 1999, 90, ["Drama", "Comedy"]),
        ("tt2", "short", None, "#", None, None, None, None),
    ]
    report = catalog.build_catalog_from_dumps_to(spark, scratch, os.path.join(scratch, "out")).collect()
    counts = {r["file_name"]: (r["rows_in"], r["rows_out"]) for r in report}
    assert counts == {file: (2, 2) if file == "title.basics.tsv" else (0, 0) for file in catalog.DUMP_FILES.values()}


def test_missing_dump_file_fails_before_any_write(spark, scratch):
    out = os.path.join(scratch, "out")
    with pytest.raises(FileNotFoundError):
        catalog.load_catalog_from_dumps(spark, scratch, out)
    assert not os.path.exists(out)


def test_parquet_copies_hold_the_cleaned_rows(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    facts = catalog.cleaned_catalog_parquet(spark, data_dir, scratch).collect()
    for name in CATALOG_TABLES:
        want = cleaned(spark, data_dir, name)
        rows = spark_rows(want)
        assert norm_rows(spark_rows(catalog.read_parquet_copy(spark, scratch, name))) == norm_rows(rows)
        filled = [sum(r[i] is not None for r in rows) for i in range(len(want.columns))]
        got = sorted(tuple(r)[1:] for r in facts if r["table_name"] == name)
        assert got == [(i + 1, c, kind, len(rows), filled[i]) for i, (c, kind) in enumerate(want.dtypes)]


def test_refresh_rebuilds_only_what_changed(spark, data_root, scratch):
    data_dir, out = f"{data_root}/sf0.001", os.path.join(scratch, "out")
    catalog.load_catalog(spark, data_dir, out)
    newer = os.path.join(scratch, "newer.parquet")
    time.sleep(0.01)
    spark.createDataFrame([("tt1", 5.0, 10)], RAW_SCHEMAS["title_ratings"]).write.parquet(newer)
    report = catalog.refresh_catalog_to(spark, data_dir, out, {"title_ratings": newer}).collect()
    assert [(r["table_name"], r["rows_out"]) for r in report if r["rebuilt"]] == [("title_ratings", 1)]
    again = catalog.refresh_catalog_to(spark, data_dir, out, {"title_ratings": newer}).collect()
    assert not any(r["rebuilt"] for r in again)
