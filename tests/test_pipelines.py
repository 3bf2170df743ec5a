"""Hand-written raw dump lines for each cleaning pipeline, read through the TSV
reader, with the cleaned rows expected from them. All rows are made up for the
tests; '|' stands for a tab."""

import os

import pytest

from cinetidy.plans.cleaning import CLEANERS
from cinetidy.plans.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from cinetidy.sources.tsv import read_tsv

CASES = {
    "name_basics": [
        (r"nm1|Ada Vale|1950|\N|actor,writer|tt1,tt2", ("nm1", "Ada Vale", ["actor", "writer"], ["tt1", "tt2"])),
        (r"nm2|Bo Renn|\N|\N|\N|\N", ("nm2", "Bo Renn", ["not stated"], ["not stated"])),
        (r"nm3|\N|abc|\N| editor, actor |tt3", ("nm3", None, ["editor", " actor"], ["tt3"])),
        ("nm4|Zoë Ілько|\\N|\\N||tt1,,tt2,", ("nm4", "Zoë Ілько", ["not stated"], ["tt1", "", "tt2", ""])),
    ],
    "title_akas": [
        (r"tt1|1|A|US|en|dvd|\N|0", ("tt1", 1, "A", "US", "en", False)),
        (r"tt1|2|B|US|en|\N|\N|1", ("tt1", 2, "B", "US", "en", True)),
        (r"tt1|3|C|US|es|\N|\N|2", ("tt1", 3, "C", "US", "es", True)),
        (r"tt1|4|D|US|\N|\N|\N|0", ("tt1", 4, "D", "US", "en", False)),
        (r"tt2|1|E|US|es|\N|\N|\N", None),
        (r"tt2|2|F|US|es|\N|\N|\N", None),
        (r"tt3|1|G|CH|fr|\N|\N|0", ("tt3", 1, "G", "CH", "fr", False)),
        (r"tt3|2|H|CH|de|\N|\N|0", ("tt3", 2, "H", "CH", "de", False)),
        (r"tt3|3|I|CH|\N|\N|\N|0", ("tt3", 3, "I", "CH", "de", False)),
        (r"tt4|1|J|AQ|\N|\N|\N|0", None),
        (r"tt4|2|K|\N|\N|original|\N|1", None),
        (r"tt4|3|L|\N|uk|\N|\N|0", ("tt4", 3, "L", None, "uk", False)),
    ],
    "title_basics": [
        (r"tt1|movie|A|A|0|1999|\N|90|Drama,War", ("tt1", "movie", "A", "A", False, 1999, 90, ["Drama", "War"])),
        (r"tt2|tvSeries|B|B|1|\N|2005|\N|\N", ("tt2", "tvSeries", "B", "B", True, None, None, None)),
        (r"tt3|short|C|C|7|2001|\N|5|Short", ("tt3", "short", "C", "C", None, 2001, 5, ["Short"])),
        ('tt4|tvEpisode|"Open|"Open|0|2019|\\N|\\N|News',
         ("tt4", "tvEpisode", '"Open\t"Open', "0", None, None, None, None)),
    ],
    "title_episode": [
        (r"tt5|tt2|1|3", ("tt5", "tt2", 1, 3)),
        (r"tt6|tt2|\N|\N", ("tt6", "tt2", -1, -1)),
        (r"tt7|\N|0|\N", ("tt7", None, 0, -1)),
    ],
    "title_principals": [
        (r'tt1|1|nm1|actor|\N|["Self"]', ("tt1", 1, "nm1", "actor", ["Self"])),
        (r'tt1|2|nm2|actor|\N|["Kay","Lee"]', ("tt1", 2, "nm2", "actor", ["Kay", "Lee"])),
        (r"""tt1|3|nm3|actor|\N|["Doe, Jo","O'Hara"]""", ("tt1", 3, "nm3", "actor", ["Doe", " Jo", "OHara"])),
        (r"tt1|4|nm4|writer|novel|\N", ("tt1", 4, "nm4", "writer", ["not stated"])),
        (r"tt1|5|nm5|actor|\N|[]", ("tt1", 5, "nm5", "actor", [""])),
    ],
    "title_ratings": [
        (r"tt1|7.5|120", ("tt1", 7.5, 120)),
        (r"tt2|\N|10", None),
        (r"tt3|6.0|many", None),
        (r"tt4|NaN|10", None),
        (r"\N|5.0|3", None),
        (r"tt5|11.5|-2", ("tt5", 11.5, -2)),
    ],
    "title_crew": [
        (r"tt1|nm1,nm2|nm3", ("tt1", ["nm1", "nm2"], ["nm3"])),
        (r"tt2|\N|nm3,nm3", ("tt2", None, ["nm3", "nm3"])),
        (r"tt3|\N|\N", ("tt3", None, None)),
    ],
}


def _write_dump(folder, table, lines):
    path = os.path.join(folder, f"{table}.tsv")
    header = "\t".join(RAW_SCHEMAS[table].fieldNames())
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        for line in lines:
            fh.write(line.replace("|", "\t") + "\n")
    return path


@pytest.mark.parametrize("table", sorted(CASES))
def test_pipeline_rows(spark, scratch, table):
    lines = [line for line, _ in CASES[table]]
    raw = read_tsv(spark, _write_dump(scratch, table, lines), RAW_SCHEMAS[table])
    out = CLEANERS[table](raw)
    assert out.schema.simpleString() == CLEAN_SCHEMAS[table].simpleString()
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    want = sorted((row for _, row in CASES[table] if row is not None), key=repr)
    assert got == want


def test_unquoted_read_keeps_columns(spark, scratch):
    line = 'tt4|tvEpisode|"Open|"Open|0|2019|\\N|\\N|News'
    raw = read_tsv(spark, _write_dump(scratch, "title_basics", [line]), RAW_SCHEMAS["title_basics"], quote="")
    row = CLEANERS["title_basics"](raw).first()
    assert tuple(row) == ("tt4", "tvEpisode", '"Open', '"Open', False, 2019, None, ["News"])
