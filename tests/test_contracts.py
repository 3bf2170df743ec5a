"""Contract tests: names, storage round trips, reuse, imputation laws, profiling
edge cases, quantiles against brute force, and plan shapes. Small inputs here are
made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cinetidy.functions.names import snake_case, snake_case_all
from cinetidy.operators.groups import dedupe, group_mode
from cinetidy.operators.missing import impute_by_group_mode
from cinetidy.operators.profiling import approx_quartiles, completeness, exact_quantiles
from cinetidy.plans import akas, cleaning, dump, people, stats
from cinetidy.plans.catalog import build_catalog_to, load_catalog, resume_catalog_to
from cinetidy.plans.cleaning import akas_base
from cinetidy.plans.schemas import CATALOG_TABLES
from cinetidy.sources import storage
from cinetidy.sources.tables import read_raw
from cinetidy.sources.tsv import load_or_build, read_cleaned, write_tsv


def test_snake_case_rule():
    names = ["isOriginalTitle", "top10List", "HTTPCode", "titleID", "tconst", "titleId"]
    assert [snake_case(n) for n in names] == [
        "is_original_title", "top10_list", "httpcode", "title_id", "tconst", "title_id"]
    assert all(snake_case(snake_case(n)) == snake_case(n) for n in names)


def test_snake_case_collision_names_both():
    with pytest.raises(ValueError, match="aB.*a_b|a_b.*aB"):
        snake_case_all(["aB", "a_b"])


def test_tsv_round_trip_keeps_values(spark, scratch):
    schema = "s STRING, n INT, xs ARRAY<STRING>"
    rows = [(None, 1, ["a", "b"]), ("", None, [""]), (" pad ", 3, None),
            ('q"uote', 4, ["x", " y", ""]), ("t\tab", 5, ["not stated"])]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "t")
    write_tsv(df, path, ["xs"])
    assert storage.is_complete(spark, path)
    back = read_cleaned(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_load_or_build_reuses_complete_copy(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k STRING, v INT")
    calls = []

    def build():
        calls.append(1)
        return df

    first, reused1 = load_or_build(spark, os.path.join(scratch, "t"), df.schema, build)
    second, reused2 = load_or_build(spark, os.path.join(scratch, "t"), df.schema, build)
    assert (reused1, reused2) == (False, True) and len(calls) == 1
    assert first.collect() == second.collect()


def test_incomplete_folder_is_rebuilt(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k STRING, v INT")
    table = os.path.join(scratch, "t")
    partial = storage.new_version_path(table)
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.csv"), "w") as fh:
        fh.write("k\tv\nstale\t9\n")
    out, reused = load_or_build(spark, table, df.schema, lambda: df)
    assert not reused and [tuple(r) for r in out.collect()] == [("a", 1)]
    assert os.path.exists(os.path.join(partial, "part-00000.csv"))


def test_catalog_fails_before_writing_when_input_missing(spark, scratch):
    data = os.path.join(scratch, "raw")
    out = os.path.join(scratch, "out")
    os.makedirs(data)
    with pytest.raises(FileNotFoundError):
        load_catalog(spark, data, out)
    assert not os.path.exists(out)


def test_catalog_build_then_resume(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "out")
    built = {r["table_name"]: r for r in build_catalog_to(spark, data, out).collect()}
    for name in CATALOG_TABLES:
        assert built[name]["rows_out"] == cleaning.cleaned(spark, data, name).count()
    resumed = {r["table_name"]: r for r in resume_catalog_to(spark, data, out).collect()}
    assert all(r["reused"] for r in resumed.values())
    saved = load_catalog(spark, data, out)["name_basics"].clean
    fresh = cleaning.cleaned(spark, data, "name_basics")
    assert saved.exceptAll(fresh).count() == 0 and fresh.exceptAll(saved).count() == 0


def test_impute_rows_stand_alone(spark):
    rows = [("t1", 1, "US", "en"), ("t1", 1, "US", None), ("t1", 1, "US", None),
            ("t2", None, "US", None), ("t3", 2, None, None), ("t4", 3, "FR", "fr"),
            ("t5", 4, "FR", "de"), ("t6", 5, "FR", None)]
    df = spark.createDataFrame(rows, "title_id STRING, ordering INT, region STRING, language STRING")
    out = impute_by_group_mode(df, ["region"], "language")
    got = sorted(map(tuple, out.collect()), key=repr)
    want = sorted([("t1", 1, "US", "en")] * 3 + [("t2", None, "US", "en"), ("t3", 2, None, None),
                  ("t4", 3, "FR", "fr"), ("t5", 4, "FR", "de"), ("t6", 5, "FR", "de")], key=repr)
    assert got == want


def test_join_back_formulation_multiplies_repeated_keys(spark):
    rows = [("t1", 1, "x", "US", "en", True), ("t1", 2, "y", "US", None, False),
            ("t1", 2, "z", "US", None, False), ("t2", None, "w", "US", None, False)]
    base = spark.createDataFrame(
        rows, "title_id STRING, ordering INT, title STRING, region STRING, language STRING, "
              "is_original_title BOOLEAN")
    parity = akas.join_back_language_repair_df(base)
    assert parity.count() == 1 + 4
    assert impute_by_group_mode(base, ["region"], "language").count() == 4


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_mode_and_dedupe_ignore_partitioning(spark, data_root, parts):
    raw = read_raw(spark, f"{data_root}/odd", "title_akas").repartition(parts)
    base = akas_base(raw)
    modes = sorted(map(tuple, group_mode(base, ["region"], "language").collect()), key=repr)
    ref = sorted(map(tuple, group_mode(akas_base(read_raw(spark, f"{data_root}/odd", "title_akas")),
                                        ["region"], "language").collect()), key=repr)
    assert modes == ref
    credits = read_raw(spark, f"{data_root}/odd", "title_principals").repartition(parts)
    order = [F.col(c).asc_nulls_first() for c in ("nconst", "category", "job", "characters")]
    once = dedupe(credits, ["tconst", "ordering"], order)
    again = dedupe(credits.repartition(parts + 2), ["tconst", "ordering"], order)
    assert once.exceptAll(again).count() == 0


def test_completeness_of_empty_table(spark):
    empty = spark.createDataFrame([], "a INT, b STRING")
    rows = completeness(empty, "e").collect()
    assert [(r["column_name"], r["n_rows"], r["n_non_null"], r["pct_non_null"]) for r in rows] == [
        ("a", 0, 0, None), ("b", 0, 0, None)]


def _brute_quantile(values, p):
    s = sorted(values)
    n = len(s)
    for v in s:
        if sum(1 for x in s if x <= v) >= p * n:
            return v


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(11)
    groups = {"few": [rng.choice([1.0, 2.0, 2.0, 5.0]) for _ in range(37)],
              "many": [rng.uniform(-1e6, 1e6) for _ in range(3001)],
              "one": [4.5],
              "ties": [7.0] * 10 + [8.0] * 10}
    rows = [(g, v) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r["g"]: (r["p25"], r["p50"], r["p75"]) for r in exact_quantiles(df, ["g"], accuracy=200).collect()}
    for g, vals in groups.items():
        assert got[g] == tuple(_brute_quantile(vals, p) for p in (0.25, 0.5, 0.75)), g


def test_approx_quartiles_rank_error(spark, data_root):
    values = stats._values(spark, f"{data_root}/sf0.01")
    approx = approx_quartiles(values, ["table_name", "column_name"]).collect()
    local = {}
    for r in values.collect():
        local.setdefault((r["table_name"], r["column_name"]), []).append(r["v"])
    for r in approx:
        vals = sorted(local[(r["table_name"], r["column_name"])])
        n = len(vals)
        for p, q in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            positions = [i + 1 for i, v in enumerate(vals) if v == q]
            assert positions and min(abs(pos - p * n) for pos in positions) <= 0.001 * n + 1


def test_approx_distinct_people_within_bound(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = {r["category"]: r for r in people.approx_distinct_people_per_category(spark, d).collect()}
    credits = read_raw(spark, d, "title_principals")
    exact = credits.groupBy("category").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("nconst").alias("p"))
    for r in exact.collect():
        a = approx[r["category"]]
        assert a["n_credits"] == r["n"]
        assert abs(a["approx_people"] - r["p"]) <= (5 if r["p"] < 100 else 0.05 * r["p"])


def test_fixpoint_alternates_until_stable(spark):
    rows = [("a", 1, "t", "R1", "xx", True), ("b", 1, "t", None, "xx", True),
            ("c", 1, "t", "R2", None, True), ("d", 1, "t", "R2", None, True),
            ("e", 1, "t", None, "yy", True), ("f", 1, "t", "R3", "yy", True)]
    base = spark.createDataFrame(
        rows, "title_id STRING, ordering INT, title STRING, region STRING, language STRING, "
              "is_original_title BOOLEAN")
    out = {r["title_id"]: r for r in akas.impute_fixpoint_df(base).collect()}
    assert (out["b"]["region"], out["e"]["region"]) == ("R1", "R3")
    assert out["c"]["language"] is None and out["d"]["language"] is None
    assert {r["rounds"] for r in out.values()} == {2}


def test_quoted_parse_agrees_where_no_quotes(spark, data_root):
    lines = read_raw(spark, f"{data_root}/sf0.01", "basics_lines")
    quoted = dump.parse_dump_lines(lines, quoted=True)
    plain = dump.parse_dump_lines(lines, quoted=False)
    no_quote = lines.where(~F.col("line").contains('"')).select("file", "line_no")
    a = quoted.join(no_quote, ["file", "line_no"])
    b = plain.join(no_quote, ["file", "line_no"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    keys = ["file", "line_no", "tconst", "titleType"]
    assert quoted.select(keys).exceptAll(plain.select(keys)).count() == 0


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", [t for t in CATALOG_TABLES if t != "title_akas"])
def test_row_wise_pipelines_do_not_shuffle(spark, data_root, table):
    plan = _physical(cleaning.cleaned(spark, f"{data_root}/sf0.001", table))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_language_repair_joins_map_side(spark, data_root):
    plan = _physical(cleaning.cleaned(spark, f"{data_root}/sf0.001", "title_akas"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_skew_split_join_equals_plain_join(spark):
    from cinetidy.operators.groups import skew_split_join

    left = spark.createDataFrame(
        [("hot", i) for i in range(50)] + [("warm", 1), ("cold", 2), (None, 3), ("gone", 4)],
        "k STRING, v INT")
    right = spark.createDataFrame([("hot", "H"), ("warm", "W"), ("cold", "C")], "k STRING, name STRING")
    for how in ("left", "inner"):
        split = skew_split_join(left, right, ["k"], how, min_share=0.1)
        plain = left.join(right, ["k"], how)
        assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_skewed_counts_aggregate_before_shuffling(spark, data_root):
    plan = _physical(people.person_credit_counts(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan and "EvalPython" not in plan


def test_top_values_are_limited_per_task(spark, data_root):
    from cinetidy.plans import quality

    plan = quality.top_key_shares(spark, f"{data_root}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
