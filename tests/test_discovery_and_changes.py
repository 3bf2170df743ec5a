"""Column dependencies and catalogue changes against plain restatements."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cinetidy.plans import changes
from cinetidy.plans.catalog import load_catalog


def plain_dependencies(rows, columns, limit):
    found = []
    for size in range(len(columns)):
        for chosen in combinations(columns, size):
            for dependent in set(columns) - set(chosen):
                if any(d == dependent and set(s) <= set(chosen) for d, s, _ in found):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(repr(row[c]) for c in chosen)][repr(row[dependent])] += 1
                n = sum(g.total() - max(g.values()) for g in groups.values())
                if n <= limit * len(rows):
                    found.append((dependent, chosen, n))
    return sorted(found)


def plain_changes(old, new, n_keys, columns):
    found = {}
    sides = [defaultdict(list), defaultdict(list)]
    for side, rows in zip(sides, (old, new)):
        for row in rows:
            side[row[:n_keys]].append(repr(row))
            side[row[:n_keys], "rows"].append(row)
    for key in {k for side in sides for k in side if len(k) == n_keys and "rows" not in k}:
        a, b = (Counter(side.get(key, [])) for side in sides)
        if a != b:
            rows = [side.get((key, "rows"), []) for side in sides]
            differing = sorted(c for i, c in enumerate(columns) if Counter(repr(r[i]) for r in rows[0]) != Counter(repr(r[i]) for r in rows[1]))
            change = "added" if not a else "removed" if not b else "changed"
            found[key] = (change, a.total(), b.total(), differing if change == "changed" else None)
    return found


def test_changes_of_random_tables(spark):
    pick = random.Random(3)
    schema = "k string, ordering int, v double, w array<string>"

    def table():
        return [
            (pick.choice(["a", "b", None, "c" + str(pick.randrange(40))]), pick.choice([None, 1, 2]), pick.choice([1.0, 2.0, float("nan"), None]), pick.choice([None, [], ["x", None]]))
            for _ in range(150)
        ]

    old = table()
    new = old[:100] + table()[:60] + [("swap", 1, 1.0, []), ("swap", 1, 2.0, None)]
    old += [("swap", 1, 2.0, []), ("swap", 1, 1.0, None)]
    frames = [spark.createDataFrame(rows, schema).repartition(3) for rows in (old, new)]
    got = {(r["k"], r["ordering"]): tuple(r)[2:] for r in changes.changed_rows(*frames, ["k", "ordering"]).collect()}
    assert got == plain_changes(old, new, 2, ["k", "ordering", "v", "w"])
    assert got["swap", 1] == ("changed", 2, 2, [])
    assert changes.changed_rows(frames[0], frames[0], ["k", "ordering"]).count() == 0


def test_changes_of_lists_and_of_tables_with_only_a_key(spark):
    lists = [None, [], [None], [""], ["x"], ["x", None], [None, "x"], ["x", ""], ["xy"], ["x", "y"], ["y", "x"]]
    pairs = [(a, b) for a in lists for b in lists]
    old, new = (spark.createDataFrame([(i, pair[side]) for i, pair in enumerate(pairs)], "k int, w array<string>") for side in (0, 1))
    got = {r["k"]: r["changed_columns"] for r in changes.changed_rows(old, new, ["k"]).collect()}
    assert got == {i: ["w"] for i, (a, b) in enumerate(pairs) if a != b}
    old, new = (spark.createDataFrame([(k,) for k in keys], "k string") for keys in (["a", "b", "b", None], ["b", None, None, "c"]))
    got = {tuple(r) for r in changes.changed_rows(old, new, ["k"]).withColumn("changed_columns", F.array_join("changed_columns", ",")).collect()}
    assert got == {("a", "removed", 1, 0, None), ("b", "changed", 2, 1, "k"), (None, "changed", 1, 2, "k"), ("c", "added", 0, 1, None)}


def test_comparison_moves_a_digest_for_each_column_outside_the_key(spark):
    df = spark.createDataFrame([(1, 2, "x", ["y"])], "k int, ordering int, v string, w array<string>")
    plan = changes.changed_rows(df, df, ["k", "ordering"])._jdf.queryExecution().optimizedPlan()
    aggregate = next(line for line in plan.toString().splitlines() if "Aggregate" in line)
    assert aggregate.count("sum(") == 3  # of v, of w and of whole rows


def test_equal_catalogues_have_no_changes(spark, data_root, scratch):
    load_catalog(spark, f"{data_root}/odd", scratch)
    assert changes.catalog_changes_between(spark, scratch, scratch).count() == 0
    with pytest.raises(FileNotFoundError):
        changes.catalog_changes_between(spark, scratch, f"{scratch}/none")
