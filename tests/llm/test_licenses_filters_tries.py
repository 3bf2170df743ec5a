"""License scans, the filter audit and tries of conversations against plain restatements."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinetidy.llm import filter_audit, license_scan, prefix_trie
from cinetidy.llm.shared import running

DOCS = "doc_id long, text string, lang string, places string, n_words long, cell string"


def places(spark, *texts):
    df = spark.createDataFrame([(i, t, "en", None, 0, "clash") for i, t in enumerate(texts)], DOCS)
    rows = {r["doc_id"]: r for r in license_scan.scanned(df).collect()}
    return [(rows[i]["n_words"], [(p["label"], p["start"], -p["minus_end"]) for p in rows[i]["places"]]) for i in range(len(texts))]


def test_running(spark):
    pick = random.Random(1)
    for n in (0, 1, 2, 7, 64, 100):
        values = [pick.choice([None, 1, 5, -3]) for _ in range(n)]
        got = spark.createDataFrame([(values,)], "v array<int>").select(running(F.col("v"), lambda a, b: a + b)).first()[0]
        assert [x or 0 for x in got] == list(itertools.accumulate(x or 0 for x in values))


def test_longer_places_suppress_those_inside(spark):
    got = places(
        spark,
        "GNU Lesser General Public License, version 3 or later",
        "Under the Apache License, Version 2.0; CC-BY-SA 4.0 and GPLv2. Apache is a town, mit is a word.",
        "ALL RIGHTS RESERVED All  rights\nreserved, all rights reserve",
        None, "", " ?! ", "GrößeKc by", "cc by cc by",
    )
    assert got == [
        (9, [("lgpl-3.0", 0, 9), ("gpl", 2, 5)]),
        (22, [("apache-2.0", 2, 7), ("cc-by-sa-4.0", 7, 12), ("cc-by", 7, 9), ("gpl-2.0", 13, 14)]),
        (9, [("reserved", 0, 3), ("reserved", 3, 6)]),
        (0, []), (0, []), (0, []), (2, []), (4, [("cc-by", 0, 2), ("cc-by", 2, 4)]),
    ]


def test_every_rule_holds_its_keyword_and_can_match():
    for rule in (*license_scan.ALWAYS, *license_scan.DEFAULT_RULES):
        assert rule.keyword in rule.pattern
        re.compile(rule.pattern)


def test_long_text_with_many_places(spark):
    ((n_words, found),) = places(spark, "all rights reserved " * 20_000)
    assert n_words == 60_000 and found == [("reserved", i, i + 3) for i in range(0, 60_000, 3)]


def plain_audit(docs, labels):
    counted, first = Counter(), {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)), first[text] < doc_id,
        )
        counted[lang or "", "".join(itertools.compress("ABCDE", failed)), *labels.get(doc_id, (False, False))] += 1
    return counted


def audited_docs():
    pick = random.Random(4)
    texts = [" ".join(f"{w}{pick.randrange(k)}" for w in ["é", "b", "C"] * n) for n, k in ((5, 9), (80, 400), (90, 3))]
    texts += [None, "", "a b # c", texts[1] + " A|B", texts[1].upper()]
    ids = pick.sample(range(10_000), 300)
    return [(i, pick.choice(texts), pick.choice(["en", "de", None])) for i in ids]


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_counters_in_any_order_of_files(spark, scratch, files_per_batch):
    docs = audited_docs()
    marks = {i: (i % 2 == 0, i % 5 == 0) for i, _, _ in docs[:200]}
    labels = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in marks.items()], "doc_id long, quality int, toxic int")
    for part in range(3):
        rows = [(*row, None, 0, "clash") for row in docs[part * 100 : part * 100 + 100]]
        spark.createDataFrame(rows, DOCS).coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
        if part != 1:  # a second run goes on with the new files
            filter_audit.count_documents(spark, f"{scratch}/docs", labels, f"{scratch}/run", files_per_batch)
    counted = filter_audit.counters(spark, f"{scratch}/run")
    plain = plain_audit(docs, marks)
    assert {tuple(r)[:-1]: r["n"] for r in counted.collect()} == plain

    report = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.interactions(counted).collect()}
    assert len(report) == 3 * 120 * 5
    for (part, order, step), r in report.items():
        done, letter, own = order[: step - 1], order[step - 1], [(f, g, t, n) for (p, f, g, t), n in plain.items() if p == part]
        here = [x for x in own if letter in x[0] and not set(x[0]) & set(done)]
        assert r["removed"] == sum(x[3] for x in here)
        assert r["kept"] == sum(x[3] for x in own if not set(x[0]) & set(order[:step]))
        assert r["redundant"] == sum(x[3] for x in own if letter in x[0]) - r["removed"]
        assert r["unique_fails"] == sum(x[3] for x in own if x[0] == letter)
        assert (r["good_lost"], r["toxic_lost"]) == (sum(x[3] for x in here if x[1]), sum(x[3] for x in here if x[2]))
    for part, letter in itertools.product(["", "de", "en"], "ABCDE"):
        rows = [r for (p, order, step), r in report.items() if p == part and order[step - 1] == letter]
        assert {r["shapley"] for r in rows} == {sum(r["removed"] for r in rows)}


def test_audit_without_documents(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/docs")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    filter_audit.count_documents(spark, f"{scratch}/docs", labels, f"{scratch}/run")
    assert filter_audit.interactions(filter_audit.counters(spark, f"{scratch}/run")).count() == 0


TURNS = "conv_id long, turn long, role string, text string, path string, words long, top int"


def plain_trie(conversations):
    starts = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            starts.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = Counter()
    for start, ids in starts.items():
        below = [s for s in starts if s[: len(start)] == start]
        inner = {s[:-1] for s in starts if s}
        ended = sorted(c for c in ids if len(conversations[c]) == len(start))
        rows[
            min(ids), len(start), min(starts[start[:-1]]) if start else None, len(ids), sum(s[:-1] == start for s in starts if s),
            sum(s not in inner for s in below), sum((len(starts[s]) - 1) * len(s[-1][1].split()) for s in below if s),
            hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest(),
        ] += 1
    return rows


@pytest.mark.parametrize("seed", range(2))
def test_trie_of_conversations(spark, seed):
    """The turns are made up."""
    pick = random.Random(seed)
    conversations = {i: [(pick.choice("ua"), pick.choice(["x", "x y", ""])) for _ in range(pick.randrange(6))] for i in range(70)}
    chain = [("u", "one")] * 40
    conversations |= {100 + i: chain[:i] + [("a", str(i))] * (i % 3) for i in range(40)} | {500: [], 70_000: chain, 140_000: chain}
    rows = [(c, i or None, role, text or None, "x", 1, 2) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "u", "x", None, None, None))
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = prefix_trie.shared_starts(spark.createDataFrame(rows, TURNS).repartition(3), ids)
    assert Counter(map(tuple, got.collect())) == plain_trie(conversations)


def test_trie_without_conversations_and_without_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.shared_starts(empty).count() == 0
    (root,) = prefix_trie.shared_starts(empty, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert tuple(root)[:7] == (3, 0, None, 2, 0, 1, 0)
