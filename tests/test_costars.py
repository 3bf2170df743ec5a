"""Co-star distances against a plain breadth-first search."""

from collections import defaultdict

import pytest

from cinetidy.plans.people import costar_distance_df

SCHEMA = "nconst string, tconst string, category string"


def plain_distances(rows):
    casts, titles = defaultdict(set), defaultdict(set)
    for person, title, category in rows:
        if category in ("actor", "actress"):
            casts[title].add(person)
            titles[person].add(title)
    found = {min(titles, key=lambda p: (-len(titles[p]), p)): 0} if titles else {}
    for person in (queue := list(found)):
        for other in sorted({o for t in titles[person] for o in casts[t]} - set(found)):
            found[other] = found[person] + 1
            queue.append(other)
    return {person: found.get(person) for person in titles}


@pytest.mark.parametrize("case", ["chain", "ties", "none"])
def test_costar_distance(spark, case):
    chain = [(f"nm{i + k}", f"tt{i}", "actor") for i in range(6) for k in (0, 1)]
    rows = {
        "chain": chain + chain[:3] + [("nm0", "tt90", "actress"), ("nm0", "tt91", "actor"), ("nm50", "tt92", "actor"), ("nm60", "tt0", "writer")],
        "ties": [("b", "t1", "actor"), ("a", "t2", "actor"), ("c", "t2", "self")],
        "none": [("a", "t1", "writer")],
    }[case]
    got = costar_distance_df(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len({r["nconst"] for r in got})
    assert {r["nconst"]: r["distance"] for r in got} == plain_distances(rows)
