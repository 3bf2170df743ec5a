"""People entered twice, influence of people, and trailing profiles of the rating feed."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from helpers import diff, duck, duck_rows, norm_rows, spark_rows

from cinetidy.plans import feed_profile, influence, similar_people
from cinetidy.plans.schemas import RAW_SCHEMAS


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_duplicate_people_match_all_pairs(spark, data_root, size):
    folder = f"{data_root}/{size}"
    got = norm_rows(spark_rows(similar_people.possible_duplicate_people(spark, folder)))
    want = norm_rows(duck_rows(duck(folder), similar_people.POSSIBLE_DUPLICATE_PEOPLE_SQL))
    assert got == want, diff(got, want)


def test_names_one_character_apart(spark):
    """Made-up names over three letters, so that many are close."""
    random.seed(4)
    names = sorted({"".join(random.choices("abé", k=random.randint(6, 10))) for _ in range(400)})

    def close(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    long = [n for n in names if len(n) >= 8]
    want = {(a, b) for a in long for b in long if a < b and close(a, b)}
    got = spark_rows(similar_people.similar_names(spark.createDataFrame([(n,) for n in names * 2], "form string")))
    assert len(got) == len(want) and set(got) == want


def test_names_are_not_sent_whole_to_every_executor(spark, capsys):
    """However small the names look, their forms with a character left out are not."""
    names = spark.createDataFrame([("jon smithe",), ("jon smith",)], "form string")
    similar_people.similar_names(names).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def exact_influence(rows):
    people = sorted({p for p, _ in rows})
    cast, titles = defaultdict(set), defaultdict(set)
    for p, t in rows:
        cast[t].add(p)
        titles[p].add(t)
    at = {p: i for i, p in enumerate(people)}
    passed = np.zeros((len(people),) * 2)
    for members in cast.values():
        for p in members:
            for q in members:
                passed[at[p], at[q]] += 1 / len(titles[q]) / len(members)
    solved = np.linalg.solve(np.eye(len(people)) - 0.85 * passed, np.full(len(people), 0.15))
    return {p: (len(titles[p]), solved[at[p]]) for p in people}


def test_influence_solves_its_equation(spark):
    """A busy person, a long chain of people, and one without co-stars."""
    random.seed(5)
    rows = [("busy", f"t{i}") for i in range(60)] + [(f"p{random.randint(0, 80)}", f"t{random.randint(0, 90)}") for _ in range(200)]
    rows += [(f"c{i + k}", f"chain{i}") for i in range(30) for k in (0, 1)] + [("alone", "solo")] * 2
    got = influence.person_influence_df(spark.createDataFrame(rows, "nconst string, tconst string")).collect()
    want = exact_influence(rows)
    assert len(got) == len(want)
    for r in got:
        n_titles, exact = want[r["nconst"]]
        assert r["n_titles"] == n_titles and abs(r["influence"] / exact - 1) < 1e-3
    none = spark.createDataFrame([], "nconst string, tconst string")
    assert influence.person_influence_df(none).count() == 0


def test_influence_settles_in_few_rounds(spark, monkeypatch):
    """Every round goes through all links, so their number decides how long large tables take."""
    rows = [(f"p{i + k}", f"t{i}") for i in range(60) for k in (0, 1)] + [("busy", f"t{i}") for i in (0, 20, 40)]
    credits = spark.createDataFrame(rows, "nconst string, tconst string")
    rounds, group_by = [], type(credits).groupBy
    monkeypatch.setattr(type(credits), "groupBy", lambda df, *by: (by == ("tconst",) and rounds.append(by), group_by(df, *by))[1])
    assert influence.person_influence_df(credits).count() == 62
    assert 0 < len(rounds) <= 18


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_trailing_profiles_match_the_feed(spark, data_root, size):
    folder = f"{data_root}/{size}"
    updates = duck_rows(duck(folder), """
        SELECT DISTINCT tconst, averageRating, numVotes, dumpTime, CAST(dumpTime AS DATE) FROM rating_updates
        WHERE tconst IS NOT NULL AND NOT isnan(averageRating) AND numVotes IS NOT NULL AND dumpTime IS NOT NULL""")
    got = feed_profile.rating_updates_trailing_profile(spark, folder).orderBy("day").collect()
    days = [u[4] for u in updates]
    assert [r["day"] for r in got] == [min(days) + dt.timedelta(i) for i in range((max(days) - min(days)).days + 1)]
    for r in got:
        covered = [u for u in updates if r["day"] - dt.timedelta(29) <= u[4] <= r["day"]]
        titles, votes, n = len({u[0] for u in covered}), sorted(u[2] for u in covered), len(covered)
        assert r["n_updates"] == n and abs(r["approx_titles"] - titles) <= (5 if titles < 100 else 0.05 * titles)
        for share in (0.25, 0.5, 0.75):
            value = r[f"votes_p{int(share * 100)}"]
            places = [i + 1 for i, v in enumerate(votes) if v == value]
            assert (value is None) if n == 0 else min(abs(i - share * n) for i in places) <= 0.01 * n + 1


def test_days_without_updates_and_an_empty_feed(spark):
    at = dt.datetime(2026, 1, 1, 23, 59, 59)
    rows = [("tt1", 5.0, 10, at), ("tt1", 5.0, 10, at), ("tt2", 5.0, 20, at + dt.timedelta(40))]
    schema = RAW_SCHEMAS["rating_updates"]
    got = feed_profile.trailing_profile(feed_profile.daily_summaries(spark.createDataFrame(rows, schema))).orderBy("day").collect()
    assert [r["n_updates"] for r in got] == [1] * 30 + [0] * 10 + [1]
    assert got[35]["votes_p50"] is None and got[40]["votes_p50"] == 20
    assert feed_profile.trailing_profile(feed_profile.daily_summaries(spark.createDataFrame([], schema))).count() == 0
