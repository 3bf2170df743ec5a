"""The title language model: every row without a language gets a prediction, and on
held-out rows with a known language it beats always guessing the most common one."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cinetidy.plans import language_model
from cinetidy.plans.cleaning import akas_base
from cinetidy.plans.language_model import heldout_accuracy, learn_language_from_titles
from cinetidy.sources.tables import read_raw


def test_predicts_every_missing_language(spark, data_root):
    d = f"{data_root}/sf0.01"
    base = akas_base(read_raw(spark, d, "title_akas"))
    out = learn_language_from_titles(spark, d)
    assert out.count() == base.where(F.col("language").isNull()).count()
    assert out.where(F.col("predicted_language").isNull()).count() == 0


def test_beats_majority_on_heldout_rows(spark, data_root):
    base = akas_base(read_raw(spark, f"{data_root}/sf0.01", "title_akas"))
    row = heldout_accuracy(base.where(F.col("language").isNotNull())).first()
    assert row["n_heldout"] > 0
    assert row["accuracy"] >= row["majority_rate"]


def test_accuracy_by_region(spark, data_root):
    """Text alone beats guessing in regions the model never saw; the rates are plain counts."""
    titles = spark.read.parquet(f"{data_root}/sf0.01/localised_titles.parquet")
    rows = language_model.language_accuracy_by_region_df(titles).collect()
    known = [r for r in titles.collect() if None not in (r["isOriginalTitle"], r["region"], r["language"])]
    by_region = defaultdict(Counter)
    for r in known:
        by_region[r["region"]][r["language"]] += 1
    everywhere = sum(by_region.values(), Counter())
    want = {}
    for region, own in by_region.items():
        for held_out, pool in (("title", own), ("region", everywhere - own)):
            guess = min(pool, key=lambda code: (-pool[code], code), default=None)
            want[region, held_out] = (own.total(), guess, own[guess] / own.total())
    assert {(r["region"], r["held_out"]): (r["n_rows"], r["majority_language"], r["majority_rate"]) for r in rows} == want
    unseen = [r for r in rows if r["held_out"] == "region"]
    gain = sum((r["accuracy"] - r["majority_rate"]) * r["n_rows"] for r in unseen) / len(known)
    assert gain >= 0.2


def test_accuracy_without_anything_to_learn_from(spark):
    schema = "titleId string, title string, region string, language string, isOriginalTitle int"
    one = spark.createDataFrame([("t1", "a house", "XA", "en", 0), ("t2", "x", None, "en", 0)], schema)
    rows = {r["held_out"]: tuple(r)[2:] for r in language_model.language_accuracy_by_region_df(one).collect()}
    assert rows == {"title": (1, 0.0, "en", 1.0), "region": (1, 0.0, None, 0.0)}
    assert language_model.language_accuracy_by_region_df(one.limit(0)).count() == 0
