"""Learning a title's language from its text and region, for rows no region can fill.

Group-mode repair cannot help a region that has no donor rows. This job trains a
multinomial naive Bayes model with Spark MLlib on localised titles whose language
is known: features are hashed character trigrams of the lowercased title plus the
region as a token. Training is a distributed aggregation of per-language feature
counts, so it scales with the table; prediction is a row-wise map.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.plans.cleaning import akas_base
from cinetidy.session import shared_dir
from cinetidy.sources.tables import read_raw

NUM_FEATURES = 1 << 16
# Counts added to every feature. Most of the many features never occur in a language, so
# larger values drown the evidence of the rarer languages.
SMOOTHING = 0.001


def title_tokens(title: Column, region: Column) -> Column:
    """Character trigrams of the padded, lowercased title, plus a region token."""
    padded = F.concat(F.lit("  "), F.lower(title), F.lit("  "))
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))),
        lambda i: F.substring(padded, i, 3),
    )
    region_token = F.concat(F.lit("region="), F.coalesce(region, F.lit("?")))
    return F.concat(grams, F.array(region_token))


def _featured(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", title_tokens(F.col("title"), F.col("region")))


def fit_language_model(donors: DataFrame, smoothing: float = SMOOTHING) -> tuple[PipelineModel, list[str]]:
    """Fit the model on rows with a known language; returns it with its label list."""
    indexer = StringIndexer(inputCol="language", outputCol="label", handleInvalid="skip").fit(donors)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial")
    model = Pipeline(stages=[tf, nb]).fit(_featured(indexer.transform(donors)))
    return model, list(indexer.labels)


def predict_languages(model: PipelineModel, labels: list[str], rows: DataFrame) -> DataFrame:
    """Add ``predicted_language`` and its posterior ``confidence`` to each row."""
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_language", labels=labels)
    scored = to_text.transform(model.transform(_featured(rows)))
    return scored.withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    ).drop("tokens", "features", "rawPrediction", "probability", "prediction")


def heldout_accuracy(donors: DataFrame, seed: int = 7, train_share: float = 0.8) -> DataFrame:
    """Accuracy on donors held out from training, next to the rate of always
    guessing the training set's most common language."""
    train, test = donors.randomSplit([train_share, 1 - train_share], seed=seed)
    model, labels = fit_language_model(train)
    majority = labels[0]
    scored = predict_languages(model, labels, test)
    return scored.agg(
        F.count(F.lit(1)).alias("n_heldout"),
        F.avg((F.col("predicted_language") == F.col("language")).cast("double")).alias("accuracy"),
        F.avg((F.col("language") == F.lit(majority)).cast("double")).alias("majority_rate"),
    )


def _right_predictions(donors: DataFrame, fold: str, n_folds: int) -> DataFrame:
    """Right predictions per region, each by a model that learned from the other folds.

    Only the title's text is used. A fold without anything to learn from has none."""
    text_only = donors.withColumnRenamed("region", "own_region").withColumn("region", F.lit(None).cast("string"))
    right = donors.limit(0).select(F.col("region").alias("own_region"), F.lit(0).cast("long").alias("n_right"))
    for k in range(n_folds):
        train, test = text_only.where(F.col(fold) != k), text_only.where(F.col(fold) == k)
        if train.isEmpty() or test.isEmpty():
            continue
        scored = predict_languages(*fit_language_model(train), test)
        hits = F.count_if(F.col("predicted_language") == F.col("language")).alias("n_right")
        # Counted at once, so that only one model is in memory at a time.
        right = right.union(scored.groupBy("own_region").agg(hits).checkpoint())
    return right.groupBy(F.col("own_region").alias("region")).agg(F.sum("n_right").alias("n_right"))


def language_accuracy_by_region_df(titles: DataFrame, n_folds: int = 3) -> DataFrame:
    """How often a title's text alone gives its language away, per region.

    Each language is predicted twice: by a model that knows no row of the same title, and
    by one that knows no row of the same region, as for regions without any known
    language. Beside each stands the rate of always guessing the commonest language: the
    region's own, or that of all other regions together.
    """
    donors = titles.where("isOriginalTitle IS NOT NULL AND region IS NOT NULL AND language IS NOT NULL")
    shared_dir(donors.sparkSession)
    counts = donors.groupBy("region", "language").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # Regions are dealt out in turn, so two regions are never left in one fold together
    # with nothing to learn from.
    turns = [r["region"] for r in counts.select("region").distinct().orderBy("region").collect()]
    region_fold = F.array_position(F.lit(turns), F.col("region")) % n_folds
    donors = donors.select(
        "title", "region", "language",
        F.pmod(F.xxhash64("titleId"), F.lit(n_folds)).alias("title_fold"), region_fold.alias("region_fold"),
    ).checkpoint()

    total = counts.groupBy("language").agg(F.sum("n").alias("n")).agg(F.collect_list(F.struct("language", "n"))).scalar()
    regions = counts.groupBy("region").agg(
        F.sum("n").alias("n_rows"), F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias("own")
    ).withColumn("total", total)
    own_of = lambda language: F.coalesce(F.col("own")[language], F.lit(0))
    # The smallest entry has the highest count and, among equals, the smallest code.
    inside = F.array_min(F.transform(F.map_entries("own"), lambda e: F.struct((-e["value"]).alias("n"), e["key"].alias("language"))))
    others = F.transform("total", lambda t: F.struct((own_of(t["language"]) - t["n"]).alias("n"), t["language"].alias("language")))
    outside = F.array_min(F.filter(others, lambda o: o["n"] < 0))

    def report(held_out: str, guess: Column) -> DataFrame:
        right = _right_predictions(donors, f"{held_out}_fold", n_folds)
        rows = regions.withColumn("majority_language", guess["language"]).join(right, "region", "left")
        known = F.when(F.col("majority_language").isNotNull(), own_of(F.col("majority_language")))
        return rows.select(
            "region", F.lit(held_out).alias("held_out"), "n_rows",
            (F.coalesce("n_right", F.lit(0)) / F.col("n_rows")).alias("accuracy"), "majority_language",
            (F.coalesce(known, F.lit(0)) / F.col("n_rows")).alias("majority_rate"),
        )

    return report("title", inside).union(report("region", outside))


def language_accuracy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_accuracy_by_region_df(read_raw(spark, data_dir, "localised_titles"))


def learn_language_from_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages for every localised title that lacks one.

    Trained on all base rows with a language; covers recipients whose region has no
    donors as well as those the group-mode repair would fill.
    """
    base = akas_base(read_raw(spark, data_dir, "title_akas"))
    donors = base.where(F.col("language").isNotNull())
    model, labels = fit_language_model(donors)
    recipients = base.where(F.col("language").isNull()).drop("language")
    return predict_languages(model, labels, recipients).select(
        "title_id", "ordering", "title", "region", "predicted_language", "confidence"
    )
