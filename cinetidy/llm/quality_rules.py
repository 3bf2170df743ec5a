"""Judge documents by length, repetition and how far they stray from their language.

Each language gets two reference histograms from the whole corpus: character classes,
and its most common words with everything else as one entry. Copies of a text count once,
and texts that are too short or too repetitive do not count, so that junk repeated many
times does not become the norm. A document fails if it is
too short, if too many of its words lie in repeated passages, or if one of its own
histograms is too far from the reference by Jensen-Shannon distance (0: equal,
1: nothing in common). Short texts have ragged histograms, so each distance counts only
from a minimum length on.

Words are runs of characters other than ASCII white space. A document without a known
language is held against the language it is nearest to. Null text has no words and fails.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.llm.shared import read_table

WINDOW = 8
COMMON_WORDS = 50
#: Word sketches of a language are merged in this many groups before they meet.
SKETCH_GROUPS = 256
#: Character classes by the bytes of UTF-8 text; a continuation byte belongs to none.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\x0b\x0c\r",
    b".,;:!?'\"()-",
    bytes(range(0xC0, 0x100)),
)
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityLimits:
    min_words: int = 20
    max_repeated_percent: int = 30
    max_class_distance: float = 0.25
    class_min_chars: int = 200
    max_word_distance: float = 0.37
    word_min_words: int = 100


@dataclass(frozen=True)
class Reference:
    """What is usual in one language."""

    classes: np.ndarray
    words: list[bytes] = field(default_factory=list)
    word_shares: np.ndarray = field(default_factory=lambda: np.ones(1))


def _class_table() -> np.ndarray:
    table = np.zeros((256, len(CLASSES) + 1))
    for i, members in enumerate(CLASSES):
        table[list(members), i] = 1
    table[:128, -1] = 1 - table[:128, :-1].sum(axis=1)
    return table


_CLASS_TABLE = _class_table()


def _byte_counts(data: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(data, np.uint8), minlength=256)


def divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, between 0 and 1."""
    p, q = p / max(p.sum(), 1), q / max(q.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in some window of words occurring at least twice."""
    if len(ids) <= window:
        return 0
    weights = np.random.default_rng(7).integers(1, 1 << 62, window, np.uint64) * 2 + 1
    n = len(ids) - window + 1
    keys = np.zeros(n, np.uint64)
    for i, weight in enumerate(weights):
        keys += (ids[i : i + n] + np.uint64(1)) * weight
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    hits = np.zeros(len(ids) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(hits, starts, 1)
    np.add.at(hits, starts + window, -1)
    return int((np.cumsum(hits) > 0).sum())


def word_ids(words: list[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    """A number for every distinct word, and the words as these numbers."""
    known: dict[bytes, int] = {}
    return known, np.array([known.setdefault(w, len(known)) for w in words], np.uint64)


def fails_base(n_words: int, repeated: int, limits: QualityLimits) -> bool:
    """Whether a text is too short or has too many words in repeated passages."""
    return n_words < limits.min_words or 100 * repeated > limits.max_repeated_percent * n_words


def measure(text: str | None, lang: str | None, references: dict[str, Reference], limits: QualityLimits) -> tuple:
    """Counts, distances and verdict of one text, in the order of ``_MEASURES``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, bytes_seen = data.split(), _byte_counts(data)
    known, ids = word_ids(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_words, repeated = len(words), repeated_words(ids)
    base_failed = fails_base(n_words, repeated, limits)

    classes = bytes_seen @ _CLASS_TABLE
    per_word = np.bincount(ids.astype(np.int64), minlength=1) if n_words else np.zeros(1)
    distances = []
    for reference in [references[lang]] if lang in references else references.values():
        common = [
            sum(per_word[known[w]] for w in {word, word.capitalize()} if w in known) for word in reference.words
        ]
        own = np.array([*common, n_words - sum(common)], float)
        distances.append((divergence(own, reference.word_shares), divergence(classes, reference.classes)))
    word_distance, class_distance = min(distances, default=(0.0, 0.0))
    strays = (len(text or "") >= limits.class_min_chars and class_distance > limits.max_class_distance) or (
        n_words >= limits.word_min_words and word_distance > limits.max_word_distance
    )
    return (
        n_words,
        int(bytes_seen[:0x80].sum() + bytes_seen[0xC0:].sum() - bytes_seen[list(b" \t\n\x0b\x0c\r")].sum()),
        int(bytes_seen[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated,
        bool(base_failed),
        not (base_failed or strays),
        class_distance,
        word_distance,
    )


_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


def language_references(
    docs: DataFrame, common_words: int = COMMON_WORDS, limits: QualityLimits = QualityLimits()
) -> dict[str, Reference]:
    """Reference histograms per language over the distinct texts with a known language that
    are neither too short nor too repetitive.

    Copies are merged in every task before the shuffle, so a text with many copies burdens
    no single task. Both histograms are sums, added up in every task as well. Common words
    come from frequent-items sketches, so the long tail of rare words is never shuffled. They
    are merged in two steps, so no task receives one from every other task.
    What reaches the driver is one row of fixed size per language.
    """

    @F.pandas_udf("boolean")
    def sound(texts: pd.Series) -> pd.Series:
        ids = (word_ids(text.encode("utf-8", "surrogatepass").split())[1] for text in texts)
        return pd.Series([not fails_base(len(i), repeated_words(i), limits) for i in ids], dtype=bool)

    def byte_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(batch["lang"], batch["text"]):
                sums[lang] = sums.get(lang, 0) + _byte_counts(text.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"lang": list(sums), "classes": [(v @ _CLASS_TABLE).tolist() for v in sums.values()]})

    known = docs.select(F.col("lang").cast("string"), "text").where("lang is not null and text is not null")
    known = known.distinct().where(sound("text"))
    classes = known.mapInPandas(byte_counts, "lang string, classes array<double>").groupBy("lang").agg(
        F.array(*(F.sum(F.col("classes")[i]) for i in range(len(CLASSES) + 1))).alias("classes")
    )
    words = (
        known.select("lang", F.explode(F.split(F.lower("text"), r"[ \t-\r]+")).alias("word"))
        .groupBy("lang", (F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
        .agg(F.expr("approx_top_k_accumulate(word, 10000)").alias("sketch"), F.count(F.nullif("word", F.lit(""))).alias("n"))
        .groupBy("lang")
        .agg(F.expr("approx_top_k_combine(sketch, 10000)").alias("sketch"), F.sum("n").alias("n"))
        .select("lang", "n", F.expr(f"approx_top_k_estimate(sketch, {common_words + 1})").alias("top"))
    )
    references = {}
    for row in classes.join(words, "lang").collect():
        top = [item for item in row["top"] if item["item"]][:common_words]
        counts = [item["count"] for item in top]
        references[row["lang"]] = Reference(
            np.array(row["classes"]),
            [item["item"].encode() for item in top],
            np.array([*counts, max(0, row["n"] - sum(counts))], float),
        )
    return references


def quality_of(text: Column, lang: Column, references: dict[str, Reference], limits: QualityLimits = QualityLimits()) -> Column:
    """Counts, distances and the verdict ``kept`` for a text column, as one struct."""

    @F.pandas_udf(_MEASURES)
    def measured(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in _MEASURES.split(", ")]
        return pd.DataFrame([measure(t, n, references, limits) for t, n in zip(texts, langs)], columns=names)

    return measured(text, lang.cast("string"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts, its distances from its language and the verdict."""
    docs = read_table(spark, data_dir, "documents")
    quality = quality_of(F.col("text"), F.col("lang"), language_references(docs))
    return docs.select("doc_id", quality.alias("quality")).select("doc_id", "quality.*")
