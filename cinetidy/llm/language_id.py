"""Tell the language of texts, including texts that mix languages.

A model counts letter trigrams per language over all labelled training texts. To label a
text, every word is scored: its script leaves only the languages written in it, and its
trigrams score those. A Viterbi search over the words then finds the best sequence of
languages, where each switch costs ``SWITCH_PENALTY``, so a stray foreign-looking word
doesn't count but a passage in another language does. The text's language is the one
with the most letters.

Null texts and texts without letters are ``und``. Ties go to the first language in
alphabetical order. Without any training text everything is ``und``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.llm.shared import read_table

UNKNOWN = "und"
BUCKETS = 1 << 14
SWITCH_PENALTY = 25.0
#: A language is written in a script that has at least this share of its letters.
SCRIPT_SHARE = 0.01
#: First code points of the blocks of letters in one script, in order.
SCRIPT_STARTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"), (0x0E00, "Thai"),
    (0x0E80, "other Asian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "other"), (0x3040, "Japanese"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0x20000, "Han"), (0x323B0, "other"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_STARTS))


@functools.cache
def _letter_table() -> np.ndarray:
    """For every code point: zero if it is no letter, else its lower case."""
    return np.array([(ord(c.lower()[0]) if c.isalpha() else 0) for c in map(chr, range(0x110000))], np.uint32)


def _letters(text: str) -> np.ndarray:
    return _letter_table()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]


def _scripts(letters: np.ndarray) -> np.ndarray:
    starts = np.array([start for start, _ in SCRIPT_STARTS])
    names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])
    return names[np.searchsorted(starts, letters, side="right") - 1]


def _trigrams(letters: np.ndarray) -> np.ndarray:
    """A bucket for the trigram around every letter; other characters count as word ends."""
    padded = np.concatenate([[0], letters, [0]]).astype(np.uint64)
    mixed = padded[:-2] * np.uint64(0x9E3779B97F4A7C15) + padded[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + padded[2:] * np.uint64(0x165667B19E3779F9)
    return (mixed >> np.uint64(40)).astype(np.int64)[letters > 0] % BUCKETS


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Log probability of every trigram bucket in every language.
    trigrams: np.ndarray
    #: Which languages are written in which script.
    written_in: np.ndarray


def train(texts: DataFrame) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` of all rows that have both. Each task
    sends one table of counts of fixed size per language it has seen."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                letters = _letters(text)
                own = sums.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                own[:BUCKETS] += np.bincount(_trigrams(letters), minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(_scripts(letters[letters > 0]), minlength=len(SCRIPTS))
        for lang, own in sums.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen]})

    counts = (
        texts.select("text", F.col("lang").cast("string")).where("text is not null and lang is not null")
        .mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counts["bucket"], counts["lang"].map(languages.index)] = counts["n"]
    trigrams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    return LanguageModel(
        languages,
        np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32),
        scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0)),
    )


def best_sequence(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The column per row with the largest sum of scores less ``penalty`` per switch."""
    totals = scores.sum(axis=0)
    best = int(np.argmax(totals))
    # Staying with the best language is optimal if no passage gains even half a penalty
    # in another one.
    gains = np.cumsum(scores - scores[:, [best]], axis=0)
    lowest = np.minimum.accumulate(np.vstack([np.zeros((1, scores.shape[1])), gains[:-1]]), axis=0)
    if (gains - lowest).max() <= penalty / 2:
        return np.full(len(scores), best)
    now, came_from = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(range(len(now)), key=now.__getitem__)
        switched = now[top] - penalty
        came_from.append([i if value >= switched else top for i, value in enumerate(now)])
        now = [max(value, switched) + score for value, score in zip(now, row)]
    path = [max(range(len(now)), key=now.__getitem__)]
    for step in reversed(came_from):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def label(text: str | None, model: LanguageModel) -> tuple[str, float, str]:
    """Language, its share of the letters, and all passages as ``start:end:language``."""
    letters = _letters(text or "")
    inside = np.concatenate([[False], letters > 0, [False]])
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    if not len(starts) or not model.languages:
        return UNKNOWN, 0.0, ""
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    scores = np.add.reduceat(model.trigrams[_trigrams(letters)], first, axis=0, dtype=np.float64)
    possible = model.written_in[_scripts(letters[starts])]
    scores = np.where(possible | ~possible.any(axis=1, keepdims=True), scores, scores.min() - 100.0)
    path = best_sequence(scores)
    shares = np.bincount(path, weights=lengths, minlength=len(model.languages)) / lengths.sum()
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
    spans = ",".join(f"{starts[a]}:{ends[b - 1]}:{model.languages[path[a]]}" for a, b in zip(cuts, cuts[1:]))
    best = int(np.argmax(shares))
    return model.languages[best], float(shares[best]), spans


def language_of(text: Column, model: LanguageModel) -> Column:
    """``lang_pred``, ``score`` and ``passages`` of a text column, as one struct."""

    @F.pandas_udf("lang_pred string, score double, passages string")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([label(text, model) for text in texts], columns=["lang_pred", "score", "passages"])

    return labelled(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language. A quarter of the documents, chosen by a
    checksum of their ids, is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
