"""Pack tokenised documents into training sequences of a fixed length.

A document's tokens are followed by one end token. Documents longer than a sequence are
cut into full pieces and a remainder; nothing else is cut. Pieces are then packed whole
into as few sequences as possible.

Which lengths share a sequence depends only on how many pieces have each length, and
there are at most ``capacity`` lengths. So the plan is made from that histogram, whose
size does not grow with the corpus:

1. Exact complements: for the longest length left, look for one, two or three available
   lengths that fill the gap exactly, and use the combination as often as the counts allow.
2. Best fit: where no exact combination is left, fill the gap with the longest length
   that fits, again and again.

Every piece has a place in the order of its length (its rank), and the plan gives each
range of ranks its sequences and offsets, so placing the pieces is a lookup.

Null and empty texts are one end token long. Repeated rows are packed as often as they
occur.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetidy.llm.shared import read_table, saved

CAPACITY = 4096
END_TOKEN = 1
CACHED_WORDS = 600_000
TOKENIZER_FILE = "word_bpe_49k.json"


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, remembering words seen lately.

    For tokenizers that drop white space and never join text across it, the ids of a
    text are those of its space-separated parts, one after another. Most new words are
    Latin letters with at most one mark behind them. Where the tokenizer is seen to
    lower-case such a word and to cut it off before the mark, its byte-pair model is
    called directly; any other word goes through the whole tokenizer.
    """

    MARKS = ".,!?;:"

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [c for c in map(chr, range(0x250)) if c.isalpha() and c.lower().isalpha() and len(c.lower()) == 1]
        self._as_bytes = {ord(c): to_bytes.pre_tokenize_str(c.lower())[0][0] for c in letters}
        self._as_bytes |= {ord(c): None for c in map(chr, range(0x250)) if ord(c) not in self._as_bytes}
        self._marks = {mark: self._whole(mark) for mark in self.MARKS}
        probes = ["".join(letters), *(f"Ab{mark}" for mark in self.MARKS)]
        self._direct = all(self._whole(p) == self._word(p) for p in probes)

    def _whole(self, word: str) -> bytes:
        (encoded,) = self._tokenizer.encode_batch_fast([word], add_special_tokens=False)
        return np.array(encoded.ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if word[-1] in self._marks:
            return self._word(word[:-1]) + self._marks[word[-1]]
        ids = [token.id for token in self._model.tokenize(word.translate(self._as_bytes))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, word: str) -> bytes:
        letters = word[:-1] if word[-1:] in self._marks else word
        if self._direct and letters.isalpha() and max(letters) < "\u0250" and "\u0130" not in letters:
            return self._word(word)
        return self._whole(word)

    def encode(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").split(" ")
        new = set(words).difference(self._recent)
        if new:
            if len(self._recent) + len(new) > CACHED_WORDS:
                self._older, self._recent, new = self._recent, {}, set(words)
            for word in new:
                self._recent[word] = self._older.get(word) or self._learn(word)
        return b"".join(map(self._recent.__getitem__, words))


@functools.cache
def _tokenizer_at(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so that they share its memory."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, nth long"


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece with its CRC-32, and ``task`` and ``nth``: the writing task and
    the number of earlier pieces of the same length in it. Save the result before use,
    as the two belong to one run of the tasks."""
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = _tokenizer_at(tokenizer_path), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokenizer.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
                names = [field.split()[0] for field in _PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def _exact_fill(gap: int, left: np.ndarray) -> list[int]:
    """Up to three available lengths that sum to ``gap``, the longest first, or nothing."""
    if gap == 0 or left[gap]:
        return [gap] * (gap > 0)
    here = np.flatnonzero(left[:gap])[::-1]
    pairs = here[(left[gap - here] > 0) & ((2 * here != gap) | (left[here] > 1))]
    if len(pairs):
        return [int(pairs[0]), gap - int(pairs[0])]
    for first in here.tolist():
        rest = gap - first
        if 3 * first < gap:
            return []
        second = here[(here < rest) & (here <= first)]
        third = rest - second
        fits = second[(left[third] > 0) & (third <= second)]
        for b in fits.tolist():
            combination = [first, b, rest - b]
            if all(left[x] >= combination.count(x) for x in combination):
                return combination
    return []


def plan_sequences(counts: Sequence[int], capacity: int = CAPACITY) -> list[tuple[list[tuple[int, int]], int]]:
    """Sequence patterns and how often each is used. A pattern lists (length, times).

    ``counts[n]`` is the number of pieces of length n. Every step uses up at least one
    length or ends it, so the number of patterns is bounded by the capacity alone.
    """
    left, plan = np.array(counts, np.int64), []

    def use(lengths: list[int]) -> None:
        pattern = [(n, lengths.count(n)) for n in dict.fromkeys(lengths)]
        times = min(int(left[n]) // k for n, k in pattern)
        for n, k in pattern:
            left[n] -= times * k
        plan.append((pattern, times))

    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            fill = _exact_fill(capacity - longest, left)
            left[longest] += 1
            if not fill and longest < capacity:
                break
            use([longest, *fill])
    for longest in range(capacity, 0, -1):
        while left[longest]:
            pattern, gap = [], capacity
            while gap:
                free = left.copy()
                for n, k in pattern:
                    free[n] -= k
                fitting = np.flatnonzero(free[: gap + 1])
                if not len(fitting):
                    break
                n = int(fitting[-1])
                k = min(int(free[n]), gap // n)
                pattern.append((n, k))
                gap -= n * k
            times = min(int(left[n]) // k for n, k in pattern)
            for n, k in pattern:
                left[n] -= times * k
            plan.append((pattern, times))
    return plan


def _places(plan: list[tuple[list[tuple[int, int]], int]]) -> np.ndarray:
    """Rows (length, first rank, sequence, offset, per sequence) sorted by length and
    rank: from that rank on, so many pieces of the length lie in each sequence."""
    rows, used, sequence = [], {}, 0
    for pattern, times in plan:
        offset = 0
        for n, k in pattern:
            rows.append((n, used.get(n, 0), sequence, offset, k))
            used[n] = used.get(n, 0) + times * k
            offset += n * k
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there."""
    pieces = saved(cut_into_pieces(docs, tokenizer_path, capacity), "pieces")
    per_task = saved(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-lengths")
    counts = [0] * (capacity + 1)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = _places(plan_sequences(counts, capacity))
    start_of = places[:, 0] << 44 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = places[np.searchsorted(start_of, length << 44 | rank, side="right") - 1]
        since = rank - at[:, 1]
        return pd.DataFrame(
            {"sequence_id": at[:, 2] + since // at[:, 4], "offset": at[:, 3] + since % at[:, 4] * length}
        )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        pieces.join(before, ["task", "length"])
        .withColumn("place", place("length", F.col("before") + F.col("nth")))
        .select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "place.sequence_id", "place.offset")
    )


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's path; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file())
