"""Group near-identical documents by SimHash fingerprints.

A document's fingerprint has 64 bits: each of its word shingles is hashed, and a bit is
set if more than half of the hashes have it. Documents whose fingerprints differ in at
most ``MAX_BITS`` bits are linked, and linked documents form groups.

Pairs are found by covering locality-sensitive hashing. Every bit position gets a
non-zero vector of ``MAX_BITS + 1`` binary digits, and every such vector also names a
table, whose mask keeps the positions with an odd inner product. The positions in which
a pair differs span too small a space to hit every table, so at least one table's mask
misses them all and the pair meets in a bucket there: no pair within the radius is lost.

Equal fingerprints are merged before anything is hashed, so a group of exact copies is
one entry. Buckets are read as a sorted stream. A bucket of at most ``BUCKET_ROWS``
entries is linked on the spot by a spanning forest, never by all pairs. A larger one is
dealt out again by masks that also cover about half of the positions still free; after
three such steps a bucket can hold no more than a few hundred different fingerprints.

A text without words has fingerprint zero and is linked like any other. Null text counts
as empty. Rows with a null ``doc_id`` are grouped like any other, and rows that share an id
but not their text are documents of their own. A group without any id has a null group id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetidy.llm.shared import free_name, read_table, saved

SHINGLE_WORDS = 3
MAX_BITS = 3
BUCKET_ROWS = 4096
HASH_SEED = 42
#: With so few positions left free a bucket holds at most 256 fingerprints.
SMALL_FREE_BITS = 8
_CHUNK = 255 * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text. ``bytes.lower`` and ``bytes.split``
    know only ASCII letters and white space, which is the definition of a word here."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    begins, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(begins), _CHUNK):
        hashes = b"".join(
            [xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in zip(begins[at : at + _CHUNK], ends[at : at + _CHUNK])]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        # At most 255 rows are added at a time, so that sums fit into a byte.
        for part in range(0, len(bits), 255):
            set_bits += np.add.reduce(bits[part : part + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * set_bits > len(begins)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed 64-bit numbers."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle_words)) for t in texts], dtype="int64")

    return prints(text)


def covering_masks(mask: int, max_bits: int) -> list[int]:
    """Masks that extend ``mask`` so that any ``max_bits`` free positions stay free in
    at least one of them."""
    vectors = (1 << (max_bits + 1)) - 1
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [
        mask | sum(1 << bit for i, bit in enumerate(free) if (i % vectors + 1 & table).bit_count() % 2)
        for table in range(1, vectors + 1)
    ]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs that connect all fingerprints within reach of each other, one pair
    fewer than there are members in each connected set."""
    prints = prints.astype(np.uint64)  # bits of signed numbers would be counted without the sign
    left, links = np.arange(len(prints)), []
    frontier: list[int] = []
    while len(left) or frontier:
        if not frontier:
            frontier, left = [int(left[0])], left[1:]
        at = frontier.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
        for other in left[near].tolist():
            links.append((at, other))
            frontier.append(other)
        left = left[~near]
    return links


_BUCKETS = "mask long, key long, print long, id long"


def _link_buckets(max_bits: int, bucket_rows: int):
    """Reads rows sorted by (mask, key). Returns links as (null, id, null, id), and the
    rows of too large buckets with the masks and keys of their next buckets."""

    def emit(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[], [], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["mask", "key", "print", "id"])

    def deal_again(mask: int, prints: np.ndarray, ids: np.ndarray) -> list[tuple]:
        finer = [_signed(m) for m in covering_masks(mask % (1 << 64), max_bits)]
        return [(m, int(p) & m, int(p), int(i)) for p, i in zip(prints, ids) for m in finer]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), np.int64)
        too_large = None
        for batch in batches:
            fresh = np.column_stack([batch.column(i).to_numpy() for i in range(4)])
            rows = np.concatenate([held, fresh])
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            bounds = [0, *cuts.tolist(), len(rows)]
            out = []
            for begin, end in zip(bounds, bounds[1:]):
                bucket, last = rows[begin:end], end == len(rows)
                name = tuple(bucket[0, :2]) if len(bucket) else None
                splits = len(bucket) and 64 - (int(name[0]) % (1 << 64)).bit_count() > SMALL_FREE_BITS
                if splits and (name == too_large or len(bucket) > bucket_rows):
                    too_large = name
                    out += deal_again(int(name[0]), bucket[:, 2], bucket[:, 3])
                    held = bucket[:0]
                elif last:
                    held = bucket
                elif len(bucket) > 1:
                    ids = bucket[:, 3]
                    out += [(None, int(ids[a]), None, int(ids[b])) for a, b in spanning_links(bucket[:, 2], max_bits)]
            yield emit(out)
        if len(held) > 1:
            yield emit([(None, int(held[a, 3]), None, int(held[b, 3])) for a, b in spanning_links(held[:, 2], max_bits)])

    return run


def links_within(prints: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) between the ids of fingerprints that differ in at most ``max_bits``
    bits. ``prints`` has distinct fingerprints ``print`` with an ``id`` each. The links
    connect whatever is connected; they do not list every pair."""
    masks = [_signed(m) for m in covering_masks(0, max_bits)]
    buckets = prints.select(
        F.explode(F.array(*map(F.lit, masks))).alias("mask"), "print", "id"
    ).select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print", "id")
    links = None
    while True:
        out = saved(
            buckets.repartition("mask", "key")
            .sortWithinPartitions("mask", "key")
            .mapInArrow(_link_buckets(max_bits, bucket_rows), _BUCKETS),
            "fingerprint-links",
        )
        found = out.where("mask is null").select(F.col("key").alias("a"), F.col("id").alias("b"))
        links = found if links is None else links.union(found)
        buckets = out.where("mask is not null")
        if buckets.isEmpty():
            return links


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id of its group, for every linked node but
    the roots themselves.

    Alternates two steps until nothing changes: every node hands the smallest of its
    neighbours first to its larger, then to its smaller neighbours. Each group ends as a
    star around its smallest id after a number of rounds that grows with the logarithm
    of its size.
    """
    smaller = lambda df: df.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    stars = saved(smaller(links.where("a != b")), "groups")
    while True:
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        lower = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        after = saved(lower.union(least.toDF("node", "root")).distinct(), "groups")
        if _same_rows(stars, after):
            return after
        stars = after


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Compares two tables of distinct rows by their count and a checksum."""
    sums = [
        df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("root", "node") % (1 << 31))).first()
        for df in (a, b)
    ]
    return sums[0] == sums[1]


def group_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` (hash of id and text), ``print``
    (signed fingerprint), ``root`` (smallest fingerprint reachable over links) and
    ``group_id``, the smallest ``doc_id`` with that root."""
    prints = saved(
        docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"),
            simhash(F.col("text"), shingle_words).alias("print"),
        ),
        "fingerprints",
    )
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    stars = connected(links_within(distinct.select("print", F.col("print").alias("id")), max_bits))
    # Both sides of the joins below are saved, so that each has a shuffle of its own and
    # Spark can split the partition of a group or fingerprint that many documents share.
    rooted = saved(
        distinct.join(stars, distinct["print"] == stars["node"], "left").select(
            "print", "first_id", F.coalesce("root", "print").alias("root")
        ),
        "print-roots",
    )
    firsts = saved(rooted.groupBy("root").agg(F.min("first_id").alias("group_id")), "group-ids")
    groups = saved(rooted.join(firsts, "root").select("print", "root", "group_id"), "print-groups")
    return prints.join(groups, "print").select("doc_id", "row_key", "print", "root", "group_id")


def one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest ``doc_id``.

    A group without any id keeps one of its rows as well, and of repeated rows one stays.
    """
    groups = group_near_copies(docs, shingle_words, max_bits)
    id_name, key_name, nth = free_name(docs, "own_id"), free_name(docs, "own_key"), free_name(docs, "nth_repeat")
    # A null id counts as zero here; the key tells the two apart.
    own_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    chosen = (
        groups.where(F.col("doc_id").eqNullSafe(F.col("group_id")))
        .groupBy("root", own_id.alias(id_name))
        .agg(F.min("row_key").alias(key_name))
        .drop("root")
    )
    # Repeats go first, within each task and then after the shuffle that the join needs
    # anyway.
    keyed = docs.withColumns({id_name: own_id, key_name: F.xxhash64(F.col("doc_id").cast("long"), "text")})
    repeats = Window.partitionBy(id_name, key_name).orderBy(id_name)
    first = keyed.withColumn(nth, F.row_number().over(repeats)).where(F.col(nth) == 1)
    return first.join(chosen, [id_name, key_name], "left_semi").select(*docs.columns)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest ``doc_id`` of
    its group of near copies."""
    return group_near_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("group_id").alias("component_id"),
    )
