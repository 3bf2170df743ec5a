"""Approximate nearest neighbours by inner product, with a permutation index.

A bounded sample of distinct vectors serves as pivots. Every vector is described by the
order in which it sees the pivots, nearest first, and is posted in the inverted files of
its ``POSTED`` nearest pivots. A query reads the files of its own nearest pivots, ranks
what it finds by the footrule distance of the two orders, and computes the exact inner
product for the best-ranked part.

For inner products a long vector can be nearer than a parallel short one, so stored
vectors get one more component that brings all of them to the same length; queries get a
zero there. The nearest by angle are then those with the largest inner product.

Files are split into parts of bounded size, and queries visit every part, so a vector
that occurs a million times makes more parts and not a larger one. Rows whose vector is
null, zero, or holds null or non-finite components take no part, and neither do vectors
that differ in length from the most common length. Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetidy.llm.shared import read_table, saved

PIVOTS = 128
POSTED = 16
PART_ROWS = 8192
RERANKED_SHARE = 0.25
RERANKED_LEAST = 1024


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = rows.where("id is not null").where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def choose_pivots(rows: DataFrame, n_rows: int, longest: float, pivots: int = PIVOTS) -> np.ndarray:
    """Distinct vectors in the order of a hash of their ids, brought to equal length."""
    wanted = min(pivots, max(POSTED, n_rows // 16))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(8 * wanted).select("vector").collect()
    distinct = np.array(list(dict.fromkeys(tuple(r["vector"]) for r in sample))[:wanted])
    return lengthened(distinct, longest)


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    missing = np.sqrt(np.maximum(0.0, longest**2 - (vectors**2).sum(axis=1)))
    return np.column_stack([vectors, missing])


def pivot_ranks(pivots: np.ndarray, longest: float | None) -> Callable[[str], Column]:
    """A column function: ``ranks``, the rank each pivot has for a vector (one byte per
    pivot), and ``pivots``, the numbers of the ``POSTED`` nearest."""

    @F.arrow_udf("struct<ranks:binary,pivots:array<int>>")
    def ranks(column: pa.Array) -> pa.Array:
        vectors = column.flatten().to_numpy().reshape(len(column), -1)
        full = np.column_stack([vectors, np.zeros(len(vectors))]) if longest is None else lengthened(vectors, longest)
        order = np.argsort(-(full @ pivots.T), axis=1, kind="stable")
        rank = np.empty(order.shape, np.uint8)
        np.put_along_axis(rank, order, np.arange(len(pivots), dtype=np.uint8)[None, :], axis=1)
        nearest = pa.array(order[:, :POSTED].tolist(), pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([pa.array([r.tobytes() for r in rank], pa.binary()), nearest], ["ranks", "pivots"])

    return ranks


_HITS = "query_id long, vec_id long, score double"


def _nearest_orders(ranks: np.ndarray, own: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` rows of ``ranks`` with the smallest footrule distance to ``own``, the first
    of equal ones. All rows hold the same numbers in some order, so the sum of the larger
    of two ranks grows with their distance. With at most 256 pivots it fits 16 bits."""
    return np.argsort(np.maximum(ranks, own).sum(axis=1, dtype=np.uint16), kind="stable")[:n]


def _products(asked: np.ndarray, stored: np.ndarray) -> Iterator[np.ndarray]:
    """For every asked vector its inner products with all stored ones, a few at a time."""
    for start in range(0, len(asked), 32):
        yield from asked[start : start + 32] @ stored.T


def _may_lead(products: np.ndarray, rounding: float, k: int) -> np.ndarray:
    """Which products can be among the ``k`` largest when they are summed in another order.
    Stated as what is left out, so that sums that overflow stay in."""
    return ~(products < np.partition(products, -k)[-k] - rounding)


def _search_part(k: int):
    """Search one part of one pivot's file for all queries that visit it."""

    def table(columns: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = columns.num_rows
        ids = columns["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        vectors = columns["vector"].combine_chunks().flatten().to_numpy().reshape(n, -1)
        ranks = np.frombuffer(b"".join(columns["ranks"].to_pylist()), np.uint8).reshape(n, -1)
        return ids[order], vectors[order], ranks[order]

    def search(queries: pa.Table, file: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if queries.num_rows and file.num_rows:
            pivot = file["pivot"][0].as_py()
            ids, vectors, ranks = table(file)
            posted = np.ascontiguousarray((ranks < POSTED).T)
            best = max(RERANKED_LEAST, int(RERANKED_SHARE * len(ids)))
            asked_ids, asked, asked_ranks = table(queries)
            n = vectors.shape[1]
            # More than a change in the order of summing can make in two products.
            rounding = 4 * n * np.finfo(float).eps * n * np.abs(vectors).max() * np.abs(asked).max() + np.finfo(float).tiny
            for query, vector, own, products in zip(asked_ids, asked, asked_ranks, _products(asked, vectors)):
                # A pair that shares several files is scored only in the query's nearest.
                here = np.flatnonzero((ids != query) & ~posted[own < own[pivot]].any(axis=0))
                if len(here) > best:
                    here = here[_nearest_orders(ranks.take(here, axis=0), own, best)]
                if len(here) > k:
                    here = here[_may_lead(products[here], rounding, k)]
                # Summed row by row: a matrix product may round equal vectors differently.
                scores = (vectors[here] * vector).sum(axis=1)
                top = np.lexsort((ids[here], -scores))[:k]
                found += zip([query] * len(top), ids[here][top], scores[top])
        columns = list(zip(*found)) if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` nearest other
    rows found for every row of ``vectors`` where ``is_query`` (over ``id``) holds."""
    rows = saved(usable_vectors(vectors), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    size = rows.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    if not size["n"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = choose_pivots(rows, size["n"], size["longest"])

    def posted(df: DataFrame, longest: float | None) -> DataFrame:
        ranked = saved(df.withColumn("seen", pivot_ranks(pivots, longest)("vector")), "pivot-ranks")
        return ranked.select("id", "vector", "seen.ranks", F.explode("seen.pivots").alias("pivot"))

    stored, asked = posted(rows, size["longest"]), posted(rows.where(is_query), None)
    parts = (
        stored.groupBy("pivot").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("file_parts"))
        .join(asked.groupBy("pivot").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("query_parts")), "pivot")
    )

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, and in every part of the other side."""
        return (
            df.join(F.broadcast(parts), "pivot")
            .withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        )

    key = ["pivot", "file_parts", "query_parts"]
    hits = (
        dealt(asked, "query_parts", "file_parts").groupBy(*key)
        .cogroup(dealt(stored, "file_parts", "query_parts").groupBy(*key))
        .applyInArrow(_search_part(k), _HITS)
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
