"""Show how text filters interact: what each one removes in every order of applying them.

The documents are read as a stream of files. Each document fails some of the filters:

* A: fewer than 200 words
* B: fewer than half of the words are distinct
* C: more than 3 percent of the characters are capital letters A to Z
* D: holds one of the characters # $ % & * |
* E: its text equals that of a document with a smaller id

The first four follow from the text alone. For the last one a table holds the smallest id
of every text seen so far. When a smaller one arrives, the document that held the place
turns into a copy: its former set of failed filters is taken off the counters, and the new
set is added. So the counters are right after every batch, whatever the order of the files,
and new files can be added later without reading the old ones again. A batch only appends
the smallest ids that it changes, and reads the former ones once, without any text; so
batches should be large.

Counters are kept by part (language), set of failed filters and labels; there are few of
them however many documents there are, and the report on all orders is made from them.

Null text is empty, null language is the part ''. Words are runs of characters other than
space, tab and line breaks. Of rows that share an id and a text one counts as the document
and the others as its copies. A document without an id comes after all others. Documents
without labels are neither good nor toxic. Without documents the report is empty.
"""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.llm.shared import read_table
from cinetidy.session import new_run_dir
from cinetidy.sources import storage
from cinetidy.streaming.sources import read_feed

FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: All bytes of a character in UTF-8 but its first.
_LATER_BYTES = bytes(range(0x80, 0xC0))


def failed_filters(raw: bytes) -> str:
    """The letters of the filters A to D that a text, given in UTF-8, fails."""
    words = raw.split()

    def count(some: bytes) -> int:
        return len(raw) - len(raw.translate(None, some))

    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * count(_CAPITALS) > 3 * (len(raw) - count(_LATER_BYTES)),
        "D": count(b"#$%&*|") > 0,
    }
    return "".join(letter for letter, failed in fails.items() if failed)


def failed_by_text(text: Column) -> Column:
    @F.arrow_udf("string")
    def failed(texts: pa.Array) -> pa.Array:
        return pa.array([failed_filters(raw) for raw in texts.to_pylist()], pa.string())

    return failed(text.cast("binary"))


def described(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every document a digest of its text, its id, and its counter as ``cell``."""
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    facts = docs.select(
        F.unhex(F.md5(text)).alias("text_key"),
        F.col("doc_id").cast("long").alias("id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        failed_by_text(text).alias("fails"),
    )
    cell = F.struct("part", "fails", *(F.coalesce(mark, F.lit(False)).alias(mark) for mark in ("good", "toxic")))
    return facts.join(marks, "id", "left").select("text_key", F.coalesce("id", F.lit((1 << 63) - 1)).alias("id"), cell.alias("cell"))


def changed_firsts(arrived: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The texts of ``arrived`` whose smallest id is new: that id and its ``cell``, and as
    ``former`` the cell of the document that held the place, null if there was none."""
    rows = arrived.withColumn("former", F.lit(None).cast(arrived.schema["cell"].dataType))
    if earlier:
        # A later change has a smaller id, so the smallest is the one that held last.
        rows = rows.unionByName(earlier.withColumn("former", F.col("cell")))
    first = F.struct("id", "cell")
    smallest = rows.groupBy("text_key").agg(
        F.min(first).alias("now"), F.min(F.when(F.col("former").isNotNull(), first)).alias("before")
    )
    changed = smallest.where(F.col("before").isNull() | (F.col("now.id") < F.col("before.id")))
    return changed.select("text_key", "now.id", "now.cell", F.col("before.cell").alias("former"))


def counter_changes(arrived: DataFrame, changed: DataFrame) -> DataFrame:
    """What a batch adds to the counters. All arrived documents count as copies first; then
    those with the smallest id of their text are moved, and former ones moved back."""

    def moved(cell: str, firsts: int) -> DataFrame:
        rows = changed.where(F.col(cell).isNotNull())
        sides = F.array(*(F.struct(F.lit(is_copy).alias("is_copy"), F.lit(n).alias("n")) for is_copy, n in ((False, firsts), (True, -firsts))))
        return rows.select(F.col(cell).alias("cell"), F.inline(sides))

    copies = arrived.select("cell", F.lit(True).alias("is_copy"), F.lit(1).alias("n"))
    changes = copies.unionByName(moved("cell", 1)).unionByName(moved("former", -1))
    return changes.groupBy("cell", "is_copy").agg(F.sum("n").alias("n")).where("n != 0").select("cell.*", "is_copy", "n")


def count_documents(spark: SparkSession, docs_path: str, labels: DataFrame, run_dir: str, files_per_batch: int = 1000) -> None:
    """Bring the counters in ``run_dir`` up to date with all files of ``docs_path``.

    The stream's progress, the smallest ids and the counters lie in ``run_dir``. Each batch
    writes them once, under its number, from what earlier batches wrote; so a run that was
    stopped goes on where it was.
    """

    def advance(batch: DataFrame, batch_id: int) -> None:
        def written(part: str, rows: DataFrame) -> DataFrame:
            storage.write_batch_once(rows, f"{run_dir}/{part}", batch_id)
            return spark.read.parquet(storage.batch_folders(spark, f"{run_dir}/{part}")[batch_id])

        earlier = [path for done, path in storage.batch_folders(spark, f"{run_dir}/firsts").items() if done < batch_id]
        arrived = written("documents", described(batch, labels))
        changed = written("firsts", changed_firsts(arrived, spark.read.parquet(*earlier).select("text_key", "id", "cell") if earlier else None))
        written("counters", counter_changes(arrived, changed))

    feed = read_feed(spark, docs_path, spark.read.parquet(docs_path).schema, files_per_batch)
    progress = feed.writeStream.option("checkpointLocation", f"{run_dir}/progress")
    progress.foreachBatch(advance).trigger(availableNow=True).start().awaitTermination()


def counters(spark: SparkSession, run_dir: str) -> DataFrame:
    """Documents by ``part``, ``fails`` (letters of the failed filters), ``good`` and ``toxic``."""
    paths = storage.batch_paths(spark, f"{run_dir}/counters")
    schema = "part string, fails string, good boolean, toxic boolean, is_copy boolean, n long"
    changes = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    fails = F.concat("fails", F.when(F.col("is_copy"), "E").otherwise("")).alias("fails")
    return changes.groupBy("part", fails, "good", "toxic").agg(F.sum("n").alias("n")).where("n != 0")


def interactions(counted: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: documents kept after the step,
    removed by it, failing its filter though removed before, failing no other filter, and
    the good and toxic ones among the removed. ``shapley`` adds up what the step's filter
    removes in all orders."""
    orders = F.array(*(F.lit("".join(order)) for order in itertools.permutations(FILTERS)))
    ordered = counted.withColumn("filter_order", F.explode(orders))
    # The step that removes the documents of a counter; 0 if none does.
    removed_at = F.array_position(F.transform(F.split("filter_order", ""), lambda letter: F.contains("fails", letter)), True)
    steps = ordered.withColumn("removed_at", removed_at).select("*", F.posexplode(F.split("filter_order", "")).alias("before", "letter"))
    step = (F.col("before") + 1).alias("step")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    at, removed = F.col("removed_at"), F.col("removed_at") == F.col("step")
    table = steps.withColumn("step", step).groupBy("part", "filter_order", "step", "letter").agg(
        total((at == 0) | (at > F.col("step"))).alias("kept"),
        total(removed).alias("removed"),
        total(F.contains("fails", "letter") & (at < F.col("step"))).alias("redundant"),
        total(F.col("fails") == F.col("letter")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
    )
    all_orders = table.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return table.join(all_orders, ["part", "letter"]).drop("letter")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over all documents."""
    run_dir = new_run_dir(spark, "filter-audit")
    count_documents(spark, f"{data_dir.rstrip('/')}/documents.parquet", read_table(spark, data_dir, "labels"), run_dir)
    return interactions(counters(spark, run_dir))
