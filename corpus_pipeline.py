"""Turn raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.llm.mixing import mixed
from cinetidy.llm.near_copies import one_per_group
from cinetidy.llm.packing import pack, tokenizer_file
from cinetidy.llm.quality_rules import language_references, quality_of
from cinetidy.llm.secret_scan import without_secrets
from cinetidy.llm.shared import read_table, saved


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike their language."""
    kept = quality_of(F.col("text"), F.col("lang"), language_references(docs))["kept"]
    return docs.where(kept)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return one_per_group(docs)


def secrets_blanked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blank out secrets; every document stays, with its length brought up to date."""
    return docs.withColumn("text", without_secrets(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_each_group),
    ("secrets", secrets_blanked),
    ("mixing", mixed_to_targets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
