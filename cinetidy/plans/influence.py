"""Influence of credited people: sharing titles with influential people raises one's own.

Each person keeps a base amount and hands the rest of their influence, in equal parts, to
their titles; each title hands what it gets, in equal parts, to its people. Influence is the
state in which nothing changes any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.session import shared_dir
from cinetidy.sources.tables import read_raw

PASSED_ON = 0.85


def person_influence_df(credits: DataFrame, passed_on: float = PASSED_ON, error: float = 1e-3) -> DataFrame:
    """One row per person: number of titles, and influence within ``error`` (a share of it).

    Everyone starts at 1, which is right on average within every group of connected people.
    A round passes influence to titles and back. Its effect is then exaggerated by the
    weights of Chebyshev's iteration, which suit every such graph, as people give to each
    other in equal measure. That takes less than half the rounds of plain repetition.

    Measured per title of a person, one round brings any state nearer to the solution at
    least by the factor ``passed_on``, so what the last round changed bounds the distance
    that is left. The rounds end when that is within ``error`` for everyone.

    The links are kept twice, dealt out and sorted by person and by title, so that a round
    moves only what people and titles hand over.
    """
    shared_dir(credits.sparkSession)
    links = credits.select("nconst", "tconst").dropna().distinct()
    by_person, by_title = (links.repartition(key).sortWithinPartitions(key).persist() for key in ("nconst", "tconst"))
    # Spark plans by the order of kept rows only once they are there.
    by_person.count(), by_title.count()
    # Influence per title: as it is, and a round earlier.
    state = by_person.groupBy("nconst").agg((1 / F.count(F.lit(1))).alias("part")).withColumn("before", F.col("part")).checkpoint()
    later = passed_on / (1 - passed_on)
    reach, weight = passed_on / (2 - passed_on), 1.0
    while True:
        state = state.select("nconst", "part", "before")
        held = by_person.join(state.hint("merge"), "nconst").groupBy("tconst").agg(F.avg("part").alias("held"))
        passed = by_title.join(held.hint("merge"), "tconst").groupBy("nconst").agg(
            F.count(F.lit(1)).alias("n_titles"), (F.lit(1 - passed_on) + passed_on * F.sum("held")).alias("influence")
        )
        change = F.col("influence") / F.col("n_titles") - F.col("part")
        further = F.col("before") + weight * (2 / (2 - passed_on) * change + F.col("part") - F.col("before"))
        state = passed.join(state.hint("merge"), "nconst").select(
            "nconst", "n_titles", "influence", F.abs(change).alias("change"), further.alias("further"), "part"
        ).withColumnsRenamed({"part": "before", "further": "part"}).checkpoint()
        weight = 1 / (1 - reach**2 * weight / (4 if weight > 1 else 2))
        most, spread = state.agg(F.max("change"), F.max(F.col("n_titles") / F.col("influence"))).first()
        if most is None or most * later * spread <= error / 2:
            by_person.unpersist(), by_title.unpersist()
            return state.select("nconst", "n_titles", "influence")


def person_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited people with their number of titles and their influence."""
    return person_influence_df(read_raw(spark, data_dir, "title_principals"))
