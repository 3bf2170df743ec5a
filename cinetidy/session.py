"""Where jobs keep the data they write for themselves.

Jobs that save tables, run streams or cut lineage need a folder every executor can
reach. On a cluster that is the shared folder named by ``spark.checkpoint.dir``; the
library never invents a machine-local folder. Each run takes a new sub-folder, so two
runs never touch each other's files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, also registered for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that every executor "
            "can reach (for example on HDFS or object storage)"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/cinetidy/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"
