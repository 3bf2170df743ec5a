"""File-system checks through Hadoop's FileSystem, so they see the same storage as the
executors (HDFS, object stores or a local disk) rather than only the driver's disk."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARK = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder holds the mark a successful Spark write leaves behind."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARK}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()
    )


def new_version_path(table_dir: str) -> str:
    """A new version folder of a versioned table. Names sort in creation order."""
    stamp = f"{time.time_ns():020d}"
    return f"{table_dir.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def version_started_ms(version_path: str) -> int:
    """When the writing of a version folder began, in milliseconds since 1970."""
    return int(version_path.rsplit("/", 1)[-1].split("-")[1]) // 1_000_000


def changed_ms(spark: SparkSession, path: str) -> int:
    """When a file, or any file directly in a folder, was last changed (as above)."""
    fs, p = _fs_path(spark, path)
    return max([fs.getFileStatus(p).getModificationTime(), *(st.getModificationTime() for st in fs.listStatus(p))])


def latest_complete_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest version folder of a table that carries its completion mark.

    A folder left behind by an interrupted write has no mark and is ignored, so a
    reader never sees a half-written table.
    """
    for name in reversed(list_dirs(spark, table_dir)):
        if name.startswith("v-"):
            candidate = f"{table_dir.rstrip('/')}/{name}"
            if is_complete(spark, candidate):
                return candidate
    return None


def batch_folders(spark: SparkSession, base_dir: str) -> dict[int, str]:
    """Complete per-batch folders ``b-<batch id>-<attempt>``, one per batch id."""
    found: dict[int, str] = {}
    for name in list_dirs(spark, base_dir):
        if name.startswith("b-"):
            batch_id = int(name.split("-")[1])
            path = f"{base_dir.rstrip('/')}/{name}"
            if batch_id not in found and is_complete(spark, path):
                found[batch_id] = path
    return found


def write_batch_once(df, base_dir: str, batch_id: int) -> bool:
    """Write one micro-batch's rows as their own Parquet folder, at most once.

    A batch replayed after a restart finds its complete folder and writes nothing;
    an attempt that died mid-write left no completion mark, so the replay writes a
    fresh attempt folder beside it. Returns whether anything was written.
    """
    spark = df.sparkSession
    attempts = f"{base_dir.rstrip('/')}/b-{batch_id:020d}"
    fs, pattern = _fs_path(spark, f"{attempts}-*/{SUCCESS_MARK}")
    if fs.globStatus(pattern):
        return False
    target = f"{attempts}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)
    return True


def batch_paths(spark: SparkSession, base_dir: str) -> list[str]:
    """The complete batch folders under ``base_dir``, in batch order."""
    found = batch_folders(spark, base_dir)
    return [found[k] for k in sorted(found)]
