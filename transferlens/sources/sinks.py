"""Writers for logs and snapshots that are safe to re-run.

Rows are appended with an anti-join on their key against what the folder
already holds, so a rerun adds nothing. Logs that grow without end are laid out
by ranges of their key, and an append reads only the ranges it adds to.
Snapshots always go to a new folder and never over their input.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys that share a folder of a log. Keys are given out in order, so new rows fall into few folders.
KEYS_PER_FOLDER = 1 << 26


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def children(spark: SparkSession, path: str) -> list[str]:
    """The entries of the folder at ``path`` in order of their names; none where it doesn't exist."""
    if not _exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(entry.getPath().toString() for entry in entries)


def unseen(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Rows whose ``key`` is not yet in the Parquet folder at ``path``."""
    if not _exists(df.sparkSession, path):
        return df
    return df.join(df.sparkSession.read.parquet(path).select(*key).distinct(), key, "left_anti")


def append_new(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` that are :func:`unseen` (one pass, no count)."""
    unseen(df, path, key).write.mode("append").partitionBy(*partition_by or []).parquet(path)


def with_range(df: DataFrame, key: str, keys_per_folder: int = KEYS_PER_FOLDER) -> DataFrame:
    """``df`` with the column ``<key>_range`` that logs are partitioned by."""
    return df.withColumn(f"{key}_range", F.floor(F.col(key) / F.lit(keys_per_folder)).cast("long"))


def unlogged(df: DataFrame, path: str, key: str) -> DataFrame:
    """Rows of ``df``, which went through :func:`with_range`, whose ``key`` the log at ``path`` doesn't hold.

    ``df`` is read twice: first for its ranges, one value for each folder it
    touches. Folders of other ranges are not opened.
    """
    if not _exists(df.sparkSession, path):
        return df
    folder = f"{key}_range"
    ranges = [r[0] for r in df.select(folder).filter(F.col(folder).isNotNull()).distinct().collect()]
    log = df.sparkSession.read.schema(f"{key} {df.schema[key].dataType.simpleString()}, {folder} long").parquet(path)
    return df.join(log.filter(F.col(folder).isin(ranges)).select(key), key, "left_anti")


def append_to_log(
    df: DataFrame, path: str, key: str, partition_by: list[str] | None = None, *,
    finish: Callable[[DataFrame], DataFrame] = lambda new: new, keys_per_folder: int = KEYS_PER_FOLDER,
) -> None:
    """Append the rows whose whole-number ``key`` the log doesn't hold yet, after ``finish`` has completed them.

    ``keys_per_folder`` has to stay the same for all appends to one log.
    """
    rows = with_range(df, key, keys_per_folder).persist(StorageLevel.MEMORY_AND_DISK)
    finish(unlogged(rows, path, key)).write.mode("append").option("compression", "zstd").partitionBy(*partition_by or [], f"{key}_range").parquet(path)
    rows.unpersist()


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a new snapshot folder and return it read back (cuts lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def out_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def _run_id() -> str:
    """A new name that sorts after those of earlier runs."""
    return f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def snapshot_path(root: str, name: str) -> str:
    """A new folder for a whole table."""
    return os.path.join(root, f"{name}-snapshots", _run_id())


def changes_path(root: str, name: str) -> str:
    """A new folder for rows that take the place of those with the same id."""
    return os.path.join(root, f"{name}-changes", _run_id())
