"""Versioned tables on plain Parquet: every run writes a complete new version.

Plain Parquet has no MERGE and a job may not overwrite the table it reads, so
state tables (current state, history, streamed marts) are kept as a series of
complete versions ``<root>/v=<n>``. A version counts only once its ``_SUCCESS``
marker exists, so readers never see a half-written one, and writing a version
that is already complete is skipped, which makes a replayed run harmless.
One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if is_complete(spark, version_path(root, int(name[2:]))):
                found.append(int(name[2:]))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def write_version(df: DataFrame, root: str, version: int) -> bool:
    """Write ``df`` as ``version`` unless that version is already complete; True if written."""
    path = version_path(root, version)
    if is_complete(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def read_version(spark: SparkSession, root: str, version: int, schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    version = latest_version(spark, root)
    return None if version is None else read_version(spark, root, version, schema)


def run_number(run_ts: dt.datetime) -> int:
    """The number of a refresh run: its logical time in seconds since the epoch."""
    return int((run_ts - dt.datetime(1970, 1, 1)).total_seconds())


def apply_run(root: str, run: int, start: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table after ``run``, whose version is ``change`` of the newest one, or of ``start`` for the first run.

    A run that was applied before, or that is older than the newest one, changes
    nothing: every run sees the whole input, so a newer one has left nothing out.
    """
    spark = start.sparkSession
    newest = latest_version(spark, root)
    if newest is None or newest < run:
        base = start if newest is None else read_version(spark, root, newest, start.schema)
        write_version(change(base), root, run)
        newest = run
    return read_version(spark, root, newest, start.schema)


def batch_path(root: str, batch: int) -> str:
    return f"{root.rstrip('/')}/batch={batch:012d}"


def append_batch(df: DataFrame, root: str, batch: int) -> bool:
    """Append ``df`` to an append-only table as its own ``batch=<n>`` folder.

    A batch folder that is already complete is left as it is, so running the
    same batch again adds nothing; returns True if written.
    """
    path = batch_path(root, batch)
    if is_complete(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch=") and name[6:].isdigit():
            if is_complete(spark, batch_path(root, int(name[6:]))):
                found.append(int(name[6:]))
    return sorted(found)


def read_batches(spark: SparkSession, root: str, schema: StructType, upto: int | None = None) -> DataFrame:
    """All complete batches of an append-only table (optionally only those up to ``upto``)."""
    batches = [b for b in complete_batches(spark, root) if upto is None or b <= upto]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_path(root, b) for b in batches])
