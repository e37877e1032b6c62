"""Publishing batch rows to the lake's file zones.

Each landing file becomes one object per zone (a ``batch_file=<name>``
partition). Publishing the same file again replaces its object instead of
adding a copy, and files not in the run are left untouched.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas

DEFAULT_ZONES = ("raw", "curated")
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# The object in a file's partition, where tasks write it themselves.
OBJECT_NAME = "rows.snappy.parquet"
ROW_GROUP_ROWS = 250_000
# How Spark spells partition folders: these characters as %XX, and a name for values that are null or empty.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NO_NAME = "__HIVE_DEFAULT_PARTITION__"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark list many folders in a few tasks for each core.

    By default it starts one task for every folder, and starting it takes far
    longer than listing a folder that holds a single object.
    """
    previous = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(previous), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, previous)


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None if it lies in an object store or HDFS."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = files.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _by_object(batches: Iterator[pa.RecordBatch], name_col: str) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Stretches of rows of one file, each with the name of the file's partition folder."""
    for batch in batches:
        names = pc.run_end_encode(batch.column(name_col))
        rows, start = batch.drop_columns([name_col]), 0
        for name, end in zip(names.values.to_pylist(), names.run_ends.to_pylist(), strict=True):
            folder = ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", name) if name else NO_NAME
            yield f"{name_col}={folder}", rows.slice(start, end - start)
            start = end


def _write_parquet(path: str, stretches: Iterator[pa.RecordBatch]) -> int:
    """Write one object, holding no more than a row group in memory; returns its number of rows."""
    first = next(stretches)
    held, n_held, total = [first], first.num_rows, first.num_rows
    with pq.ParquetWriter(path, first.schema, write_page_checksum=True) as writer:
        for rows in stretches:
            if n_held >= ROW_GROUP_ROWS:
                writer.write_table(pa.Table.from_batches(held))
                held, n_held = [], 0
            held.append(rows)
            n_held += rows.num_rows
            total += rows.num_rows
        writer.write_table(pa.Table.from_batches(held))
    return total


def _put(new: str, folder: str) -> None:
    """Make ``new`` the only object that readers see in ``folder``; objects of other names are hidden, not deleted."""
    for name in os.listdir(folder):
        if name != OBJECT_NAME and not name.startswith((".", "_")):
            os.replace(f"{folder}/{name}", f"{folder}/_{name}")
    os.replace(new, f"{folder}/{OBJECT_NAME}")


def _object_writer(zone_folders: list[str], name_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that writes its files, which come one after another, to every zone.

    An object is written under a hidden name and then put in place whole, so
    readers never see part of one and a repeated task replaces what it wrote.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition, stretches in groupby(_by_object(batches, name_col), itemgetter(0)):
            folders = [f"{zone}/{partition}" for zone in zone_folders]
            new = [f"{folder}/.{uuid.uuid4().hex}" for folder in folders]
            try:
                for folder in folders:
                    os.makedirs(folder, exist_ok=True)
                n_rows = _write_parquet(new[0], map(itemgetter(1), stretches))
                for copy in new[1:]:
                    shutil.copyfile(new[0], copy)
                for written, folder in zip(new, folders, strict=True):
                    _put(written, folder)
            finally:
                for left in filter(os.path.exists, new):
                    os.remove(left)
            yield pa.RecordBatch.from_pydict({"object": [partition], "n_rows": [n_rows]})

    return write


def publish_zones(rows: DataFrame, zones_root: str, zones: Sequence[str] = DEFAULT_ZONES, name_col: str = "batch_file") -> list[str]:
    """Write the same rows unchanged to every zone, one partition per file name; returns zone paths.

    Each file's rows are written by one task, so every name has one object. All
    rows are computed and shuffled before the first object is written.

    In a mounted folder the tasks write the objects themselves, all zones in one
    pass: Hadoop's local file system starts a process for every file and folder
    that it creates, which takes longer than writing a small file. Elsewhere
    Spark writes zone by zone from persisted rows, with dynamic partition overwrite.
    """
    paths = [f"{zones_root.rstrip('/')}/{zone}" for zone in zones]
    mounted = [_mounted_folder(rows.sparkSession, path) for path in paths]
    if all(mounted):
        for folder in mounted:
            os.makedirs(folder, exist_ok=True)
        named = rows.withColumn(name_col, F.nullif(F.col(name_col).cast("string"), F.lit("")))
        written = named.repartition(name_col).sortWithinPartitions(name_col)
        written.mapInArrow(_object_writer(mounted, name_col), "object string, n_rows long").write.format("noop").mode(
            "overwrite"
        ).save()
        return paths
    rows = rows.repartition(name_col).persist()
    try:
        for path in paths:
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(name_col)
                .parquet(path)
            )
    finally:
        rows.unpersist()
    return paths


def read_zone(spark: SparkSession, path: str) -> DataFrame:
    """A zone's rows with the batch columns in their usual order."""
    with few_listing_tasks(spark):
        df = spark.read.option("basePath", path).schema(schemas.BATCH_READINGS).parquet(path)
    return df.select(*schemas.BATCH_READINGS.fieldNames())
