"""Taking producer batch files from CSV through the landing area to the zones and the archive.

Each step lists its files first, writes, and only then moves exactly the files
on its list. So a file that arrives during a run stays for the next one, and a
run that breaks off between two steps is repeated without adding rows. Nothing
is deleted: files leave an area by being moved to the next.

All areas lie under one folder: ``csv`` (the producer's files), ``converted``
(CSV files that have been converted), ``landing``, ``raw``, ``curated`` and
``archive``, with one ``batch_file=<name>`` object for each landing file, and
``replaced`` (what a later delivery of the same name took the place of).
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.parsing import ntz_literal
from sensorlake.operators.batch import LANDING_NAME
from sensorlake.sources.files import WIDE_CSV_SCHEMA
from sensorlake.sources.zones import few_listing_tasks, publish_zones

OBJECT = "batch_file="
ZONES = ("landing", "raw", "curated", "archive")


class Areas:
    """Listing and moving the files of one folder's areas."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _found(self, area: str, pattern: str) -> Iterator[str]:
        folder = self._path(f"{self.root}/{area}")
        listed = self._files.listStatus(folder) if self._files.exists(folder) else ()
        found = (status.getPath().getName() for status in listed)
        return (name for name in found if re.fullmatch(pattern, name))

    def names(self, area: str, pattern: str) -> list[str]:
        """Names in ``area`` that match ``pattern`` as a whole."""
        return sorted(self._found(area, pattern))

    def holds(self, area: str, pattern: str) -> bool:
        """Whether ``area`` has any such name; looks no further than the first."""
        return next(self._found(area, pattern), None) is not None

    def move(self, names: list[str], source: str, target: str) -> None:
        """Move files or objects; one of the same name in ``target`` is set aside first."""
        aside = f"replaced/{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(f"{self.root}/{target}"))
        for name in names:
            place = self._path(f"{self.root}/{target}/{name}")
            if self._files.exists(place):
                self._files.mkdirs(self._path(f"{self.root}/{aside}"))
                self._rename(place, self._path(f"{self.root}/{aside}/{name}"))
            self._rename(self._path(f"{self.root}/{source}/{name}"), place)

    def _rename(self, source, target) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")


def _read_csv(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Rows of the named CSV files; a landing file is called like its CSV file without ``.csv``."""
    files = spark.read.schema(WIDE_CSV_SCHEMA).options(header="true", escape='"', mode="FAILFAST")
    with few_listing_tasks(spark):
        rows = files.csv([f"{root}/csv/{name}" for name in names])
    return rows.withColumn("batch_file", F.regexp_replace(F.col("_metadata.file_name"), r"\.csv$", ""))


def _read_zone(spark: SparkSession, root: str, zone: str, names: list[str] | None = None) -> DataFrame:
    paths = [f"{root}/{zone}/{name}" for name in names] if names else [f"{root}/{zone}"]
    with few_listing_tasks(spark):
        return spark.read.option("basePath", f"{root}/{zone}").schema(schemas.BATCH_READINGS).parquet(*paths)


def convert_csv(spark: SparkSession, root: str, processed_at: dt.datetime) -> list[str]:
    """Write every CSV file as a landing file, stamped with one time, and move the CSV files away; returns their names."""
    areas = Areas(spark, root)
    names = areas.names("csv", r".*\.csv")
    if names:
        rows = _read_csv(spark, areas.root, names).withColumn("processed_at", ntz_literal(processed_at))
        publish_zones(rows.select(*schemas.BATCH_READINGS.fieldNames()), areas.root, ("landing",))
        areas.move(names, "csv", "converted")
    return names


def publish_landing(spark: SparkSession, root: str, finished: str = LANDING_NAME) -> list[str]:
    """Publish the finished landing files to the raw and curated zones and archive them; returns their names."""
    areas = Areas(spark, root)
    names = areas.names("landing", OBJECT + finished.strip("^$"))
    if names:
        publish_zones(_read_zone(spark, areas.root, "landing", names), areas.root)
        areas.move(names, "landing", "archive")
    return names


def zone_contents(spark: SparkSession, root: str) -> DataFrame:
    """How many rows each file has in each area: ``zone``, ``file_name`` and ``row_count``."""
    areas = Areas(spark, root)
    waiting = areas.names("csv", r".*\.csv")
    zones = {"csv": _read_csv(spark, areas.root, waiting)} if waiting else {}
    zones |= {zone: _read_zone(spark, areas.root, zone) for zone in ZONES if areas.holds(zone, OBJECT + ".*")}
    found = spark.createDataFrame([], "zone string, file_name string, row_count long")
    for zone, rows in zones.items():
        counts = rows.groupBy(F.col("batch_file").alias("file_name")).agg(F.count("*").alias("row_count"))
        found = found.unionByName(counts.withColumn("zone", F.lit(zone)))
    return found


def ingest_batch_files(spark: SparkSession, root: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Take all waiting batch files through to the archive; returns what the areas hold afterwards.

    Unfinished landing files stay where they are. Running again without new
    files changes nothing.
    """
    convert_csv(spark, root, processed_at or dt.datetime.now(dt.UTC).replace(tzinfo=None))
    publish_landing(spark, root)
    return zone_contents(spark, root)
