"""Publishing to mounted zones: one object per name, replaced whole, written without Hadoop's local file system."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.sources import zones

NAMES = ["line_batch_1.parquet", "line_batch_2.parquet", "50% a=b:ü.parquet"]


def batch_rows(spark, names, rows_each=3):
    stamp = dt.datetime(2025, 1, 1, 0, 0, 1, 234567)
    rows = [(name, None if n == 0 else f"S{n}", float(n), None, float("nan"), "x", stamp) for name in names for n in range(rows_each)]
    return spark.createDataFrame(rows, schemas.BATCH_READINGS)


def objects(zone):
    folders = [name for name in os.listdir(zone) if name.startswith("batch_file=")]
    return {folder: [name for name in os.listdir(f"{zone}/{folder}") if not name.startswith((".", "_"))] for folder in folders}


def contents(df):
    return sorted(map(str, df.collect()))


def bytes_written(spark):
    return sum(s.getBytesWritten() for s in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def test_objects_do_not_pass_through_hadoops_local_file_system(spark, work_dir):
    """It starts a process for every file and folder that it creates."""
    rows = batch_rows(spark, NAMES)
    before = bytes_written(spark)
    raw, curated = zones.publish_zones(rows, work_dir)
    assert bytes_written(spark) == before
    for zone in (raw, curated):
        assert contents(zones.read_zone(spark, zone)) == contents(rows)
        assert [len(found) for found in objects(zone).values()] == [1] * len(NAMES)


def test_object_of_spark_s_own_writer_is_replaced(spark, work_dir):
    batch_rows(spark, NAMES, 5).write.partitionBy("batch_file").parquet(f"{work_dir}/raw")
    zones.publish_zones(batch_rows(spark, NAMES[1:]), work_dir, ("raw",))
    assert len(objects(f"{work_dir}/raw")) == len(NAMES)
    counts = {r.batch_file: r["count"] for r in zones.read_zone(spark, f"{work_dir}/raw").groupBy("batch_file").count().collect()}
    assert counts == {NAMES[0]: 5, NAMES[1]: 3, NAMES[2]: 3}


def test_large_object_has_all_rows(spark, work_dir, monkeypatch):
    monkeypatch.setattr(zones, "ROW_GROUP_ROWS", 1000)
    rows = spark.range(25_000).select(
        F.lit(NAMES[0]).alias("batch_file"),
        F.col("id").cast("string").alias("sensor_id"),
        *[F.col("id").cast("double").alias(c) for c in ("temperature", "vibration", "pressure")],
        F.lit("x").alias("timestamp"),
        F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("processed_at"),
    )
    (raw,) = zones.publish_zones(rows, work_dir, ("raw",))
    assert contents(zones.read_zone(spark, raw)) == contents(rows)


def test_failing_rows_publish_nothing(spark, work_dir):
    rows = batch_rows(spark, NAMES).withColumn("sensor_id", F.when(F.col("sensor_id") == "S2", F.raise_error(F.lit("bad row"))))
    with pytest.raises(Exception, match="bad row"):
        zones.publish_zones(rows, work_dir, ("raw",))
    assert os.listdir(f"{work_dir}/raw") == []


def test_other_file_systems_get_the_same_zones(spark, work_dir, monkeypatch):
    monkeypatch.setattr(zones, "_mounted_folder", lambda spark, path: None)
    rows = batch_rows(spark, NAMES)
    before = bytes_written(spark)
    published = zones.publish_zones(rows, work_dir)
    assert bytes_written(spark) > before
    for zone in published:
        assert contents(zones.read_zone(spark, zone)) == contents(rows)
