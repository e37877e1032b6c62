"""Batch files on their way from CSV to the archive, with repeats, late arrivals and broken runs."""

import datetime as dt
import os
import uuid

import pytest

from sensorlake.sources import ingest, zones

NOON = dt.datetime(2025, 2, 1, 12)


def put_csv(root, name, rows):
    os.makedirs(f"{root}/csv", exist_ok=True)
    with open(f"{root}/csv/{name}.csv", "w") as file:
        file.write("sensor_id,temperature,vibration,pressure,timestamp\n" + "s1,1.5,,3.0,2025-02-01 10:00:00\n" * rows)


def contents(spark, root):
    return {(row["zone"], row["file_name"]): row["row_count"] for row in ingest.zone_contents(spark, root).collect()}


def published(name, rows):
    return {(zone, name): rows for zone in ("raw", "curated", "archive")}


def test_files_reach_the_archive_once(spark, work_dir):
    put_csv(work_dir, "line_batch_1.parquet", 3)
    put_csv(work_dir, "line_batch_2.parquet.tmp", 2)
    expected = published("line_batch_1.parquet", 3) | {("landing", "line_batch_2.parquet.tmp"): 2}
    assert {tuple(row)[:2]: row["row_count"] for row in ingest.ingest_batch_files(spark, work_dir, NOON).collect()} == expected
    ingest.ingest_batch_files(spark, work_dir)
    assert contents(spark, work_dir) == expected
    raw = spark.read.parquet(f"{work_dir}/raw")
    assert {row["processed_at"] for row in raw.collect()} == {NOON}
    objects = [name for name in os.listdir(f"{work_dir}/raw/batch_file=line_batch_1.parquet") if name.endswith(".parquet")]
    assert len(objects) == 1

    put_csv(work_dir, "line_batch_1.parquet", 5)
    ingest.ingest_batch_files(spark, work_dir)
    assert contents(spark, work_dir) == expected | published("line_batch_1.parquet", 5)


def test_file_that_lands_during_a_run_stays_for_the_next(spark, work_dir, monkeypatch):
    put_csv(work_dir, "line_batch_1.parquet", 3)
    publish = ingest.publish_zones

    def publish_while_another_lands(rows, root, zones=("raw", "curated")):
        put_csv(work_dir, "line_batch_2.parquet", 4)
        return publish(rows, root, zones)

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "publish_zones", publish_while_another_lands)
        ingest.ingest_batch_files(spark, work_dir)
    first = published("line_batch_1.parquet", 3)
    assert contents(spark, work_dir) == first | {("csv", "line_batch_2.parquet"): 4}
    ingest.ingest_batch_files(spark, work_dir)
    assert contents(spark, work_dir) == first | published("line_batch_2.parquet", 4)


@pytest.mark.parametrize("moves", [0, 1])
def test_broken_run_is_repeated(spark, work_dir, monkeypatch, moves):
    """The run breaks off before it moves the CSV files, or before it archives the landing files."""
    put_csv(work_dir, "line_batch_1.parquet", 3)
    move, done = ingest.Areas.move, []

    def break_off(self, *arguments):
        if len(done) == moves:
            raise RuntimeError("lost")
        done.append(arguments)
        move(self, *arguments)

    with monkeypatch.context() as patched:
        patched.setattr(ingest.Areas, "move", break_off)
        with pytest.raises(RuntimeError, match="lost"):
            ingest.ingest_batch_files(spark, work_dir)
    ingest.ingest_batch_files(spark, work_dir)
    assert contents(spark, work_dir) == published("line_batch_1.parquet", 3)


def test_nothing_waiting(spark, work_dir):
    assert ingest.ingest_batch_files(spark, work_dir).collect() == []


def most_tasks(spark, action):
    """The most tasks that any stage of the action has."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted by a test")
    action()
    tracker = spark.sparkContext.statusTracker()
    stages = (stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds)
    return max((tracker.getStageInfo(stage).numTasks for stage in stages), default=0)


def test_many_files_are_listed_in_few_tasks(spark, work_dir):
    names = [f"line_batch_{n}.parquet" for n in range(40)]
    for name in names:
        put_csv(work_dir, name, 1)
    before = spark.conf.get(zones.LISTING_TASKS)
    few = 4 * spark.sparkContext.defaultParallelism
    assert few < len(names)
    assert 0 < most_tasks(spark, lambda: ingest._read_csv(spark, work_dir, [f"{name}.csv" for name in names])) <= few
    ingest.convert_csv(spark, work_dir, NOON)
    assert 0 < most_tasks(spark, lambda: zones.read_zone(spark, f"{work_dir}/landing")) <= few
    assert spark.conf.get(zones.LISTING_TASKS) == before
    assert zones.read_zone(spark, f"{work_dir}/landing").count() == len(names)
