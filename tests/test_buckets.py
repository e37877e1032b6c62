"""Tables in hash buckets: a version rewrites what it touches and leaves every other file as it is."""

import os

import pytest

from sensorlake.sources import buckets

SCHEMA = "sensor string, value int"


def _files(root):
    return {
        os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
        for folder, _, names in os.walk(f"{root}/data")
        for name in names
    }


def test_untouched_buckets_keep_their_files(spark, work_dir):
    rows = [(f"s{i}", i) for i in range(100)] + [(None, -1)]
    first = spark.createDataFrame(rows, SCHEMA)
    assert buckets.write_buckets(first, "sensor", work_dir, 0, 16)
    before, folders = _files(work_dir), buckets.bucket_folders(spark, work_dir, 0)

    one = spark.createDataFrame([("s7", 7)], SCHEMA)
    [touched] = one.select(buckets.bucket_of("sensor", 16)).first()
    bucket = buckets.read_buckets(spark, work_dir, first.schema, 0, [touched])
    changed = bucket.selectExpr("sensor", "value + 1000 as value")
    assert buckets.write_buckets(changed, "sensor", work_dir, 1, 16)

    moved = {r.sensor for r in bucket.collect()}
    assert 0 < len(moved) < 101
    expected = {(s, v + 1000 if s in moved else v) for s, v in rows}
    assert {tuple(r) for r in buckets.read_buckets(spark, work_dir, first.schema, 1).collect()} == expected
    assert {tuple(r) for r in buckets.read_buckets(spark, work_dir, first.schema, 0).collect()} == set(rows)
    after = buckets.bucket_folders(spark, work_dir, 1)
    assert {b for b in after if after[b] != folders[b]} == {touched}
    assert before.items() <= _files(work_dir).items()


def test_a_complete_version_is_not_written_again(spark, work_dir):
    rows = spark.createDataFrame([("a", 1)], SCHEMA)
    assert buckets.write_buckets(rows, "sensor", work_dir, 0, 4)
    files = _files(work_dir)
    assert not buckets.write_buckets(rows.selectExpr("sensor", "2 as value"), "sensor", work_dir, 0, 4)
    assert _files(work_dir) == files
    with pytest.raises(ValueError):
        buckets.write_buckets(rows, "sensor", work_dir, 1, 8)


def test_empty_tables(spark, work_dir):
    none = spark.createDataFrame([], SCHEMA)
    assert buckets.write_buckets(none, "sensor", work_dir, 0, 4)
    assert buckets.read_buckets(spark, work_dir, none.schema, 0).count() == 0
    assert buckets.write_buckets(none, "sensor", work_dir, 1, 4)
    assert buckets.last_version(spark, work_dir) == 1
