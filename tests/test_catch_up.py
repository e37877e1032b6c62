"""Catching up: equals its SQL, adds nothing the second time, and repeats what a broken run left."""

import pytest

from sensorlake.plans import catch_up
from sensorlake.sources import parts
from tests.compare import duck, same_rows


def in_lake(spark, lake):
    """Loaded lines, landed and quarantined messages, as sets of keys with no repeats."""
    found = []
    for table, columns in ((catch_up.LOAD, ("stage_file", "line_no")), (catch_up.RAW, ("topic", "kafka_partition", "kafka_offset")), (catch_up.QUARANTINE, ("topic", "kafka_partition", "kafka_offset"))):
        schema = {catch_up.LOAD: "stage_file string, line_no int"}.get(table, "topic string, kafka_partition int, kafka_offset long")
        rows = [tuple(row) for row in parts.read_parts(spark, lake, table, schema).select(*columns).collect()]
        assert len(rows) == len(set(rows))
        found.append(set(rows))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_takes_what_no_run_has_taken_once(spark, data_dir, work_dir, folder):
    root = f"{data_dir}/{folder}"
    first = catch_up.catch_up_refresh(spark, root, work_dir).collect()
    ok, why = same_rows(first, duck(root).sql(catch_up.CATCH_UP_REFRESH_SQL).fetchall())
    assert ok, why
    lines, landed, quarantined = in_lake(spark, work_dir)
    by_source = {source: [row for row in first if row["source"] == source] for source in ("file", "topic")}
    assert len(lines) == sum(row["added"] for row in by_source["file"]) > 0
    assert len(landed) == sum(row["added"] for row in by_source["topic"]) > 0
    assert len(quarantined) == sum(row["rejected"] for row in by_source["topic"])

    second = catch_up.catch_up_refresh(spark, root, work_dir).collect()
    assert sorted(second) == sorted(row for row in by_source["file"] if row["rejected"])
    assert in_lake(spark, work_dir) == [lines, landed, quarantined]


def test_broken_run_is_repeated(spark, data_dir, work_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"

    def break_off(rows, lake, table, part):
        if table == parts.LOG:
            raise RuntimeError("lost")
        parts.write_part(rows, lake, table, part)

    with monkeypatch.context() as patched:
        patched.setattr(catch_up, "write_part", break_off)
        with pytest.raises(RuntimeError, match="lost"):
            catch_up.catch_up_refresh(spark, root, work_dir)
    assert in_lake(spark, work_dir) == [set(), set(), set()]
    added = sum(row["added"] for row in catch_up.catch_up_refresh(spark, root, work_dir).collect())
    lines, landed, _ = in_lake(spark, work_dir)
    assert len(lines) + len(landed) == added > 0
