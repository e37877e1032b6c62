"""The stored typed messages: new files are taken in once, changed ones again, and readers see no JSON."""

import pytest

from sensorlake import schemas
from sensorlake.plans import marts, readings
from sensorlake.sources import parts


def message(offset, sensor, value):
    payload = f'{{"sensor_id": "{sensor}", "metric_name": "Vibration (Hz)", "metric_value": {value}}}'
    return ("t", 0, offset, 1_738_368_000_000 + offset, None, payload)


def write(spark, root, rows):
    """Adds one file to the messages table."""
    spark.createDataFrame(rows, schemas.SENSOR_MESSAGES).coalesce(1).write.mode("append").parquet(f"{root}/sensor_messages.parquet")


def values(spark, root):
    return sorted((row["kafka_offset"], row["metric_value"]) for row in readings.silver_readings(spark, root).collect())


def test_takes_in_each_file_once(spark, work_dir, monkeypatch):
    write(spark, work_dir, [message(1, "a", 1.5), message(2, "b", 2.5)])
    assert values(spark, work_dir) == [(1, 1.5), (2, 2.5)]
    write(spark, work_dir, [message(2, "b", 2.5), message(3, "a", 3.5)])
    assert values(spark, work_dir) == [(1, 1.5), (2, 2.5), (3, 3.5)]
    monkeypatch.setattr(readings.landing, "with_reject_reason", lambda rows: pytest.fail("parsed again"))
    assert values(spark, work_dir) == [(1, 1.5), (2, 2.5), (3, 3.5)]


def test_broken_run_is_repeated(spark, work_dir, monkeypatch):
    write(spark, work_dir, [message(1, "a", 1.5)])

    def break_off(rows, root, table, part):
        if table == parts.LOG:
            raise RuntimeError("lost")
        parts.write_part(rows, root, table, part)

    with monkeypatch.context() as patched:
        patched.setattr(readings, "write_part", break_off)
        with pytest.raises(RuntimeError, match="lost"):
            readings.silver_readings(spark, work_dir)
    assert values(spark, work_dir) == [(1, 1.5)]


def test_marts_hold_no_json_parsing(spark, data_dir):
    plan = marts.hourly_metric_stats(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "json" not in plan.lower() and "payload" not in plan
