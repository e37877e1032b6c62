"""Current-state upserts: late-row rules, idempotent reruns, and independence from batch splits."""

import datetime as dt
import random

import pytest

from sensorlake import schemas
from sensorlake.operators import state
from tests.compare import same_rows

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
BRONZE = (
    "topic string, kafka_partition int, kafka_offset bigint, create_time_ms bigint, sensor_id string, "
    "metric_name string, metric_value double, last_updated_at timestamp_ntz"
)


def _bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


def _master(spark, rows):
    return spark.createDataFrame(rows, schemas.MASTER_STATE)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_latest_per_sensor_ties_and_null_times(spark):
    rows = [
        ("t", 0, 1, 100, "A", "m", 1.0, _t(5)),
        ("t", 0, 2, 200, "A", "m", 2.0, _t(5)),  # same time, later broker time wins
        ("t", 1, 1, 200, "A", "m", 3.0, _t(5)),  # same broker time, larger partition wins
        ("t", 0, 3, 50, "B", "m", 4.0, _t(9)),
        ("t", 0, 4, 10, "B", "m", 5.0, None),  # NULL time ranks newest
        ("t", 0, 5, 10, None, "m", 6.0, _t(1)),
        ("t", 0, 6, 20, None, "m", 7.0, _t(2)),
    ]
    got = {r.sensor_id: r.metric_value for r in state.latest_per_sensor(_bronze(spark, rows)).collect()}
    assert got == {"A": 3.0, "B": 5.0, None: 7.0}


def test_drop_late_loses_rows_at_or_before_the_mark(spark):
    target = _master(spark, [("A", "m", 1.0, _t(10)), ("B", "m", 2.0, _t(0)), (None, "m", 0.0, _t(0))])
    source = _bronze(
        spark,
        [
            ("t", 0, 1, 1, "B", "m", 3.0, _t(5)),  # late for the global mark: lost
            ("t", 0, 2, 2, "C", "m", 4.0, _t(10)),  # equal to the mark: lost, even for a new sensor
            ("t", 0, 3, 3, "A", "m", 5.0, _t(11)),
            ("t", 0, 4, 4, None, "m", 6.0, _t(12)),
        ],
    )
    once = state.upsert_latest(target, source, late="drop")
    got = sorted((r.sensor_id or "", r.metric_value) for r in once.collect())
    assert got == [("", 0.0), ("", 6.0), ("A", 5.0), ("B", 2.0)]
    again = state.upsert_latest(once, source, late="drop")
    ok, why = same_rows(again.collect(), once.collect())
    assert ok, why


def test_drop_late_first_run_is_latest_per_sensor(spark):
    source = _bronze(spark, [("t", 0, 1, 1, "A", "m", 1.0, None), ("t", 0, 2, 2, "A", "m", 2.0, _t(1))])
    empty = _master(spark, [])
    ok, why = same_rows(
        state.upsert_latest(empty, source, late="drop").collect(), state.latest_per_sensor(source).collect()
    )
    assert ok, why


@pytest.mark.parametrize("seed", [7, 8])
def test_keep_late_does_not_depend_on_the_split(spark, seed):
    rng = random.Random(seed)
    rows = [
        ("t", rng.randrange(2), i, rng.randrange(50), rng.choice("ABCD"), "m", float(i), _t(rng.randrange(-30, 30)))
        for i in range(60)
    ]
    target = _master(spark, [("A", "m", -1.0, _t(0)), ("E", "m", -2.0, _t(0))])
    whole = state.upsert_latest(target, _bronze(spark, rows), late="keep")
    cut = sorted(rng.sample(range(1, 60), 3))
    current = target
    for lo, hi in zip([0] + cut, cut + [60]):
        current = state.upsert_latest(current, _bronze(spark, rows[lo:hi]), late="keep")
        current = spark.createDataFrame(current.collect(), schemas.MASTER_STATE)
    ok, why = same_rows(current.where("sensor_id IS NOT NULL").collect(), whole.where("sensor_id IS NOT NULL").collect())
    assert ok, why


def test_keep_late_tie_goes_to_source(spark):
    target = _master(spark, [("A", "old", 1.0, _t(0))])
    source = _bronze(spark, [("t", 0, 1, 1, "A", "new", 2.0, _t(0))])
    got = [(r.metric_name, r.metric_value) for r in state.upsert_latest(target, source, late="keep").collect()]
    assert got == [("new", 2.0)]


def test_late_loss_reports_differences(spark):
    dropped = _master(spark, [("A", "m", 1.0, _t(0)), ("B", "m", 2.0, _t(0)), ("C", "m", None, None)])
    kept = _master(spark, [("A", "m", 1.5, _t(1)), ("B", "m", 2.0, _t(0)), ("C", "m", None, None), ("D", "m", 4.0, _t(2))])
    got = sorted(tuple(r) for r in state.late_loss(dropped, kept).collect())
    assert got == [("A", 1.0, _t(0), 1.5, _t(1)), ("D", None, None, 4.0, _t(2))]
