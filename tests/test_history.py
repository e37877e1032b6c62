"""History snapshots: the set-based replay equals run-by-run application, and the laws hold."""

import datetime as dt
import random

import pytest

from sensorlake import schemas
from sensorlake.operators import history
from sensorlake.plans import history as history_jobs
from sensorlake.plans import loading as loading_jobs
from tests import brute
from tests.compare import duck, same_rows

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _load(spark, rows):
    return spark.createDataFrame(rows, schemas.LOAD_TABLE)


def _random_case(seed):
    rng = random.Random(seed)
    runs = sorted({T0 + dt.timedelta(minutes=30 * rng.randrange(0, 300)) for _ in range(60)})
    runs += [T0 + dt.timedelta(hours=200, minutes=7)]  # an off-schedule manual run
    rows = []
    for i in range(400):
        sensor = rng.choice(["A", "B", "C", "D", None])
        t = T0 + dt.timedelta(minutes=rng.randrange(-600, 9000))
        value = rng.choice([1.0, 2.0, 3.0, None])
        rows.append((f"f{rng.randrange(3)}.csv", i, sensor, f"m{rng.randrange(2)}", value, t, "x.csv"))
    rows.append(("f9.csv", 9999, "E", "m", 5.0, None, "x.csv"))  # a row without a time is never seen
    return runs, rows


@pytest.mark.parametrize("close_deleted", [True, False])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_run_by_run(spark, seed, close_deleted):
    runs, rows = _random_case(seed)
    load = _load(spark, rows)
    run_df = spark.createDataFrame([(r,) for r in runs], "run_ts timestamp_ntz")
    got = history.replay_history(load, run_df, close_deleted=close_deleted).collect()
    as_dicts = [dict(zip(schemas.LOAD_TABLE.fieldNames(), r)) for r in rows]
    expected = brute.replay(as_dicts, runs, close_deleted=close_deleted)
    ok, why = same_rows(got, expected)
    assert ok, why


def test_replay_on_tables_equals_run_by_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    con = duck(root)
    load = [dict(zip([d[0] for d in con.sql(loading_jobs.LOAD_STAGE_FILES_SQL).description], r))
            for r in con.sql(loading_jobs.LOAD_STAGE_FILES_SQL).fetchall()]
    runs = [r[0] for r in con.sql("SELECT run_ts FROM refresh_runs WHERE run_status = 'success'").fetchall()]
    for job, close in [(history_jobs.snapshot_sensor_history, True), (history_jobs.snapshot_history_keep_deleted, False)]:
        ok, why = same_rows(job(spark, root).collect(), brute.replay(load, runs, close_deleted=close))
        assert ok, why


def test_replayed_history_keeps_interval_laws(spark, data_dir):
    replayed = history_jobs.snapshot_sensor_history(spark, f"{data_dir}/sf0.001")
    assert history.interval_violations(replayed).count() == 0


def test_apply_snapshot_twice_changes_nothing(spark):
    hist = spark.createDataFrame(
        [
            ("A", "m", 1.0, T0, T0, None),
            ("B", "m", None, T0, T0, None),
            ("C", "m", 3.0, T0, T0, None),
            ("D", "m", 4.0, T0, T0 - dt.timedelta(days=1), T0),
        ],
        schemas.HISTORY_VERSIONS,
    )
    run = T0 + dt.timedelta(hours=1)
    source = spark.createDataFrame(
        [("A", "m2", 1.0, run), ("B", "m", None, run), ("E", "m", 5.0, run), ("D", "m", 4.5, run)],
        "sensor_id string, metric_name string, metric_value double, ingestion_timestamp timestamp_ntz",
    )
    once = history.apply_snapshot(hist, source, run)
    twice = history.apply_snapshot(once, source, run)
    ok, why = same_rows(twice.collect(), once.collect())
    assert ok, why
    rows = {(r.sensor_id, r.valid_from): r for r in once.collect()}
    assert rows[("A", T0)].valid_to is None  # same value: unchanged, metric name not compared
    assert rows[("B", T0)].valid_to is None  # NULL equals NULL
    assert rows[("C", T0)].valid_to == run  # missing from the source: closed
    assert rows[("E", run)].valid_to is None  # new sensor opens
    assert rows[("D", run)].metric_value == 4.5  # a closed sensor returns with a new version
    kept = history.apply_snapshot(hist, source, run, close_deleted=False)
    assert {(r.sensor_id, r.valid_to) for r in kept.collect() if r.sensor_id == "C"} == {("C", None)}


def test_history_as_of_boundaries(spark):
    hist = spark.createDataFrame(
        [("A", "m", 1.0, T0, T0, T0 + dt.timedelta(hours=1)), ("A", "m", 2.0, T0, T0 + dt.timedelta(hours=1), None)],
        schemas.HISTORY_VERSIONS,
    )
    at = [r.metric_value for r in history.history_as_of(hist, T0 + dt.timedelta(hours=1)).collect()]
    assert at == [2.0]
    before = history.history_as_of(hist, T0 - dt.timedelta(seconds=1)).count()
    assert before == 0


def test_interval_violations_found(spark):
    hist = spark.createDataFrame(
        [
            ("A", "m", 1.0, T0, T0, None),
            ("A", "m", 2.0, T0, T0 + dt.timedelta(hours=1), None),
            ("B", "m", 1.0, T0, T0, T0),
            ("C", "m", 1.0, T0, T0, T0 + dt.timedelta(hours=1)),
        ],
        schemas.HISTORY_VERSIONS,
    )
    found = {r.sensor_id: tuple(r)[1:] for r in history.interval_violations(hist).collect()}
    assert found == {"A": (2, 1, 0, 0), "B": (0, 0, 1, 0)}
