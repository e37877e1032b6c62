"""Small worked cases through the operators: thresholds and NULLs, upserts with late rows, deletes in history."""

import datetime as dt
import json


from sensorlake import schemas
from sensorlake.operators import history, landing, marts, quality, refine, serving, state
from tests.compare import same_rows

DAY = dt.datetime(2024, 1, 1)


def _at(h, m=0, s=0):
    return DAY.replace(hour=h, minute=m, second=s)


def _messages(spark, readings):
    """Topic rows from (sensor, metric, value, time) readings; made-up payloads for the test."""
    rows = []
    for offset, (sensor, metric, value, time) in enumerate(readings):
        payload = {"sensor_id": sensor, "metric_name": metric, "metric_value": value, "status": "OK",
                   "ingestion_timestamp": time.strftime("%Y-%m-%d %H:%M:%S")}
        rows.append(("plant.telemetry.readings", 0, offset, 1704103200000 + offset, None, json.dumps(payload)))
    return spark.createDataFrame(rows, schemas.SENSOR_MESSAGES)


THRESHOLD_READINGS = [
    ("S1", "Temperature (C)", 80, _at(10)),
    ("S1", "Temperature (C)", 90, _at(10, 59, 59)),
    ("S1", "Temperature (C)", 80, _at(11)),
    ("S2", "Vibration (Hz)", 5, _at(10, 10)),
    ("S2", "Vibration (Hz)", 91, _at(11, 10)),
    ("S2", "Vibration (Hz)", None, _at(11, 20)),
    ("S3", "Pressure(kPa)", 75, _at(10, 30)),
    (None, "Vibration (Hz)", 99, _at(10, 40)),
]


def test_thresholds_and_nulls(spark):
    envelope = landing.land_messages(_messages(spark, THRESHOLD_READINGS))
    bronze = refine.bronze_readings(envelope)
    silver = refine.silver_readings(bronze)
    assert silver.count() == 7
    got = sorted(
        (r.sensor_id, r.metric_name, r.observation_hour.hour, r.avg_reading, r.max_reading, r.min_reading, r.reading_count, r.health_status)
        for r in marts.hourly_metric_stats(silver, match="ignore_case").collect()
    )
    assert got == [
        ("S1", "TEMPERATURE", 10, 85.0, 90.0, 80.0, 2, "CRITICAL"),
        ("S1", "TEMPERATURE", 11, 80.0, 80.0, 80.0, 1, "NORMAL"),
        ("S2", "VIBRATION", 10, 5.0, 5.0, 5.0, 1, "NORMAL"),
        ("S2", "VIBRATION", 11, 91.0, 91.0, 91.0, 2, "MAINTENANCE_REQUIRED"),
        ("S3", "PRESSURE(KPA)", 10, 75.0, 75.0, 75.0, 1, "NORMAL"),
    ]
    assert {r.health_status for r in marts.hourly_metric_stats(silver, match="exact").collect()} == {"NORMAL"}
    assert marts.hourly_sensor_stats(refine.staging_readings(envelope)).count() == 6
    counts = {r.sensor_id: r.health_status_count for r in marts.sensor_summary(silver).collect()}
    assert counts == {"S1": 0, "S2": 1, "S3": 0}
    latest = state.latest_per_sensor(bronze)
    feed = serving.gold_feed(latest)
    bands = {r.sensor_id: (r.metric_value, r.status) for r in feed.collect()}
    assert bands == {"S1": (80.0, "WARNING"), "S2": (None, "HEALTHY"), "S3": (75.0, "HEALTHY"), None: (99.0, "CRITICAL")}
    kpis = serving.plant_kpis(feed).first()
    assert (kpis.critical_alerts, kpis.avg_vibration, kpis.active_sensors) == (1, 99.0, 4)
    nulls = {r.column_name: r.failures for r in quality.check_not_null(silver).collect()}
    assert nulls == {"sensor_id": 0, "metric_name": 0, "metric_value": 1, "ingestion_timestamp": 0}
    assert [tuple(r) for r in quality.check_accepted_values(silver).collect()] == [("PRESSURE(KPA)", 1)]


BRONZE = (
    "topic string, kafka_partition int, kafka_offset bigint, create_time_ms bigint, sensor_id string, "
    "metric_name string, metric_value double, last_updated_at timestamp_ntz"
)


def _run(spark, first_offset, rows):
    return spark.createDataFrame(
        [("t", 0, first_offset + i, first_offset + i, s, "m", v, t) for i, (s, v, t) in enumerate(rows)], BRONZE
    )


def test_upsert_runs_with_ties_and_late_rows(spark):
    run1 = _run(spark, 0, [("A", 50.0, _at(10)), ("A", 80.0, _at(10, 5)), ("B", 95.0, _at(10, 10)), ("B", 96.0, _at(10, 10))])
    run2 = _run(spark, 10, [("A", 70.0, _at(10, 7)), ("C", 60.0, _at(10, 10)), ("B", 40.0, _at(10, 20)), ("D", 91.0, _at(10, 21))])
    empty = spark.createDataFrame([], schemas.MASTER_STATE)
    def values(df):
        return {r.sensor_id: r.metric_value for r in df.collect()}

    drop1 = state.upsert_latest(empty, run1, "drop")
    keep1 = state.upsert_latest(empty, run1, "keep")
    assert values(drop1) == values(keep1) == {"A": 80.0, "B": 96.0}
    drop2 = spark.createDataFrame(state.upsert_latest(drop1, run2, "drop").collect(), schemas.MASTER_STATE)
    keep2 = spark.createDataFrame(state.upsert_latest(keep1, run2, "keep").collect(), schemas.MASTER_STATE)
    assert values(drop2) == {"A": 80.0, "B": 40.0, "D": 91.0}
    assert values(keep2) == {"A": 70.0, "B": 40.0, "C": 60.0, "D": 91.0}
    assert values(state.upsert_latest(drop2, run2, "drop")) == values(drop2)
    assert values(state.upsert_latest(keep2, run2, "keep")) == values(keep2)


def test_history_with_deletes_and_returns(spark):
    runs = [_at(1), _at(2), _at(3), _at(4)]
    sources = [
        {"A": 10.0, "B": 20.0, "C": None},
        {"A": 11.0, "B": 20.0, "C": None, "D": 5.0},
        {"A": 11.0, "C": 7.0, "D": 5.0},
        {"A": 11.0, "B": 20.0, "C": 7.0, "D": 5.0},
    ]
    hist = spark.createDataFrame([], schemas.HISTORY_VERSIONS)
    load_rows = []
    for i, (run, source) in enumerate(zip(runs, sources)):
        # A changed metric name alone must open no version.
        src = spark.createDataFrame(
            [(s, f"name{i}", v, run) for s, v in source.items()],
            "sensor_id string, metric_name string, metric_value double, ingestion_timestamp timestamp_ntz",
        )
        hist = spark.createDataFrame(history.apply_snapshot(hist, src, run).collect(), schemas.HISTORY_VERSIONS)
        load_rows += [(f"f{i}.csv", j, s, f"name{i}", v, run, "x.csv") for j, (s, v) in enumerate(source.items())]
    versions = sorted(((r.sensor_id, r.metric_value, r.valid_from, r.valid_to) for r in hist.collect()), key=lambda r: (r[0], r[2]))
    t1, t2, t3, t4 = runs
    assert versions == sorted([
        ("A", 10.0, t1, t2), ("A", 11.0, t2, None),
        ("B", 20.0, t1, t3), ("B", 20.0, t4, None),
        ("C", None, t1, t3), ("C", 7.0, t3, None),
        ("D", 5.0, t2, None),
    ], key=lambda r: (r[0], r[2]))
    summary = {r.sensor_id: (r.version_count, r.first_seen, r.last_change) for r in marts.history_summary(hist).collect()}
    assert summary == {"A": (2, t1, t2), "B": (2, t1, t4), "C": (2, t1, t3), "D": (1, t2, t2)}
    # The one-plan replay over the same load rows gives the same history (the lookback window
    # is shorter than the gap between runs, so each run sees only its own source).
    load = spark.createDataFrame(load_rows, schemas.LOAD_TABLE)
    run_df = spark.createDataFrame([(r,) for r in runs], "run_ts timestamp_ntz")
    replayed = history.replay_history(load, run_df, lookback_hours=1)
    ok, why = same_rows(replayed.collect(), hist.collect())
    assert ok, why
    master = spark.createDataFrame([("A", "m", 1.0, t4), ("Z", "m", 2.0, t4)], schemas.MASTER_STATE)
    lonely = [r for r in marts.sensor_analytics(master, hist).collect() if r.sensor_id == "Z"][0]
    assert (lonely.version_count, lonely.first_seen, lonely.last_change) == (None, None, None)
