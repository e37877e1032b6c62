"""Distribution summaries against brute force: exact quantiles, whiskers, sketches and densities."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.functions.parsing import hour_floor
from sensorlake.operators import distribution


def _values(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(3000):
        group = rng.choice(["a", "b", None])
        status = rng.choice(["OK", None])
        value = rng.choice([None, float(rng.randrange(20)), round(rng.gauss(50, 10), 2)])
        rows.append((group, status, value))
    rows += [("solo", "OK", 7.0), ("nulls", "OK", None)]
    return rows, spark.createDataFrame(rows, "metric_name string, status string, metric_value double")


def _groups(rows):
    out = {}
    for g, s, v in rows:
        if v is not None:
            out.setdefault((g, s), []).append(v)
    return out


@pytest.mark.parametrize("order_all_below", [0, 40_000])
def test_exact_quantiles_match_numpy(spark, order_all_below):
    rows, df = _values(spark, 3)
    # Groups large enough for brackets: one with spread values, one with heavy ties.
    rng = random.Random(8)
    large = [("large", "OK", rng.lognormvariate(3, 1)) for _ in range(60_000)]
    large += [("tied", "OK", float(rng.choice([1, 1, 1, 2, 3]))) for _ in range(50_000)]
    rows, df = rows + large, df.union(spark.createDataFrame(large, df.schema))
    if not order_all_below:
        rows, df = large, df.where("metric_name in ('large', 'tied')")
    got = distribution.exact_quantiles(
        df, "metric_value", ["metric_name", "status"], order_all_below=order_all_below
    ).collect()
    expected = {k: (len(v), *np.quantile(v, [0.25, 0.5, 0.75], method="linear")) for k, v in _groups(rows).items()}
    assert len(got) == len(expected)
    for r in got:
        n, *qs = expected[(r.metric_name, r.status)]
        assert r.n == n
        for a, b in zip((r.q0, r.q1, r.q2), qs):
            assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_box_stats_whiskers_and_outliers(spark):
    rows, df = _values(spark, 4)
    got = {(r.metric_name, r.status): r for r in distribution.box_stats(df).collect()}
    for key, values in _groups(rows).items():
        q1, q3 = np.quantile(values, [0.25, 0.75], method="linear")
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = [v for v in values if lo <= v <= hi]
        r = got[key]
        assert r.whisker_low == min(inside) and r.whisker_high == max(inside)
        assert r.outliers == len(values) - len(inside)
    assert ("nulls", "OK") not in got


def test_box_stats_shuffles_at_most_five_times(spark, monkeypatch):
    rows, df = _values(spark, 4)
    plans = []

    def written(step, job, write=distribution.write_scratch):
        plans.append(step._jdf.queryExecution().executedPlan().toString())
        return write(step, job)

    monkeypatch.setattr(distribution, "write_scratch", written)
    result = distribution.box_stats(df)
    plans.append(result._jdf.queryExecution().executedPlan().toString())
    assert sum(plan.count("Exchange hashpartitioning") for plan in plans) <= 5


def test_box_stats_approx_ranks(spark):
    rows, df = _values(spark, 5)
    for r in distribution.box_stats_approx(df).collect():
        values = sorted(_groups(rows)[(r.metric_name, r.status)])
        n = len(values)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            target = math.floor(p * (n - 1))
            positions = [i for i, v in enumerate(values) if v == q]
            assert positions and min(abs(i - target) for i in positions) <= max(1, 0.01 * n)


def test_value_density_matches_formula(spark):
    rows, df = _values(spark, 6)
    got = distribution.value_density(df).collect()
    for (g, s), values in _groups(rows).items():
        curve = sorted((r.point_no, r.x, r.density) for r in got if (r.metric_name, r.status) == (g, s))
        if len(values) < 2:
            assert curve == []
            continue
        v = np.array(values)
        h = 1.06 * v.std(ddof=1) * len(v) ** -0.2
        assert len(curve) == 50
        for k, x, d in curve:
            assert math.isclose(x, v.min() + k * (v.max() - v.min()) / 49, rel_tol=1e-9)
            want = np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
            assert math.isclose(d, want, rel_tol=1e-9, abs_tol=1e-15)


def test_active_sensors_within_tolerance(spark, data_dir):
    from sensorlake.plans import readings

    silver = readings.silver_readings(spark, f"{data_dir}/sf0.01")
    approx = {r.hour: r.approx_sensors for r in distribution.active_sensors_per_hour(silver).collect()}
    exact = {
        r.hour: r.n
        for r in silver.groupBy(hour_floor(F.col("ingestion_timestamp")).alias("hour"))
        .agg(F.count_distinct("sensor_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for hour, n in exact.items():
        assert abs(approx[hour] - n) <= max(1, 0.05 * n)


def test_clock_drift_median_is_a_real_delay(spark):
    import datetime as dt

    rows = []
    base = dt.datetime(2025, 1, 1)
    epoch_ms = int((base - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    for i, delay in enumerate([1.0, 2.0, 3.0, 500.0, -120.0]):
        rows.append(("t", 0, i, epoch_ms + int(delay * 1000), "A", "m", 1.0, base))
    for i, delay in enumerate([-300.0, -310.0, -290.0]):
        rows.append(("t", 0, 10 + i, epoch_ms + int(delay * 1000), "B", "m", 1.0, base))
    bronze = spark.createDataFrame(
        rows,
        "topic string, kafka_partition int, kafka_offset bigint, create_time_ms bigint, sensor_id string, "
        "metric_name string, metric_value double, last_updated_at timestamp_ntz",
    )
    got = {r.sensor_id: (r.readings, r.median_delay_seconds, r.clock_ahead) for r in distribution.device_clock_drift(bronze).collect()}
    assert got == {"A": (5, 2.0, False), "B": (3, -300.0, True)}
