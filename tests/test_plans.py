"""Physical plans: the scale-relevant operators are the ones we expect, and nothing runs in Python."""

import pytest

from sensorlake.operators import state as operators
from sensorlake.plans import dashboard, history, marts, readings, state


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_latest_per_sensor_limits_rows_before_the_shuffle(spark, data_dir):
    # The job returns the table it wrote, so look at the plan that computes it.
    plan = _plan(operators.latest_per_sensor(readings.bronze_readings(spark, f"{data_dir}/sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [dashboard.live_feed, dashboard.gold_feed])
def test_feeds_are_top_k(spark, data_dir, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize(
    "job",
    [readings.silver_readings, marts.hourly_metric_stats_ignore_case, state.upsert_sensor_master, history.snapshot_sensor_history],
)
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(marts.metric_health_summary(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<metric_name:string,metric_value:double,last_updated_at:timestamp_ntz>" in plan
    assert "sensor_id" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_point_in_time_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(history.history_as_of(spark, f"{data_dir}/sf0.001"))
    pushed = plan.split("PushedFilters:")[1].split("]")[0]
    assert "LessThanOrEqual(valid_from" in pushed


def test_freshness_cutoff_reaches_the_messages_scan(spark, data_dir):
    from sensorlake.plans import quality

    plan = _plan(quality.check_freshness(spark, f"{data_dir}/sf0.001"))
    pushed = plan.split("PushedFilters:")[1].split("]")[0]
    assert "GreaterThan(create_time_ms" in pushed
