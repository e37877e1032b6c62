"""Results do not depend on the session time zone or on ANSI mode."""

import pytest

from sensorlake.plans import dashboard, marts, state
from tests.compare import same_rows

JOBS = [marts.hourly_metric_stats_ignore_case, state.upsert_sensor_master, dashboard.live_feed]


@pytest.mark.parametrize("setting,value", [("spark.sql.session.timeZone", "America/New_York"), ("spark.sql.ansi.enabled", "false")])
def test_results_ignore_session_settings(spark, data_dir, setting, value):
    root = f"{data_dir}/sf0.001"
    baseline = [job(spark, root).collect() for job in JOBS]
    previous = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        changed = [job(spark, root).collect() for job in JOBS]
    finally:
        spark.conf.set(setting, previous)
    for job, before, after in zip(JOBS, baseline, changed):
        ok, why = same_rows(after, before)
        assert ok, f"{job.__name__}: {why}"
