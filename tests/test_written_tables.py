"""Jobs that keep a table write it once a run: a repeated run changes nothing, a new one adds a version."""

import datetime as dt

import pytest

from sensorlake.plans import history, quality, state
from sensorlake.sources import versions


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job", [state.upsert_sensor_master, state.upsert_sensor_master_keep_late])
def test_upserts_write_one_version_a_run(spark, data_dir, work_dir, job):
    first = _rows(job(spark, f"{data_dir}/odd", work_dir))
    # The same run over other input finds its version complete.
    assert _rows(job(spark, f"{data_dir}/sf0.001", work_dir)) == first
    assert versions.complete_versions(spark, work_dir) == [1]
    second = job(spark, f"{data_dir}/sf0.001", work_dir, run=2)
    assert versions.complete_versions(spark, work_dir) == [1, 2]
    # No sensor is ever deleted.
    assert {r[0] for r in first} <= {r.sensor_id for r in second.collect()}
    assert _rows(job(spark, f"{data_dir}/odd", work_dir, run=1)) == _rows(second)


def test_history_and_first_state_are_written_once(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    for name, job in (
        ("state", lambda table: state.latest_per_sensor(spark, root, table)),
        ("replay", lambda table: history.snapshot_sensor_history(spark, root, table)),
        ("one", lambda table: history.extend_history_one_run(spark, root, table=table)),
    ):
        table = f"{work_dir}/{name}"
        assert _rows(job(table)) == _rows(job(table)) != []
        assert len(versions.complete_versions(spark, table)) == 1
    later = history.EXTEND_RUN_TS + dt.timedelta(hours=1)
    assert history.extend_history_one_run(spark, root, later, f"{work_dir}/one").count() > 0
    assert len(versions.complete_versions(spark, f"{work_dir}/one")) == 2


def test_quality_reports_are_kept(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    assert _rows(quality.run_quality_suite(spark, root, reports=work_dir)) == _rows(
        quality.run_quality_suite(spark, root, reports=work_dir)
    )
    assert len(versions.complete_versions(spark, work_dir)) == 1
