"""The scheduled refresh end to end: a second run of the same refresh changes no table."""

import datetime as dt

from sensorlake.plans import refresh
from sensorlake.sources import versions


def test_refresh_twice_changes_nothing(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    run_ts = dt.datetime(2025, 3, 2, 23, 0)
    first = {r.table: r.rows for r in refresh.refresh(spark, root, work_dir, run_ts).collect()}
    second = {r.table: r.rows for r in refresh.refresh(spark, root, work_dir, run_ts).collect()}
    assert first == second
    assert first["quality_report"] == 8 and first["load_table"] > 0
    # The rerun added no version to the state tables and no batch to the load table.
    assert len(versions.complete_versions(spark, f"{work_dir}/master")) == 1
    assert len(versions.complete_versions(spark, f"{work_dir}/history")) == 1
    assert len(versions.complete_batches(spark, f"{work_dir}/load_table")) == 1
    # Nor does an older run that starts late take any file again or turn the state back.
    late = {r.table: (r.path, r.rows) for r in refresh.refresh(spark, root, work_dir, run_ts - dt.timedelta(days=3)).collect()}
    assert {name: late[name][1] for name in ("load_table", "master", "history")} == {
        name: first[name] for name in ("load_table", "master", "history")
    }
    assert len(versions.complete_versions(spark, f"{work_dir}/history")) == 1
