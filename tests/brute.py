"""Plain-Python versions of the history replay, used as a second opinion in tests."""

from __future__ import annotations

import datetime as dt
import math


def _same(a, b) -> bool:
    na = a is None or (isinstance(a, float) and math.isnan(a))
    nb = b is None or (isinstance(b, float) and math.isnan(b))
    return (na and nb) or (not na and not nb and a == b)


def replay(load_rows, run_times, close_deleted=True, lookback=dt.timedelta(hours=24)):
    """Apply one snapshot per run, in time order, starting from an empty history.

    ``load_rows`` are dicts with sensor_id, metric_name, metric_value,
    ingestion_timestamp, stage_file, line_no.
    """
    rows = [r for r in load_rows if r["sensor_id"] is not None and r["ingestion_timestamp"] is not None]
    rows.sort(key=lambda r: (r["ingestion_timestamp"], r["stage_file"], r["line_no"]))
    history, open_ = [], {}
    for run in sorted(set(run_times)):
        source = {}
        for r in rows:
            if run - lookback < r["ingestion_timestamp"] <= run:
                source[r["sensor_id"]] = r
        for sensor, r in source.items():
            if sensor in open_:
                version = history[open_[sensor]]
                if _same(version[2], r["metric_value"]):
                    continue
                version[5] = run
            history.append([sensor, r["metric_name"], r["metric_value"], r["ingestion_timestamp"], run, None])
            open_[sensor] = len(history) - 1
        if close_deleted:
            for sensor in [s for s in open_ if s not in source]:
                history[open_[sensor]][5] = run
                del open_[sensor]
    return [tuple(v) for v in history]
