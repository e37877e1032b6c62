"""Comparing Spark results with DuckDB results, order-free and with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLE_NAMES = (
    "sensor_messages",
    "batch_readings",
    "stage_lines",
    "master_state",
    "history_versions",
    "refresh_runs",
    "run_offsets",
    "run_files",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con


def _key(row) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def same_rows(got, expected) -> tuple[bool, str]:
    """Multiset equality of two row lists, floats compared with a relative tolerance."""
    got = sorted((tuple(r) for r in got), key=_key)
    expected = sorted((tuple(r) for r in expected), key=_key)
    if len(got) != len(expected):
        return False, f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        if len(g) != len(e) or not all(_close(a, b) for a, b in zip(g, e)):
            return False, f"row {g} differs from {e}"
    return True, ""
