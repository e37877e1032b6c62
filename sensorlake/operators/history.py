"""Value history per sensor (SCD type 2): snapshots, replay over many runs, point-in-time lookups.

A version is ``[valid_from, valid_to)`` with NULL ``valid_to`` while open; validity
comes from refresh-run times, not reading times. The snapshot compares only the
value (NULL equals NULL), never the metric name.

Replaying every run is done in one set-based plan, not one job per run: each
load row is mapped to the first run that sees it (an as-of lookup against a
small run calendar), reduced to one row per (sensor, run), and the versions fall
out of a gaps-and-islands pass per sensor. Per sensor that pass sees at most one
row per run, so a sensor that sends a large share of all readings stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.parsing import hour_floor, ntz_literal
from sensorlake.operators.state import latest_per_key

HISTORY_COLUMNS = ("sensor_id", "metric_name", "metric_value", "ingestion_timestamp", "valid_from", "valid_to")

def load_newest_first() -> tuple[Column, ...]:
    """Latest load row first: newest reading time, then larger staged file and line number."""
    return (F.col("ingestion_timestamp").desc(), F.col("stage_file").desc(), F.col("line_no").desc())


def snapshot_source(load: DataFrame, run_ts, lookback: str = "24 hours") -> DataFrame:
    """Per non-NULL sensor, its latest load row with reading time in ``(run_ts - lookback, run_ts]``."""
    r = ntz_literal(run_ts)
    window = load.where(
        F.col("sensor_id").isNotNull()
        & (F.col("ingestion_timestamp") > r - F.expr(f"INTERVAL {lookback}"))
        & (F.col("ingestion_timestamp") <= r)
    )
    return latest_per_key(window, order=load_newest_first()).select(
        "sensor_id", "metric_name", "metric_value", "ingestion_timestamp"
    )


def apply_snapshot(history: DataFrame, source: DataFrame, run_ts, close_deleted: bool = True) -> DataFrame:
    """The whole history after one snapshot run at ``run_ts``.

    New and changed sensors open a version at ``run_ts``; a changed open version
    closes at ``run_ts``; with ``close_deleted`` an open version whose sensor is
    missing from the source closes too. Closed versions and unchanged open ones
    are kept as they are, so applying the same run twice changes nothing.
    """
    r = ntz_literal(run_ts)
    hist = history.select(*HISTORY_COLUMNS)
    closed = hist.where(F.col("valid_to").isNotNull())
    open_ = hist.where(F.col("valid_to").isNull())
    src = source.select(
        "sensor_id",
        F.col("metric_name").alias("s_name"),
        F.col("metric_value").alias("s_value"),
        F.col("ingestion_timestamp").alias("s_time"),
        F.lit(True).alias("in_source"),
    )
    j = open_.withColumn("in_history", F.lit(True)).join(src, "sensor_id", "full_outer")
    in_hist, in_src = F.col("in_history").isNotNull(), F.col("in_source").isNotNull()
    same = F.col("metric_value").eqNullSafe(F.col("s_value"))

    stays_open = in_hist & ((in_src & same) | (~in_src & F.lit(not close_deleted)))
    closes = in_hist & ((in_src & ~same) | (~in_src & F.lit(close_deleted)))
    opens = in_src & (~in_hist | ~same)

    def version(name, value, time, start, end):
        return F.struct(
            F.col("sensor_id").alias("sensor_id"),
            name.alias("metric_name"),
            value.alias("metric_value"),
            time.alias("ingestion_timestamp"),
            start.alias("valid_from"),
            end.alias("valid_to"),
        )

    old_version = (F.col("metric_name"), F.col("metric_value"), F.col("ingestion_timestamp"), F.col("valid_from"))
    # Each joined row yields up to two versions (a closed one and a new one), from one pass over the join.
    outputs = F.array_compact(
        F.array(
            F.when(stays_open, version(*old_version, F.col("valid_to"))),
            F.when(closes, version(*old_version, r)),
            F.when(opens, version(F.col("s_name"), F.col("s_value"), F.col("s_time"), r, F.lit(None).cast("timestamp_ntz"))),
        )
    )
    touched = j.select(F.explode(outputs).alias("v")).select("v.*")
    return closed.unionByName(touched)


def _calendar(run_times: DataFrame) -> tuple[DataFrame, Column]:
    """Hourly run calendar for as-of lookups, with the first run time as a scalar.

    One row per hour between the first and the last run: the sorted run times in
    that hour and the first run in any later hour. Its size follows the span of
    the schedule, not the data.
    """
    runs = run_times.select(F.col("run_ts")).distinct()
    by_hour = runs.groupBy(hour_floor(F.col("run_ts")).alias("h")).agg(
        F.array_sort(F.collect_list("run_ts")).alias("in_hour"), F.min("run_ts").alias("first_in_hour")
    )
    span = runs.agg(hour_floor(F.min("run_ts")).alias("lo"), hour_floor(F.max("run_ts")).alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("h"))
    later = Window.orderBy("h").rowsBetween(1, Window.unboundedFollowing)
    calendar = (
        hours.join(by_hour, "h", "left")
        .withColumn("next_after", F.min("first_in_hour").over(later))
        .select("h", F.coalesce("in_hour", F.array().cast("array<timestamp_ntz>")).alias("in_hour"), "next_after")
    )
    first_run = runs.agg(F.min("run_ts")).scalar()
    return calendar, first_run


def _first_run_at_or_after(df: DataFrame, t: str, out: str, calendar: DataFrame, first_run: Column) -> DataFrame:
    """Add ``out`` = the first run time at or after column ``t`` (NULL when no run follows)."""
    hour_col = f"_h_{out}"
    joined = df.withColumn(hour_col, hour_floor(F.col(t))).join(
        calendar.withColumnRenamed("h", hour_col), hour_col, "left"
    )
    in_hour = F.array_min(F.filter(F.col("in_hour"), lambda r: r >= F.col(t)))
    value = F.when(F.col(t) <= first_run, first_run).otherwise(F.coalesce(in_hour, F.col("next_after")))
    return joined.withColumn(out, value).drop(hour_col, "in_hour", "next_after")


def replay_history(load: DataFrame, run_times: DataFrame, close_deleted: bool = True, lookback_hours: int = 24) -> DataFrame:
    """History after applying a snapshot at every run in ``run_times``, starting empty.

    Equivalent to calling :func:`apply_snapshot` once per run in time order with
    :func:`snapshot_source` as the source, but computed in one plan.
    """
    calendar, first_run = _calendar(run_times)

    events = load.where(F.col("sensor_id").isNotNull() & F.col("ingestion_timestamp").isNotNull()).select(
        "sensor_id",
        "metric_name",
        "metric_value",
        "ingestion_timestamp",
        "stage_file",
        "line_no",
        (F.col("ingestion_timestamp") + F.expr(f"INTERVAL {lookback_hours} HOURS")).alias("_expires_at"),
    )
    # The run that first sees each row; rows after the last run are never seen.
    events = _first_run_at_or_after(events, "ingestion_timestamp", "open_run", calendar, first_run)
    events = events.where(F.col("open_run").isNotNull())
    # At each run only the latest row of each sensor counts.
    events = latest_per_key(events, keys=("sensor_id", "open_run"), order=load_newest_first())
    # The first run at which the row has left the lookback window.
    events = _first_run_at_or_after(events, "_expires_at", "expire_run", calendar, first_run)

    per_sensor = Window.partitionBy("sensor_id").orderBy("open_run")
    rows = events.withColumn("next_open", F.lead("open_run").over(per_sensor)).withColumn(
        "end_run", F.least(F.col("next_open"), F.col("expire_run"))
    )
    # A row is seen by the runs in [open_run, end_run); rows expired before their first run are never seen.
    present = rows.where(F.col("expire_run").isNull() | (F.col("open_run") < F.col("expire_run")))

    prev_value = F.lag("metric_value").over(per_sensor)
    prev_end = F.lag("end_run").over(per_sensor)
    first = F.lag("open_run").over(per_sensor).isNull()
    changed = ~F.col("metric_value").eqNullSafe(prev_value)
    if close_deleted:
        starts = first | changed | ~prev_end.eqNullSafe(F.col("open_run"))
    else:
        starts = first | changed
    marked = present.withColumn("_starts", starts.cast("int")).withColumn(
        "_version", F.sum("_starts").over(per_sensor.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = marked.groupBy("sensor_id", "_version").agg(
        F.min_by(F.struct("metric_name", "metric_value", "ingestion_timestamp"), F.col("open_run")).alias("first"),
        F.min("open_run").alias("valid_from"),
        F.max_by(F.col("end_run"), F.col("open_run")).alias("last_end"),
    )
    if close_deleted:
        valid_to = F.col("last_end")
    else:
        valid_to = F.lead("valid_from").over(Window.partitionBy("sensor_id").orderBy("valid_from"))
    return versions.select(
        "sensor_id",
        F.col("first.metric_name").alias("metric_name"),
        F.col("first.metric_value").alias("metric_value"),
        F.col("first.ingestion_timestamp").alias("ingestion_timestamp"),
        "valid_from",
        valid_to.alias("valid_to"),
    )


def history_as_of(history: DataFrame, moment) -> DataFrame:
    """Versions valid at ``moment``: started at or before it, and open or closed after it."""
    t = ntz_literal(moment)
    return history.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    ).select("sensor_id", "metric_name", "metric_value", "ingestion_timestamp", "valid_from")


def interval_violations(history: DataFrame) -> DataFrame:
    """Sensors whose versions break the history's laws, with a count per law.

    At most one open version; consecutive versions (by ``valid_from``) do not
    overlap; no interval is empty; no two versions share a start.
    """
    order = Window.partitionBy("sensor_id").orderBy(
        F.col("valid_from").asc(), F.col("valid_to").asc_nulls_last()
    )
    same_start = Window.partitionBy("sensor_id", "valid_from")
    prev_to = F.lag("valid_to").over(order)
    has_prev = F.lag("valid_from").over(order).isNotNull()
    marked = history.select(
        "sensor_id",
        F.col("valid_to").isNull().alias("_open"),
        (has_prev & (prev_to.isNull() | (prev_to > F.col("valid_from")))).alias("_overlap"),
        (F.col("valid_to") <= F.col("valid_from")).alias("_empty"),
        (F.count(F.lit(1)).over(same_start) > 1).alias("_repeated"),
    )
    return (
        marked.groupBy("sensor_id")
        .agg(
            F.count_if("_open").alias("open_versions"),
            F.count_if("_overlap").alias("overlaps"),
            F.count_if(F.coalesce("_empty", F.lit(False))).alias("empty_intervals"),
            F.count_if("_repeated").alias("repeated_starts"),
        )
        .where(
            (F.col("open_versions") > 1)
            | (F.col("overlaps") > 0)
            | (F.col("empty_intervals") > 0)
            | (F.col("repeated_starts") > 0)
        )
    )
