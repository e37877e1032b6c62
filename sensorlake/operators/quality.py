"""Data-quality checks. Each returns a DataFrame of findings; callers decide to warn or fail.

Every check is one aggregation pass (partial on each task, then a small final
merge), so checks never move whole tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.health import ACCEPTED_METRICS, clean_metric_name
from sensorlake.functions.parsing import epoch_millis_to_ntz, hour_floor, ntz_literal

SILVER_REQUIRED = ("sensor_id", "metric_name", "metric_value", "ingestion_timestamp")

# Valid value ranges per cleaned metric name: (metric, lowest, highest), inclusive.
# Physical plausibility bounds for the plant's sensors; fault codes such as
# -999 or 1e9 and sub-absolute-zero temperatures fall outside.
VALUE_RANGES = (
    ("TEMPERATURE", -50.0, 200.0),
    ("PRESSURE", 0.0, 2000.0),
    ("VIBRATION", 0.0, 500.0),
    ("POWER CONSUMPTION", 0.0, 10000.0),
    ("HUMIDITY", 0.0, 100.0),
)


def check_not_null(df: DataFrame, cols: Sequence[str] = SILVER_REQUIRED) -> DataFrame:
    """One row per column with the number of NULLs, zero included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], list(cols), "column_name", "failures")


def check_accepted_values(df: DataFrame, col: str = "metric_name", values: Sequence[str] = ACCEPTED_METRICS) -> DataFrame:
    """Non-NULL values outside the accepted set, with the number of rows carrying each."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def check_unique(df: DataFrame, keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Key values found on more than one row (NULL counts as one value), with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("failures")).where(F.col("failures") > 1)


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts of two tables and their absolute difference; a mismatch only warns."""
    target_count = target.agg(F.count(F.lit(1))).scalar()
    return (
        source.agg(F.count(F.lit(1)).alias("source_count"))
        .withColumn("target_count", target_count)
        .withColumn("difference", F.abs(F.col("source_count") - F.col("target_count")))
        .withColumn("consistent", F.col("difference") == F.lit(0))
    )


def check_freshness(envelope: DataFrame, as_of: dt.datetime, within: str = "1 hour") -> DataFrame:
    """Messages received strictly after ``as_of - within`` (no upper bound); stale when none."""
    cutoff = ntz_literal(as_of) - F.expr(f"INTERVAL {within}")
    return envelope.agg(F.count_if(F.col("create_time") > cutoff).alias("recent_count")).withColumn(
        "stale", F.col("recent_count") == F.lit(0)
    )


def check_value_range(silver: DataFrame, ranges=VALUE_RANGES) -> DataFrame:
    """Readings outside the valid range of their metric, per metric.

    Only metrics with a declared range are checked; NULL values are left to
    :func:`check_not_null`. Returns every declared metric with its checked and
    failing row counts and the smallest and largest offending values.
    """
    spec = silver.sparkSession.createDataFrame(
        [(name, lo, hi) for name, lo, hi in ranges], "metric_name string, low double, high double"
    )
    checked = silver.where(F.col("metric_value").isNotNull()).join(F.broadcast(spec), "metric_name", "inner")
    outside = (F.col("metric_value") < F.col("low")) | (F.col("metric_value") > F.col("high"))
    found = checked.groupBy("metric_name").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(outside).alias("failures"),
        F.min(F.when(outside, F.col("metric_value"))).alias("lowest_failure"),
        F.max(F.when(outside, F.col("metric_value"))).alias("highest_failure"),
    )
    return (
        spec.join(found, "metric_name", "left")
        .select(
            "metric_name",
            "low",
            "high",
            F.coalesce("checked", F.lit(0)).alias("checked"),
            F.coalesce("failures", F.lit(0)).alias("failures"),
            "lowest_failure",
            "highest_failure",
        )
    )


def quality_report(
    bronze: DataFrame,
    master: DataFrame,
    load: DataFrame,
    as_of: dt.datetime,
    within: str = "1 hour",
    accepted: Sequence[str] = ACCEPTED_METRICS,
) -> DataFrame:
    """One pass/fail line per check of a refresh; failures warn and never stop the refresh.

    The silver checks and the freshness check read the typed messages in one
    aggregation: every typed message counts for freshness, and the rows with a
    sensor id (the silver rows, with the cleaned metric name) for the rest.
    """
    silver_row = F.col("sensor_id").isNotNull()
    metric = clean_metric_name(F.col("metric_name"))
    cutoff = ntz_literal(as_of) - F.expr(f"INTERVAL {within}")
    figures = bronze.agg(
        F.lit(0).cast("long").alias("not_null:sensor_id"),
        F.count_if(silver_row & F.col("metric_name").isNull()).alias("not_null:metric_name"),
        F.count_if(silver_row & F.col("metric_value").isNull()).alias("not_null:metric_value"),
        F.count_if(silver_row & F.col("last_updated_at").isNull()).alias("not_null:ingestion_timestamp"),
        F.count_if(silver_row & metric.isNotNull() & ~metric.isin(*accepted)).alias("accepted_values:metric_name"),
        (F.count_if(epoch_millis_to_ntz(F.col("create_time_ms")) > cutoff) == F.lit(0)).cast("long").alias(
            "freshness:messages"
        ),
    )
    message_lines = figures.unpivot([], figures.columns, "check_name", "failures")
    unique = check_unique(master).agg(
        F.lit("unique:master_state.sensor_id").alias("check_name"), F.count(F.lit(1)).alias("failures")
    )
    reconcile = reconcile_counts(load, master).select(
        F.lit("reconcile:load_vs_master").alias("check_name"), F.col("difference").alias("failures")
    )
    report = message_lines.unionByName(unique).unionByName(reconcile)
    return report.withColumn("passed", F.col("failures") == F.lit(0))


def reporting_gaps(silver: DataFrame, until: Column, min_gap_hours: int = 6) -> DataFrame:
    """Stretches of at least ``min_gap_hours`` whole hours in which a sensor sent no reading.

    A sensor that has been silent up to the hour ``until`` has an open gap: its
    ``next_active_hour`` is NULL. Readings without a time, or from after
    ``until`` (a device clock that runs ahead), are ignored.

    Readings are first reduced to the hours each sensor was active (a partial
    aggregation, so a busy sensor costs one row per task and hour); the gaps
    come from consecutive active hours per sensor, a window over at most one
    row per hour of the covered period.
    """
    active = (
        silver.groupBy("sensor_id", hour_floor(F.col("ingestion_timestamp")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("until", until)
        .where(F.col("hour") <= F.col("until"))
    )
    following = F.lead("hour").over(Window.partitionBy("sensor_id").orderBy("hour"))
    to_next = F.timestamp_diff("HOUR", F.col("hour"), F.col("next_hour")) - 1
    to_end = F.timestamp_diff("HOUR", F.col("hour"), F.col("until"))
    return (
        active.withColumn("next_hour", following)
        .withColumn("silent_hours", F.coalesce(to_next, to_end).cast("long"))
        .where(F.col("silent_hours") >= F.lit(min_gap_hours))
        .select("sensor_id", F.col("hour").alias("last_active_hour"), F.col("next_hour").alias("next_active_hour"), "silent_hours")
    )


def quarantine_rates(classified: DataFrame) -> DataFrame:
    """Per topic and arrival hour: messages, quarantined messages and the count per reason."""
    hour = hour_floor(epoch_millis_to_ntz(F.col("create_time_ms"))).alias("arrival_hour")
    reasons = ("null_payload", "empty_payload", "invalid_json", "duplicate_key")
    return (
        classified.groupBy("topic", hour)
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
            *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in reasons],
        )
        .withColumn("quarantined_share", F.col("quarantined") / F.col("messages"))
    )
