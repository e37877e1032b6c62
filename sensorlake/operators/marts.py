"""Gold marts: hourly statistics, all-time summaries, current-state and history summaries.

All are single ``groupBy`` aggregations. Spark aggregates partially on each
task before the shuffle, so a sensor that sends a large share of all readings
costs one partial row per task, not a hot partition.

``count`` counts rows (NULL values included) while ``avg``/``max``/``min`` skip
NULL values, so ``avg * count`` is not the sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.health import METRIC_RULES, health_band, metric_health
from sensorlake.functions.parsing import hour_floor


def hourly_sensor_stats(staging: DataFrame) -> DataFrame:
    """Per sensor and hour, over every metric: mean, peak and row count.

    The output names (``avg_vibration``, ``max_vibration``) are kept for
    compatibility although they cover all metrics. NULL sensors and NULL hours
    form their own groups.
    """
    return (
        staging.groupBy("sensor_id", hour_floor(F.col("ingestion_ts")).alias("obs_hour"))
        .agg(
            F.avg("metric_value").alias("avg_vibration"),
            F.max("metric_value").alias("max_vibration"),
            F.count(F.lit(1)).alias("reading_count"),
        )
    )


def hourly_metric_stats(silver: DataFrame, match: str = "exact", rules=METRIC_RULES) -> DataFrame:
    """Per sensor, cleaned metric and hour: mean, peak, minimum, row count and health flag.

    ``match="exact"`` compares upper-case silver names with the mixed-case rule
    names as written, so it is always NORMAL; existing reports depend on it.
    ``match="ignore_case"`` gives the intended flags.
    """
    stats = silver.groupBy(
        "sensor_id", "metric_name", hour_floor(F.col("ingestion_timestamp")).alias("observation_hour")
    ).agg(
        F.avg("metric_value").alias("avg_reading"),
        F.max("metric_value").alias("max_reading"),
        F.min("metric_value").alias("min_reading"),
        F.count(F.lit(1)).alias("reading_count"),
    )
    return stats.withColumn(
        "health_status", metric_health(F.col("metric_name"), F.col("max_reading"), rules=rules, match=match)
    )


def sensor_summary(silver: DataFrame, critical: float = 90.0) -> DataFrame:
    """All-time totals per sensor and cleaned metric.

    ``health_status_count`` counts values strictly above ``critical`` for any metric.
    """
    return silver.groupBy("sensor_id", F.col("metric_name").alias("metric_type")).agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.avg("metric_value").alias("avg_reading_value"),
        F.max("metric_value").alias("peak_reading_value"),
        F.count_if(F.col("metric_value") > F.lit(critical)).alias("health_status_count"),
    )


def metric_health_summary(master: DataFrame) -> DataFrame:
    """Per raw metric name over current state: mean value, sensor count and latest update."""
    return master.groupBy("metric_name").agg(
        F.avg("metric_value").alias("avg_value"),
        F.count(F.lit(1)).alias("total_readings"),
        F.max("last_updated_at").alias("last_reading_at"),
    )


def history_summary(history: DataFrame) -> DataFrame:
    """Per sensor: number of versions and the first and last ``valid_from``."""
    return history.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.min("valid_from").alias("first_seen"),
        F.max("valid_from").alias("last_change"),
    )


def sensor_analytics(master: DataFrame, history: DataFrame) -> DataFrame:
    """Current value, value band and history figures per current-state row.

    The history is summarised before the join (one row per sensor), so the join
    is between two tables of fleet size; Spark chooses broadcast or sort-merge
    from their measured sizes. Sensors without history get NULL figures.
    """
    summary = history_summary(history)
    return master.join(summary, on="sensor_id", how="left").select(
        "sensor_id",
        "metric_name",
        F.col("metric_value").alias("current_value"),
        health_band(F.col("metric_value")).alias("current_health_status"),
        "version_count",
        "first_seen",
        "last_change",
    )
