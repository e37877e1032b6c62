"""Jobs building the gold marts from readings, current state and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import marts
from sensorlake.plans import readings as readings_sql
from sensorlake.plans.readings import silver_readings, staging_readings
from sensorlake.sources.tables import read_table


def hourly_sensor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean, peak and count per sensor over all its metrics."""
    return marts.hourly_sensor_stats(staging_readings(spark, root))


def hourly_metric_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics per sensor and metric with the exact-match flag, kept for existing reports (always NORMAL)."""
    return marts.hourly_metric_stats(silver_readings(spark, root), match="exact")


def hourly_metric_stats_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    """Which sensors ran too hot or shook too hard, and in which hour."""
    return marts.hourly_metric_stats(silver_readings(spark, root), match="ignore_case")


def sensor_summary(spark: SparkSession, root: str) -> DataFrame:
    """All-time totals per sensor and cleaned metric."""
    return marts.sensor_summary(silver_readings(spark, root))


def metric_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current state summarised per raw metric name."""
    return marts.metric_health_summary(read_table(spark, root, "master_state"))


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Version count, first seen and last change per sensor."""
    return marts.history_summary(read_table(spark, root, "history_versions"))


def sensor_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Current value, band and history figures per current-state row."""
    return marts.sensor_analytics(read_table(spark, root, "master_state"), read_table(spark, root, "history_versions"))


# DuckDB SQL stating the result of the marts, over views named after the tables.
HOURLY_SENSOR_STATS_SQL = readings_sql.STAGING_READINGS_SQL.replace(
    "\nSELECT topic, kafka_partition, kafka_offset, create_time_ms, sensor_id, metric_name, metric_value, status,\n"
    "       reading_time AS ingestion_ts\nFROM typed",
    r"""
SELECT sensor_id, date_trunc('hour', reading_time) AS obs_hour, avg(metric_value) AS avg_vibration,
       max(metric_value) AS max_vibration, count(*) AS reading_count
FROM typed GROUP BY ALL""",
)

_HOURLY_METRIC_STATS_SQL = readings_sql.SILVER_CTE_SQL + r""",
stats AS (
  SELECT sensor_id, metric_name, date_trunc('hour', ingestion_timestamp) AS observation_hour,
         avg(metric_value) AS avg_reading, max(metric_value) AS max_reading,
         min(metric_value) AS min_reading, count(*) AS reading_count
  FROM silver GROUP BY ALL
)
SELECT *, CASE WHEN {temperature} AND max_reading > 80 THEN 'CRITICAL'
               WHEN {vibration} AND max_reading > 5 THEN 'MAINTENANCE_REQUIRED'
               ELSE 'NORMAL' END AS health_status
FROM stats"""

HOURLY_METRIC_STATS_SQL = _HOURLY_METRIC_STATS_SQL.replace("{temperature}", "metric_name = 'Temperature'").replace(
    "{vibration}", "metric_name = 'Vibration'"
)
HOURLY_METRIC_STATS_IGNORE_CASE_SQL = _HOURLY_METRIC_STATS_SQL.replace(
    "{temperature}", "upper(metric_name) = 'TEMPERATURE'"
).replace("{vibration}", "upper(metric_name) = 'VIBRATION'")

SENSOR_SUMMARY_SQL = readings_sql.SILVER_CTE_SQL + r"""
SELECT sensor_id, metric_name AS metric_type, count(*) AS total_readings, avg(metric_value) AS avg_reading_value,
       max(metric_value) AS peak_reading_value, count(*) FILTER (WHERE metric_value > 90) AS health_status_count
FROM silver GROUP BY ALL"""

METRIC_HEALTH_SUMMARY_SQL = r"""
SELECT metric_name, avg(metric_value) AS avg_value, count(*) AS total_readings, max(last_updated_at) AS last_reading_at
FROM master_state GROUP BY metric_name"""

HISTORY_SUMMARY_SQL = r"""
SELECT sensor_id, count(*) AS version_count, min(valid_from) AS first_seen, max(valid_from) AS last_change
FROM history_versions GROUP BY sensor_id"""

SENSOR_ANALYTICS_SQL = r"""
SELECT m.sensor_id, m.metric_name, m.metric_value AS current_value,
       CASE WHEN m.metric_value > 90 THEN 'CRITICAL' WHEN m.metric_value > 75 THEN 'WARNING' ELSE 'HEALTHY' END
         AS current_health_status,
       h.version_count, h.first_seen, h.last_change
FROM master_state m LEFT JOIN (""" + HISTORY_SUMMARY_SQL + r""") h ON m.sensor_id = h.sensor_id"""
