"""Data-quality jobs of the refresh: each reports findings and never stops the refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.parsing import epoch_millis_to_ntz, hour_floor
from sensorlake.operators import quality
from sensorlake.plans import loading as loading_sql
from sensorlake.plans import readings as readings_sql
from sensorlake.plans.loading import load_table
from sensorlake.plans.readings import bronze_readings, silver_readings
from sensorlake.sources import versions
from sensorlake.sources.tables import read_table, scratch_dir

# Moment the freshness check looks back from (end of the covered period).
FRESHNESS_AS_OF = dt.datetime(2025, 3, 3, 0, 0, 0)
FRESHNESS_WINDOW = dt.timedelta(hours=1)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the four silver columns that must never be NULL."""
    return quality.check_not_null(silver_readings(spark, root))


def check_accepted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Silver metric names outside the accepted set, with their row counts."""
    return quality.check_accepted_values(silver_readings(spark, root))


def check_unique_master(spark: SparkSession, root: str) -> DataFrame:
    """Sensor ids that occur more than once in the current-state table."""
    return quality.check_unique(read_table(spark, root, "master_state"))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the load table against the current-state table."""
    return quality.reconcile_counts(load_table(spark, root), read_table(spark, root, "master_state"))


def check_freshness(spark: SparkSession, root: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Messages received within the hour before ``as_of``.

    Only messages after the cutoff can count, and the broker time is the same
    on every copy of a message, so the messages are filtered on it before
    landing; the filter reaches the Parquet scan and skips older row groups.
    """
    from sensorlake.operators import landing

    cutoff_ms = int((as_of - FRESHNESS_WINDOW - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    recent = read_table(spark, root, "sensor_messages").where(F.col("create_time_ms") > F.lit(cutoff_ms))
    within = f"{int(FRESHNESS_WINDOW.total_seconds())} SECONDS"
    return quality.check_freshness(landing.land_messages(recent), as_of, within=within)


def check_value_range(spark: SparkSession, root: str) -> DataFrame:
    """Silver readings outside the valid range of their metric."""
    return quality.check_value_range(silver_readings(spark, root))


def run_quality_suite(
    spark: SparkSession, root: str, as_of: dt.datetime = FRESHNESS_AS_OF, reports: str | None = None
) -> DataFrame:
    """One pass/fail line per check of a refresh, written to ``reports`` once for each ``as_of``."""
    reports, run = reports or scratch_dir(spark, "quality_reports"), versions.run_number(as_of)
    report = quality.quality_report(
        bronze_readings(spark, root), read_table(spark, root, "master_state"), load_table(spark, root), as_of
    )
    versions.write_version(report, reports, run)
    return versions.read_version(spark, reports, run, report.schema)


def sensor_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, stretches of six or more whole hours without any silver reading, up to the last message."""
    newest = read_table(spark, root, "sensor_messages").agg(F.max("create_time_ms").alias("newest"))
    until = newest.select(hour_floor(epoch_millis_to_ntz(F.col("newest")))).scalar()
    return quality.reporting_gaps(silver_readings(spark, root), until)


def quarantine_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and arrival hour, the share of messages quarantined, by reason."""
    from sensorlake.operators import landing

    return quality.quarantine_rates(landing.with_reject_reason(landing.distinct_messages(read_table(spark, root, "sensor_messages"))))


# DuckDB SQL stating the result of the quality jobs.
CHECK_NOT_NULL_SQL = readings_sql.SILVER_CTE_SQL + """
SELECT * FROM (UNPIVOT (SELECT count(*) FILTER (WHERE sensor_id IS NULL) AS sensor_id,
                               count(*) FILTER (WHERE metric_name IS NULL) AS metric_name,
                               count(*) FILTER (WHERE metric_value IS NULL) AS metric_value,
                               count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS ingestion_timestamp
                        FROM silver)
               ON sensor_id, metric_name, metric_value, ingestion_timestamp INTO NAME column_name VALUE failures)"""

CHECK_ACCEPTED_METRICS_SQL = readings_sql.SILVER_CTE_SQL + """
SELECT metric_name AS value, count(*) AS failures FROM silver
WHERE metric_name IS NOT NULL AND metric_name NOT IN ('TEMPERATURE', 'PRESSURE', 'VIBRATION', 'POWER CONSUMPTION')
GROUP BY metric_name"""

CHECK_UNIQUE_MASTER_SQL = """
SELECT sensor_id, count(*) AS failures FROM master_state GROUP BY sensor_id HAVING count(*) > 1"""

RECONCILE_COUNTS_SQL = loading_sql.LOAD_TABLE_CTE_SQL + """
SELECT s, t, abs(s - t), s = t FROM (SELECT (SELECT count(*) FROM load_table) AS s, (SELECT count(*) FROM master_state) AS t)"""

SENSOR_REPORTING_GAPS_SQL = readings_sql.SILVER_CTE_SQL + """,
period AS (SELECT date_trunc('hour', make_timestamp(max(create_time_ms) * 1000)) AS until FROM sensor_messages),
active AS (
  SELECT DISTINCT sensor_id, date_trunc('hour', ingestion_timestamp) AS hour FROM silver
  WHERE date_trunc('hour', ingestion_timestamp) <= (SELECT until FROM period)
),
nexts AS (SELECT sensor_id, hour, lead(hour) OVER (PARTITION BY sensor_id ORDER BY hour) AS next_hour FROM active),
gaps AS (
  SELECT sensor_id, hour AS last_active_hour, next_hour AS next_active_hour,
         coalesce(date_diff('hour', hour, next_hour) - 1, date_diff('hour', hour, (SELECT until FROM period))) AS silent_hours
  FROM nexts
)
SELECT * FROM gaps WHERE silent_hours >= 6"""

QUARANTINE_RATES_SQL = "WITH" + readings_sql.MESSAGES_CLASSIFIED_SQL + """
SELECT topic, date_trunc('hour', make_timestamp(create_time_ms * 1000)) AS arrival_hour, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
       count(*) FILTER (WHERE reason = 'null_payload') AS null_payload,
       count(*) FILTER (WHERE reason = 'empty_payload') AS empty_payload,
       count(*) FILTER (WHERE reason = 'invalid_json') AS invalid_json,
       count(*) FILTER (WHERE reason = 'duplicate_key') AS duplicate_key,
       (count(*) FILTER (WHERE reason IS NOT NULL)) / count(*) AS quarantined_share
FROM classified GROUP BY ALL"""

CHECK_FRESHNESS_SQL = "WITH" + readings_sql.MESSAGES_CLASSIFIED_SQL + """
SELECT count(*) FILTER (WHERE make_timestamp(create_time_ms * 1000) > TIMESTAMP '2025-03-03 00:00:00' - INTERVAL 1 HOUR)
         AS recent_count,
       count(*) FILTER (WHERE make_timestamp(create_time_ms * 1000) > TIMESTAMP '2025-03-03 00:00:00' - INTERVAL 1 HOUR) = 0
         AS stale
FROM classified WHERE reason IS NULL"""
