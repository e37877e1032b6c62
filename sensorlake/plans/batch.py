"""Jobs of the batch-file path: publishing landing files and joining them to the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import batch
from sensorlake.plans import readings as readings_sql
from sensorlake.plans.readings import silver_readings
from sensorlake.sources.tables import read_table, scratch_dir
from sensorlake.sources.zones import publish_zones, read_zone


def landing_rows(spark: SparkSession, root: str) -> DataFrame:
    return batch.landing_rows(read_table(spark, root, "batch_readings"))


def publish_batch_zones(spark: SparkSession, root: str, zones_root: str | None = None) -> DataFrame:
    """Publish finished landing files to the raw and curated zones; returns the raw zone's rows.

    The names of the published files are written next to the zones as the
    archive manifest: the files that were consumed and may leave the landing area.
    """
    zones_root = zones_root or scratch_dir(spark, "publish_batch_zones")
    rows = landing_rows(spark, root)
    raw, _curated = publish_zones(rows, zones_root)
    read_zone(spark, raw).select("batch_file").distinct().write.mode("overwrite").parquet(
        f"{zones_root}/archive_manifest"
    )
    return read_zone(spark, raw)


def batch_to_long_readings(spark: SparkSession, root: str) -> DataFrame:
    """Published wide batch rows as long readings."""
    return batch.to_long(landing_rows(spark, root))


def batch_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly metric statistics and health flags of batch readings."""
    return batch.batch_hourly_stats(batch.to_long(landing_rows(spark, root)))


def unified_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stream and batch readings in one cleaned, source-tagged set."""
    return batch.unified_readings(silver_readings(spark, root), batch.to_long(landing_rows(spark, root)))


# DuckDB SQL stating the result of the batch jobs.
LANDING_ROWS_CTE_SQL = r"""
landing AS (
  SELECT * FROM batch_readings b
  WHERE regexp_full_match(batch_file, 'line_batch_[^/]*\.parquet')
    AND processed_at = (SELECT max(processed_at) FROM batch_readings x WHERE x.batch_file = b.batch_file)
),
long AS (
  SELECT sensor_id, metric_name, metric_value,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ingestion_timestamp,
         batch_file AS metadata_filename
  FROM (SELECT sensor_id, "timestamp", batch_file, 'temperature' AS metric_name, temperature AS metric_value FROM landing
        UNION ALL SELECT sensor_id, "timestamp", batch_file, 'vibration', vibration FROM landing
        UNION ALL SELECT sensor_id, "timestamp", batch_file, 'pressure', pressure FROM landing)
)"""

PUBLISH_BATCH_ZONES_SQL = "WITH" + LANDING_ROWS_CTE_SQL + """
SELECT batch_file, sensor_id, temperature, vibration, pressure, "timestamp", processed_at FROM landing"""

BATCH_TO_LONG_READINGS_SQL = "WITH" + LANDING_ROWS_CTE_SQL + "\nSELECT * FROM long"

BATCH_HOURLY_STATS_SQL = "WITH" + LANDING_ROWS_CTE_SQL + """,
stats AS (
  SELECT sensor_id, upper(metric_name) AS metric_name, date_trunc('hour', ingestion_timestamp) AS observation_hour,
         avg(metric_value) AS avg_reading, max(metric_value) AS max_reading, min(metric_value) AS min_reading,
         count(*) AS reading_count
  FROM long WHERE sensor_id IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN metric_name = 'TEMPERATURE' AND max_reading > 80 THEN 'CRITICAL'
               WHEN metric_name = 'VIBRATION' AND max_reading > 5 THEN 'MAINTENANCE_REQUIRED' ELSE 'NORMAL' END
  AS health_status
FROM stats"""

UNIFIED_READINGS_SQL = (
    readings_sql.SILVER_CTE_SQL
    + ","
    + LANDING_ROWS_CTE_SQL
    + """
SELECT 'stream' AS source, sensor_id, metric_name, metric_value, ingestion_timestamp FROM silver
UNION ALL
SELECT 'batch', sensor_id, upper(metric_name), metric_value, ingestion_timestamp FROM long WHERE sensor_id IS NOT NULL"""
)
