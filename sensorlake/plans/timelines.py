"""Jobs that follow each sensor along time, and the readings that each refresh run found too late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import offsets, refine, timelines
from sensorlake.plans import readings as readings_sql
from sensorlake.plans.readings import bronze_readings, silver_readings
from sensorlake.sources.tables import read_table

FIRST_HOUR = dt.datetime(2025, 2, 1, 0)
LAST_HOUR = dt.datetime(2025, 3, 2, 23)


def health_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When each sensor ran too hot or shook too hard, how bad it got, and whether it has ended."""
    return timelines.health_episodes(silver_readings(spark, root))


def baseline_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings far outside what the same sensor and metric showed during the week before."""
    return timelines.baseline_anomalies(silver_readings(spark, root))


def hourly_state_grid(
    spark: SparkSession, root: str, first_hour: dt.datetime = FIRST_HOUR, last_hour: dt.datetime = LAST_HOUR
) -> DataFrame:
    """A gapless hourly series of every sensor's last known values, for forecasts and comparisons."""
    bronze = bronze_readings(spark, root)
    silver = refine.silver_readings(bronze, keep=("create_time_ms",))
    return timelines.hourly_state_grid(silver, first_hour, last_hour)


def late_rows_by_run(spark: SparkSession, root: str) -> DataFrame:
    """How many readings each refresh run drops as late, to decide when the upsert that keeps them is needed."""
    return offsets.late_rows_by_run(
        bronze_readings(spark, root), read_table(spark, root, "run_offsets"), read_table(spark, root, "refresh_runs")
    )


# DuckDB SQL stating the result of the jobs above.
_MEASURED_SQL = readings_sql.SILVER_CTE_SQL.replace("topic, kafka_partition, kafka_offset, sensor_id,", "topic, kafka_partition, kafka_offset, create_time_ms, sensor_id,") + """,
measured AS (
  SELECT * FROM silver
  WHERE ingestion_timestamp IS NOT NULL AND metric_value IS NOT NULL AND metric_value NOT IN (-999, 1e9)
)"""

HEALTH_EPISODES_SQL = _MEASURED_SQL + """,
peaks AS (
  SELECT sensor_id, metric_name, ingestion_timestamp AS t, max(metric_value) AS v
  FROM measured WHERE metric_name IN ('TEMPERATURE', 'VIBRATION') GROUP BY ALL
),
moments AS (SELECT *, v > CASE metric_name WHEN 'TEMPERATURE' THEN 80 ELSE 5 END AS alarm FROM peaks),
numbered AS (
  SELECT *, lead(t) OVER series AS next_t, row_number() OVER series - row_number() OVER same AS run FROM moments
  WINDOW series AS (PARTITION BY sensor_id, metric_name ORDER BY t),
         same AS (PARTITION BY sensor_id, metric_name, alarm ORDER BY t)
)
SELECT sensor_id, metric_name, min(t) AS started_at, max(t) AS last_alarm_at, CASE WHEN count(*) = count(next_t) THEN max(next_t) END AS recovered_at,
       count(*) AS alarm_times, max(v) AS peak_reading,
       CASE metric_name WHEN 'TEMPERATURE' THEN 'CRITICAL' ELSE 'MAINTENANCE_REQUIRED' END AS health_status
FROM numbered WHERE alarm GROUP BY sensor_id, metric_name, run"""

BASELINE_ANOMALIES_SQL = _MEASURED_SQL + """,
compared AS (
  SELECT topic, kafka_partition, kafka_offset, sensor_id, metric_name, ingestion_timestamp, metric_value,
         count(*) OVER week AS baseline_readings, avg(metric_value) OVER week AS baseline_mean,
         stddev_samp(metric_value) OVER week AS baseline_sd
  FROM measured
  WINDOW week AS (PARTITION BY sensor_id, metric_name ORDER BY ingestion_timestamp
                  RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING)
)
SELECT * FROM compared WHERE baseline_readings >= 30 AND abs(metric_value - baseline_mean) > 3 * baseline_sd"""

HOURLY_STATE_GRID_SQL = _MEASURED_SQL + """,
known AS (
  SELECT *, date_trunc('hour', ingestion_timestamp) AS h FROM measured
  WHERE metric_name IN ('TEMPERATURE', 'PRESSURE', 'VIBRATION', 'POWER CONSUMPTION')
    AND ingestion_timestamp < TIMESTAMP '2025-03-03 00:00:00'
),
series AS (SELECT sensor_id, metric_name, greatest(min(h), TIMESTAMP '2025-02-01 00:00:00') AS first_h FROM known GROUP BY ALL),
hours AS (
  SELECT sensor_id, metric_name, unnest(generate_series(first_h, TIMESTAMP '2025-03-02 23:00:00', INTERVAL 1 HOUR)) AS hour
  FROM series
),
newest AS (
  SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY sensor_id, metric_name, h
    ORDER BY ingestion_timestamp DESC, create_time_ms DESC, topic DESC, kafka_partition DESC, kafka_offset DESC) = 1
),
counts AS (SELECT sensor_id, metric_name, h, count(*) AS n FROM known GROUP BY ALL)
SELECT g.sensor_id, g.metric_name, g.hour, k.metric_value, k.ingestion_timestamp AS observed_at, coalesce(c.n, 0) AS readings
FROM hours g
ASOF JOIN newest k ON g.sensor_id = k.sensor_id AND g.metric_name = k.metric_name AND g.hour >= k.h
LEFT JOIN counts c ON g.sensor_id = c.sensor_id AND g.metric_name = c.metric_name AND g.hour = c.h"""

LATE_ROWS_BY_RUN_SQL = readings_sql.BRONZE_READINGS_SQL.replace("\nSELECT topic", ",\nbronze AS (SELECT topic", 1) + """),
runs AS (
  SELECT *, row_number() OVER (ORDER BY run_ts, started_at, run_id) AS place FROM refresh_runs WHERE run_status = 'success'
),
taken AS (
  SELECT b.topic, b.kafka_partition, b.kafka_offset, b.last_updated_at, min(r.place) AS place
  FROM bronze b JOIN run_offsets o ON b.topic = o.topic AND b.kafka_partition = o.kafka_partition
    AND b.kafka_offset BETWEEN o.first_offset AND o.last_offset
  JOIN runs r ON r.run_id = o.run_id GROUP BY ALL
),
newest AS (SELECT r.place, max(t.last_updated_at) AS newest FROM runs r LEFT JOIN taken t USING (place) GROUP BY ALL),
marks AS (
  SELECT place, max(newest) OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM newest
)
SELECT r.run_id, r.run_ts, m.mark AS high_water_mark, count(t.place) AS readings,
       count(*) FILTER (WHERE t.last_updated_at <= m.mark) AS late_rows,
       count(t.place) FILTER (WHERE m.mark IS NOT NULL AND t.last_updated_at IS NULL) AS undated_rows
FROM runs r JOIN marks m USING (place) LEFT JOIN taken t USING (place) GROUP BY ALL"""
