"""Jobs computing the numbers behind the dashboard charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.health import health_band
from sensorlake.operators import distribution
from sensorlake.plans import readings as readings_sql
from sensorlake.plans.readings import silver_readings, staging_readings
from sensorlake.sources.tables import read_table


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact box-plot numbers of reading values per raw metric name and producer status."""
    return distribution.box_stats(staging_readings(spark, root))


def box_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles per raw metric name and status, for very large groups."""
    return distribution.box_stats_approx(staging_readings(spark, root))


def value_density(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of current values per raw metric name and value band."""
    master = read_table(spark, root, "master_state").withColumn("status", health_band(F.col("metric_value")))
    return distribution.value_density(master)


def active_sensor_count_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct reporting sensors per hour."""
    return distribution.active_sensors_per_hour(silver_readings(spark, root))


# DuckDB SQL stating the result of the exact distribution jobs.
BOX_STATS_SQL = (
    "WITH" + readings_sql.MESSAGES_CLASSIFIED_SQL + "," + readings_sql.TYPED_FIELDS_SQL + """,
vals AS (SELECT metric_name, status, metric_value AS v FROM typed WHERE metric_value IS NOT NULL),
q AS (
  SELECT metric_name, status, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY ALL
)
SELECT q.metric_name, q.status, n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN vals ON q.metric_name IS NOT DISTINCT FROM vals.metric_name AND q.status IS NOT DISTINCT FROM vals.status
GROUP BY q.metric_name, q.status, n, q1, median, q3"""
)

VALUE_DENSITY_SQL = """
WITH vals AS (
  SELECT metric_name,
         CASE WHEN metric_value > 90 THEN 'CRITICAL' WHEN metric_value > 75 THEN 'WARNING' ELSE 'HEALTHY' END AS status,
         metric_value AS v
  FROM master_state WHERE metric_value IS NOT NULL
),
stats AS (
  SELECT metric_name, status, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi,
         1.06 * stddev_samp(v) * pow(count(*), -0.2) AS h
  FROM vals GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
grid AS (SELECT *, range::INTEGER AS point_no, lo + range * (hi - lo) / 49 AS x FROM stats, range(50))
SELECT g.metric_name, g.status, g.point_no, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.h) ^ 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM grid g JOIN vals v ON g.metric_name IS NOT DISTINCT FROM v.metric_name AND g.status = v.status
GROUP BY g.metric_name, g.status, g.point_no, g.x, g.n, g.h"""


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: how late device readings reach the broker, to size streaming lateness bounds."""
    from sensorlake.plans.readings import bronze_readings

    return distribution.arrival_lateness(bronze_readings(spark, root))


def device_clock_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, the typical delay between device time and broker time, flagging clocks that run ahead."""
    from sensorlake.plans.readings import bronze_readings

    return distribution.device_clock_drift(bronze_readings(spark, root))
