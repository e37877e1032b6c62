"""Jobs producing the data of the live and gold dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import serving
from sensorlake.plans import readings as readings_sql
from sensorlake.plans.readings import staging_readings
from sensorlake.sources.tables import read_table

# Sensor selected on the live page preview (the plant's busiest device).
LIVE_SELECTION = ("P3-000000042",)
# Site prefix selected on the gold page.
GOLD_SELECTION_PREFIX = "P3-"


def live_feed(spark: SparkSession, root: str) -> DataFrame:
    """Newest 200 raw readings with the producer's status."""
    return serving.live_feed(staging_readings(spark, root))


def gold_feed(spark: SparkSession, root: str) -> DataFrame:
    """500 most recently updated sensors with their value band."""
    return serving.gold_feed(read_table(spark, root, "master_state"))


def recent_records_live(spark: SparkSession, root: str) -> DataFrame:
    """First 20 live-feed rows of the selected sensor, after the feed's limit."""
    feed = serving.live_feed_rows(staging_readings(spark, root))
    return serving.recent_records(feed, serving.live_order(), ids=LIVE_SELECTION, n=20).select(*serving.LIVE_COLUMNS)


def recent_records_gold(spark: SparkSession, root: str) -> DataFrame:
    """First 10 gold-feed rows with every sensor selected."""
    return serving.recent_records(gold_feed(spark, root), serving.gold_order(), ids=None, n=10)


def trend_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor time-ordered value series over the live feed."""
    return serving.trend_series(serving.live_feed_rows(staging_readings(spark, root)))


def plant_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Critical alerts, mean vibration and active sensors over the gold feed."""
    return serving.plant_kpis(gold_feed(spark, root))


def fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The gold page's headline figures over the whole current-state table."""
    return serving.plant_kpis(serving.gold_feed(read_table(spark, root, "master_state"), n=None))


def distinct_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct sensor ids of the gold feed, for the selector."""
    return serving.distinct_sensors(gold_feed(spark, root))


def filter_metric(spark: SparkSession, root: str) -> DataFrame:
    """Gold-feed rows whose metric name contains 'vibration', ignoring case."""
    return serving.filter_metric(gold_feed(spark, root), "vibration")


def filter_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Gold-feed rows of the sensors of one site, selected after the feed's limit."""
    feed = gold_feed(spark, root)
    selection = feed.where(F.col("sensor_id").startswith(GOLD_SELECTION_PREFIX)).select("sensor_id").distinct()
    return serving.filter_sensors(feed, selection)


# DuckDB SQL stating the result of the dashboard jobs.
_LIVE_ORDER_SQL = "ts DESC NULLS FIRST, create_time_ms DESC, topic DESC, kafka_partition DESC, kafka_offset DESC"
_LIVE_FEED_CTE_SQL = "WITH" + readings_sql.MESSAGES_CLASSIFIED_SQL + "," + readings_sql.TYPED_FIELDS_SQL + f""",
live AS (
  SELECT sensor_id, metric_name, metric_value AS current_value, status, reading_time AS ts,
         create_time_ms, topic, kafka_partition, kafka_offset
  FROM typed ORDER BY {_LIVE_ORDER_SQL} LIMIT 200
)"""

LIVE_FEED_SQL = _LIVE_FEED_CTE_SQL + "\nSELECT sensor_id, metric_name, current_value, status, ts FROM live"

RECENT_RECORDS_LIVE_SQL = _LIVE_FEED_CTE_SQL + f"""
SELECT sensor_id, metric_name, current_value, status, ts FROM live WHERE sensor_id IN ('P3-000000042')
ORDER BY {_LIVE_ORDER_SQL} LIMIT 20"""

TREND_SERIES_SQL = _LIVE_FEED_CTE_SQL + """
SELECT sensor_id,
       row_number() OVER (PARTITION BY sensor_id ORDER BY ts ASC NULLS FIRST, create_time_ms, topic, kafka_partition,
                          kafka_offset)::INTEGER AS point_no,
       ts, current_value AS value
FROM live"""

_GOLD_FEED_CTE_SQL = """WITH gold AS (
  SELECT sensor_id, metric_name, metric_value, last_updated_at AS ts,
         CASE WHEN metric_value > 90 THEN 'CRITICAL' WHEN metric_value > 75 THEN 'WARNING' ELSE 'HEALTHY' END AS status
  FROM master_state ORDER BY ts DESC NULLS FIRST, sensor_id ASC NULLS LAST LIMIT 500
)"""

GOLD_FEED_SQL = _GOLD_FEED_CTE_SQL + "\nSELECT * FROM gold"

RECENT_RECORDS_GOLD_SQL = _GOLD_FEED_CTE_SQL + "\nSELECT * FROM gold ORDER BY ts DESC NULLS FIRST, sensor_id ASC NULLS LAST LIMIT 10"

_KPIS_SQL = """
SELECT count(*) FILTER (WHERE status = 'CRITICAL') AS critical_alerts,
       CASE WHEN count(*) FILTER (WHERE lower(metric_name) LIKE '%vibration%') = 0 THEN 0.0
            ELSE avg(metric_value) FILTER (WHERE lower(metric_name) LIKE '%vibration%') END AS avg_vibration,
       count(DISTINCT coalesce(sensor_id, '<null>')) + 0 AS active_sensors
FROM {source}"""

PLANT_KPIS_SQL = _GOLD_FEED_CTE_SQL + _KPIS_SQL.replace("{source}", "gold")

FLEET_KPIS_SQL = (
    """WITH fleet AS (
  SELECT *, CASE WHEN metric_value > 90 THEN 'CRITICAL' WHEN metric_value > 75 THEN 'WARNING' ELSE 'HEALTHY' END
    AS status FROM master_state
)"""
    + _KPIS_SQL.replace("{source}", "fleet")
)

DISTINCT_SENSORS_SQL = _GOLD_FEED_CTE_SQL + """
SELECT (row_number() OVER (ORDER BY sensor_id ASC NULLS LAST))::INTEGER AS position, sensor_id
FROM (SELECT DISTINCT sensor_id FROM gold)"""

FILTER_METRIC_SQL = _GOLD_FEED_CTE_SQL + "\nSELECT * FROM gold WHERE lower(metric_name) LIKE '%vibration%'"

FILTER_SENSORS_SQL = _GOLD_FEED_CTE_SQL + "\nSELECT * FROM gold WHERE starts_with(sensor_id, 'P3-')"
