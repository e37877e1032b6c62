"""Data behind the live and gold dashboard pages.

Feeds are top-k queries (``orderBy(...).limit(n)``), which Spark plans as a
``TakeOrderedAndProject``: each task keeps its own top n and only those reach
the final merge. Selections and previews apply *after* the feed's limit, as on
the pages, and repeat the feed's order because Spark promises none otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.health import health_band

LIVE_COLUMNS = ("sensor_id", "metric_name", "current_value", "status", "ts")
GOLD_COLUMNS = ("sensor_id", "metric_name", "metric_value", "ts", "status")

def live_order() -> tuple[Column, ...]:
    """Live feed order: newest reading first (NULL time first), then later broker time,
    larger topic, partition and offset."""
    return (
        F.col("ts").desc_nulls_first(),
        F.col("create_time_ms").desc_nulls_last(),
        F.col("topic").desc_nulls_last(),
        F.col("kafka_partition").desc_nulls_last(),
        F.col("kafka_offset").desc_nulls_last(),
    )


def gold_order() -> tuple[Column, ...]:
    """Gold feed order: most recently updated sensor first (NULL time first), then sensor id."""
    return (F.col("ts").desc_nulls_first(), F.col("sensor_id").asc_nulls_last())


def live_feed_rows(staging: DataFrame, n: int | None = 200) -> DataFrame:
    """The newest ``n`` raw readings, keeping the ordering columns for later steps."""
    rows = staging.select(
        "sensor_id",
        "metric_name",
        F.col("metric_value").alias("current_value"),
        "status",
        F.col("ingestion_ts").alias("ts"),
        "create_time_ms",
        "topic",
        "kafka_partition",
        "kafka_offset",
    ).orderBy(*live_order())
    return rows if n is None else rows.limit(n)


def live_feed(staging: DataFrame, n: int | None = 200) -> DataFrame:
    """Live page feed: newest ``n`` readings with the producer's own status."""
    return live_feed_rows(staging, n).select(*LIVE_COLUMNS)


def gold_feed(master: DataFrame, n: int | None = 500) -> DataFrame:
    """Gold page feed: the ``n`` most recently updated sensors with their value band.

    Without ``n`` it is the whole fleet, in no order.
    """
    rows = master.select(
        "sensor_id",
        "metric_name",
        "metric_value",
        F.col("last_updated_at").alias("ts"),
        health_band(F.col("metric_value")).alias("status"),
    )
    return rows if n is None else rows.orderBy(*gold_order()).limit(n)


def filter_sensors(feed: DataFrame, ids: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Keep the selected sensors (exact ids; NULL never selected); all rows when ``ids`` is None.

    ``ids`` is a list of ids, or a DataFrame with a ``sensor_id`` column when the
    selection is itself computed (it is then applied as a semi-join).
    """
    if ids is None:
        return feed
    if isinstance(ids, DataFrame):
        return feed.join(ids.select("sensor_id").where(F.col("sensor_id").isNotNull()), "sensor_id", "left_semi")
    return feed.where(F.col("sensor_id").isin(list(ids)))


def filter_metric(feed: DataFrame, pattern: str = "vibration") -> DataFrame:
    """Keep rows whose metric name contains ``pattern``, ignoring case; NULL never matches."""
    return feed.where(F.lower(F.col("metric_name")).contains(pattern.lower()))


def recent_records(
    feed: DataFrame, order: Sequence[Column], ids: Sequence[str] | DataFrame | None = None, n: int = 20
) -> DataFrame:
    """Preview table: the first ``n`` feed rows of the selected sensors, in feed order."""
    return filter_sensors(feed, ids).orderBy(*order).limit(n)


def trend_series(feed_rows: DataFrame) -> DataFrame:
    """One time-ordered, unsmoothed value series per sensor, all metrics mixed.

    ``point_no`` numbers each sensor's points by time (NULL first), then broker
    time, topic, partition and offset of the underlying message.
    """
    window = Window.partitionBy("sensor_id").orderBy(
        F.col("ts").asc_nulls_first(),
        F.col("create_time_ms").asc_nulls_last(),
        F.col("topic").asc_nulls_last(),
        F.col("kafka_partition").asc_nulls_last(),
        F.col("kafka_offset").asc_nulls_last(),
    )
    return feed_rows.select(
        "sensor_id",
        F.row_number().over(window).alias("point_no"),
        "ts",
        F.col("current_value").alias("value"),
    )


def plant_kpis(feed: DataFrame, value: str = "metric_value", pattern: str = "vibration") -> DataFrame:
    """Headline figures in one aggregation: critical alerts, mean vibration, active sensors.

    ``avg_vibration`` is 0.0 when no metric name matches and NULL when names
    match but all their values are NULL. ``active_sensors`` counts a NULL id as
    one sensor.
    """
    matches = F.lower(F.col("metric_name")).contains(pattern.lower())
    return feed.agg(
        F.count_if(F.col("status") == F.lit("CRITICAL")).alias("critical_alerts"),
        F.when(F.count_if(matches) == 0, F.lit(0.0))
        .otherwise(F.avg(F.when(matches, F.col(value))))
        .alias("avg_vibration"),
        F.count_distinct(F.struct("sensor_id")).alias("active_sensors"),
    )


def distinct_sensors(feed: DataFrame) -> DataFrame:
    """Sensor selector: distinct ids in ascending ordinal order, NULL last, numbered from 1."""
    ids = feed.select("sensor_id").distinct()
    window = Window.orderBy(F.col("sensor_id").asc_nulls_last())
    return ids.select(F.row_number().over(window).alias("position"), "sensor_id")
