"""Wide batch files: picking finished landing files, unpivoting to long readings, batch marts.

The batch path and the load table meet here: wide rows (one column per
measure) become the long (sensor, metric, value, time) shape the marts use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.parsing import reading_time
from sensorlake.operators import marts

# Measures of a wide batch row, in column order.
BATCH_MEASURES = ("temperature", "vibration", "pressure")
# Finished landing files: `line_batch_<anything without a slash>.parquet`, nothing after.
LANDING_NAME = r"^line_batch_[^/]*\.parquet$"
LONG_COLUMNS = ("sensor_id", "metric_name", "metric_value", "ingestion_timestamp", "metadata_filename")


def finished_files(rows: DataFrame, name_col: str = "batch_file", pattern: str = LANDING_NAME) -> DataFrame:
    """Rows of landing files whose names are complete; unfinished uploads (``.tmp``) are skipped."""
    return rows.where(F.col(name_col).rlike(pattern))


def latest_deliveries(rows: DataFrame, name_col: str = "batch_file", stamp_col: str = "processed_at") -> DataFrame:
    """Keep only the latest delivered copy of each file name (its largest ``processed_at``).

    The per-name maximum is a partial aggregation; the join back shuffles rows
    by file name, and adaptive execution splits an oversized file's partition.
    """
    latest = rows.groupBy(name_col).agg(F.max(stamp_col).alias("_latest"))
    return (
        rows.join(latest, name_col, "inner")
        .where(F.col(stamp_col) == F.col("_latest"))
        .drop("_latest")
    )


def landing_rows(batch_rows: DataFrame) -> DataFrame:
    """The rows to publish: finished files, latest copy of each, all columns unchanged."""
    return latest_deliveries(finished_files(batch_rows))


def to_long(wide: DataFrame, measures=BATCH_MEASURES) -> DataFrame:
    """One long reading per wide row and measure; NULL values and NULL sensors kept."""
    long = wide.unpivot(
        ["sensor_id", "timestamp", "batch_file"], list(measures), "metric_name", "metric_value"
    )
    return long.select(
        "sensor_id",
        "metric_name",
        F.col("metric_value").cast("double").alias("metric_value"),
        reading_time(F.col("timestamp"), allow_iso_z=False).alias("ingestion_timestamp"),
        F.col("batch_file").alias("metadata_filename"),
    )


def batch_silver(long: DataFrame) -> DataFrame:
    """Long batch readings with a sensor, metric names upper-cased like silver names."""
    return long.where(F.col("sensor_id").isNotNull()).select(
        "sensor_id",
        F.upper(F.col("metric_name")).alias("metric_name"),
        "metric_value",
        "ingestion_timestamp",
    )


def batch_hourly_stats(long: DataFrame) -> DataFrame:
    """Hourly metric statistics and health flags of batch readings."""
    return marts.hourly_metric_stats(batch_silver(long), match="ignore_case")


def unified_readings(silver: DataFrame, long: DataFrame) -> DataFrame:
    """Stream and batch readings in one cleaned set, tagged by source; ids kept exactly."""
    stream = silver.select(
        F.lit("stream").alias("source"), "sensor_id", "metric_name", "metric_value", "ingestion_timestamp"
    )
    batch = batch_silver(long).select(
        F.lit("batch").alias("source"), "sensor_id", "metric_name", "metric_value", "ingestion_timestamp"
    )
    return stream.unionByName(batch)
