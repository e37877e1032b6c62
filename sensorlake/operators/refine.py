"""Typing landed messages into readings (bronze, staging) and cleaning them (silver).

Payload fields are read from the landed JSON text by exact, case-sensitive key
through Spark's variant type; a missing key, JSON null or a non-object payload
gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.health import ACCEPTED_METRICS, clean_metric_name
from sensorlake.functions.parsing import DECIMAL_TEXT, json_text, reading_time

ORDER_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "create_time_ms")
BRONZE_COLUMNS = ORDER_COLUMNS + ("sensor_id", "metric_name", "metric_value", "last_updated_at")
STAGING_COLUMNS = ORDER_COLUMNS + ("sensor_id", "metric_name", "metric_value", "status", "ingestion_ts")
SILVER_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "sensor_id", "metric_name", "metric_value", "ingestion_timestamp")


def _typed(envelope: DataFrame, with_status: bool, strict: bool, time_name: str) -> DataFrame:
    content = F.try_parse_json(F.col("record_content"))
    fields = envelope.select(
        *ORDER_COLUMNS,
        json_text(content, "sensor_id").alias("sensor_id"),
        json_text(content, "metric_name").alias("metric_name"),
        json_text(content, "metric_value").alias("_value_text"),
        json_text(content, "status").alias("status"),
        json_text(content, "ingestion_timestamp").alias("_time_text"),
    )
    value_ok = F.col("_value_text").rlike(DECIMAL_TEXT)
    time = reading_time(F.col("_time_text"))
    if strict:
        # Fail the whole job on the first value that does not convert. A filter
        # (not a projection) carries the check so column pruning cannot drop it.
        bad_value = F.col("_value_text").isNotNull() & ~value_ok
        bad_time = F.col("_time_text").isNotNull() & time.isNull()
        fields = fields.where(
            F.when(bad_value, F.raise_error(F.concat(F.lit("metric_value does not convert: "), F.col("_value_text"))))
            .when(bad_time, F.raise_error(F.concat(F.lit("ingestion_timestamp does not convert: "), F.col("_time_text"))))
            .otherwise(F.lit(True))
        )
    columns = [
        *ORDER_COLUMNS,
        "sensor_id",
        "metric_name",
        F.when(value_ok, F.col("_value_text").cast("double")).alias("metric_value"),
    ]
    if with_status:
        columns.append("status")
    columns.append(time.alias(time_name))
    return fields.select(*columns)


def bronze_readings(envelope: DataFrame, strict: bool = False) -> DataFrame:
    """One typed reading per landed message; unconvertible values become NULL.

    ``strict=True`` instead fails the job, naming the field, on any present
    value that does not convert.
    """
    return _typed(envelope, with_status=False, strict=strict, time_name="last_updated_at")


def staging_readings(envelope: DataFrame, strict: bool = False) -> DataFrame:
    """As :func:`bronze_readings`, keeping the producer's ``status``; the time is ``ingestion_ts``."""
    return _typed(envelope, with_status=True, strict=strict, time_name="ingestion_ts")


def silver_readings(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop readings without a sensor, strip the unit suffix and upper-case the metric.

    No deduplication: producer retries stay as separate rows, NULL values stay.
    Bronze columns named in ``keep`` come last.
    """
    return bronze.where(F.col("sensor_id").isNotNull()).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "sensor_id",
        clean_metric_name(F.col("metric_name")).alias("metric_name"),
        "metric_value",
        F.col("last_updated_at").alias("ingestion_timestamp"),
        *keep,
    )


def metric_name_catalog(bronze: DataFrame, accepted=ACCEPTED_METRICS) -> DataFrame:
    """Every raw metric name with its silver name, message count and acceptance.

    Aggregated on the raw name first (partial, map-side), so the cleaning
    expression runs once per distinct name instead of once per message.
    """
    return (
        bronze.groupBy(F.col("metric_name").alias("raw_metric_name"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            "raw_metric_name",
            clean_metric_name(F.col("raw_metric_name")).alias("silver_metric_name"),
            "messages",
        )
        .withColumn("accepted", F.coalesce(F.col("silver_metric_name").isin(*accepted), F.lit(False)))
        .select("raw_metric_name", "silver_metric_name", "messages", "accepted")
    )
