"""Reading the message topic from Kafka as a stream of message rows.

Needs Spark's Kafka connector on the classpath. The rows have the same columns
as the messages table (topic, kafka_partition, kafka_offset, create_time_ms,
msg_key, payload), so every streaming job accepts either source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.landing import from_kafka


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] = ("plant.telemetry.readings", "plant.telemetry.backfill"),
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming message rows from Kafka; the job's checkpoint keeps the consumed offsets."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return from_kafka(reader.load())
