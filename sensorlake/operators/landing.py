"""Landing topic messages: one row per message, valid payloads to the raw table, the rest quarantined.

A message is one distinct (topic, partition, offset). A connector restart may
deliver it again as an identical row; those copies collapse to one message.
A producer retry is a *new* message (new offset) with the same payload and is
kept, so :func:`duplicate_payloads` can report it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.parsing import epoch_millis_to_ntz, payload_reject_reason
from sensorlake.schemas import MESSAGE_KEY

ENVELOPE_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "create_time_ms", "create_time", "record_content")
REJECT_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "create_time_ms", "payload", "reason")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Collapse repeated deliveries of one (topic, partition, offset) to a single row.

    One hash shuffle on the message key, which is nearly unique, so it cannot skew.
    """
    return messages.dropDuplicates(list(MESSAGE_KEY))


def with_reject_reason(messages: DataFrame) -> DataFrame:
    return messages.withColumn("reason", payload_reject_reason(F.col("payload")))


def landed(classified: DataFrame) -> DataFrame:
    """Raw envelope rows: messages whose payload is valid JSON without repeated keys."""
    return classified.where(F.col("reason").isNull()).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "create_time_ms",
        epoch_millis_to_ntz(F.col("create_time_ms")).alias("create_time"),
        F.col("payload").alias("record_content"),
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Quarantine rows: NULL, blank, invalid or repeated-key payloads, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def land_messages(messages: DataFrame) -> DataFrame:
    """Deduplicated, landed envelope rows of a batch of topic messages."""
    return landed(with_reject_reason(distinct_messages(messages)))


def reject_messages(messages: DataFrame) -> DataFrame:
    """Deduplicated quarantine rows of a batch of topic messages."""
    return rejected(with_reject_reason(distinct_messages(messages)))


def from_kafka(kafka_rows: DataFrame) -> DataFrame:
    """Adapt Spark's Kafka source columns to the message shape used here."""
    return kafka_rows.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        (F.unix_micros(F.col("timestamp")) / 1000).cast("long").alias("create_time_ms"),
        F.col("key").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Topic positions delivered more than once, with the number of deliveries."""
    return (
        messages.groupBy(*MESSAGE_KEY)
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Producer retries: one payload text sent as several distinct messages of one topic.

    Repeated deliveries are collapsed first, so they never form a group on their
    own. Payloads compare as exact text. Only 64-bit payload hashes travel
    through the shuffles for all messages; the texts are fetched just for the
    hash groups holding several messages, and grouped by exact text there, so a
    hash collision can never merge two different payloads.
    """
    present = messages.where(F.col("payload").isNotNull() & (F.col("payload") != F.lit(""))).withColumn(
        "_hash", F.xxhash64("payload")
    )
    hashed = present.select(*MESSAGE_KEY, "_hash").dropDuplicates(list(MESSAGE_KEY))
    candidates = (
        hashed.groupBy("topic", "_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("topic", "_hash")
    )
    retried = present.join(candidates, ["topic", "_hash"], "left_semi")
    return (
        distinct_messages(retried)
        .groupBy("topic", "payload")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("create_time_ms").alias("first_create_time_ms"),
            F.max("create_time_ms").alias("last_create_time_ms"),
        )
        .where(F.col("copies") >= 2)
    )
