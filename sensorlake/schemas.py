"""Declared schemas of every table the library reads or writes.

Nothing is inferred: each input is read with one of these schemas, so a changed
upstream type fails at the scan instead of silently changing results downstream.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Messages as a streaming source hands them over (Kafka columns, renamed).
SENSOR_MESSAGES = _schema(
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("create_time_ms", LongType()),
    ("msg_key", BinaryType()),
    ("payload", StringType()),
)

# Append-only raw envelope: broker metadata plus the JSON content as received.
RAW_ENVELOPE = _schema(
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("create_time_ms", LongType()),
    ("create_time", TimestampNTZType()),
    ("record_content", StringType()),
)

REJECTED_MESSAGES = _schema(
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("create_time_ms", LongType()),
    ("payload", StringType()),
    ("reason", StringType()),
)

BATCH_READINGS = _schema(
    ("batch_file", StringType()),
    ("sensor_id", StringType()),
    ("temperature", DoubleType()),
    ("vibration", DoubleType()),
    ("pressure", DoubleType()),
    ("timestamp", StringType()),
    ("processed_at", TimestampNTZType()),
)

STAGE_LINES = _schema(
    ("stage_file", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

# Long-form load table filled from staged CSV files.
LOAD_TABLE = _schema(
    ("stage_file", StringType()),
    ("line_no", IntegerType()),
    ("sensor_id", StringType()),
    ("metric_name", StringType()),
    ("metric_value", DoubleType()),
    ("ingestion_timestamp", TimestampNTZType()),
    ("metadata_filename", StringType()),
)

# Current-state table: one row per sensor, newest reading.
MASTER_STATE = _schema(
    ("sensor_id", StringType()),
    ("metric_name", StringType()),
    ("metric_value", DoubleType()),
    ("last_updated_at", TimestampNTZType()),
)

# Value history: one row per version, [valid_from, valid_to), NULL valid_to = open.
HISTORY_VERSIONS = _schema(
    ("sensor_id", StringType()),
    ("metric_name", StringType()),
    ("metric_value", DoubleType()),
    ("ingestion_timestamp", TimestampNTZType()),
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
)

REFRESH_RUNS = _schema(
    ("run_id", LongType()),
    ("run_ts", TimestampNTZType()),
    ("run_trigger", StringType()),
    ("run_status", StringType()),
    ("started_at", TimestampNTZType()),
)

# Which messages each refresh run read, and which staged files it loaded.
RUN_OFFSETS = _schema(
    ("run_id", LongType()),
    ("topic", StringType()),
    ("kafka_partition", LongType()),
    ("first_offset", LongType()),
    ("last_offset", LongType()),
)
RUN_FILES = _schema(("run_id", LongType()), ("stage_file", StringType()))

# Placeholder for the document-store feed that is declared but never connected.
DOCUMENT_STORE_SENSORS = _schema(
    ("sensor_id", StringType()),
    ("metric_name", StringType()),
    ("metric_value", DoubleType()),
    ("source_timestamp", TimestampNTZType()),
    ("load_timestamp", TimestampNTZType()),
)

TABLES = {
    "sensor_messages": SENSOR_MESSAGES,
    "batch_readings": BATCH_READINGS,
    "stage_lines": STAGE_LINES,
    "master_state": MASTER_STATE,
    "history_versions": HISTORY_VERSIONS,
    "refresh_runs": REFRESH_RUNS,
    "run_offsets": RUN_OFFSETS,
    "run_files": RUN_FILES,
}

MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")

BOOLEAN = BooleanType()
