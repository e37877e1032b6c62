"""Jobs over the topic messages: landing, typing, cleaning and message-level reports."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.operators import landing, refine
from sensorlake.schemas import MESSAGE_KEY
from sensorlake.sources.parts import LOG, new_part, read_parts, write_part
from sensorlake.sources.tables import read_table, shared_dir, table_path


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_messages")


def landed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw envelope rows of every distinct message with a landable payload (batch form)."""
    return landing.land_messages(messages(spark, root))


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages with the reason their payload cannot land."""
    return landing.reject_messages(messages(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Topic positions delivered more than once."""
    return landing.duplicate_deliveries(messages(spark, root))


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Producer retries: one payload sent as several distinct messages."""
    return landing.duplicate_payloads(messages(spark, root))


TYPED = "topic string, kafka_partition int, kafka_offset long, create_time_ms long, sensor_id string, metric_name string, metric_value double, status string, ingestion_ts timestamp_ntz"
FILES = "path string, length long, modified timestamp, part string"


def typed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every landed message typed, from a stored table that takes in each input file once.

    Payloads are parsed when their file is first seen, by whichever job comes
    first; all jobs then read typed columns. A log holds the files taken in. A
    part counts while all its files are still there as they were; files of
    other parts are taken in again. Repeated deliveries, which may lie in
    different files, are identical rows and collapse here.
    """
    path = table_path(root, "sensor_messages")
    store = f"{shared_dir(spark)}/sensorlake/typed_messages/{zlib.crc32(path.encode()):08x}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    # The names of files, not their content, come to the driver.
    now = {tuple(row) for row in files.select("path", "length", "modificationTime").collect()}
    parts: dict[str, set] = {}
    for *file, part in read_parts(spark, store, LOG, FILES).collect():
        parts.setdefault(part, set()).add(tuple(file))
    valid = [part for part, taken in parts.items() if taken <= now]
    new = sorted(now - {file for part in valid for file in parts[part]})
    if new:
        part = new_part()
        arrived = spark.read.schema(schemas.SENSOR_MESSAGES).parquet(*[name for name, *_ in new])
        write_part(refine.staging_readings(landing.landed(landing.with_reject_reason(arrived))), store, "typed", part)
        write_part(spark.createDataFrame([(*file, part) for file in new], FILES), store, LOG, part)
        valid.append(part)
    return read_parts(spark, store, "typed", TYPED, valid).dropDuplicates(list(MESSAGE_KEY))


def bronze_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of every landed message; unconvertible values are NULL."""
    return typed_messages(spark, root).drop("status").withColumnRenamed("ingestion_ts", "last_updated_at")


def bronze_readings_strict(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings that fail the job on the first value that does not convert.

    Repeated deliveries are identical rows, so they collapse after typing, when only a few columns are shuffled.
    """
    envelope = landing.landed(landing.with_reject_reason(messages(spark, root)))
    return refine.bronze_readings(envelope, strict=True).dropDuplicates(list(MESSAGE_KEY))


def staging_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings keeping the producer's status, for the live feed."""
    return typed_messages(spark, root)


def silver_readings(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings: sensor present, unit stripped, metric upper-cased."""
    return refine.silver_readings(bronze_readings(spark, root))


def metric_name_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every raw metric name with its silver name, volume and acceptance."""
    return refine.metric_name_catalog(bronze_readings(spark, root))


# DuckDB SQL stating what the jobs above return, over views
# named after the tables. Used by the tests as an independent second opinion.
# Only top-level repeated keys are detected here, which covers every payload
# the producers send (flat objects).
MESSAGES_CLASSIFIED_SQL = r"""
classified AS (
  SELECT topic, kafka_partition, kafka_offset, create_time_ms, payload,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN regexp_full_match(payload, '\s*') THEN 'empty_payload'
         WHEN NOT json_valid(payload) THEN 'invalid_json'
         WHEN json_type(payload::JSON) = 'OBJECT'
              AND len(json_keys(payload::JSON)) <> len(list_distinct(json_keys(payload::JSON))) THEN 'duplicate_key'
    END AS reason
  FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, create_time_ms, payload FROM sensor_messages)
)"""

LANDED_MESSAGES_SQL = (
    "WITH" + MESSAGES_CLASSIFIED_SQL + r"""
SELECT topic, kafka_partition, kafka_offset, create_time_ms,
       make_timestamp(create_time_ms * 1000) AS create_time, payload AS record_content
FROM classified WHERE reason IS NULL"""
)

REJECTED_MESSAGES_SQL = (
    "WITH" + MESSAGES_CLASSIFIED_SQL + r"""
SELECT topic, kafka_partition, kafka_offset, create_time_ms, payload, reason
FROM classified WHERE reason IS NOT NULL"""
)

TYPED_FIELDS_SQL = r"""
fields AS (
  SELECT topic, kafka_partition, kafka_offset, create_time_ms,
    CASE WHEN json_type(payload::JSON) = 'OBJECT' THEN payload::JSON->>'sensor_id' END AS sensor_id,
    CASE WHEN json_type(payload::JSON) = 'OBJECT' THEN payload::JSON->>'metric_name' END AS metric_name,
    CASE WHEN json_type(payload::JSON) = 'OBJECT' THEN payload::JSON->>'metric_value' END AS value_text,
    CASE WHEN json_type(payload::JSON) = 'OBJECT' THEN payload::JSON->>'status' END AS status,
    CASE WHEN json_type(payload::JSON) = 'OBJECT' THEN payload::JSON->>'ingestion_timestamp' END AS time_text
  FROM classified WHERE reason IS NULL
),
typed AS (
  SELECT topic, kafka_partition, kafka_offset, create_time_ms, sensor_id, metric_name,
    CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN value_text::DOUBLE END AS metric_value,
    status,
    CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]')
           THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-5][0-9]:[0-5][0-9]Z')
           THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS reading_time
  FROM fields
)"""

BRONZE_READINGS_SQL = (
    "WITH" + MESSAGES_CLASSIFIED_SQL + "," + TYPED_FIELDS_SQL + r"""
SELECT topic, kafka_partition, kafka_offset, create_time_ms, sensor_id, metric_name, metric_value,
       reading_time AS last_updated_at
FROM typed"""
)

STAGING_READINGS_SQL = (
    "WITH" + MESSAGES_CLASSIFIED_SQL + "," + TYPED_FIELDS_SQL + r"""
SELECT topic, kafka_partition, kafka_offset, create_time_ms, sensor_id, metric_name, metric_value, status,
       reading_time AS ingestion_ts
FROM typed"""
)

SILVER_CTE_SQL = (
    "WITH" + MESSAGES_CLASSIFIED_SQL + "," + TYPED_FIELDS_SQL + r""",
silver AS (
  SELECT topic, kafka_partition, kafka_offset, sensor_id,
         upper(regexp_replace(metric_name, ' \(.*\)', '', 's')) AS metric_name,
         metric_value, reading_time AS ingestion_timestamp
  FROM typed WHERE sensor_id IS NOT NULL
)"""
)

SILVER_READINGS_SQL = SILVER_CTE_SQL + "\nSELECT * FROM silver"

METRIC_NAME_CATALOG_SQL = (
    "WITH" + MESSAGES_CLASSIFIED_SQL + "," + TYPED_FIELDS_SQL + r"""
SELECT metric_name AS raw_metric_name,
       upper(regexp_replace(metric_name, ' \(.*\)', '', 's')) AS silver_metric_name,
       count(*) AS messages,
       coalesce(upper(regexp_replace(metric_name, ' \(.*\)', '', 's'))
                IN ('TEMPERATURE', 'PRESSURE', 'VIBRATION', 'POWER CONSUMPTION'), false) AS accepted
FROM typed GROUP BY metric_name"""
)

DUPLICATE_DELIVERIES_SQL = r"""
SELECT topic, kafka_partition, kafka_offset, count(*) AS deliveries
FROM sensor_messages GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_PAYLOADS_SQL = r"""
SELECT topic, payload, count(*) AS copies, min(create_time_ms) AS first_create_time_ms,
       max(create_time_ms) AS last_create_time_ms
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, create_time_ms, payload FROM sensor_messages
      WHERE payload IS NOT NULL AND payload <> '')
GROUP BY topic, payload HAVING count(*) >= 2"""
