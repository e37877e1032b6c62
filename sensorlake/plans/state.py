"""Jobs maintaining the current-state table.

Those that build or change it write it as a new version in the folder ``table``,
by default a fresh one, and return what readers then see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import state
from sensorlake.plans import readings as readings_sql
from sensorlake.plans.readings import bronze_readings
from sensorlake.sources import versions
from sensorlake.sources.tables import read_table, scratch_dir


def latest_per_sensor(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current state from scratch: newest typed reading per sensor, written as the table's first version."""
    table = table or scratch_dir(spark, "latest_per_sensor")
    newest = state.latest_per_sensor(bronze_readings(spark, root))
    return versions.apply_run(table, 0, newest, lambda first: first)


def _upsert(spark: SparkSession, root: str, table: str | None, run: int, late: str) -> DataFrame:
    readings = bronze_readings(spark, root)
    return versions.apply_run(
        table or scratch_dir(spark, "sensor_master"),
        run,
        read_table(spark, root, "master_state"),
        lambda current: state.upsert_latest(current, readings, late=late),
    )


def upsert_sensor_master(spark: SparkSession, root: str, table: str | None = None, run: int = 1) -> DataFrame:
    """Upsert with the global high-water mark; late rows are dropped."""
    return _upsert(spark, root, table, run, "drop")


def upsert_sensor_master_keep_late(spark: SparkSession, root: str, table: str | None = None, run: int = 1) -> DataFrame:
    """Upsert that keeps each sensor's newest reading whenever it arrived."""
    return _upsert(spark, root, table, run, "keep")


def upsert_late_loss(spark: SparkSession, root: str) -> DataFrame:
    """Sensors whose current state differs because the high-water mark dropped late readings."""
    target = read_table(spark, root, "master_state")
    source = bronze_readings(spark, root)
    return state.late_loss(state.upsert_latest(target, source, "drop"), state.upsert_latest(target, source, "keep"))


def metric_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Sensors whose current-state metric changes in the next upsert (one metric overwriting another)."""
    target = read_table(spark, root, "master_state")
    return state.metric_overwrites(target, state.upsert_latest(target, bronze_readings(spark, root), late="drop"))


def late_rows_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival hour, readings an hourly high-water-mark upsert would drop."""
    return state.late_rows_by_hour(bronze_readings(spark, root))


# DuckDB SQL stating the result of the current-state jobs.
_BRONZE_CTE_SQL = readings_sql.MESSAGES_CLASSIFIED_SQL + "," + readings_sql.TYPED_FIELDS_SQL + r""",
bronze AS (
  SELECT topic, kafka_partition, kafka_offset, create_time_ms, sensor_id, metric_name, metric_value,
         reading_time AS last_updated_at FROM typed
)"""

_NEWEST_FIRST_SQL = (
    "last_updated_at DESC NULLS FIRST, create_time_ms DESC, topic DESC, kafka_partition DESC, kafka_offset DESC"
)

LATEST_PER_SENSOR_SQL = "WITH" + _BRONZE_CTE_SQL + f"""
SELECT sensor_id, metric_name, metric_value, last_updated_at FROM bronze
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY {_NEWEST_FIRST_SQL}) = 1"""

_UPSERT_DROP_CTE_SQL = "WITH" + _BRONZE_CTE_SQL + f""",
batch AS (
  SELECT sensor_id, metric_name, metric_value, last_updated_at FROM bronze
  WHERE (SELECT count(*) FROM master_state) = 0
     OR last_updated_at > (SELECT max(last_updated_at) FROM master_state)
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY {_NEWEST_FIRST_SQL}) = 1
),
upsert_drop AS (
  SELECT * FROM master_state t
  WHERE t.sensor_id IS NULL OR t.sensor_id NOT IN (SELECT sensor_id FROM batch WHERE sensor_id IS NOT NULL)
  UNION ALL SELECT * FROM batch
)"""

UPSERT_SENSOR_MASTER_SQL = _UPSERT_DROP_CTE_SQL + "\nSELECT * FROM upsert_drop"

_UPSERT_KEEP_CTE_SQL = f""",
candidates AS (
  SELECT sensor_id, metric_name, metric_value, last_updated_at, 0 AS from_source,
         NULL::BIGINT AS create_time_ms, NULL::VARCHAR AS topic, NULL::INTEGER AS kafka_partition,
         NULL::BIGINT AS kafka_offset
  FROM master_state WHERE sensor_id IS NOT NULL
  UNION ALL
  SELECT sensor_id, metric_name, metric_value, last_updated_at, 1, create_time_ms, topic, kafka_partition, kafka_offset
  FROM bronze
),
upsert_keep AS (
  SELECT sensor_id, metric_name, metric_value, last_updated_at FROM candidates
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY last_updated_at DESC NULLS FIRST, from_source DESC,
                             create_time_ms DESC NULLS LAST, topic DESC NULLS LAST, kafka_partition DESC NULLS LAST,
                             kafka_offset DESC NULLS LAST) = 1
  UNION ALL SELECT * FROM master_state WHERE sensor_id IS NULL
)"""

UPSERT_SENSOR_MASTER_KEEP_LATE_SQL = "WITH" + _BRONZE_CTE_SQL + _UPSERT_KEEP_CTE_SQL + "\nSELECT * FROM upsert_keep"

UPSERT_LATE_LOSS_SQL = _UPSERT_DROP_CTE_SQL + _UPSERT_KEEP_CTE_SQL + r"""
SELECT coalesce(d.sensor_id, k.sensor_id) AS sensor_id, d.metric_value AS drop_value,
       d.last_updated_at AS drop_updated_at, k.metric_value AS keep_value, k.last_updated_at AS keep_updated_at
FROM (SELECT * FROM upsert_drop WHERE sensor_id IS NOT NULL) d
FULL OUTER JOIN (SELECT * FROM upsert_keep WHERE sensor_id IS NOT NULL) k ON d.sensor_id = k.sensor_id
WHERE d.sensor_id IS NULL OR k.sensor_id IS NULL
   OR d.metric_name IS DISTINCT FROM k.metric_name OR d.metric_value IS DISTINCT FROM k.metric_value
   OR d.last_updated_at IS DISTINCT FROM k.last_updated_at"""

METRIC_OVERWRITES_SQL = _UPSERT_DROP_CTE_SQL + r"""
SELECT b.sensor_id, b.metric_name AS previous_metric, b.metric_value AS previous_value,
       b.last_updated_at AS previous_updated_at, a.metric_name AS current_metric, a.metric_value AS current_value,
       a.last_updated_at AS current_updated_at
FROM master_state b JOIN upsert_drop a ON a.sensor_id = b.sensor_id
WHERE b.sensor_id IS NOT NULL AND b.metric_name IS DISTINCT FROM a.metric_name"""

LATE_ROWS_BY_HOUR_SQL = "WITH" + _BRONZE_CTE_SQL + r""",
arrived AS (SELECT *, date_trunc('hour', make_timestamp(create_time_ms * 1000)) AS arrival_hour FROM bronze),
hours AS (SELECT arrival_hour, count(*) AS readings, max(last_updated_at) AS newest FROM arrived GROUP BY arrival_hour),
marks AS (
  SELECT arrival_hour, readings,
         max(newest) OVER (ORDER BY arrival_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
  FROM hours
)
SELECT m.arrival_hour, m.readings, m.mark_before,
       count(*) FILTER (WHERE a.last_updated_at <= m.mark_before) AS dropped,
       count(*) FILTER (WHERE a.last_updated_at IS NULL) AS without_time
FROM marks m JOIN arrived a ON a.arrival_hour = m.arrival_hour
GROUP BY m.arrival_hour, m.readings, m.mark_before"""
