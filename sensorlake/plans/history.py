"""Jobs building and checking the per-sensor value history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import history
from sensorlake.plans import loading as loading_sql
from sensorlake.plans.loading import load_table
from sensorlake.sources import versions
from sensorlake.sources.tables import read_table, scratch_dir

# Run applied by the one-run extension job and the moment of the point-in-time lookup.
EXTEND_RUN_TS = dt.datetime(2025, 2, 15, 0, 0, 0)
AS_OF_MOMENT = dt.datetime(2025, 2, 10, 12, 0, 0)


def successful_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "refresh_runs").where(F.col("run_status") == F.lit("success")).select("run_ts")


def _replay(spark: SparkSession, root: str, table: str | None, close_deleted: bool) -> DataFrame:
    """The history of all successful runs, written as the version of the newest one."""
    runs = successful_runs(spark, root)
    newest = runs.agg(F.max("run_ts")).first()[0]
    return versions.apply_run(
        table or scratch_dir(spark, "sensor_history"),
        0 if newest is None else versions.run_number(newest),
        read_table(spark, root, "history_versions"),
        lambda _: history.replay_history(load_table(spark, root), runs, close_deleted=close_deleted),
    )


def snapshot_sensor_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """History after replaying every successful run; vanished sensors close their version."""
    return _replay(spark, root, table, close_deleted=True)


def snapshot_history_keep_deleted(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """History after replaying every successful run; versions never close by absence."""
    return _replay(spark, root, table, close_deleted=False)


def extend_history_one_run(
    spark: SparkSession, root: str, run_ts: dt.datetime = EXTEND_RUN_TS, table: str | None = None
) -> DataFrame:
    """The existing history after one more snapshot run, written as a new version."""

    def snapshot(recorded: DataFrame) -> DataFrame:
        source = history.snapshot_source(load_table(spark, root), run_ts)
        return history.apply_snapshot(recorded, source, run_ts, close_deleted=True)

    return versions.apply_run(
        table or scratch_dir(spark, "sensor_history"),
        versions.run_number(run_ts),
        read_table(spark, root, "history_versions"),
        snapshot,
    )


def history_as_of(spark: SparkSession, root: str, moment: dt.datetime = AS_OF_MOMENT) -> DataFrame:
    """Each sensor's recorded version at ``moment``."""
    return history.history_as_of(read_table(spark, root, "history_versions"), moment)


def check_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Sensors whose history breaks the interval laws."""
    return history.interval_violations(read_table(spark, root, "history_versions"))


# DuckDB SQL stating the result of the history jobs with a closed-form answer.
HISTORY_AS_OF_SQL = """
SELECT sensor_id, metric_name, metric_value, ingestion_timestamp, valid_from FROM history_versions
WHERE valid_from <= TIMESTAMP '2025-02-10 12:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-02-10 12:00:00')"""

CHECK_HISTORY_INTERVALS_SQL = """
WITH o AS (
  SELECT *, lag(valid_from) OVER w AS prev_from, lag(valid_to) OVER w AS prev_to,
         count(*) OVER (PARTITION BY sensor_id, valid_from) AS same_start
  FROM history_versions WINDOW w AS (PARTITION BY sensor_id ORDER BY valid_from, valid_to NULLS LAST)
),
c AS (
  SELECT sensor_id, count(*) FILTER (WHERE valid_to IS NULL) AS open_versions,
         count(*) FILTER (WHERE prev_from IS NOT NULL AND (prev_to IS NULL OR prev_to > valid_from)) AS "overlaps",
         count(*) FILTER (WHERE valid_to <= valid_from) AS empty_intervals,
         count(*) FILTER (WHERE same_start > 1) AS repeated_starts
  FROM o GROUP BY sensor_id
)
SELECT * FROM c WHERE open_versions > 1 OR "overlaps" > 0 OR empty_intervals > 0 OR repeated_starts > 0"""

EXTEND_HISTORY_ONE_RUN_SQL = loading_sql.LOAD_TABLE_CTE_SQL + """,
src AS (
  SELECT sensor_id, metric_name, metric_value, ingestion_timestamp FROM load_table
  WHERE sensor_id IS NOT NULL AND ingestion_timestamp > TIMESTAMP '2025-02-15 00:00:00' - INTERVAL 24 HOUR
    AND ingestion_timestamp <= TIMESTAMP '2025-02-15 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ingestion_timestamp DESC, stage_file DESC, line_no DESC) = 1
),
open_v AS (SELECT * FROM history_versions WHERE valid_to IS NULL)
SELECT * FROM history_versions WHERE valid_to IS NOT NULL
UNION ALL
SELECT o.* FROM open_v o JOIN src s ON o.sensor_id = s.sensor_id WHERE o.metric_value IS NOT DISTINCT FROM s.metric_value
UNION ALL
SELECT o.sensor_id, o.metric_name, o.metric_value, o.ingestion_timestamp, o.valid_from, TIMESTAMP '2025-02-15 00:00:00'
FROM open_v o LEFT JOIN src s ON o.sensor_id = s.sensor_id
WHERE s.sensor_id IS NULL OR o.metric_value IS DISTINCT FROM s.metric_value
UNION ALL
SELECT s.sensor_id, s.metric_name, s.metric_value, s.ingestion_timestamp, TIMESTAMP '2025-02-15 00:00:00', NULL
FROM src s LEFT JOIN open_v o ON o.sensor_id = s.sensor_id
WHERE o.sensor_id IS NULL OR o.metric_value IS DISTINCT FROM s.metric_value"""

# The full replay stated per run: each sensor's state at every successful run
# (latest load row at or before the run, present when inside the 24-hour
# window), then one version per stretch of equal states.
_RUN_STATES_SQL = loading_sql.LOAD_TABLE_CTE_SQL + """,
runs AS (SELECT DISTINCT run_ts FROM refresh_runs WHERE run_status = 'success'),
rows_ AS (
  SELECT sensor_id, metric_name, metric_value, ingestion_timestamp FROM load_table
  WHERE sensor_id IS NOT NULL AND ingestion_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sensor_id, ingestion_timestamp ORDER BY stage_file DESC, line_no DESC) = 1
),
grid AS (SELECT s.sensor_id, r.run_ts FROM (SELECT DISTINCT sensor_id FROM rows_) s CROSS JOIN runs r),
states AS (
  SELECT g.sensor_id, g.run_ts, l.metric_name, l.metric_value, l.ingestion_timestamp,
         coalesce(l.ingestion_timestamp > g.run_ts - INTERVAL 24 HOUR, false) AS present
  FROM grid g ASOF LEFT JOIN rows_ l ON g.sensor_id = l.sensor_id AND g.run_ts >= l.ingestion_timestamp
)"""

SNAPSHOT_SENSOR_HISTORY_SQL = _RUN_STATES_SQL + """,
marked AS (
  SELECT *, lag(present) OVER w AS prev_present, lag(metric_value) OVER w AS prev_value,
         row_number() OVER w AS rn
  FROM states WINDOW w AS (PARTITION BY sensor_id ORDER BY run_ts)
),
starts AS (
  SELECT *, sum(CASE WHEN present AND (rn = 1 OR NOT prev_present OR metric_value IS DISTINCT FROM prev_value)
                     THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id ORDER BY run_ts) AS version
  FROM marked
),
ends AS (
  SELECT sensor_id, version, min(run_ts) FILTER (WHERE NOT present) AS first_absent FROM starts GROUP BY ALL
),
firsts AS (
  SELECT * FROM starts WHERE present
  QUALIFY row_number() OVER (PARTITION BY sensor_id, version ORDER BY run_ts) = 1
)
SELECT f.sensor_id, f.metric_name, f.metric_value, f.ingestion_timestamp, f.run_ts AS valid_from,
       coalesce(e.first_absent,
                (SELECT min(n.run_ts) FROM firsts n WHERE n.sensor_id = f.sensor_id AND n.run_ts > f.run_ts)) AS valid_to
FROM firsts f JOIN ends e ON f.sensor_id = e.sensor_id AND f.version = e.version"""

SNAPSHOT_HISTORY_KEEP_DELETED_SQL = _RUN_STATES_SQL + """,
seen AS (
  SELECT *, lag(metric_value) OVER w AS prev_value, row_number() OVER w AS rn
  FROM states WHERE present WINDOW w AS (PARTITION BY sensor_id ORDER BY run_ts)
),
firsts AS (SELECT * FROM seen WHERE rn = 1 OR metric_value IS DISTINCT FROM prev_value)
SELECT sensor_id, metric_name, metric_value, ingestion_timestamp, run_ts AS valid_from,
       lead(run_ts) OVER (PARTITION BY sensor_id ORDER BY run_ts) AS valid_to
FROM firsts"""
