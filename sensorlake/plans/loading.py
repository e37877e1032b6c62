"""Jobs over the staged CSV lines: bulk load, rejects and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import loading, quality
from sensorlake import schemas
from sensorlake.sources.tables import read_table, scratch_dir


def load_stage_files(spark: SparkSession, root: str) -> DataFrame:
    """The load table filled from every staged file that loads (each file once)."""
    return loading.load_stage_files(read_table(spark, root, "stage_lines"))


def load_table(spark: SparkSession, root: str) -> DataFrame:
    """The load table as later steps read it: loaded once and written as Parquet to the shared folder.

    Jobs that read the load table (history snapshots, reconciliation, key
    checks) filter and join it. Reading a written table parses every line only
    once, keeps those filters out of the CSV parsing, and lets them reach the
    Parquet scan (the snapshot's time window prunes row groups).
    """
    path = scratch_dir(spark, "load_table")
    load_stage_files(spark, root).write.parquet(path)
    return spark.read.schema(schemas.LOAD_TABLE).parquet(path)


def stage_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Staged files that fail to load, with their first bad line."""
    return loading.stage_load_rejects(read_table(spark, root, "stage_lines"))


def check_unique_load_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sensor ids found on more than one loaded row (the key the history snapshot assumes)."""
    return quality.check_unique(load_table(spark, root))


# DuckDB SQL stating the result of the loading jobs.
_FIELD_SQL = r'("(?:[^"]|"")*"|(?:[^,"][^,]*)?)'
_LINE_SQL = "^" + ",".join([_FIELD_SQL] * 5) + "$"

PARSED_LINES_SQL = (
    r"""
lines AS (
  SELECT DISTINCT stage_file, line_no, regexp_replace(line, '\r$', '') AS line FROM stage_lines WHERE line_no >= 2
),
split AS (
  SELECT stage_file, line_no, regexp_matches(line, '"""
    + _LINE_SQL
    + r"""') AS well_formed,
         regexp_extract(line, '"""
    + _LINE_SQL
    + r"""', ['f1', 'f2', 'f3', 'f4', 'f5']) AS f
  FROM lines
),
fields AS (
  SELECT stage_file, line_no, well_formed,
    list_transform([f.f1, f.f2, f.f3, f.f4, f.f5],
      lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS v
  FROM split
),
parsed AS (
  SELECT stage_file, line_no, v[1] AS sensor_id, v[2] AS metric_name,
    CASE WHEN regexp_full_match(v[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN v[3]::DOUBLE END
      AS metric_value,
    CASE WHEN regexp_full_match(v[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(v[4], '%Y-%m-%d %H:%M:%S') END AS ingestion_timestamp,
    v[5] AS metadata_filename,
    NOT (well_formed
         AND (v[3] IS NULL OR regexp_full_match(v[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
         AND (v[4] IS NULL OR (regexp_full_match(v[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]')
                              AND try_strptime(v[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL))) AS bad
  FROM fields
)"""
)

LOAD_TABLE_CTE_SQL = (
    "WITH"
    + PARSED_LINES_SQL
    + r""",
load_table AS (
  SELECT stage_file, line_no, sensor_id, metric_name, metric_value, ingestion_timestamp, metadata_filename
  FROM parsed WHERE stage_file NOT IN (SELECT stage_file FROM parsed WHERE bad)
)"""
)

LOAD_STAGE_FILES_SQL = LOAD_TABLE_CTE_SQL + "\nSELECT * FROM load_table"

STAGE_LOAD_REJECTS_SQL = (
    "WITH"
    + PARSED_LINES_SQL
    + r"""
SELECT stage_file, min(line_no) AS first_bad_line, count(*) AS bad_lines FROM parsed WHERE bad GROUP BY stage_file"""
)

CHECK_UNIQUE_LOAD_KEYS_SQL = (
    LOAD_TABLE_CTE_SQL + "\nSELECT sensor_id, count(*) AS failures FROM load_table GROUP BY sensor_id HAVING count(*) > 1"
)
