"""Catching up after failed or partial refresh runs: what no successful run has taken is taken now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import landing, loading, offsets
from sensorlake.plans import loading as loading_sql
from sensorlake.plans import readings as readings_sql
from sensorlake.sources.parts import LOG, new_part, read_parts, write_part
from sensorlake.sources.tables import read_table, scratch_dir

LOAD, RAW, QUARANTINE = "load_table", "raw_messages", "quarantine"
# The log holds what each run took: staged files by name, messages by offset range.
TAKEN = "stage_file string, topic string, kafka_partition int, first_offset long, last_offset long"
REPORT = "source string, name string, kafka_partition int, added long, rejected long"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _pending_lines(spark: SparkSession, root: str, runs: DataFrame, taken: DataFrame) -> DataFrame:
    done = read_table(spark, root, "run_files").join(runs, "run_id", "left_semi").select("stage_file")
    done = done.unionByName(taken.where("stage_file IS NOT NULL").select("stage_file"))
    return read_table(spark, root, "stage_lines").join(done, "stage_file", "left_anti")


def _pending_messages(spark: SparkSession, root: str, runs: DataFrame, taken: DataFrame) -> DataFrame:
    read = read_table(spark, root, "run_offsets").join(runs, "run_id", "left_semi").select(*offsets.RANGE)
    read = read.unionByName(taken.where("topic IS NOT NULL").select(*offsets.RANGE))
    return offsets.not_in_ranges(read_table(spark, root, "sensor_messages"), read)


def catch_up_refresh(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Load the staged files and land the messages that no successful run has taken; one row for each file and partition.

    New lines go to the load table, messages to the raw table and broken
    payloads to the quarantine, all under ``lake``. The log of what was taken
    is written last and makes the rest visible, so a run that breaks off can
    simply be repeated. Files with a bad line are reported, not loaded, and
    stay pending. A second run adds nothing.
    """
    lake = lake or scratch_dir(spark, "catch_up")
    work = scratch_dir(spark, "catch_up_work")
    runs = offsets.successful(read_table(spark, root, "refresh_runs"))
    taken = read_parts(spark, lake, LOG, TAKEN)

    waiting = _pending_lines(spark, root, runs, taken)
    names = waiting.select("stage_file").distinct()
    lines = _written(loading.parse_stage_lines(waiting), f"{work}/lines")
    checks = lines.groupBy("stage_file").agg(F.count("*").alias("lines"), F.count_if("bad").alias("bad_lines"))
    # One row for each pending file.
    files = _written(names.join(checks, "stage_file", "left").fillna(0, ["lines", "bad_lines"]), f"{work}/files")
    good = F.col("bad_lines") == 0

    messages = _written(
        landing.with_reject_reason(landing.distinct_messages(_pending_messages(spark, root, runs, taken))), f"{work}/messages"
    )
    landed = F.col("reason").isNull()
    report = files.select(
        F.lit("file").alias("source"),
        F.col("stage_file").alias("name"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.when(good, F.col("lines")).otherwise(0).alias("added"),
        F.when(good, 0).otherwise(F.col("lines")).alias("rejected"),
    ).unionByName(
        messages.groupBy(F.lit("topic").alias("source"), F.col("topic").alias("name"), "kafka_partition").agg(
            F.count_if(landed).alias("added"), F.count_if(~landed).alias("rejected")
        )
    )

    nothing = F.lit(None)
    newly_taken = files.where(good).select("stage_file").unionByName(offsets.exact_ranges(messages), allowMissingColumns=True)
    log = _written(
        newly_taken.select(*[F.coalesce(field.name, nothing).cast(field.dataType).alias(field.name) for field in taken.schema]),
        f"{work}/taken",
    )
    if not log.isEmpty():
        part = new_part()
        write_part(lines.join(files.where(good), "stage_file", "left_semi").select(*loading.LOAD_COLUMNS), lake, LOAD, part)
        write_part(landing.landed(messages), lake, RAW, part)
        write_part(landing.rejected(messages), lake, QUARANTINE, part)
        write_part(log, lake, LOG, part)
    return report


# DuckDB SQL stating the result of catching up for the first time.
CATCH_UP_REFRESH_SQL = "WITH" + loading_sql.PARSED_LINES_SQL + "," + readings_sql.MESSAGES_CLASSIFIED_SQL + """,
done_runs AS (SELECT run_id FROM refresh_runs WHERE run_status = 'success'),
pending_files AS (
  SELECT DISTINCT stage_file FROM stage_lines
  WHERE stage_file NOT IN (SELECT stage_file FROM run_files WHERE run_id IN (SELECT run_id FROM done_runs))
),
file_lines AS (
  SELECT f.stage_file, count(p.line_no) AS n, count(*) FILTER (WHERE p.bad) AS bad_lines
  FROM pending_files f LEFT JOIN parsed p ON f.stage_file = p.stage_file GROUP BY f.stage_file
),
pending_messages AS (
  SELECT c.topic, c.kafka_partition, c.reason FROM classified c WHERE NOT EXISTS (
    SELECT 1 FROM run_offsets o WHERE o.run_id IN (SELECT run_id FROM done_runs) AND o.topic = c.topic
      AND o.kafka_partition = c.kafka_partition AND c.kafka_offset BETWEEN o.first_offset AND o.last_offset)
)
SELECT 'file' AS source, stage_file AS name, NULL::INTEGER AS kafka_partition,
       CASE WHEN bad_lines = 0 THEN n ELSE 0 END AS added, CASE WHEN bad_lines = 0 THEN 0 ELSE n END AS rejected
FROM file_lines
UNION ALL
SELECT 'topic', topic, kafka_partition, count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL)
FROM pending_messages GROUP BY topic, kafka_partition"""
