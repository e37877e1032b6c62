"""Bulk-loading staged long-form CSV files into the load table, one file at a time or not at all.

Staged lines arrive one row per physical line. A file loads only if every data
line splits into five fields and every value converts; otherwise the whole file
is rejected and reported. Each distinct file loads once: copies of a staged
file collapse, and files already present in the load table are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.csv import split_fields, strip_carriage_return
from sensorlake.functions.parsing import DECIMAL_TEXT, reading_time

LOAD_COLUMNS = (
    "stage_file",
    "line_no",
    "sensor_id",
    "metric_name",
    "metric_value",
    "ingestion_timestamp",
    "metadata_filename",
)


def parse_stage_lines(stage_lines: DataFrame) -> DataFrame:
    """Data lines (header skipped, copies collapsed) with their fields and a ``bad`` flag."""
    lines = stage_lines.dropDuplicates(["stage_file", "line_no"]).where(F.col("line_no") >= 2)
    text = strip_carriage_return(F.col("line"))
    ok, (sensor, metric, value, time_text, filename) = split_fields(text, 5)
    parsed = lines.select(
        "stage_file",
        "line_no",
        ok.alias("_well_formed"),
        sensor.alias("sensor_id"),
        metric.alias("metric_name"),
        value.alias("_value_text"),
        time_text.alias("_time_text"),
        filename.alias("metadata_filename"),
    )
    value_ok = F.col("_value_text").isNull() | F.col("_value_text").rlike(DECIMAL_TEXT)
    time = reading_time(F.col("_time_text"), allow_iso_z=False)
    time_ok = F.col("_time_text").isNull() | time.isNotNull()
    return parsed.select(
        "stage_file",
        "line_no",
        "sensor_id",
        "metric_name",
        F.when(F.col("_value_text").rlike(DECIMAL_TEXT), F.col("_value_text").cast("double")).alias("metric_value"),
        time.alias("ingestion_timestamp"),
        "metadata_filename",
        (~(F.col("_well_formed") & value_ok & time_ok)).alias("bad"),
    )


def _file_checks(parsed: DataFrame) -> DataFrame:
    """Per staged file: its first bad line and number of bad lines (0 when the file is good).

    One partial aggregation per file; filters apply to its output only, so they
    are never pushed into the line parsing.
    """
    return parsed.groupBy("stage_file").agg(
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
        F.count_if(F.col("bad")).alias("bad_lines"),
    )


def stage_load_rejects(stage_lines: DataFrame) -> DataFrame:
    """Staged files that fail to load: first bad line and number of bad lines per file.

    Aggregated per file with partial aggregation, so a very large file does not
    concentrate on one task.
    """
    return rejected_files(parse_stage_lines(stage_lines))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """``stage_load_rejects`` for lines that are already parsed."""
    return _file_checks(parsed).where(F.col("bad_lines") > 0)


def load_stage_files(stage_lines: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Rows to append to the load table: every data line of each good, not yet loaded file.

    ``loaded`` is the current load table; files already in it add nothing, so a
    rerun is a no-op and a new file adds only its own lines. Bad files are
    found by one aggregation and removed by an anti-join against that small
    list of names.
    """
    return loadable_lines(parse_stage_lines(stage_lines), loaded)


def loadable_lines(parsed: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """``load_stage_files`` for lines that are already parsed."""
    if loaded is not None:
        parsed = parsed.join(loaded.select("stage_file").distinct(), "stage_file", "left_anti")
    bad_files = rejected_files(parsed).select("stage_file")
    return parsed.join(bad_files, "stage_file", "left_anti").select(*LOAD_COLUMNS)
