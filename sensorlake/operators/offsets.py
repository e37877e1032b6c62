"""Which messages refresh runs have read, by their logged offset ranges.

Ranges are cut at fixed steps of offsets. A message then looks for its ranges
among those of its own step, so a join never meets more than one step's
messages under one key, however busy a partition is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_BITS = 16
RANGE = ("topic", "kafka_partition", "first_offset", "last_offset")


def _step(offset: Column) -> Column:
    return F.shiftright(offset, STEP_BITS)


def successful(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("run_status") == "success")


def _by_step(ranges: DataFrame) -> DataFrame:
    """The ranges once for every step that they touch, under names that no message column has."""
    steps = F.explode(F.sequence(_step(F.col("first_offset")), _step(F.col("last_offset"))))
    renamed = {"topic": "of_topic", "kafka_partition": "of_partition"}
    return ranges.where("first_offset <= last_offset").withColumn("step", steps).withColumnsRenamed(renamed)


def _covers(messages: DataFrame) -> Column:
    offset = messages["kafka_offset"]
    return (
        (F.col("of_topic") == messages["topic"])
        & (F.col("of_partition") == messages["kafka_partition"])
        & (F.col("step") == _step(offset))
        & offset.between(F.col("first_offset"), F.col("last_offset"))
    )


def not_in_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages that no range covers."""
    return messages.join(_by_step(ranges.select(*RANGE)), _covers(messages), "left_anti")


def exact_ranges(messages: DataFrame) -> DataFrame:
    """Ranges that cover the offsets of ``messages`` and no others, none longer than a step."""
    offsets = messages.select("topic", "kafka_partition", "kafka_offset").distinct().withColumn("step", _step(F.col("kafka_offset")))
    in_step = Window.partitionBy("topic", "kafka_partition", "step").orderBy("kafka_offset")
    return (
        offsets.withColumn("stretch", F.col("kafka_offset") - F.row_number().over(in_step))
        .groupBy("topic", "kafka_partition", "step", "stretch")
        .agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"))
        .select(*RANGE)
    )


def late_rows_by_run(bronze: DataFrame, run_offsets: DataFrame, runs: DataFrame) -> DataFrame:
    """For every successful run how many of its readings an upsert with the global high-water mark drops.

    A reading belongs to the first run whose range covers it. Readings are
    reduced to one row for each run and reading time before any run is
    compared with the ones before it.
    """
    # One row for each run.
    in_order = Window.orderBy("run_ts", "started_at", "run_id")
    ordered = successful(runs).withColumn("place", F.row_number().over(in_order)).select("run_id", "run_ts", "place")
    ranges = _by_step(run_offsets.join(ordered, "run_id").select(*RANGE, "place"))
    taken = (
        bronze.join(ranges, _covers(bronze))
        .groupBy("topic", "kafka_partition", "kafka_offset")
        .agg(F.min("place").alias("place"), F.first("last_updated_at").alias("time"))
    )
    times = taken.groupBy("place", "time").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    newest = times.groupBy("place").agg(F.max("time").alias("newest"))
    marks = (
        ordered.join(newest, "place", "left")
        .withColumn("high_water_mark", F.max("newest").over(earlier))
        .select("run_id", "run_ts", "place", "high_water_mark")
    )
    has_mark = F.col("high_water_mark").isNotNull()

    def readings(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return (
        marks.join(times, "place", "left")
        .groupBy("run_id", "run_ts", "high_water_mark")
        .agg(
            readings(F.lit(True)).alias("readings"),
            readings(F.col("time") <= F.col("high_water_mark")).alias("late_rows"),
            readings(has_mark & F.col("time").isNull()).alias("undated_rows"),
        )
    )
