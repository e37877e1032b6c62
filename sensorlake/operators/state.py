"""Current-state (SCD type 1) maintenance: newest reading per sensor and upserts.

The newest row per key is found with ``row_number`` over a window and a
``= 1`` filter, which Spark plans as a partial ``WindowGroupLimit`` before the
shuffle: each task forwards one row per key, so a sensor that sends a large
share of all readings does not become a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.parsing import epoch_millis_to_ntz, hour_floor

MASTER_COLUMNS = ("sensor_id", "metric_name", "metric_value", "last_updated_at")

def newest_first() -> tuple[Column, ...]:
    """Newest reading first; a NULL time ranks above every time.

    Ties go to the later broker time, then the larger topic, partition and offset.
    """
    return (
        F.col("last_updated_at").desc_nulls_first(),
        F.col("create_time_ms").desc_nulls_last(),
        F.col("topic").desc_nulls_last(),
        F.col("kafka_partition").desc_nulls_last(),
        F.col("kafka_offset").desc_nulls_last(),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("sensor_id",), order: Sequence[Column] | None = None) -> DataFrame:
    """Keep the first row per key under ``order`` (default :func:`newest_first`); NULL keys form one group."""
    window = Window.partitionBy(*keys).orderBy(*(order or newest_first()))
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_sensor(bronze: DataFrame) -> DataFrame:
    """Current state built from scratch: the newest typed reading per sensor, whatever the metric."""
    return latest_per_key(bronze).select(*MASTER_COLUMNS)


def high_water_mark(target: DataFrame, ts: str = "last_updated_at") -> Column:
    """The target's largest non-NULL time, as a scalar subquery column."""
    return target.agg(F.max(ts)).scalar()


def newer_than_target(source: DataFrame, target: DataFrame, ts: str = "last_updated_at") -> DataFrame:
    """Source rows strictly after the target's global high-water mark (NULL times excluded)."""
    return source.where(F.col(ts) > high_water_mark(target, ts))


def replace_matching(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows whose key no batch row has (NULL matches nothing), plus every batch row.

    One pass: both sides are unioned and a per-sensor window tells whether the
    sensor has a batch row, so the batch is computed once. Per sensor the window
    sees its target row(s) and at most one batch row.
    """
    rows = target.select(*MASTER_COLUMNS, F.lit(False).alias("_from_batch")).unionByName(
        batch.select(*MASTER_COLUMNS, F.lit(True).alias("_from_batch"))
    )
    rows = rows.withColumn("_has_batch", F.max("_from_batch").over(Window.partitionBy("sensor_id")))
    keep = F.col("_from_batch") | F.col("sensor_id").isNull() | ~F.col("_has_batch")
    return rows.where(keep).select(*MASTER_COLUMNS)


def keep_newest(table: DataFrame, readings: DataFrame) -> DataFrame:
    """Merge readings into a current-state table that keeps each row's broker time and offset.

    Per sensor the newest row of both stays, so the result does not depend on how
    the readings were split into merges. Rows of a starting table have no topic;
    they lose ties, and those without a sensor id all stay.
    """
    fixed = F.col("sensor_id").isNull() & F.col("topic").isNull()
    return latest_per_key(table.where(~fixed).unionByName(readings)).unionByName(table.where(fixed))


def upsert_latest_drop_late(target: DataFrame, source: DataFrame) -> DataFrame:
    """Incremental upsert with the global high-water mark; rows at or before it are lost.

    An empty target has no mark and the whole source is loaded. Sensors are never
    deleted; NULL-id target rows all stay.
    """
    mark = high_water_mark(target)
    first_run = target.agg(F.count(F.lit(1))).scalar() == F.lit(0)
    batch = latest_per_key(source.where(F.when(first_run, F.lit(True)).otherwise(F.col("last_updated_at") > mark)))
    return replace_matching(target, batch)


def upsert_latest_keep_late(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert that keeps late rows: per sensor, the newest of its target row and all source rows.

    On equal times a source row beats the target row. NULL-id target rows all
    stay and the newest NULL-id source row is added. For non-NULL sensors the
    result does not depend on how the source is split into runs.
    """
    src = source.select(
        *MASTER_COLUMNS,
        F.lit(1).alias("_from_source"),
        "create_time_ms",
        "topic",
        "kafka_partition",
        "kafka_offset",
    )
    tgt = target.where(F.col("sensor_id").isNotNull()).select(
        *MASTER_COLUMNS,
        F.lit(0).alias("_from_source"),
        F.lit(None).cast("long").alias("create_time_ms"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("long").alias("kafka_offset"),
    )
    order = (F.col("last_updated_at").desc_nulls_first(), F.col("_from_source").desc()) + newest_first()[1:]
    newest = latest_per_key(tgt.unionByName(src), order=order).select(*MASTER_COLUMNS)
    null_targets = target.where(F.col("sensor_id").isNull()).select(*MASTER_COLUMNS)
    return newest.unionByName(null_targets)


def upsert_latest(target: DataFrame, source: DataFrame, late: str = "drop") -> DataFrame:
    """SCD type 1 upsert of bronze readings into the current-state table.

    ``late="drop"`` applies the global high-water mark and loses late rows;
    ``late="keep"`` keeps each sensor's newest reading whatever arrived when.
    """
    if late == "drop":
        return upsert_latest_drop_late(target, source)
    if late == "keep":
        return upsert_latest_keep_late(target, source)
    raise ValueError(f"late must be 'drop' or 'keep', not {late!r}")


def late_loss(dropped: DataFrame, kept: DataFrame) -> DataFrame:
    """Sensors whose current state differs between the drop-late and keep-late upserts.

    Both inputs hold at most one row per non-NULL sensor; they are joined once
    (full outer, on the sensor) and compared null-safely.
    """
    d = dropped.where(F.col("sensor_id").isNotNull()).select(
        "sensor_id",
        F.col("metric_name").alias("d_name"),
        F.col("metric_value").alias("drop_value"),
        F.col("last_updated_at").alias("drop_updated_at"),
        F.lit(True).alias("d_present"),
    )
    k = kept.where(F.col("sensor_id").isNotNull()).select(
        "sensor_id",
        F.col("metric_name").alias("k_name"),
        F.col("metric_value").alias("keep_value"),
        F.col("last_updated_at").alias("keep_updated_at"),
        F.lit(True).alias("k_present"),
    )
    same = (
        F.col("d_present").isNotNull()
        & F.col("k_present").isNotNull()
        & F.col("d_name").eqNullSafe(F.col("k_name"))
        & F.col("drop_value").eqNullSafe(F.col("keep_value"))
        & F.col("drop_updated_at").eqNullSafe(F.col("keep_updated_at"))
    )
    return (
        d.join(k, "sensor_id", "full_outer")
        .where(~same)
        .select("sensor_id", "drop_value", "drop_updated_at", "keep_value", "keep_updated_at")
    )


def metric_overwrites(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sensors whose current-state metric name differs between two versions of the table.

    The table keys on the sensor alone, so a sensor reporting several metrics
    has one metric's reading replaced by another's; this lists where that
    happened. Compared null-safely on sensors with an id present in both.
    """
    b = before.where(F.col("sensor_id").isNotNull()).select(
        "sensor_id",
        F.col("metric_name").alias("previous_metric"),
        F.col("metric_value").alias("previous_value"),
        F.col("last_updated_at").alias("previous_updated_at"),
    )
    a = after.where(F.col("sensor_id").isNotNull()).select(
        "sensor_id",
        F.col("metric_name").alias("current_metric"),
        F.col("metric_value").alias("current_value"),
        F.col("last_updated_at").alias("current_updated_at"),
    )
    return b.join(a, "sensor_id", "inner").where(~F.col("previous_metric").eqNullSafe(F.col("current_metric")))


def late_rows_by_hour(bronze: DataFrame) -> DataFrame:
    """Per broker arrival hour: readings an hourly upsert with the global high-water mark would drop.

    The mark before an hour is the newest device time among all readings that
    arrived earlier; readings of the hour at or before it are lost, and
    readings without a time never load after the first run. Per-hour maxima
    are a partial aggregation; the running mark is a window over one row per
    hour of the covered period.
    """
    arrival = hour_floor(epoch_millis_to_ntz(F.col("create_time_ms")))
    rows = bronze.withColumn("arrival_hour", arrival)
    hours = rows.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("readings"), F.max("last_updated_at").alias("_newest")
    )
    earlier = Window.orderBy("arrival_hour").rowsBetween(Window.unboundedPreceding, -1)
    marks = hours.withColumn("mark_before", F.max("_newest").over(earlier)).drop("_newest")
    counted = rows.join(marks.select("arrival_hour", "mark_before"), "arrival_hour").groupBy("arrival_hour").agg(
        F.count_if(F.col("last_updated_at") <= F.col("mark_before")).alias("dropped"),
        F.count_if(F.col("last_updated_at").isNull()).alias("without_time"),
    )
    return marks.join(counted, "arrival_hour").select("arrival_hour", "readings", "mark_before", "dropped", "without_time")
