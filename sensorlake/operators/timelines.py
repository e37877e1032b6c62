"""Each sensor's readings along time: alarm episodes, moving baselines and gapless hourly series.

A busy sensor can send a large share of all readings, so no step gathers a
sensor's whole history. Readings are cut into days; windows run within a day,
and what has to cross midnight crosses as a few rows for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.health import ACCEPTED_METRICS
from sensorlake.functions.parsing import hour_floor, ntz_literal

SERIES = ("sensor_id", "metric_name")
# Values that devices send when a probe fails.
FAULT_CODES = (-999.0, 1e9)
# Above its limit a metric is in alarm, with the status to report.
ALARMS = {"TEMPERATURE": (80.0, "CRITICAL"), "VIBRATION": (5.0, "MAINTENANCE_REQUIRED")}
DAY = 86_400
BASELINE_DAYS = 7
BASELINE_READINGS = 30
BASELINE_DEVIATIONS = 3


def measured(silver: DataFrame) -> DataFrame:
    """Readings with a time and a real value."""
    return silver.where(
        F.col("ingestion_timestamp").isNotNull() & F.col("metric_value").isNotNull() & ~F.col("metric_value").isin(*FAULT_CODES)
    )


def _seconds(time: Column) -> Column:
    return F.timestamp_diff("SECOND", ntz_literal("1970-01-01 00:00:00"), time)


def _by_metric(values: dict, metric: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[metric]


def health_episodes(silver: DataFrame, alarms: dict[str, tuple[float, str]] = ALARMS) -> DataFrame:
    """Every stretch of consecutive alarms of a sensor's metric, from the first alarm to the last.

    Readings of one second count as their largest value. Runs of equal state
    are found within each day. Only a day's first and last run can continue on
    another day, so only these are compared across days.
    """
    limits = {metric: limit for metric, (limit, _) in alarms.items()}
    moments = (
        measured(silver)
        .where(F.col("metric_name").isin(*alarms))
        .groupBy(*SERIES, F.col("ingestion_timestamp").alias("time"))
        .agg(F.max("metric_value").alias("value"))
        .withColumn("alarm", F.col("value") > _by_metric(limits, F.col("metric_name")))
        .withColumn("day", F.floor(_seconds(F.col("time")) / DAY))
    )
    in_day = Window.partitionBy(*SERIES, "day").orderBy("time")
    changed = F.coalesce(F.col("alarm") != F.lag("alarm").over(in_day), F.lit(True)).cast("int")
    runs = (
        moments.withColumn("changed", changed)
        .withColumn("run", F.sum("changed").over(in_day))
        .groupBy(*SERIES, "day", "run")
        .agg(
            F.first("alarm").alias("alarm"),
            F.min("time").alias("started_at"),
            F.max("time").alias("last_alarm_at"),
            F.count("*").alias("alarm_times"),
            F.max("value").alias("peak_reading"),
        )
    )
    by_run = Window.partitionBy(*SERIES, "day").orderBy("run")
    runs = runs.withColumns(
        {"recovered_at": F.lead("started_at").over(by_run), "outer": (F.col("run") == 1) | F.lead("run").over(by_run).isNull()}
    )
    columns = [*SERIES, "started_at", "last_alarm_at", "recovered_at", "alarm_times", "peak_reading"]
    inner = runs.where(F.col("alarm") & ~F.col("outer")).select(*columns)

    # At most two rows for each day of a sensor's metric.
    over_days = Window.partitionBy(*SERIES).orderBy("started_at")
    breaks = F.coalesce(
        (F.col("alarm") != F.lag("alarm").over(over_days)) | (F.col("day") == F.lag("day").over(over_days)), F.lit(True)
    )
    outer = (
        runs.where("outer")
        .withColumns({"breaks": breaks.cast("int"), "next_day": F.lead("started_at").over(over_days)})
        .withColumn("episode", F.sum("breaks").over(over_days))
        .where("alarm")
        .groupBy(*SERIES, "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_alarm_at").alias("last_alarm_at"),
            F.max_by(F.coalesce("recovered_at", "next_day"), "started_at").alias("recovered_at"),
            F.sum("alarm_times").alias("alarm_times"),
            F.max("peak_reading").alias("peak_reading"),
        )
        .select(*columns)
    )
    statuses = {metric: status for metric, (_, status) in alarms.items()}
    return inner.unionByName(outer).withColumn("health_status", _by_metric(statuses, F.col("metric_name")))


def _moments(n: Column, mean: Column, squares: Column) -> Column:
    """Count, mean and squared deviations from the mean; an empty set has mean 0."""
    return F.struct(
        F.coalesce(n, F.lit(0)).cast("double").alias("n"),
        F.coalesce(mean, F.lit(0.0)).alias("mean"),
        F.coalesce(squares, F.lit(0.0)).alias("squares"),
    )


def _merged(a: Column, b: Column) -> Column:
    """Moments of two sets together, without the rounding errors of sums of squares."""
    n = a["n"] + b["n"]
    share = F.when(n > 0, b["n"] / n).otherwise(0.0)
    apart = b["mean"] - a["mean"]
    return F.struct(
        n.alias("n"),
        (a["mean"] + apart * share).alias("mean"),
        (a["squares"] + b["squares"] + apart * apart * a["n"] * share).alias("squares"),
    )


def _moments_over(window) -> Column:
    n = F.count("metric_value").over(window)
    return _moments(n, F.avg("metric_value").over(window), F.var_pop("metric_value").over(window) * n)


def baseline_anomalies(
    silver: DataFrame, days: int = BASELINE_DAYS, readings: int = BASELINE_READINGS, deviations: float = BASELINE_DEVIATIONS
) -> DataFrame:
    """Readings further from the mean of the ``days`` before them than ``deviations`` standard deviations.

    The baseline of a reading is the same sensor's and metric's readings of
    earlier seconds, back to the same second ``days`` ago. It has three parts,
    whose moments are merged: the reading's own day up to it, the whole days
    before, and the rest of the first day. For the last part the reading also
    goes, without a value, to that day.
    """
    key = ("topic", "kafka_partition", "kafka_offset")
    second = _seconds(F.col("ingestion_timestamp"))
    rows = measured(silver).withColumns({"second": second, "day": F.floor(second / DAY)})

    earlier = Window.partitionBy(*SERIES, "day").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    own_day = rows.withColumn("own_day", _moments_over(earlier))

    asked = rows.withColumns(
        {"metric_value": F.lit(None).cast("double"), "second": F.col("second") - days * DAY, "day": F.col("day") - days}
    )
    later = Window.partitionBy(*SERIES, "day").orderBy(F.desc("second")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    first_day = (
        rows.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
        .withColumn("first_day", _moments_over(later))
        .where("asks")
        .select(*key, "first_day")
    )

    totals = rows.groupBy(*SERIES, "day").agg(
        _moments(F.count("*"), F.avg("metric_value"), F.var_pop("metric_value") * F.count("*")).alias("total")
    )
    # One row for each day of a sensor's metric.
    before = Window.partitionBy(*SERIES).orderBy("day").rangeBetween(1 - days, -1)
    nothing = _moments(F.lit(0), F.lit(0.0), F.lit(0.0))
    whole_days = totals.select(
        F.struct(*SERIES, "day").alias("series_day"),
        F.aggregate(F.collect_list("total").over(before), nothing, _merged).alias("whole_days"),
    )

    baseline = _merged(_merged(F.col("first_day"), F.col("whole_days")), F.col("own_day"))
    found = (
        own_day.withColumn("series_day", F.struct(*SERIES, "day"))
        .join(whole_days, "series_day")
        .join(first_day, list(key))
        .withColumn("baseline", baseline)
        .withColumn("baseline_sd", F.sqrt(F.col("baseline.squares") / (F.col("baseline.n") - 1)))
    )
    far = F.abs(F.col("metric_value") - F.col("baseline.mean")) > deviations * F.col("baseline_sd")
    return found.where((F.col("baseline.n") >= readings) & far).select(
        *key,
        *SERIES,
        "ingestion_timestamp",
        "metric_value",
        F.col("baseline.n").cast("long").alias("baseline_readings"),
        F.col("baseline.mean").alias("baseline_mean"),
        "baseline_sd",
    )


def hourly_state_grid(readings: DataFrame, first_hour, last_hour, metrics=ACCEPTED_METRICS) -> DataFrame:
    """The last known value of every sensor's metric at the end of each hour, from its first reading on.

    ``readings`` are silver readings with their ``create_time_ms``, which ranks
    readings of equal time. Each series is reduced to one row for each hour
    with readings; every such row then fills the hours up to the next.
    """
    start, end = ntz_literal(first_hour), ntz_literal(last_hour)
    hour = hour_floor(F.col("ingestion_timestamp"))
    before_start = F.timestamp_add("HOUR", F.lit(-1), start)
    rank = F.struct("ingestion_timestamp", "create_time_ms", "topic", "kafka_partition", "kafka_offset")
    hours = (
        measured(readings)
        .where(F.col("metric_name").isin(*metrics) & (hour <= end))
        # Everything older than the grid only matters for the value carried into it.
        .groupBy(*SERIES, F.greatest(hour, before_start).alias("from_hour"))
        .agg(F.max_by(F.struct("metric_value", F.col("ingestion_timestamp").alias("observed_at")), rank).alias("newest"), F.count("*").alias("n"))
    )
    following = F.lead("from_hour").over(Window.partitionBy(*SERIES).orderBy("from_hour"))
    until = F.coalesce(F.timestamp_add("HOUR", F.lit(-1), following), end)
    filled = (
        hours.withColumns({"until": until, "fill_from": F.greatest("from_hour", start)})
        .where(F.col("fill_from") <= F.col("until"))
        .withColumn("hour", F.explode(F.sequence("fill_from", "until", F.expr("INTERVAL 1 HOUR"))))
    )
    return filled.select(
        *SERIES,
        "hour",
        "newest.metric_value",
        "newest.observed_at",
        F.when(F.col("hour") == F.col("from_hour"), F.col("n")).otherwise(0).alias("readings"),
    )
