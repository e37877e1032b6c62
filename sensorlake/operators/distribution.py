"""Distribution summaries behind the dashboard charts: box plots, density curves, distinct counts.

Exact quartiles are found without sorting a group of readings, which may hold a
large share of all rows. A quantile sketch first tells between which two values
each quartile must lie. Only distinct values inside those narrow brackets are
then ordered; everything between them is merely counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.parsing import hour_floor
from sensorlake.operators.common import join_null_safe
from sensorlake.sources.tables import write_scratch

QUARTILES = (0.25, 0.5, 0.75)
# The sketch is off by at most n / ACCURACY ranks; brackets are four times as wide on either side.
ACCURACY = 10_000
MARGIN = 4 / ACCURACY


def _values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Group columns and non-NULL values ``v``, written once because several passes read them."""
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("v"))
    return write_scratch(rows, "distribution_values")


def _brackets(values: DataFrame, by: Sequence[str], probabilities: Sequence[float], order_all_below: int) -> DataFrame:
    """Per group: ``n`` and ``brackets``, one (low, high) for each probability.

    In groups of fewer than ``order_all_below`` values the sketch could be off by
    a whole rank, so there the first bracket holds everything.
    """
    edges = [min(max(p + side * MARGIN, 0.0), 1.0) for p in probabilities for side in (-1, 1)]
    found = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", edges, ACCURACY).alias("e"),
        F.min("v").alias("least"),
        F.max("v").alias("most"),
    )
    sketched = F.array(
        *[F.struct(F.col("e")[2 * i].alias("low"), F.col("e")[2 * i + 1].alias("high")) for i in range(len(probabilities))]
    )
    everything = F.array(F.struct(F.col("least").alias("low"), F.col("most").alias("high")))
    brackets = F.when(F.col("n") < order_all_below, everything).otherwise(sketched)
    return write_scratch(found.select(*by, "n", brackets.alias("brackets")), "distribution_brackets")


def _interpolated(probability: float, at: Column, first: Column, last: Column) -> Column:
    """The quantile of a group, from its ordered values and the positions that each one takes."""
    h = (F.col("n") - 1) * F.lit(probability)

    def value_at(k: Column) -> Column:
        # Every wanted position lies in a bracket, or the sketch broke its bound; never pass over that.
        missed = F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")
        return F.coalesce(F.max(F.when((first <= k) & (k <= last), at)), missed)

    low, high = value_at(F.floor(h)), value_at(F.ceil(h))
    return low + (h - F.floor(h)) * (high - low)


def _quantiles(values: DataFrame, by: Sequence[str], probabilities: Sequence[float], order_all_below: int) -> DataFrame:
    v, brackets = F.col("v"), F.col("brackets")
    inside = F.exists(brackets, lambda b: (b["low"] <= v) & (v <= b["high"]))
    # Values between two brackets are counted in one row that comes right after the lower bracket.
    below = F.array_max(F.transform(F.filter(brackets, lambda b: b["high"] < v), lambda b: b["high"]))
    counted = (
        join_null_safe(values, _brackets(values, by, probabilities, order_all_below), by)
        .groupBy(*by, "n", F.when(inside, v).otherwise(below).alias("at"), (~inside).alias("between"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    so_far = Window.partitionBy(*by).orderBy(F.col("at").asc_nulls_first(), "between")
    placed = counted.withColumn("last", F.sum("c").over(so_far) - 1)
    at, first = F.when(~F.col("between"), F.col("at")), F.col("last") - F.col("c") + 1
    return placed.groupBy(*by, "n").agg(
        *[_interpolated(p, at, first, F.col("last")).alias(f"q{i}") for i, p in enumerate(probabilities)]
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    order_all_below: int = 4 * ACCURACY,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group (NULL values ignored).

    For a group's sorted values x0..x(n-1), the p-quantile is
    ``x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)])`` with ``h = (n - 1) p``.
    Returns ``by`` columns, ``n`` and one ``q<i>`` column per probability.
    """
    return _quantiles(_values(df, value, by), list(by), probabilities, order_all_below)


def box_stats(
    df: DataFrame,
    value: str = "metric_value",
    by: Sequence[str] = ("metric_name", "status"),
    order_all_below: int = 4 * ACCURACY,
) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of ``value`` per group.

    Groups without a non-NULL value give no row. ``whisker_low`` is the smallest
    value at or above ``q1 - 1.5 iqr``, ``whisker_high`` the largest at or below
    ``q3 + 1.5 iqr``, ``outliers`` the number of values outside that interval.
    """
    by = list(by)
    values = _values(df, value, by)
    quartiles = write_scratch(
        _quantiles(values, by, QUARTILES, order_all_below).select(
            *by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
        ),
        "distribution_quartiles",
    )
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("v") >= F.col("q1") - reach) & (F.col("v") <= F.col("q3") + reach)
    return (
        join_null_safe(values, quartiles, by)
        .groupBy(*by, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
            F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
            F.count_if(~inside).alias("outliers"),
        )
    )


def box_stats_approx(
    df: DataFrame, value: str = "metric_value", by: Sequence[str] = ("metric_name", "status"), accuracy: int = 1000
) -> DataFrame:
    """Approximate quartiles from a quantile sketch; each is a real reading within n/accuracy ranks."""
    by = list(by)
    q = F.percentile_approx(F.col(value).cast("double"), list(QUARTILES), accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(*by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )


def value_density(
    df: DataFrame, value: str = "metric_value", by: Sequence[str] = ("metric_name", "status"), points: int = 50
) -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` from min to max, per group.

    Bandwidth follows Silverman's rule, ``h = 1.06 sd n^(-1/5)`` with the sample
    standard deviation. Groups with fewer than two values or zero spread give
    no rows. Each value contributes to every grid point of its group, so the
    work is rows x points, spread over all tasks; the sum per point is partial.
    """
    by = list(by)
    values = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("v"))
    stats = (
        values.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("v").alias("sd"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
        )
        .where((F.col("n") >= 2) & (F.col("sd") > 0))
        .withColumn("h", F.lit(1.06) * F.col("sd") * F.pow(F.col("n"), F.lit(-0.2)))
    )
    grid = join_null_safe(values, stats, by).select(
        *by, "v", "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no")
    )
    x = F.col("lo") + F.col("point_no") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    z = (x - F.col("v")) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    return (
        grid.groupBy(*by, "point_no")
        .agg(F.first(x).alias("x"), F.sum(kernel).alias("k"), F.first(F.col("n") * F.col("h")).alias("nh"))
        .select(*by, F.col("point_no").cast("int").alias("point_no"), "x", (F.col("k") / F.col("nh")).alias("density"))
    )


def active_sensors_per_hour(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sensors per hour with a HyperLogLog++ sketch (relative error ``rsd``)."""
    return silver.groupBy(hour_floor(F.col("ingestion_timestamp")).alias("hour")).agg(
        F.approx_count_distinct("sensor_id", rsd).alias("approx_sensors")
    )


def arrival_lateness(bronze: DataFrame, late_after_seconds: int = 3600, accuracy: int = 1000) -> DataFrame:
    """How late readings reach the broker, per topic: broker time minus device reading time.

    Sizes the lateness bound of the watermarked streaming marts. Readings
    without a readable time are counted apart. Quantiles come from a sketch,
    so the whole history can be profiled in one pass.
    """
    t = F.col("last_updated_at")
    reading_instant = F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t), F.lit("UTC")
    )
    seconds = (F.col("create_time_ms") - F.unix_millis(reading_instant)) / F.lit(1000.0)
    timed = bronze.withColumn("lateness_s", seconds)
    q = F.percentile_approx(F.col("lateness_s"), [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lateness_s").isNull()).alias("without_time"),
        q[0].alias("p50_seconds"),
        q[1].alias("p95_seconds"),
        q[2].alias("p99_seconds"),
        F.max("lateness_s").alias("max_seconds"),
        F.count_if(F.col("lateness_s") > F.lit(late_after_seconds)).alias("late_messages"),
    )


def device_clock_drift(bronze: DataFrame, ahead_seconds: float = 60.0, accuracy: int = 1000) -> DataFrame:
    """Per sensor: typical broker-minus-device time, to find devices whose clock is off.

    The median of a sensor's delays is robust against its occasional late
    (buffered) readings; a negative median means the device clock runs ahead
    of the broker. ``clock_ahead`` flags a median more than ``ahead_seconds``
    below zero. Quantiles come from a sketch, partial per task.
    """
    t = F.col("last_updated_at")
    reading_instant = F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t), F.lit("UTC")
    )
    delay = (F.col("create_time_ms") - F.unix_millis(reading_instant)) / F.lit(1000.0)
    q = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return (
        bronze.where(F.col("sensor_id").isNotNull() & t.isNotNull())
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"), F.min(delay).alias("min_delay_seconds"))
        .select(
            "sensor_id",
            "readings",
            F.col("q")[0].alias("median_delay_seconds"),
            F.col("q")[1].alias("p95_delay_seconds"),
            "min_delay_seconds",
            (F.col("q")[0] < F.lit(-ahead_seconds)).alias("clock_ahead"),
        )
    )
