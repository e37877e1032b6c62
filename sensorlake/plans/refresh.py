"""The scheduled refresh, end to end, and the dashboard page refreshes.

``refresh_marts`` runs the steps of one scheduled refresh in order: load newly
staged files, snapshot the history, land and refine the topic (silver is
written once and shared by every mart and check), upsert the current state,
rebuild the marts, publish the batch files, run the quality checks (which only
warn) and record what was consumed. Each output is one Catalyst plan written
to Parquet; state tables get a new complete version per run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.parsing import ntz_literal
from sensorlake.operators import batch, distribution, history, landing, loading, marts, quality, refine, serving, state
from sensorlake.sources import versions
from sensorlake.sources.tables import read_table, scratch_dir
from sensorlake.sources.zones import publish_zones, read_zone


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def _kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows that several outputs need (in memory, spilling to disk), so that they are computed once."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _summary(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    rows = []
    for name, path in written.items():
        batches = versions.complete_batches(spark, path)
        table = spark.read.parquet(*[versions.batch_path(path, b) for b in batches]) if batches else spark.read.parquet(path)
        rows.append((name, path, table.count()))
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def latest_successful_run(spark: SparkSession, root: str) -> dt.datetime | None:
    row = (
        read_table(spark, root, "refresh_runs")
        .where(F.col("run_status") == F.lit("success"))
        .agg(F.max("run_ts").alias("run_ts"))
        .first()
    )
    return row["run_ts"]


def refresh(spark: SparkSession, root: str, out: str, run_ts: dt.datetime, as_of: dt.datetime | None = None) -> DataFrame:
    """Run one refresh at ``run_ts`` over the tables in ``root``; outputs go under ``out``.

    Runs may come in any order and more than once: a staged file is loaded by the
    first run that meets it, and a run older than the newest one leaves the
    history and the current state as they are.
    Returns one row per written table with its path and row count.
    """
    as_of = as_of or run_ts
    written: dict[str, str] = {}

    # 1. Load newly staged files into the append-only load table; files already
    #    loaded add nothing, and a rerun of this refresh finds its batch written.
    load_path = f"{out}/load_table"
    done = versions.complete_batches(spark, load_path)
    this_batch = versions.run_number(run_ts)
    with _kept(loading.parse_stage_lines(read_table(spark, root, "stage_lines"))) as staged:
        if this_batch not in done:
            previous_load = versions.read_batches(spark, load_path, schemas.LOAD_TABLE)
            versions.append_batch(loading.loadable_lines(staged, previous_load), load_path, this_batch)
        _write(loading.rejected_files(staged), f"{out}/stage_load_rejects")
    load = versions.read_batches(spark, load_path, schemas.LOAD_TABLE)
    written["load_table"] = load_path
    written["stage_load_rejects"] = f"{out}/stage_load_rejects"

    # 2. Snapshot the history at this run.
    hist_path = f"{out}/history"
    hist = versions.apply_run(
        hist_path,
        this_batch,
        read_table(spark, root, "history_versions"),
        lambda recorded: history.apply_snapshot(recorded, history.snapshot_source(load, run_ts), run_ts),
    )
    written["history"] = versions.version_path(hist_path, versions.latest_version(spark, hist_path))

    # 3. Land and refine the topic once; silver is stored typed for all marts and checks.
    messages = landing.distinct_messages(read_table(spark, root, "sensor_messages"))
    with _kept(landing.with_reject_reason(messages)) as classified:
        envelope = _write(landing.landed(classified), f"{out}/raw_envelope")
        _write(landing.rejected(classified), f"{out}/rejected_messages")
    written["raw_envelope"] = f"{out}/raw_envelope"
    written["rejected_messages"] = f"{out}/rejected_messages"
    # Typed once: staging is bronze plus the producer's status, so bronze is read from it.
    staging = _write(refine.staging_readings(envelope), f"{out}/staging_readings")
    written["staging_readings"] = f"{out}/staging_readings"
    bronze = staging.select(
        *refine.ORDER_COLUMNS,
        "sensor_id",
        "metric_name",
        "metric_value",
        F.col("ingestion_ts").alias("last_updated_at"),
    )
    silver = _write(refine.silver_readings(bronze), f"{out}/silver_readings")
    written["silver_readings"] = f"{out}/silver_readings"

    # 4. Current state.
    master_path = f"{out}/master"
    master = versions.apply_run(
        master_path,
        this_batch,
        read_table(spark, root, "master_state"),
        lambda current: state.upsert_latest(current, bronze, late="drop"),
    )
    written["master"] = versions.version_path(master_path, versions.latest_version(spark, master_path))

    # 5. Marts.
    marts_out = {
        "hourly_sensor_stats": marts.hourly_sensor_stats(staging),
        "hourly_metric_stats": marts.hourly_metric_stats(silver, match="exact"),
        "hourly_metric_stats_ignore_case": marts.hourly_metric_stats(silver, match="ignore_case"),
        "sensor_summary": marts.sensor_summary(silver),
        "metric_health_summary": marts.metric_health_summary(master),
        "sensor_analytics": marts.sensor_analytics(master, hist),
        "metric_name_catalog": refine.metric_name_catalog(bronze),
    }

    # 6. Batch files: publish to the zones and feed the batch marts.
    zones_root = f"{out}/zones"
    raw_zone, _curated = publish_zones(batch.landing_rows(read_table(spark, root, "batch_readings")), zones_root)
    # The zone has many small objects, which are opened once for the mart and the manifest.
    with _kept(read_zone(spark, raw_zone)) as published:
        _write(batch.batch_hourly_stats(batch.to_long(published)), f"{out}/batch_hourly_stats")
        # The consumed landing files, for archiving.
        _write(published.select("batch_file").distinct(), f"{out}/archive_manifest")
    written["batch_hourly_stats"] = f"{out}/batch_hourly_stats"
    written["archive_manifest"] = f"{out}/archive_manifest"
    for name, df in marts_out.items():
        _write(df, f"{out}/{name}")
        written[name] = f"{out}/{name}"

    # 7. Quality checks warn; the refresh goes on.
    report = quality.quality_report(bronze, master, load, as_of)
    _write(report.withColumn("run_ts", ntz_literal(run_ts)), f"{out}/quality_report")
    written["quality_report"] = f"{out}/quality_report"
    return _summary(spark, written)


def refresh_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One scheduled refresh at the latest successful run time of the run log."""
    out = out or scratch_dir(spark, "refresh_marts")
    run_ts = latest_successful_run(spark, root)
    return refresh(spark, root, out, run_ts)


def live_dashboard_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All data of the live page: feed, selector, box statistics, trend series and preview.

    The 200-row feed is computed once and cached; every other part is derived from it.
    """
    out = out or scratch_dir(spark, "live_dashboard_refresh")
    envelope = landing.land_messages(read_table(spark, root, "sensor_messages"))
    rows = serving.live_feed_rows(refine.staging_readings(envelope)).persist()
    try:
        feed = rows.select(*serving.LIVE_COLUMNS)
        parts = {
            "feed": feed,
            "selector": serving.distinct_sensors(feed),
            "box_stats": distribution.box_stats(feed, value="current_value"),
            "trend_series": serving.trend_series(rows),
            "preview": serving.recent_records(rows, serving.live_order(), ids=None, n=20).select(*serving.LIVE_COLUMNS),
        }
        written = {}
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{out}/{name}")
            written[name] = f"{out}/{name}"
    finally:
        rows.unpersist()
    return _summary(spark, written)


def gold_dashboard_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All data of the gold page: feed, headline figures, selector, density, trend and preview."""
    out = out or scratch_dir(spark, "gold_dashboard_refresh")
    feed = serving.gold_feed(read_table(spark, root, "master_state")).persist()
    try:
        parts = {
            "feed": feed,
            "kpis": serving.plant_kpis(feed),
            "selector": serving.distinct_sensors(feed),
            "density": distribution.value_density(feed),
            "trend_series": feed.select("sensor_id", "ts", F.col("metric_value").alias("value")),
            "preview": serving.recent_records(feed, serving.gold_order(), ids=None, n=10),
        }
        written = {}
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{out}/{name}")
            written[name] = f"{out}/{name}"
    finally:
        feed.unpersist()
    return _summary(spark, written)
