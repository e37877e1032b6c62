"""Every job with a closed-form answer equals its DuckDB statement on the small and odd tables."""

import pytest

from sensorlake.plans import batch, dashboard, distribution, history, loading, marts, quality, readings, state, timelines
from tests.compare import duck, same_rows

CASES = [
    (readings.landed_messages, readings.LANDED_MESSAGES_SQL),
    (readings.rejected_messages, readings.REJECTED_MESSAGES_SQL),
    (readings.duplicate_deliveries, readings.DUPLICATE_DELIVERIES_SQL),
    (readings.duplicate_payloads, readings.DUPLICATE_PAYLOADS_SQL),
    (readings.bronze_readings, readings.BRONZE_READINGS_SQL),
    (readings.staging_readings, readings.STAGING_READINGS_SQL),
    (readings.silver_readings, readings.SILVER_READINGS_SQL),
    (readings.metric_name_catalog, readings.METRIC_NAME_CATALOG_SQL),
    (loading.load_stage_files, loading.LOAD_STAGE_FILES_SQL),
    (loading.stage_load_rejects, loading.STAGE_LOAD_REJECTS_SQL),
    (loading.check_unique_load_keys, loading.CHECK_UNIQUE_LOAD_KEYS_SQL),
    (batch.publish_batch_zones, batch.PUBLISH_BATCH_ZONES_SQL),
    (batch.batch_to_long_readings, batch.BATCH_TO_LONG_READINGS_SQL),
    (batch.batch_hourly_stats, batch.BATCH_HOURLY_STATS_SQL),
    (batch.unified_readings, batch.UNIFIED_READINGS_SQL),
    (marts.hourly_sensor_stats, marts.HOURLY_SENSOR_STATS_SQL),
    (marts.hourly_metric_stats, marts.HOURLY_METRIC_STATS_SQL),
    (marts.hourly_metric_stats_ignore_case, marts.HOURLY_METRIC_STATS_IGNORE_CASE_SQL),
    (marts.sensor_summary, marts.SENSOR_SUMMARY_SQL),
    (marts.metric_health_summary, marts.METRIC_HEALTH_SUMMARY_SQL),
    (marts.history_summary, marts.HISTORY_SUMMARY_SQL),
    (marts.sensor_analytics, marts.SENSOR_ANALYTICS_SQL),
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_accepted_metrics, quality.CHECK_ACCEPTED_METRICS_SQL),
    (quality.check_unique_master, quality.CHECK_UNIQUE_MASTER_SQL),
    (quality.reconcile_counts, quality.RECONCILE_COUNTS_SQL),
    (quality.check_freshness, quality.CHECK_FRESHNESS_SQL),
    (quality.sensor_reporting_gaps, quality.SENSOR_REPORTING_GAPS_SQL),
    (quality.quarantine_rates, quality.QUARANTINE_RATES_SQL),
    (state.latest_per_sensor, state.LATEST_PER_SENSOR_SQL),
    (state.upsert_sensor_master, state.UPSERT_SENSOR_MASTER_SQL),
    (state.upsert_sensor_master_keep_late, state.UPSERT_SENSOR_MASTER_KEEP_LATE_SQL),
    (state.upsert_late_loss, state.UPSERT_LATE_LOSS_SQL),
    (state.metric_overwrites, state.METRIC_OVERWRITES_SQL),
    (state.late_rows_by_hour, state.LATE_ROWS_BY_HOUR_SQL),
    (history.snapshot_sensor_history, history.SNAPSHOT_SENSOR_HISTORY_SQL),
    (history.snapshot_history_keep_deleted, history.SNAPSHOT_HISTORY_KEEP_DELETED_SQL),
    (history.extend_history_one_run, history.EXTEND_HISTORY_ONE_RUN_SQL),
    (history.history_as_of, history.HISTORY_AS_OF_SQL),
    (history.check_history_intervals, history.CHECK_HISTORY_INTERVALS_SQL),
    (dashboard.live_feed, dashboard.LIVE_FEED_SQL),
    (dashboard.gold_feed, dashboard.GOLD_FEED_SQL),
    (dashboard.recent_records_live, dashboard.RECENT_RECORDS_LIVE_SQL),
    (dashboard.recent_records_gold, dashboard.RECENT_RECORDS_GOLD_SQL),
    (dashboard.trend_series, dashboard.TREND_SERIES_SQL),
    (dashboard.plant_kpis, dashboard.PLANT_KPIS_SQL),
    (dashboard.fleet_kpis, dashboard.FLEET_KPIS_SQL),
    (dashboard.distinct_sensors, dashboard.DISTINCT_SENSORS_SQL),
    (dashboard.filter_metric, dashboard.FILTER_METRIC_SQL),
    (dashboard.filter_sensors, dashboard.FILTER_SENSORS_SQL),
    (timelines.health_episodes, timelines.HEALTH_EPISODES_SQL),
    (timelines.baseline_anomalies, timelines.BASELINE_ANOMALIES_SQL),
    (timelines.hourly_state_grid, timelines.HOURLY_STATE_GRID_SQL),
    (timelines.late_rows_by_run, timelines.LATE_ROWS_BY_RUN_SQL),
    (distribution.box_stats, distribution.BOX_STATS_SQL),
    (distribution.value_density, distribution.VALUE_DENSITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_its_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    got = job(spark, root).collect()
    expected = duck(root).sql(sql).fetchall()
    ok, why = same_rows(got, expected)
    assert ok, why
