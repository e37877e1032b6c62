"""The quality suite reports exactly the figures of its component checks."""

from pyspark.sql import functions as F

from sensorlake.plans import loading, quality, readings


def test_suite_lines_follow_the_checks(spark, data_dir):
    root = f"{data_dir}/odd"
    report = {r.check_name: (r.failures, r.passed) for r in quality.run_quality_suite(spark, root).collect()}
    assert len(report) == 8
    nulls = {r.column_name: r.failures for r in quality.check_not_null(spark, root).collect()}
    for column, failures in nulls.items():
        assert report[f"not_null:{column}"] == (failures, failures == 0)
    accepted = quality.check_accepted_metrics(spark, root).agg(F.coalesce(F.sum("failures"), F.lit(0))).first()[0]
    assert report["accepted_values:metric_name"][0] == accepted
    assert report["unique:master_state.sensor_id"][0] == quality.check_unique_master(spark, root).count()
    assert report["reconcile:load_vs_master"][0] == quality.reconcile_counts(spark, root).first().difference
    stale = quality.check_freshness(spark, root).first().stale
    assert report["freshness:messages"] == (int(stale), not stale)
    assert loading.check_unique_load_keys(spark, root).where("failures < 2").count() == 0


def test_value_range_counts(spark, data_dir):
    rows = quality.check_value_range(spark, f"{data_dir}/sf0.001").collect()
    silver = readings.silver_readings(spark, f"{data_dir}/sf0.001")
    for r in rows:
        values = silver.where((F.col("metric_name") == r.metric_name) & F.col("metric_value").isNotNull())
        assert r.checked == values.count()
        bad = values.where((F.col("metric_value") < r.low) | (F.col("metric_value") > r.high)).count()
        assert r.failures == bad
