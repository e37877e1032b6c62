"""Payloads and gaps with hand-written expectations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.parsing import json_text, payload_reject_reason, reading_time
from sensorlake.operators.quality import reporting_gaps
from sensorlake.plans import readings


def test_payload_reasons(spark):
    # Made-up payloads.
    expected = {
        '{"a":1}': None,
        ' {"a": [1, {"b": null}]} ': None,
        "[1, 2]": None,
        "12": None,
        '{"a":1} x': "invalid_json",
        '{"a":1}{"b":2}': "invalid_json",
        '{"a":1}]': "invalid_json",
        "1,2": "invalid_json",
        '1,"w":2': "invalid_json",
        "{'a':1,'a':2}": "invalid_json",
        '{"a":1': "invalid_json",
        '{"a":1,"a":2}': "duplicate_key",
        '{"x":{"a":1,"a":2}}': "duplicate_key",
        " ": "empty_payload",
        None: "null_payload",
    }
    rows = spark.createDataFrame([(p,) for p in expected], "payload string")
    got = {r[0]: r[1] for r in rows.select("payload", payload_reject_reason(F.col("payload"))).collect()}
    assert got == expected


def test_numeric_ids_become_plain_text(spark):
    expected = {"1e9": "1000000000", "1e3": "1000", "12": "12", '"1E9"': "1E9", '"a"': "a", "1e-15": "1.0E-15", "null": None}
    rows = spark.createDataFrame([(v,) for v in expected], "v string")
    text = json_text(F.parse_json(F.concat(F.lit('{"id":'), "v", F.lit("}"))), "id")
    assert {r[0]: r[1] for r in rows.select("v", text).collect()} == expected


def test_a_time_with_a_line_feed_is_no_time(spark):
    rows = spark.createDataFrame([("2025-02-01 10:00:00",), ("2025-02-01 10:00:00\n",)], "t string")
    assert [r[0] for r in rows.select(reading_time(F.col("t"))).collect()] == [dt.datetime(2025, 2, 1, 10), None]


def test_a_sensor_that_never_returns_has_an_open_gap(spark):
    at = lambda day, hour, year=2025: dt.datetime(year, 2, day, hour, 30)
    rows = [("a", at(1, 0)), ("a", at(1, 8)), ("a", at(2, 23)), ("b", at(1, 0)), ("b", at(1, 1, 2099)), ("c", None)]
    silver = spark.createDataFrame(rows, "sensor_id string, ingestion_timestamp timestamp_ntz")
    got = reporting_gaps(silver, F.lit("2025-02-02 23:00:00").cast("timestamp_ntz")).collect()
    found = {(r["sensor_id"], r["next_active_hour"] is None, r["silent_hours"]) for r in got}
    assert found == {("a", False, 7), ("a", False, 38), ("b", True, 47)}


def test_strict_typing_fails_and_names_the_field(spark, data_dir):
    with pytest.raises(Exception, match="metric_value|ingestion_timestamp|last_updated_at"):
        readings.bronze_readings_strict(spark, f"{data_dir}/sf0.001").collect()
