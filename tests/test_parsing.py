"""Column helpers on small hand-built rows, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from sensorlake.functions import csv, health, parsing


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_payload_reasons(spark):
    # Made-up payloads for the test: valid, repeated keys (top level and nested), broken and blank text.
    payloads = [
        '{"sensor_id": "S1", "metric_value": 1}',
        '[1, 2]',
        '{"a": 1, "a": 2}',
        '{"a": {"b": 1, "b": 2}}',
        '{"a": 1, "A": 2}',
        '{"sensor_id": "S1", "metric_va',
        "",
        "  \t",
        None,
        "{'a': 1}",
    ]
    got = _one_column(spark, payloads, parsing.payload_reject_reason)
    assert got == [
        None,
        None,
        "duplicate_key",
        "duplicate_key",
        None,
        "invalid_json",
        "empty_payload",
        "empty_payload",
        "null_payload",
        "invalid_json",
    ]


def test_json_fields(spark):
    rows = [
        ('{"sensor_id": "  s1 ", "metric_value": "12.50"}',),
        ('{"sensor_id": 42, "metric_value": 75.6130}',),
        ('{"Sensor_Id": "x", "metric_value": "n/a"}',),
        ('{"sensor_id": null, "metric_value": -999.0}',),
        ('{"metric_value": 1e9}',),
        ('{"metric_value": true}',),
        ('["S1", 1.0]',),
    ]
    df = spark.createDataFrame(rows, "p string").select(F.try_parse_json("p").alias("v"))
    got = df.select(parsing.json_text(F.col("v"), "sensor_id"), parsing.json_number(F.col("v"), "metric_value")).collect()
    assert [tuple(r) for r in got] == [
        ("  s1 ", 12.5),
        ("42", 75.613),
        (None, None),
        (None, -999.0),
        (None, 1e9),
        (None, None),
        (None, None),
    ]


def test_reading_time(spark):
    values = [
        "2025-02-01 02:23:10",
        "2025-02-01T02:23:10Z",
        "2025-02-30 00:00:00",
        "2025-2-1 02:23:10",
        " 2025-02-01 02:23:10",
        "2025-02-01 02:23:60",
        "not-a-time",
        "01/02/2025 02:23",
        None,
    ]
    got = _one_column(spark, values, parsing.reading_time)
    t = dt.datetime(2025, 2, 1, 2, 23, 10)
    assert got == [t, t, None, None, None, None, None, None, None]


def test_reading_time_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day; wall-clock times must still survive.
        got = _one_column(spark, ["2024-03-10 02:30:00"], lambda c: parsing.hour_floor(parsing.reading_time(c)))
        assert got == [dt.datetime(2024, 3, 10, 2, 0, 0)]
        millis = _one_column(spark, [1738376590451], parsing.epoch_millis_to_ntz, "bigint")
        assert millis == [dt.datetime(2025, 2, 1, 2, 23, 10, 451000)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_clean_metric_name(spark):
    names = ["Temperature (°C)", "Temp (C) avg (1m)", " Vibration (Hz) ", "Pressure(kPa)", "temperature", "Oil (open", None, ""]
    got = _one_column(spark, names, health.clean_metric_name)
    assert got == ["TEMPERATURE", "TEMP", " VIBRATION ", "PRESSURE(KPA)", "TEMPERATURE", "OIL (OPEN", None, ""]


def test_health_band_bounds(spark):
    got = _one_column(spark, [90.0, 90.0001, 75.0, 75.5, None, -1.0], health.health_band, "double")
    assert got == ["WARNING", "CRITICAL", "HEALTHY", "WARNING", "HEALTHY", "HEALTHY"]


def test_metric_health_match_modes(spark):
    rows = [("Temperature", 81.0), ("TEMPERATURE", 81.0), ("VIBRATION", 5.0), ("VIBRATION", 5.1), (" VIBRATION ", 9.0), ("VIBRATION", None)]
    df = spark.createDataFrame(rows, "m string, peak double")
    exact = [r[0] for r in df.select(health.metric_health(F.col("m"), F.col("peak"), match="exact")).collect()]
    loose = [r[0] for r in df.select(health.metric_health(F.col("m"), F.col("peak"), match="ignore_case")).collect()]
    assert exact == ["CRITICAL", "NORMAL", "NORMAL", "NORMAL", "NORMAL", "NORMAL"]
    assert loose == ["CRITICAL", "CRITICAL", "NORMAL", "MAINTENANCE_REQUIRED", "NORMAL", "NORMAL"]


def test_split_fields(spark):
    lines = [
        'a,b,1.5,2025-01-01 00:00:00,f.csv',
        'a,"Oil temp, gearbox (C)",1,t,f',
        'a,"Nozzle 3"" gauge",,t,f',
        'a,b,c,d',
        'a,b,c,d,e,f',
        'a,"unterminated,c,d,e',
        ',,,,',
        'a"b,3.5" pipe,1,"x, ""y""",',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    ok, fields = csv.split_fields(F.col("line"), 5)
    got = [tuple(r) for r in df.select(ok, *fields).collect()]
    assert got[0] == (True, "a", "b", "1.5", "2025-01-01 00:00:00", "f.csv")
    assert got[1] == (True, "a", "Oil temp, gearbox (C)", "1", "t", "f")
    assert got[2] == (True, "a", 'Nozzle 3" gauge', None, "t", "f")
    assert got[3][0] is False and got[4][0] is False and got[5][0] is False
    assert got[6] == (True, None, None, None, None, None)
    # A quote inside an unquoted field is part of it.
    assert got[7] == (True, 'a"b', '3.5" pipe', "1", 'x, "y"', None)


def test_kafka_columns_become_message_rows(spark):
    import datetime as dt

    from sensorlake.operators.landing import from_kafka

    # A made-up Kafka record for the test, in the connector's column layout.
    kafka = spark.createDataFrame(
        [(b"S1", b'{"sensor_id": "S1"}', "plant.telemetry.readings", 3, 42, dt.datetime(2025, 2, 1, 2, 23, 10, 451000))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    row = from_kafka(kafka).first()
    assert (row.topic, row.kafka_partition, row.kafka_offset, row.payload) == (
        "plant.telemetry.readings", 3, 42, '{"sensor_id": "S1"}'
    )
    assert row.create_time_ms % 1000 == 451
