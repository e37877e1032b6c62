"""Staged CSV loading: whole-file rejection, copies, headers, reruns; zone publishing reruns."""

from sensorlake import schemas
from sensorlake.operators import batch, loading
from sensorlake.sources.zones import publish_zones, read_zone


def _stage(spark, rows):
    return spark.createDataFrame(rows, schemas.STAGE_LINES)


# Made-up staged files for the test: a good file, a file with one bad value, a
# header-only file and a staged copy of the good file.
STAGED = [
    ("good.csv", 1, "whatever,header"),
    ("good.csv", 2, 'S1,"Oil temp, gearbox (C)",1.5,2025-01-01 00:00:00,good.csv\r'),
    ("good.csv", 3, "S2,Vibration (Hz),,2025-01-01 00:00:01,good.csv"),
    ("good.csv", 3, "S2,Vibration (Hz),,2025-01-01 00:00:01,good.csv"),
    ("bad.csv", 1, "h"),
    ("bad.csv", 2, "S1,Temperature (C),abc,2025-01-01 00:00:00,bad.csv"),
    ("bad.csv", 3, "S1,Temperature (C),2.0,2025-01-01 00:00:00,bad.csv"),
    ("bad.csv", 4, "S1,Temperature (C),2.0,2025-13-01 00:00:00,bad.csv"),
    ("header_only.csv", 1, "a,b,c,d,e"),
    ("short.csv", 1, "h"),
    ("short.csv", 2, "S1,m,1.0,2025-01-01 00:00:00"),
]


def test_good_file_loads_and_bad_files_are_rejected(spark):
    staged = _stage(spark, STAGED)
    rows = sorted(tuple(r) for r in loading.load_stage_files(staged).collect())
    assert [r[:3] for r in rows] == [("good.csv", 2, "S1"), ("good.csv", 3, "S2")]
    assert rows[0][3] == "Oil temp, gearbox (C)" and rows[0][6] == "good.csv"
    assert rows[1][4] is None
    rejects = {r.stage_file: (r.first_bad_line, r.bad_lines) for r in loading.stage_load_rejects(staged).collect()}
    assert rejects == {"bad.csv": (2, 2), "short.csv": (2, 1)}


def test_rerun_adds_nothing_and_new_file_adds_its_lines(spark):
    staged = _stage(spark, STAGED)
    first = loading.load_stage_files(staged)
    assert loading.load_stage_files(staged, loaded=first).count() == 0
    more = _stage(spark, STAGED + [("new.csv", 1, "h"), ("new.csv", 2, "S9,m,3,2025-01-02 00:00:00,new.csv")])
    added = loading.load_stage_files(more, loaded=first).collect()
    assert [(r.stage_file, r.line_no) for r in added] == [("new.csv", 2)]


def test_landing_picks_latest_copy_of_finished_files(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1, 0, 0, 1), dt.datetime(2025, 1, 1, 0, 5, 0)
    rows = [
        ("line_batch_1.parquet", "S1", 1.0, 1.0, 1.0, "2025-01-01 00:00:00", t1),
        ("line_batch_1.parquet", "S1", 2.0, 2.0, 2.0, "2025-01-01 00:00:00", t2),
        ("line_batch_1.parquet", "S1", 2.0, 2.0, 2.0, "2025-01-01 00:00:00", t2),
        ("line_batch_2.parquet.tmp", "S2", 3.0, 3.0, 3.0, "2025-01-01 00:00:00", t1),
        ("line_batch_3.parquet", None, None, 4.0, None, "01/01/2025 00:00", t1),
    ]
    df = spark.createDataFrame(rows, schemas.BATCH_READINGS)
    kept = batch.landing_rows(df)
    assert sorted((r.batch_file, r.temperature) for r in kept.collect()) == [
        ("line_batch_1.parquet", 2.0),
        ("line_batch_1.parquet", 2.0),
        ("line_batch_3.parquet", None),
    ]
    long = batch.to_long(kept).collect()
    assert len(long) == 9 and all(r.ingestion_timestamp is None for r in long if r.metadata_filename.endswith("3.parquet"))


def test_publishing_twice_leaves_one_copy(spark, work_dir):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame(
        [("line_batch_1.parquet", "S1", 1.0, 1.0, 1.0, "x", t), ("line_batch_2.parquet", "S2", 1.0, 1.0, 1.0, "x", t)],
        schemas.BATCH_READINGS,
    )
    raw, curated = publish_zones(rows, work_dir)
    publish_zones(rows.where("batch_file = 'line_batch_1.parquet'"), work_dir)
    assert read_zone(spark, raw).count() == 2
    assert sorted(tuple(r) for r in read_zone(spark, raw).collect()) == sorted(
        tuple(r) for r in read_zone(spark, curated).collect()
    )


def test_scan_landing_skips_unfinished_files(spark, work_dir):
    import datetime as dt
    import os

    from sensorlake.sources.files import scan_landing

    t = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([("S1", 1.0, 2.0, 3.0, "2025-01-01 00:00:00", t)], schemas.BATCH_READINGS.fieldNames()[1:])
    landing = os.path.join(work_dir, "landing")
    for name in ["line_batch_1.parquet", "line_batch_2.parquet.tmp"]:
        tmp = os.path.join(work_dir, f"w_{name}")
        rows.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.makedirs(landing, exist_ok=True)
        os.rename(os.path.join(tmp, part), os.path.join(landing, name))
    got = scan_landing(spark, landing).collect()
    assert [r.batch_file for r in got] == ["line_batch_1.parquet"]


def test_stage_folder_loads_like_staged_lines(spark, work_dir):
    import os

    from sensorlake.sources.files import read_stage_files, start_stage_load

    stage = os.path.join(work_dir, "stage")
    os.makedirs(stage)
    # Made-up staged files for the test: CRLF endings, a quoted comma, a bad value, no final line feed.
    files = {
        "one.csv": 'a,b,c,d,e\r\nS1,"Flow, inlet (l/s)",1.5,2024-01-01 10:00:00,one.csv\r\nS2,"Pipe 2"" (bar)",,2024-01-01 10:00:01,one.csv\r\n',
        "bad.csv": "h\nS1,m,abc,2024-01-01 10:00:00,bad.csv\n",
        "last.csv": "h\nS3,m,2,2024-01-01 11:00:00,last.csv",
    }
    for name, text in files.items():
        with open(os.path.join(stage, name), "w", newline="") as fh:
            fh.write(text)
    lines = read_stage_files(spark, stage)
    assert lines.count() == 7
    loaded = sorted((os.path.basename(r.stage_file), r.line_no, r.metric_name, r.metric_value) for r in loading.load_stage_files(lines).collect())
    assert loaded == [("last.csv", 2, "m", 2.0), ("one.csv", 2, "Flow, inlet (l/s)", 1.5), ("one.csv", 3, 'Pipe 2" (bar)', None)]
    target, checkpoint = os.path.join(work_dir, "load"), os.path.join(work_dir, "ckpt")
    start_stage_load(spark, stage, target, checkpoint).awaitTermination()
    start_stage_load(spark, stage, target, checkpoint).awaitTermination()
    assert spark.read.parquet(target).count() == 3


def test_materialize_view_and_table(spark, work_dir):
    from sensorlake.sources.tables import empty_source, materialize

    df = spark.createDataFrame([("S1", 1.0)], "sensor_id string, metric_value double")
    view = materialize(df, work_dir, "readings_view", kind="view")
    assert spark.table("readings_view").count() == 1 and view.count() == 1
    table = materialize(df, work_dir, "readings_table")
    assert table.collect() == df.collect()
    placeholder = empty_source(spark)
    assert placeholder.count() == 0 and placeholder.columns == [
        "sensor_id", "metric_name", "metric_value", "source_timestamp", "load_timestamp"
    ]


def test_line_numbers_of_files_read_in_many_splits(spark, tmp_path):
    from sensorlake.sources.files import read_stage_files

    texts = {
        "long.csv": "".join(f"row {i},{'x' * (i % 90)}\n" for i in range(3000)),
        "odd.csv": "a\r\n\n\nlast line without an end",
        "empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = read_stage_files(spark, str(tmp_path))
        rows = sorted((r.stage_file.rsplit("/", 1)[1], r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    lines = {name: text.removesuffix("\n").split("\n") for name, text in texts.items() if text}
    assert rows == sorted((name, i, line) for name, found in lines.items() for i, line in enumerate(found, 1))
