"""File conversions at the landing edge: producer CSV batches to Parquet.

Conversion runs as a file stream, so each CSV file is converted exactly once
(the checkpoint remembers converted files) and files that arrive later are
picked up by the next run. After a successful micro-batch, Spark's file
source moves the converted CSV files to an archive folder (``cleanSource``);
this library never deletes input files itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.parsing import ntz_literal
from sensorlake.sources.tables import write_scratch

# Columns of a producer CSV batch file, in file order.
WIDE_CSV_SCHEMA = "sensor_id string, temperature double, vibration double, pressure double, timestamp string"


def csv_batches(spark: SparkSession, csv_dir: str, archive_dir: str | None = None, glob: str = "*.csv") -> DataFrame:
    """Stream of rows of the CSV batch files in ``csv_dir``, with the source file name.

    One header line per file; fields optionally in double quotes; a malformed
    row fails the micro-batch (nothing of it is written).
    """
    reader = (
        spark.readStream.schema(WIDE_CSV_SCHEMA)
        .option("header", "true")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", glob)
    )
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.csv(csv_dir).withColumn("_source_file", F.col("_metadata.file_name"))


def start_csv_to_parquet(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    checkpoint: str,
    archive_dir: str | None = None,
    processed_at=None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Convert each CSV batch file to Parquet, stamping one ``processed_at`` on all its rows.

    Output is partitioned by ``batch_file`` (the CSV name with ``.parquet``), one
    object per converted file. Without ``processed_at`` the micro-batch's local
    time is used, which is one value for every file converted together.
    """
    stamp = ntz_literal(processed_at) if processed_at is not None else F.localtimestamp()
    rows = csv_batches(spark, csv_dir, archive_dir).select(
        F.regexp_replace(F.col("_source_file"), r"\.csv$", ".parquet").alias("batch_file"),
        "sensor_id",
        "temperature",
        "vibration",
        "pressure",
        "timestamp",
        stamp.alias("processed_at"),
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy("batch_file")
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Finished landing files of the batch producer.
LANDING_GLOB = "line_batch_*.parquet"


def scan_landing(spark: SparkSession, landing_dir: str, glob: str = LANDING_GLOB) -> DataFrame:
    """Batch read of the finished landing files in ``landing_dir`` (names matching ``glob``).

    Unfinished uploads (``.tmp`` and other suffixes) do not match and are skipped.
    The file name of each row is kept as ``batch_file``.
    """
    from sensorlake import schemas

    wide = schemas.BATCH_READINGS
    file_schema = type(wide)([f for f in wide.fields if f.name != "batch_file"])
    return (
        spark.read.schema(file_schema)
        .option("pathGlobFilter", glob)
        .parquet(landing_dir)
        .withColumn("batch_file", F.col("_metadata.file_name"))
        .select(*wide.fieldNames())
    )


def landing_stream(spark: SparkSession, landing_dir: str, archive_dir: str, glob: str = LANDING_GLOB) -> DataFrame:
    """Stream of finished landing files; Spark moves each consumed file to ``archive_dir``.

    Only files that a completed micro-batch consumed are moved, and the move
    happens in a later batch, so it must never be used to detect duplicates.
    """
    from sensorlake import schemas

    wide = schemas.BATCH_READINGS
    file_schema = type(wide)([f for f in wide.fields if f.name != "batch_file"])
    return (
        spark.readStream.schema(file_schema)
        .option("pathGlobFilter", glob)
        .option("cleanSource", "archive")
        .option("sourceArchiveDir", archive_dir)
        .parquet(landing_dir)
        .withColumn("batch_file", F.col("_metadata.file_name"))
        .select(*wide.fieldNames())
    )


def _numbered_lines(lines: DataFrame) -> DataFrame:
    """(stage_file, line_no, line) from (path, split, line) rows as a scan gives them.

    Spark cuts a large file into splits that different tasks read, each in order.
    Lines are written once with their place in the scan; a line's number then
    follows from the number of lines in the earlier splits of its file, so no
    task ever holds a whole file.
    """
    scanned = write_scratch(lines.withColumn("place", F.monotonically_increasing_id()), "staged_lines")
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        scanned.groupBy("path", "split")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return scanned.join(splits, ["path", "split"]).select(
        F.col("path").alias("stage_file"), number.cast("int").alias("line_no"), "line"
    )


def _scanned_lines(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def read_stage_files(spark: SparkSession, stage_dir: str, glob: str = "*.csv") -> DataFrame:
    """Staged CSV files as one row per physical line, in the shape the stage loader reads.

    Only a line feed ends a line. Files may be larger than a task's memory; an
    empty file has no lines.
    """
    return _numbered_lines(_scanned_lines(spark.read.text(stage_dir, lineSep="\n", pathGlobFilter=glob)))


def start_stage_load(
    spark: SparkSession, stage_dir: str, load_path: str, checkpoint: str, glob: str = "*.csv", trigger: dict | None = None
) -> StreamingQuery:
    """Load newly staged CSV files into the append-only load table, each file once.

    The file source's log remembers loaded files, so a file is read once across
    runs; each micro-batch appends its good files' lines as its own
    ``batch_id`` partition (a replayed batch replaces it), and rejected files
    are left out whole.
    """
    from sensorlake.operators import loading

    lines = _scanned_lines(spark.readStream.text(stage_dir, lineSep="\n", pathGlobFilter=glob))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = loading.load_stage_files(_numbered_lines(batch))
        (
            rows.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(load_path)
        )

    writer = lines.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
