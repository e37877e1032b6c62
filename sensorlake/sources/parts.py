"""Tables that grow by parts, several tables at a time, without ever rewriting or deleting a file.

A run writes its rows as one new part of each table, and last a part of the log
that says what it took in. A part counts once the log's part of the same name
is complete. So a run that breaks off leaves nothing behind that readers see,
and the next run takes in the same input again. One writer at a time is assumed
where rows have no key to collapse repeats by.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LOG = "log"


def new_part() -> str:
    return uuid.uuid4().hex


def _path(root: str, table: str, part: str) -> str:
    return f"{root.rstrip('/')}/{table}/part={part}"


def write_part(rows: DataFrame, root: str, table: str, part: str) -> None:
    rows.write.parquet(_path(root, table, part))


def complete_parts(spark: SparkSession, root: str) -> list[str]:
    """The parts whose log is complete."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_path(root, LOG, "*") + "/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName().removeprefix("part=") for status in found or [])


def read_parts(spark: SparkSession, root: str, table: str, schema, parts: list[str] | None = None) -> DataFrame:
    """Rows of the complete parts (or of those named); an empty table where there are none."""
    parts = complete_parts(spark, root) if parts is None else parts
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[_path(root, table, part) for part in parts])
