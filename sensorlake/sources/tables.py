"""Reading the pipeline's tables by name from a folder of Parquet tables.

Every read declares its schema (see :mod:`sensorlake.schemas`), so the scan
prunes columns and pushes filters down without inferring anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of table ``name``: new files under it arrive as micro-batches.

    A table stored as a folder is watched as a whole; a table stored as a
    single file is watched through its parent folder with a name filter.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def materialize(df: DataFrame, root: str, name: str, kind: str = "table") -> DataFrame:
    """Publish a result as a temporary view, or as a Parquet table rebuilt on each run.

    Returns what readers see: the view itself, or the written table read back.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind != "table":
        raise ValueError(f"kind must be 'table' or 'view', not {kind!r}")
    df.write.mode("overwrite").parquet(table_path(root, name))
    return df.sparkSession.read.parquet(table_path(root, name))


def empty_source(spark: SparkSession, schema=schemas.DOCUMENT_STORE_SENSORS) -> DataFrame:
    """Typed zero-row placeholder for a source that is declared but not connected."""
    return spark.createDataFrame([], schema)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; jobs that write state or intermediate
    tables need it, because a machine-local folder would not survive the loss
    of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/sensorlake/{job}/{uuid.uuid4().hex}"


def write_scratch(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    For rows that several passes need. Spark knows the size of the files, so it
    broadcasts such a table in a join only where it is small.
    """
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
