"""Keyed tables in hash buckets, where a new version rewrites only the buckets it touches.

Each version writes whole new buckets into a folder of its own, and last a log
that names, for every bucket, the folder that now holds it. Readers go by the
newest complete log: they never see half a version, earlier versions stay
readable, and no file is ever changed. A version that is already complete is
not written again. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.sources import versions
from sensorlake.sources.parts import new_part

LOG_SCHEMA = "bucket int, folder string"


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a row; rows without a key share one."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def last_version(spark: SparkSession, root: str) -> int | None:
    return versions.latest_version(spark, f"{root}/log")


def is_written(spark: SparkSession, root: str, version: int) -> bool:
    return versions.is_complete(spark, versions.version_path(f"{root}/log", version))


def bucket_folders(spark: SparkSession, root: str, version: int) -> dict[int, str | None]:
    """The folder that holds each bucket as of ``version``; None for an empty bucket."""
    return {row["bucket"]: row["folder"] for row in versions.read_version(spark, f"{root}/log", version).collect()}


def read_buckets(
    spark: SparkSession, root: str, schema: StructType, version: int, only: Iterable[int] | None = None
) -> DataFrame:
    """Rows of the table as of ``version``, of all its buckets or of some."""
    folders = bucket_folders(spark, root, version)
    wanted = sorted(folders if only is None else only)
    paths = [f"{root}/data/{folders[b]}/bucket={b}" for b in wanted if folders[b]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, key: str, root: str, version: int, buckets: int) -> bool:
    """Make ``rows`` the whole content of every bucket they fall into; True if written.

    All other buckets stay as the version before left them. The number of
    buckets is fixed by the first version.
    """
    spark = rows.sparkSession
    if is_written(spark, root, version):
        return False
    before = last_version(spark, root)
    folders = dict.fromkeys(range(buckets)) if before is None else bucket_folders(spark, root, before)
    if len(folders) != buckets:
        raise ValueError(f"the table has {len(folders)} buckets, not {buckets}")
    folder = new_part()
    dealt = rows.withColumn("bucket", bucket_of(key, buckets)).repartition("bucket")
    dealt.write.partitionBy("bucket").parquet(f"{root}/data/{folder}")
    # Answered from the folder names alone, of which there are no more than buckets.
    written = spark.read.schema("bucket int").parquet(f"{root}/data/{folder}").distinct().collect()
    folders |= {row["bucket"]: folder for row in written}
    log = spark.createDataFrame(sorted(folders.items()), LOG_SCHEMA).coalesce(1)
    return versions.write_version(log, f"{root}/log", version)
