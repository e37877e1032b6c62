"""Keeping the current-state table up to date from the topic stream.

Each micro-batch is landed, typed, reduced to the newest reading per sensor and
merged into the table as its next version (``version = batch id + 1``; version 0
is the starting table). Only the hash buckets of sensors that the micro-batch
holds are read and rewritten. A replayed micro-batch finds its version complete
and changes nothing. Repeated deliveries are identical rows and cannot change
which reading of a sensor is the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.operators import landing, refine, state
from sensorlake.sources import buckets as bucketed
from sensorlake.sources import versions


def start_latest_state(
    messages: DataFrame,
    initial: DataFrame,
    table_root: str,
    checkpoint: str,
    late: str = "keep",
    trigger: dict | None = None,
    buckets: int = 64,
) -> StreamingQuery:
    """Merge every micro-batch of readings into the current-state table, one version per batch.

    With ``late="keep"`` rows are stored with their broker time and offset, so
    readings that tie on the device time win or lose alike however the stream was
    cut. ``buckets`` should let one bucket fit into one task comfortably.
    """
    if late not in ("keep", "drop"):
        raise ValueError(f"late must be 'drop' or 'keep', not {late!r}")
    spark = messages.sparkSession
    bucketed.write_buckets(initial.select(*state.MASTER_COLUMNS), "sensor_id", table_root, 0, buckets)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if bucketed.is_written(spark, table_root, batch_id + 1):
            return
        readings = refine.bronze_readings(landing.landed(landing.with_reject_reason(batch)))
        if late == "drop":
            table = bucketed.read_buckets(spark, table_root, schemas.MASTER_STATE, batch_id)
            readings = readings if table.isEmpty() else state.newer_than_target(readings, table)
        newest_root = f"{checkpoint}-newest"
        versions.write_version(state.latest_per_key(readings), newest_root, batch_id)
        newest = versions.read_version(spark, newest_root, batch_id, readings.schema)

        touched = newest.select(bucketed.bucket_of("sensor_id", buckets).alias("bucket")).distinct().collect()
        # Rows of the starting table have no broker columns and read as NULL there.
        previous = bucketed.read_buckets(spark, table_root, newest.schema, batch_id, [row["bucket"] for row in touched])
        merge = state.keep_newest if late == "keep" else state.replace_matching
        bucketed.write_buckets(merge(previous, newest), "sensor_id", table_root, batch_id + 1, buckets)

    writer = messages.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
