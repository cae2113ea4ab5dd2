"""Helpers for running restartable streaming queries with exactly-once output.

Spark replays an interrupted micro-batch from the checkpoint with the same batch ID and rows. Every sink here
keys its output by that ID, so writes are idempotent: a replay either overwrites its own output or is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortcast.census.tables import ddl, table_path
from cohortcast.errors import MissingInputError
from cohortcast.sources import files

BatchHandler = Callable[[DataFrame, int], None]

BATCH_BYTES = 64 << 30

# Use RocksDB for per-person state, which would not fit in the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_source_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a source table as a stream that picks up new files, using its declared schema by default.

    Each micro-batch is limited to ``files_per_batch`` files if set, and to ``BATCH_BYTES`` otherwise.
    """
    path = table_path(folder, name)
    if not files.exists(spark, path):
        raise MissingInputError(f"The source table {name} is absent: expected {path}.")
    if files.is_file(spark, path):
        # The file stream source accepts a directory or a glob pattern, but not a plain file path.
        path = files.join(folder, f"{{{name}}}.parquet")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return (
        spark.readStream.schema(schema or ddl(name)).options(**rate_limit).parquet(path)
    )


def start(
    stream: DataFrame,
    handler: BatchHandler,
    folder: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``.

    The query triggers every ``interval`` if set; otherwise it processes all available input and stops.
    The checkpoint is stored inside the output ``folder`` so that progress and output stay in sync.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", files.join(folder, "_checkpoint")
    ).start()


def batch_folder(folder: str, batch_id: int) -> str:
    """Return an append sink's output directory for one micro-batch. Readers see ``batch`` as a partition column."""
    return files.join(folder, f"batch={batch_id}")


def skip_committed_batches(
    handler: BatchHandler, get_last_committed_id: Callable[[], int | None]
) -> BatchHandler:
    """Wrap a handler that updates a versioned table so that already committed batches are skipped."""

    def idempotent_handler(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = get_last_committed_id()
        if last_committed_id is None or batch_id > last_committed_id:
            handler(batch_df, batch_id)
        else:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return idempotent_handler
