"""Run a streaming query over all available files, resuming from its last checkpoint."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallygate.runtime.scratch import scratch_scope
from tallygate.sources.warehouse import Warehouse

# A backlog is processed in micro-batches of this size, each committed independently.
MAX_BATCH_BYTES = 1 << 40

_IDENTITY = "identity"


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that discovers files recursively under the source folder."""
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    return create_stream_reader(spark).schema(schema).parquet(folder)


def process_available_batches(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch(batch, token)`` for each new micro-batch and block until all are done.

    An interrupted batch is replayed with the same rows and token, which ``process_batch`` must
    use to make its writes idempotent. Scratch data is removed after each batch.
    """
    checkpoint_dir = warehouse.root / "streams" / job_name
    # Batch ids restart with a new checkpoint, so tokens include a unique checkpoint id.
    if not (checkpoint_dir / _IDENTITY).exists():
        checkpoint_dir.write_text(_IDENTITY, f"{job_name}-{uuid.uuid4().hex[:12]}")
    checkpoint_id = checkpoint_dir.read_text(_IDENTITY)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, f"{checkpoint_id}-{batch_id}")

    (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
