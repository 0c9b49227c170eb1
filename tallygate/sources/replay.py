"""Replay archived tables as incoming source files, without modifying any rows."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.runtime.folders import Folder
from tallygate.runtime.scratch import allocate_scratch_folder
from tallygate.sources.deliveries import escape_file_name
from tallygate.sources.file_store import FileStore

DEFAULT_BATCH_COUNT = 3


def write_delivery_files(lines_df: DataFrame) -> str:
    """Write delivered lines as one CSV file per ``file_name`` and return the folder path."""
    folder = allocate_scratch_folder(lines_df.sparkSession, "delivery")
    folder.create()
    FileStore(folder).write_all_lines(_with_file_paths(lines_df))
    return folder.path


def replay_delivery(
    lines_df: DataFrame, batch_count: int = DEFAULT_BATCH_COUNT
) -> Iterator[str]:
    """Replay delivered files into a landing folder, yielding its path after each batch."""
    staging_folder = allocate_scratch_folder(lines_df.sparkSession, "waiting")
    path = F.concat_ws("/", F.pmod(F.hash("file_name"), F.lit(batch_count)), "path")
    FileStore(staging_folder).write_all_lines(
        _with_file_paths(lines_df).withColumn("path", path)
    )
    return _move_batches(
        staging_folder, [str(batch_id) for batch_id in range(batch_count)]
    )


def replay_rows(
    df: DataFrame, order: Column, batch_count: int = DEFAULT_BATCH_COUNT
) -> Iterator[str]:
    """Replay rows into a landing folder as Parquet files, batched by ascending numeric ``order``.

    Yields the folder path after each batch. Batches are roughly equal in size.
    """
    probabilities = [batch_id / batch_count for batch_id in range(1, batch_count)]
    bounds = df.select(order.alias("order")).approxQuantile(
        "order", probabilities, 0.01
    )
    batch_col = sum(((order > bound).cast("int") for bound in bounds), F.lit(0))
    staging_folder = allocate_scratch_folder(df.sparkSession, "waiting")
    df.withColumn("arrival", batch_col).write.partitionBy("arrival").parquet(
        staging_folder.path
    )
    return _move_batches(
        staging_folder, [f"arrival={batch_id}" for batch_id in range(batch_count)]
    )


def _move_batches(staging_folder: Folder, batch_names: list[str]) -> Iterator[str]:
    landing_folder = allocate_scratch_folder(staging_folder.spark, "watched")
    landing_folder.create()
    for batch_name in batch_names:
        if (staging_folder / batch_name).exists():
            staging_folder.move(batch_name, landing_folder)
        yield landing_folder.path


def _with_file_paths(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("path", escape_file_name(F.col("file_name")))
