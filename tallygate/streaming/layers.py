"""Incrementally load arriving CSV files into the bronze, silver and gold layers."""

from pyspark.sql import DataFrame

from tallygate.plans.loading import append_lines, quarantine_lines
from tallygate.runtime.dispatch import iter_distinct_rows
from tallygate.schemas import BINARY, LONG, STRING, TIMESTAMP, build_schema
from tallygate.sources.deliveries import validate_files, find_hidden_files
from tallygate.sources.warehouse import Warehouse
from tallygate.streaming.runner import process_available_batches, create_stream_reader

_BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)


def load_new_files(warehouse: Warehouse, folder: str) -> None:
    """Append each new file's valid lines to the layers and quarantine the rest, exactly once.

    The stream contains only file paths, so each batch reads the file contents just once.
    """
    spark = warehouse.spark

    def process_batch(files: DataFrame, token: str) -> None:
        if paths := [file.path for file in iter_distinct_rows(files, "path")]:
            append_lines(warehouse, validate_files(spark, paths), token)

    file_stream = create_stream_reader(spark).load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA
    )
    process_available_batches(
        warehouse, "files", file_stream.select("path"), process_batch
    )
    if not (hidden_files := find_hidden_files(spark, folder)).isEmpty():
        quarantine_lines(warehouse, hidden_files)
