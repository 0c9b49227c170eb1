"""Test data builders and fault injection helpers."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygate import schemas
from tallygate.operators.definitions import get_active_definitions
from tallygate.runtime.folders import Folder
from tallygate.sources.warehouse import Warehouse


def hours_after_epoch(hours: float) -> datetime:
    """Return the timestamp ``hours`` after the feed's epoch."""
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def payments(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a bronze DataFrame with row ids starting at 1."""
    rows_with_ids = (
        {"row_id": row_id, "landed_at": hours_after_epoch(0)} | row
        for row_id, row in enumerate(rows, 1)
    )
    return make_df(spark, schemas.BRONZE, *rows_with_ids)


def make_transfer(
    sender: str | None, receiver: str | None, step: int | None = 0, **fields
) -> dict:
    return {
        "type": "TRANSFER",
        "nameorig": sender,
        "namedest": receiver,
        "step": step,
    } | fields


def definitions(spark: SparkSession, *entries: dict) -> DataFrame:
    """Build a DataFrame of the active report definitions among ``entries``."""
    indexed_entries = ({"pos": pos} | entry for pos, entry in enumerate(entries))
    return get_active_definitions(
        make_df(spark, schemas.DEFINITION_ENTRIES, *indexed_entries)
    )


def make_sql_candidates(
    spark: SparkSession, *rows: tuple, status: str = schemas.APPROVED
) -> DataFrame:
    """Build SQL candidates from (id, report name, SQL) tuples, given oldest first."""
    records = (
        dict(zip(("id", "report_name", "generated_sql"), row, strict=True))
        for row in rows
    )
    candidates = (
        row | {"status": status, "created_at": hours_after_epoch(index)}
        for index, row in enumerate(records)
    )
    return make_df(spark, schemas.SQL_CANDIDATES, *candidates)


def write_landing_file(folder: Path, schema: StructType, *rows: dict) -> None:
    """Write a new Parquet file to a stream's source folder."""
    pq.write_table(
        make_arrow_table(schema, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def local_path(folder: Folder) -> Path:
    return Path(folder.qualified.removeprefix("file:"))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse with no cached state to simulate a job restart."""
    return Warehouse(warehouse.spark, warehouse.root.path, warehouse.layout)


@contextmanager
def stopped_at(owner: object, name: str, when=lambda *args: True) -> Iterator[None]:
    """Patch ``owner.name`` to fail on calls matching ``when``, and expect the block to raise."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the"
    ):
        yield
