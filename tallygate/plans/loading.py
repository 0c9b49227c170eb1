"""Full, incremental and backfill loads for the bronze, silver and gold layers."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import (
    EPOCH,
    STEPS_PER_DAY,
    resolve_run_time,
    step_to_week,
)
from tallygate.operators.layers import bronze_to_gold, bronze_to_silver, fraud_flag
from tallygate.operators.line_checks import ParsedDelivery
from tallygate.operators.repeats import deduplicate_new_payments
from tallygate.runtime.dispatch import map_concurrently, run_concurrently
from tallygate.runtime.folders import Folder
from tallygate.schemas import BRONZE, SOURCE_FIELDS
from tallygate.sources.deliveries import (
    ORIGIN_COLUMN,
    validate_folder,
    find_hidden_files,
    is_valid_line,
    get_rejected_lines,
)
from tallygate.sources.runs import HighWaterMark
from tallygate.sources.tables import Table
from tallygate.sources.warehouse import Warehouse


def load_bronze(
    warehouse: Warehouse, payments: DataFrame, now: datetime | None = None
) -> None:
    """Overwrite bronze with ``payments``, adding a ``row_id`` and an ingestion timestamp."""
    warehouse.bronze.replace(
        _add_ingest_metadata(payments, F.monotonically_increasing_id() + 1, now)
    )
    _abort_interrupted_merge(warehouse)


def load_delivery(
    warehouse: Warehouse, folder: str, now: datetime | None = None
) -> None:
    """Overwrite bronze with the valid lines of the files in ``folder`` and quarantine the rest."""
    valid_dir, rejected_df = _split_valid_and_rejected(
        warehouse.bronze, validate_folder(warehouse.spark, folder), 1, now
    )
    quarantine_lines(
        warehouse, rejected_df.union(find_hidden_files(warehouse.spark, folder))
    )
    warehouse.bronze.replace_by_files(valid_dir, BRONZE)
    _abort_interrupted_merge(warehouse)


def quarantine_lines(warehouse: Warehouse, rejected_df: DataFrame) -> None:
    """Append rejected lines to the quarantine table, skipping those already present."""
    warehouse.quarantine.append_missing(
        rejected_df, key=["file_name", "line_no", "line"]
    )


def build_silver(warehouse: Warehouse, bronze_table: str | None = None) -> None:
    """Rebuild silver from the warehouse's bronze table, or from another catalog table."""
    bronze = (
        warehouse.spark.table(bronze_table) if bronze_table else warehouse.bronze.read()
    )
    warehouse.silver.replace(bronze_to_silver(bronze))


def build_gold(warehouse: Warehouse) -> None:
    """Rebuild gold from silver."""
    warehouse.gold.replace(fraud_flag(warehouse.silver.read()))


def append_to_layers(
    warehouse: Warehouse, payments: DataFrame, token: str, now: datetime | None = None
) -> None:
    """Append payments to all three layers, exactly once per idempotency ``token``."""
    row_id = (
        F.monotonically_increasing_id()
        + _get_row_id_high_water_mark(warehouse.bronze).read()
        + 1
    )
    warehouse.bronze.stage(_add_ingest_metadata(payments, row_id, now), token)
    _stage_and_commit_layers(warehouse, token)


def append_lines(
    warehouse: Warehouse, lines_df: DataFrame, token: str, now: datetime | None = None
) -> None:
    """Append valid lines to all layers and quarantine the rest, exactly once per ``token``."""
    bronze = warehouse.bronze
    valid_dir, rejected_df = _split_valid_and_rejected(
        bronze, lines_df, _get_row_id_high_water_mark(bronze).read() + 1, now
    )
    # Line numbering also reads the valid lines, so stage the rejects before those files are moved.
    warehouse.quarantine.stage(rejected_df, token)
    bronze.stage_files(valid_dir, BRONZE, token)
    run_concurrently(
        warehouse.spark,
        lambda: _stage_and_commit_layers(warehouse, token),
        lambda: warehouse.quarantine.commit(token),
    )


def merge_delivery(
    warehouse: Warehouse, delivery: ParsedDelivery, now: datetime | None = None
) -> None:
    """Insert the delivered payments that are not yet in bronze, without rewriting any layer.

    Duplicate payments are collapsed into one row, which is flagged if any duplicate is flagged.
    """
    run = warehouse.current_run("merge")
    if warehouse.bronze.is_staged(run.token):
        # Recover an interrupted merge: commit its rows to every layer before appending new ones.
        _stage_and_commit_layers(warehouse, run.token)
        run.finish()
        run = warehouse.current_run("merge")

    def append_new_payments() -> None:
        bronze = warehouse.bronze.read().to(SOURCE_FIELDS)
        existing_df = bronze.withColumn("week", step_to_week(F.col("step")))
        new_df = deduplicate_new_payments(
            delivery.payments, existing_df, "isflaggedfraud", F.max
        )
        append_to_layers(warehouse, new_df, run.token, now)

    run_concurrently(
        warehouse.spark,
        append_new_payments,
        lambda: quarantine_lines(warehouse, delivery.rejected),
    )
    run.finish()


def backfill_gold(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    bronze: DataFrame | None = None,
) -> None:
    """Rebuild ``start_date`` to ``end_date`` (inclusive) of a date-partitioned gold table.

    The partitions are replaced atomically, and no other partition is written.
    ``bronze`` defaults to the warehouse's bronze table.
    """
    bronze = warehouse.bronze.read() if bronze is None else bronze
    # The date column is derived, so only a predicate on step can be pushed down to skip files.
    step_filter = F.col("step").between(
        ((start_date - EPOCH).days - 1) * STEPS_PER_DAY,
        ((end_date - EPOCH).days + 1) * STEPS_PER_DAY,
    )
    gold_df = bronze_to_gold(bronze.filter(step_filter)).filter(
        F.col("date").between(start_date, end_date)
    )
    dates = (
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    )
    warehouse.gold.replace_partitions(gold_df, dates)


def _split_valid_and_rejected(
    bronze: Table, lines_df: DataFrame, first_row_id: int, now: datetime | None
) -> tuple[Folder, DataFrame]:
    """Write validated lines once, partitioned by validity so bronze can reuse the valid files.

    Returns the folder of the valid partition and a DataFrame of the rejected lines.
    """
    folder = bronze.new_files()
    enriched_df = _add_ingest_metadata(
        lines_df, F.col(ORIGIN_COLUMN)["serial"] + first_row_id, now
    )
    enriched_df.withColumn("good", is_valid_line()).write.partitionBy("good").parquet(
        folder.path
    )
    written_df = bronze.spark.read.schema(enriched_df.schema).parquet(folder.path)
    return folder / "good=true", get_rejected_lines(written_df)


def _stage_and_commit_layers(warehouse: Warehouse, token: str) -> None:
    """Stage silver and gold from the staged bronze batch, committing only once all are staged."""
    if not warehouse.gold.is_staged(token):
        bronze = warehouse.bronze.read_staged(token)
        run_concurrently(
            warehouse.spark,
            lambda: _get_row_id_high_water_mark(warehouse.bronze).raise_to(
                _get_max_row_id(bronze)
            ),
            lambda: warehouse.silver.stage(bronze_to_silver(bronze), token),
        )
        warehouse.gold.stage(fraud_flag(warehouse.silver.read_staged(token)), token)
    map_concurrently(
        warehouse.spark, lambda layer: layer.commit(token), warehouse.layers.values()
    )


def _abort_interrupted_merge(warehouse: Warehouse) -> None:
    """Close any interrupted merge run, since its staged rows belong to the overwritten bronze."""
    warehouse.current_run("merge").finish()


def _get_row_id_high_water_mark(bronze: Table) -> HighWaterMark:
    """Return the ``row_id`` high-water mark. Only the first append scans bronze to compute it."""
    high_water_mark = HighWaterMark(bronze.version.folder / "_row_ids")
    if high_water_mark.read() is None:
        high_water_mark.raise_to(_get_max_row_id(bronze.read()))
    return high_water_mark


def _get_max_row_id(df: DataFrame) -> int:
    return df.agg(F.max("row_id")).first()[0] or 0


def _add_ingest_metadata(
    payments: DataFrame, row_id: Column, now: datetime | None
) -> DataFrame:
    return payments.select(
        row_id.alias("row_id"), "*", F.lit(resolve_run_time(now)).alias("landed_at")
    )
