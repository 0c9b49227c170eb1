"""Shared query inputs: tables derived from the data directory, and scratch warehouses."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.definitions import get_active_definitions
from tallygate.operators.layers import bronze_to_gold
from tallygate.operators.views import approved_with_settings
from tallygate.runtime.dispatch import map_concurrently
from tallygate.runtime.scratch import allocate_scratch_folder
from tallygate.sources.datasets import read_table
from tallygate.sources.definition_files import write_definitions
from tallygate.sources.warehouse import Layout, Warehouse

# Use a fixed run time and user so that query results are reproducible.
RUN_TIME = datetime(2020, 5, 1, tzinfo=UTC)
RUN_USER = "scheduler@example.com"
BASE_URL = "https://reports.example.com"


def read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold as a projection of payments, allowing predicate pushdown and column pruning."""
    return bronze_to_gold(read_table(spark, data_dir, "payments"))


def read_active_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_active_definitions(read_table(spark, data_dir, "report_definitions"))


def read_approved_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved SQL candidates joined with the settings of their active definitions."""
    candidates_df = read_table(spark, data_dir, "sql_candidates")
    return approved_with_settings(
        candidates_df, read_active_definitions(spark, data_dir)
    )


def deploy_definitions(spark: SparkSession, data_dir: str) -> str:
    """Write the report definitions to the JSON file read by the jobs and return its path."""
    path = allocate_scratch_folder(spark, "definitions").path
    write_definitions(read_table(spark, data_dir, "report_definitions"), path)
    return path


def create_scratch_warehouse(
    spark: SparkSession, *, gold_by_date: bool = False, **tables: DataFrame
) -> Warehouse:
    """Create a warehouse with its own folder and namespaces, seeded with the named tables."""
    prefix = f"scratch_{uuid.uuid4().hex[:12]}"
    layout = Layout(
        bronze_namespace=f"{prefix}_bronze",
        silver_namespace=f"{prefix}_silver",
        gold_namespace=f"{prefix}_gold",
        gold_by_date=gold_by_date,
    )
    warehouse = Warehouse(
        spark, allocate_scratch_folder(spark, "warehouse").path, layout
    )
    map_concurrently(
        spark, lambda name: getattr(warehouse, name).replace(tables[name]), tables
    )
    return warehouse
