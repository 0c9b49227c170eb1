"""Access to datasets stored as a folder with one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from tallygate import schemas
from tallygate.runtime.folders import Folder

TABLES = {
    "payments": schemas.BRONZE,
    "payment_lines": schemas.DELIVERED_LINES,
    "report_definitions": schemas.DEFINITION_ENTRIES,
    "definition_files": schemas.DEFINITION_FILES,
    "model_replies": schemas.MODEL_REPLIES,
    "sql_candidates": schemas.SQL_CANDIDATES,
    "report_candidates": schemas.REPORT_CANDIDATES,
    "review_decisions": schemas.REVIEW_DECISIONS,
    "stored_files": schemas.STORED_FILES,
    "stored_manifests": schemas.STORED_MANIFESTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema to avoid inferring it from Parquet footers."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def register_external_table(
    spark: SparkSession, data_dir: str, name: str, namespace: str
) -> str:
    """Register the files as an external table with an inferred schema and return its full name."""
    qualified_name = f"{namespace}.{name}"
    path = Folder(spark, f"{data_dir}/{name}.parquet").qualified
    spark.catalog.createTable(qualified_name, path=path, source="parquet")
    return qualified_name
