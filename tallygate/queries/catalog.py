"""Queries that bootstrap and reset a warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.operators.layers import bronze_to_gold, bronze_to_silver
from tallygate.queries.inputs import create_scratch_warehouse
from tallygate.runtime.dispatch import create_local_dataframe, map_concurrently
from tallygate.schemas import (
    INT,
    LONG,
    REPORT_CANDIDATES,
    SQL_CANDIDATES,
    STRING,
    build_schema,
)
from tallygate.sources.datasets import read_table

_RESET = build_schema(
    table_name=STRING, rows_before=LONG, rows_after=LONG, column_count=INT
)


def bootstrap_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap, load both registries and bootstrap again; return per-column types and counts."""
    warehouse = create_scratch_warehouse(spark)
    registries = warehouse.registries
    warehouse.bootstrap()
    map_concurrently(
        spark,
        lambda name: registries[name].append(read_table(spark, data_dir, name)),
        registries,
    )
    warehouse.bootstrap()
    summaries = (
        _describe_registry(name, registry.read())
        for name, registry in registries.items()
    )
    return reduce(DataFrame.union, summaries)


BOOTSTRAP_CATALOG_SQL = " UNION ALL ".join(
    f"""
    SELECT '{registry}' AS registry, {position} AS position, '{field.name}' AS column_name,
           '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
           count({field.name}) AS filled_count
    FROM {registry}
    """
    for registry, schema in (
        ("sql_candidates", SQL_CANDIDATES),
        ("report_candidates", REPORT_CANDIDATES),
    )
    for position, field in enumerate(schema, 1)
)


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and then reset the layers and registries; return row counts before and after."""
    bronze = read_table(spark, data_dir, "payments")
    warehouse = create_scratch_warehouse(
        spark,
        bronze=bronze,
        silver=bronze_to_silver(bronze),
        gold=bronze_to_gold(bronze),
        sql_candidates=read_table(spark, data_dir, "sql_candidates"),
        report_candidates=read_table(spark, data_dir, "report_candidates"),
    )
    tables = warehouse.layers | warehouse.registries

    def count_rows() -> list[int]:
        return map_concurrently(
            spark, lambda table: table.read().count(), tables.values()
        )

    rows_before = count_rows()
    warehouse.reset()
    column_counts = [len(table.read().columns) for table in tables.values()]
    return create_local_dataframe(
        spark,
        zip(tables, rows_before, count_rows(), column_counts, strict=True),
        _RESET,
    )


RESET_TABLES_SQL = """
SELECT 'bronze' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after, 13 AS column_count
FROM payments
UNION ALL SELECT 'silver', count(*), 0, 13 FROM payments
UNION ALL SELECT 'gold', count(*), 0, 14 FROM payments
UNION ALL SELECT 'sql_candidates', count(*), 0, 13 FROM sql_candidates
UNION ALL SELECT 'report_candidates', count(*), 0, 18 FROM report_candidates
"""


def _describe_registry(name: str, registry: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(field.name).alias("filled_count"),
        )
        for position, field in enumerate(registry.schema, 1)
    )
    stats_df = registry.agg(F.array(*column_stats).alias("columns"))
    return stats_df.select(F.lit(name).alias("registry"), F.inline("columns"))
