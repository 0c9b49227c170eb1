"""Queries that load payments into the bronze, silver and gold layers."""

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.measures import fraud_count
from tallygate.operators.layers import bronze_to_gold, bronze_to_silver
from tallygate.operators.line_checks import (
    validate_archived_lines,
    infer_column_types,
    summarize_files,
)
from tallygate.plans import loading
from tallygate.plans.refresh import refresh
from tallygate.queries.inputs import (
    RUN_TIME,
    RUN_USER,
    deploy_definitions,
    read_gold,
    create_scratch_warehouse,
)
from tallygate.queries.shared_sql import (
    VALIDATED_LINES_CTE,
    GOLD_CTE,
    ACTIVE_DEFINITIONS_CTE,
)
from tallygate.runtime.dispatch import run_concurrently
from tallygate.schemas import SOURCE_FIELDS
from tallygate.sources.catalog import create_namespace
from tallygate.sources.datasets import register_external_table, read_table
from tallygate.sources.replay import write_delivery_files
from tallygate.sources.warehouse import Warehouse


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files and return the source columns of the bronze table."""
    delivery_folder = write_delivery_files(read_table(spark, data_dir, "payment_lines"))
    warehouse = create_scratch_warehouse(spark)
    loading.load_delivery(warehouse, delivery_folder, RUN_TIME)
    return warehouse.bronze.read().select(*SOURCE_FIELDS.names)


BRONZE_INGEST_SQL = f"WITH {VALIDATED_LINES_CTE} SELECT * FROM good_lines"


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver table, which adds a date and drops the account names."""
    return _build_silver_warehouse(spark, data_dir).silver.read()


SILVER_TRANSFORM_SQL = f"WITH {GOLD_CTE} SELECT * EXCLUDE (fraud_flag) FROM gold"


def gold_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from the materialized silver table and return it."""
    warehouse = _build_silver_warehouse(spark, data_dir)
    loading.build_gold(warehouse)
    return warehouse.gold.read()


GOLD_ENRICH_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold"


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per task table after two refreshes, the first stopped and resumed."""
    delivery_folder, definitions_path = run_concurrently(
        spark,
        lambda: write_delivery_files(read_table(spark, data_dir, "payment_lines")),
        lambda: deploy_definitions(spark, data_dir),
    )
    warehouse = create_scratch_warehouse(spark)
    for last_task in ("silver", "generate", "generate"):
        refresh(
            warehouse,
            delivery_folder,
            definitions_path,
            user=RUN_USER,
            now=RUN_TIME,
            stop_after=last_task,
        )
    tables = warehouse.layers | {"generate": warehouse.sql_candidates}
    return reduce(
        DataFrame.union,
        (_compute_task_totals(task, table.read()) for task, table in tables.items()),
    )


SCHEDULED_REFRESH_SQL = f"""
WITH {VALIDATED_LINES_CTE}, {ACTIVE_DEFINITIONS_CTE},
layers AS (
    SELECT unnest(['bronze', 'silver', 'gold']) AS task, count(*) AS row_count,
           sum(amount) AS total_amount, count(*) FILTER (isfraud = 1) AS fraud_count,
           count(DISTINCT step // 24) AS days
    FROM good_lines
)
SELECT * EXCLUDE (days), CASE WHEN task <> 'bronze' THEN days END AS day_count FROM layers
UNION ALL
SELECT 'generate', 2 * count(*), NULL, NULL, NULL FROM live WHERE list_count(measures) > 0
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "payment_lines"))


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {VALIDATED_LINES_CTE},
headers AS (
    SELECT file_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS column_name
    FROM split_lines WHERE line_no = 1
)
SELECT file_name, CAST(place AS INT) AS position, column_name, count(value) AS filled_count,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(is_whole AND try_cast(value AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double' ELSE 'string' END AS data_type
FROM headers
LEFT JOIN (FROM cells WHERE fits AND NOT is_header AND value IS NOT NULL) USING (file_name, place)
GROUP BY ALL
"""


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid and rejected lines per delivered file and flag duplicate files."""
    return summarize_files(read_table(spark, data_dir, "payment_lines"))


DELIVERY_SUMMARY_SQL = f"""
WITH {VALIDATED_LINES_CTE},
files AS (
    SELECT file_name, nullif(min(file_name) OVER (PARTITION BY contents), file_name) AS same_as
    FROM (SELECT file_name, list(line ORDER BY line_no) AS contents FROM payment_lines GROUP BY 1)
)
SELECT file_name, count(*) FILTER (is_good) AS good_lines,
       count(*) FILTER (NOT is_good) AS rejected_lines,
       sum(try_cast(named['amount'] AS DOUBLE)) FILTER (is_good) AS total_amount, same_as
FROM files
LEFT JOIN (SELECT *, fits AND unreadable IS NULL AS is_good FROM checked_lines) USING (file_name)
GROUP BY ALL
"""


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that fail validation and return them with their rejection reasons."""
    warehouse = create_scratch_warehouse(spark)
    delivery = validate_archived_lines(read_table(spark, data_dir, "payment_lines"))
    loading.quarantine_lines(warehouse, delivery.rejected)
    return warehouse.quarantine.read()


INGEST_QUARANTINE_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, line,
       CASE WHEN is_header THEN 'repeated_header' WHEN NOT fits THEN 'field_count'
            ELSE 'bad_number' END AS reason,
       CASE WHEN reason = 'bad_number' THEN unreadable END AS bad_column
FROM checked_lines WHERE NOT fits OR unreadable IS NOT NULL
"""


def incremental_gold_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a delivery into the existing layers and return rows added and totals per date."""
    bronze_df = read_table(spark, data_dir, "payments")
    gold_df = read_gold(spark, data_dir)
    warehouse = create_scratch_warehouse(
        spark, bronze=bronze_df, silver=bronze_to_silver(bronze_df), gold=gold_df
    )
    delivery = validate_archived_lines(read_table(spark, data_dir, "payment_lines"))
    loading.merge_delivery(warehouse, delivery, RUN_TIME)

    pre_merge_counts_df = gold_df.groupBy(F.col("date").alias("known_date")).count()
    rows_before = F.coalesce("count", F.lit(0))
    return (
        _compute_daily_totals(warehouse)
        .join(
            pre_merge_counts_df, F.col("date").eqNullSafe(F.col("known_date")), "left"
        )
        .select(
            "date",
            rows_before.alias("rows_before"),
            (F.col("row_count") - rows_before).alias("rows_added"),
            "total_amount",
            "fraud_count",
        )
    )


INCREMENTAL_GOLD_MERGE_SQL = f"""
WITH {VALIDATED_LINES_CTE},
stored AS (SELECT * EXCLUDE (row_id, isflaggedfraud, landed_at) FROM payments),
merged AS (
    SELECT *, false AS is_added FROM stored
    UNION ALL
    SELECT *, true FROM (SELECT * EXCLUDE (isflaggedfraud) FROM good_lines EXCEPT FROM stored)
)
SELECT DATE '2020-01-01' + step // 24 AS date, count(*) FILTER (NOT is_added) AS rows_before,
       count(*) FILTER (is_added) AS rows_added, sum(amount) AS total_amount,
       count(*) FILTER (isfraud = 1) AS fraud_count
FROM merged GROUP BY ALL
"""


def backfill_gold_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the week around 2020-02-15 into that day's gold snapshot and return daily totals."""
    bronze_df = read_table(spark, data_dir, "payments")
    snapshot_df = bronze_df.filter(
        F.col("landed_at") < datetime(2020, 2, 15, tzinfo=UTC)
    )
    warehouse = create_scratch_warehouse(
        spark, gold_by_date=True, gold=bronze_to_gold(snapshot_df)
    )
    loading.backfill_gold(warehouse, date(2020, 2, 12), date(2020, 2, 18), bronze_df)
    return _compute_daily_totals(warehouse)


BACKFILL_GOLD_DATES_SQL = f"""
WITH {GOLD_CTE}
SELECT date, count(*) AS row_count, sum(amount) AS total_amount,
       count(*) FILTER (isfraud = 1) AS fraud_count
FROM gold
WHERE landed_at < TIMESTAMPTZ '2020-02-15 00:00:00+00' OR date BETWEEN '2020-02-12' AND '2020-02-18'
GROUP BY date
"""


def _build_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    namespace = warehouse.layout.bronze_namespace
    create_namespace(warehouse.root, namespace)
    loading.build_silver(
        warehouse, register_external_table(spark, data_dir, "payments", namespace)
    )
    return warehouse


def _compute_task_totals(task: str, df: DataFrame) -> DataFrame:
    metrics = (
        ("total_amount", "amount", F.sum("amount"), "double"),
        ("fraud_count", "isfraud", fraud_count(), "long"),
        ("day_count", "date", F.count_distinct("date"), "long"),
    )
    return df.agg(
        F.lit(task).alias("task"),
        F.count("*").alias("row_count"),
        *(
            (agg_expr if column in df.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, column, agg_expr, data_type in metrics
        ),
    )


def _compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    grouped_by_date = warehouse.gold.read().groupBy("date")
    return grouped_by_date.agg(
        F.count("*").alias("row_count"),
        F.sum("amount").alias("total_amount"),
        fraud_count(),
    )
