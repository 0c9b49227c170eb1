"""Queries that run saved, metadata-driven and approved reports against the gold table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.operators import reports
from tallygate.operators.cells import CELL_SCHEMA, unpivot_results
from tallygate.operators.lookups import LookupTable
from tallygate.operators.report_sql import ReportSession, compute_control_totals
from tallygate.plans.reading import fetch_reports
from tallygate.queries.inputs import (
    RUN_TIME,
    read_gold,
    read_active_definitions,
    create_scratch_warehouse,
)
from tallygate.queries.shared_sql import GOLD_CTE
from tallygate.runtime.dispatch import create_local_dataframe
from tallygate.schemas import APPROVED, INT, STRING, build_schema
from tallygate.sources.datasets import read_table


def fraud_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average amount and fraud count per account type, by descending fraud count."""
    return reports.fraud_by_account_type(read_gold(spark, data_dir))


FRAUD_BY_ACCOUNT_TYPE_SQL = f"""
WITH {GOLD_CTE}
SELECT accounttype, avg(amount) AS avg_amount, count(*) FILTER (isfraud = 1) AS fraud_count
FROM gold GROUP BY accounttype
"""


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of fraudulent payments per day, ordered by date."""
    return reports.daily_fraud_trend(read_gold(spark, data_dir))


DAILY_FRAUD_TREND_SQL = f"""
WITH {GOLD_CTE}
SELECT date, count(*) FILTER (isfraud = 1) AS fraud_count FROM gold GROUP BY date
"""


def metadata_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed report from its definition, with one row per group and measure."""
    metrics_df, outcomes = reports.compute_reports(
        read_gold(spark, data_dir), read_active_definitions(spark, data_dir)
    )
    create_scratch_warehouse(spark).record_failures(
        "metadata_report", outcomes, "report_name", RUN_TIME
    )
    return metrics_df


def run_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each approved query in full and return control totals for each result column."""
    approved_df = read_table(spark, data_dir, "sql_candidates").filter(
        F.col("status") == APPROVED
    )
    totals_df = compute_control_totals(
        approved_df, ReportSession.over(read_gold(spark, data_dir))
    )
    create_scratch_warehouse(spark).record_failures(
        "run_report_sql", totals_df, "id", RUN_TIME
    )
    return totals_df.drop("error")


def fetch_report_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full result of each approved report, unpivoted to one row per cell."""
    warehouse = create_scratch_warehouse(
        spark,
        gold=read_gold(spark, data_dir),
        sql_candidates=read_table(spark, data_dir, "sql_candidates"),
    )
    reports_by_name, _ = fetch_reports(warehouse, now=RUN_TIME)
    results_by_sql = {report.sql: report.result for report in reports_by_name.values()}
    index_by_sql = {sql: index for index, sql in enumerate(results_by_sql)}
    report_lookup = (
        (index_by_sql[report.sql], name, report.id)
        for name, report in reports_by_name.items()
    )
    report_lookup = create_local_dataframe(
        spark, report_lookup, build_schema(result=INT, report_name=STRING, id=STRING)
    )
    cells_df = LookupTable(report_lookup, "result").attach_to(
        unpivot_results(spark, [*results_by_sql.values()]), "row_no"
    )
    return cells_df.select("report_name", "id", "row_no", *CELL_SCHEMA.names)
