"""Approximate aggregations and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.analytics import estimates, forecast, scoring, segments
from tallygate.functions.dates import STEPS_PER_WEEK
from tallygate.queries.inputs import read_gold, create_scratch_warehouse
from tallygate.runtime.scratch import allocate_scratch_folder
from tallygate.sources.datasets import read_table


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall active senders and payees from stored daily sketches."""
    sketch_table = create_scratch_warehouse(spark).report_table(
        "activity", estimates.ACTIVITY_SKETCH_SCHEMA
    )
    sketch_table.replace(
        estimates.build_activity_sketches(read_table(spark, data_dir, "payments"))
    )
    return estimates.estimate_active_accounts(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of payment amounts per account type."""
    return estimates.estimate_amount_quantiles(read_gold(spark, data_dir))


def heavy_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that receive at least 0.1% of all payments by count."""
    return estimates.heavy_payees(read_table(spark, data_dir, "payments"))


HEAVY_PAYEES_SQL = """
SELECT namedest AS account, count(*) AS estimated_count,
       sum(count(*)) OVER ()::BIGINT AS total_count
FROM payments WHERE namedest IS NOT NULL GROUP BY namedest
QUALIFY estimated_count * 1000 >= total_count
"""


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier on the first seven weeks and score the later payments."""
    payments = read_table(spark, data_dir, "payments")
    scratch_dir = allocate_scratch_folder(spark, "classifier")
    scored = scoring.backtest_classifier(payments, 7 * STEPS_PER_WEEK, scratch_dir)
    return scored.select("row_id", "isfraud", "score")


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per payment. The fraud label is returned but not used in scoring."""
    scored = scoring.score_anomalies(read_table(spark, data_dir, "payments"))
    return scored.select("row_id", "isfraud", "score")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sender accounts into five behavioural segments."""
    return segments.segment_customers(read_table(spark, data_dir, "payments"))


def payment_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast week nine's hourly payment counts from the first eight weeks, alongside actuals."""
    return forecast.forecast_hourly_volume(
        read_table(spark, data_dir, "payments"), 8 * STEPS_PER_WEEK
    )
