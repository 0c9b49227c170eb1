"""Data quality queries for the payments used in reports."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.analytics import quality
from tallygate.queries.inputs import read_gold
from tallygate.queries.shared_sql import GOLD_CTE
from tallygate.schemas import DOUBLE, GOLD, INT, PAYMENT_KEY_COLUMNS
from tallygate.sources.datasets import read_table

_LOADER_COLUMNS = ("row_id", "landed_at")


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate payment records, which inflate report totals."""
    return quality.duplicate_payments(read_table(spark, data_dir, "payments"))


DUPLICATE_PAYMENTS_SQL = f"""
SELECT row_id, first(row_id) OVER copies AS original_row_id, row_number() OVER copies AS copy_no,
       amount,
       (epoch_us(landed_at) - epoch_us(first(landed_at) OVER copies)) // 1000000 AS delay_seconds
FROM payments
WINDOW copies AS (PARTITION BY {", ".join(PAYMENT_KEY_COLUMNS)} ORDER BY landed_at, row_id)
QUALIFY copy_no > 1
"""


def gold_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and min/max of each source-derived gold column."""
    return quality.profile_columns(read_gold(spark, data_dir).drop(*_LOADER_COLUMNS))


GOLD_COLUMN_PROFILE_SQL = f"WITH {GOLD_CTE} " + " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
           coalesce(max(copies), 0) AS top_count, min(number) AS min_value, max(number) AS max_value
    FROM (SELECT {field.name} AS value, count(value) OVER (PARTITION BY value) AS copies,
                 {field.name if field.dataType in (INT, DOUBLE) else "NULL"}::DOUBLE AS number
          FROM gold)
    """ for field in GOLD if field.name not in _LOADER_COLUMNS)


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose sender balances do not reconcile with the amount."""
    return quality.find_balance_mismatches(read_table(spark, data_dir, "payments"))


BALANCE_RECONCILIATION_SQL = """
SELECT row_id, type,
       (round(oldbalanceorg * 100) + if(type = 'CASH_IN', 1, -1) * round(amount * 100))::BIGINT
           AS expected_cents,
       round(newbalanceorig * 100)::BIGINT - expected_cents AS gap_cents
FROM payments
WHERE type IN ('CASH_IN', 'CASH_OUT', 'PAYMENT', 'TRANSFER', 'DEBIT') AND gap_cents <> 0
"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data completeness by account type and days late, to help set a reporting cutoff."""
    return quality.arrival_delay_distribution(read_gold(spark, data_dir))


ARRIVAL_DELAYS_SQL = """
WITH delays AS (
    SELECT *, TIMESTAMP '2020-01-01' + to_hours(step + 1) AS hour_end,
           greatest((epoch_us(landed_at) - epoch_us(hour_end)) // 86400000000, 0) AS days_late
    FROM payments WHERE step IS NOT NULL
)
SELECT type AS accounttype, days_late, count(*) AS payment_count,
       count(*) FILTER (isfraud = 1) AS fraud_count,
       sum(count(*)) OVER (PARTITION BY type ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY type) AS share_landed
FROM delays GROUP BY type, days_late
"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 20 payments per account type and fraud label."""
    return quality.review_sample(read_gold(spark, data_dir))
