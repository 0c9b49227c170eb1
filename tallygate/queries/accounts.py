"""Queries on account behaviour and the transfer graph."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.analytics import accounts, rings, risk, tracing
from tallygate.sources.datasets import read_table


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a know-your-customer (KYC) profile for every account."""
    return accounts.build_customer_profiles(read_table(spark, data_dir, "payments"))


CUSTOMER_PROFILES_SQL = """
WITH sides AS (
    SELECT *, nameorig AS account, namedest AS other, true AS sent FROM payments
    UNION ALL
    SELECT *, namedest, nameorig, false FROM payments
)
SELECT account, count(*) FILTER (sent) AS sent_count,
       coalesce(sum(amount) FILTER (sent), 0) AS sent_amount,
       count(*) FILTER (NOT sent) AS received_count,
       coalesce(sum(amount) FILTER (NOT sent), 0) AS received_amount,
       count(DISTINCT nullif(other, account)) AS counterparties,
       count(DISTINCT row_id) FILTER (isfraud = 1) AS fraud_count,
       min(step) AS first_step, max(step) AS last_step
FROM sides WHERE account IS NOT NULL GROUP BY account
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are far larger than their sender's median amount."""
    return accounts.amount_outliers(read_table(spark, data_dir, "payments"))


AMOUNT_OUTLIERS_SQL = """
SELECT row_id, nameorig AS account, amount, quantile_disc(amount, 0.5) OVER sender AS median_amount,
       count(*) OVER sender AS sender_rows
FROM payments WHERE nameorig IS NOT NULL AND amount > 0
WINDOW sender AS (PARTITION BY nameorig)
QUALIFY sender_rows >= 10 AND round(amount * 100) > 20 * round(median_amount * 100)
"""


def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cash-out to the latest transfer its account received in the prior 24 hours."""
    return accounts.transfer_cashout_pairs(read_table(spark, data_dir, "payments"))


TRANSFER_CASHOUT_PAIRS_SQL = """
SELECT c.row_id, c.nameorig AS account, c.amount, t.row_id AS transfer_row_id,
       t.amount AS transfer_amount, c.step - t.step AS hours_between
FROM (FROM payments WHERE type = 'CASH_OUT') c
LEFT JOIN (FROM payments WHERE type = 'TRANSFER') t
    ON t.namedest = c.nameorig AND c.step::BIGINT - t.step BETWEEN 0 AND 24
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY t.step DESC, t.row_id DESC) = 1
"""


def payee_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, compute the payee's rolling 24-hour payment count and total amount."""
    return accounts.payee_velocity(read_table(spark, data_dir, "payments"))


PAYEE_VELOCITY_SQL = """
SELECT row_id, namedest, step, count(*) OVER last_day AS count_24h,
       coalesce(sum(amount) OVER last_day, 0) AS amount_24h
FROM payments WHERE namedest IS NOT NULL AND step IS NOT NULL
WINDOW last_day AS (PARTITION BY namedest ORDER BY step::BIGINT RANGE 23 PRECEDING)
"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into fraud rings: connected components of the fraudulent transfer graph."""
    return rings.fraud_rings(read_table(spark, data_dir, "payments"))


FRAUD_RINGS_SQL = """
WITH RECURSIVE links AS (
    SELECT nameorig AS a, namedest AS b FROM payments
    WHERE type = 'TRANSFER' AND isfraud = 1 AND nameorig <> namedest
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reachable AS (
    SELECT a AS account, a AS other FROM edges
    UNION
    SELECT account, b FROM reachable JOIN edges ON a = other
),
members AS (SELECT account, min(other) AS ring, count(*) AS ring_size FROM reachable GROUP BY 1)
SELECT * FROM members
JOIN (SELECT ring, count(*) AS ring_links FROM links JOIN members ON account = a GROUP BY ring)
USING (ring)
"""


def trace_fraud_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from fraudulent transfers through downstream transfers to cash-outs."""
    return tracing.trace_fraud_funds(read_table(spark, data_dir, "payments"))


TRACE_FRAUD_FUNDS_SQL = """
WITH RECURSIVE traced (row_id, type, step, namedest, hops) USING KEY (row_id) AS (
    SELECT row_id, type, step, namedest, 0 FROM payments
    WHERE type = 'TRANSFER' AND isfraud = 1 AND step IS NOT NULL
    UNION ALL
    SELECT p.row_id, p.type, p.step, p.namedest, t.hops + 1
    FROM traced t JOIN payments p
        ON p.nameorig = t.namedest AND p.step::BIGINT - t.step BETWEEN 0 AND 48
    WHERE t.type = 'TRANSFER' AND p.type IN ('TRANSFER', 'CASH_OUT')
      AND p.row_id NOT IN (SELECT row_id FROM recurring.traced)
)
SELECT row_id, type, step, hops FROM traced
"""


def account_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by its share of the risk propagated from known fraud recipients."""
    return risk.account_risk_rank(read_table(spark, data_dir, "payments"))
