"""Queries that replay a table in batches through the streaming jobs, restarting them per batch."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.queries.inputs import create_scratch_warehouse
from tallygate.queries.reviews import REVIEW_REPORT_SQL, REVIEW_SQL_SQL
from tallygate.queries.shared_sql import VALIDATED_LINES_CTE, GOLD_CTE
from tallygate.schemas import REPORT_STAGE, SQL_STAGE
from tallygate.sources.datasets import read_table
from tallygate.sources.replay import replay_delivery, replay_rows
from tallygate.streaming.alerts import raise_cashout_alerts
from tallygate.streaming.decisions import apply_new_decisions
from tallygate.streaming.distinct import append_distinct_payments
from tallygate.streaming.hourly_close import HourlyClose
from tallygate.streaming.layers import load_new_files
from tallygate.streaming.sessions import filter_burst_sessions, update_sessions
from tallygate.streaming.trend import update_daily_trend


def stream_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered files from a watched folder and return gold without ingestion metadata."""
    warehouse = create_scratch_warehouse(spark)
    for folder in replay_delivery(read_table(spark, data_dir, "payment_lines")):
        load_new_files(warehouse, folder)
    return warehouse.gold.read().drop("row_id", "landed_at")


STREAM_FILES_TO_GOLD_SQL = f"""
WITH {VALIDATED_LINES_CTE}, payments AS (FROM good_lines), {GOLD_CTE} SELECT * FROM gold
"""


def stream_daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments and return the stored aggregates per day and account type."""
    warehouse = create_scratch_warehouse(spark)
    for folder in _replay_payments(spark, data_dir):
        trend_table = update_daily_trend(warehouse, folder)
    return trend_table.read()


STREAM_DAILY_FRAUD_TREND_SQL = f"""
WITH {GOLD_CTE}
SELECT date, accounttype, count(*) AS payment_count, count(*) FILTER (isfraud = 1) AS fraud_count,
       avg(amount) AS avg_amount
FROM gold GROUP BY ALL
"""


def stream_distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments and return them deduplicated across batches."""
    warehouse = create_scratch_warehouse(spark)
    for folder in _replay_payments(spark, data_dir):
        distinct_table = append_distinct_payments(warehouse, folder)
    return distinct_table.read().drop("week")


def stream_hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's finalized aggregates and its count of excluded late-arriving payments."""
    hourly_close = HourlyClose(create_scratch_warehouse(spark))
    for folder in _replay_payments(spark, data_dir):
        hourly_close.catch_up(folder)
    hourly_close.close_all()
    return hourly_close.summary()


STREAM_HOURLY_CLOSE_SQL = """
SELECT step, count(*) FILTER (in_time) AS payment_count,
       count(*) FILTER (in_time AND isfraud = 1) AS fraud_count,
       coalesce(sum(amount) FILTER (in_time), 0) AS total_amount,
       count(*) - payment_count AS diverted_count
FROM (SELECT *, epoch_us(landed_at) < epoch_us(TIMESTAMP '2020-01-01' + to_hours(step + 25))
                AS in_time
      FROM payments)
GROUP BY step
"""


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments and return the sender sessions with three or more payments."""
    warehouse = create_scratch_warehouse(spark)
    for folder in _replay_payments(spark, data_dir):
        sessions_table = update_sessions(warehouse, folder)
    return filter_burst_sessions(sessions_table.read())


STREAM_SENDER_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, step - lag(step) OVER (PARTITION BY nameorig ORDER BY step) > 3 AS after_gap
    FROM payments WHERE nameorig IS NOT NULL AND step IS NOT NULL
)
SELECT nameorig AS account, min(step) AS first_step, max(step) AS last_step,
       count(*) AS payment_count, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (isfraud = 1) AS fraud_count
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY nameorig ORDER BY step) AS session
      FROM gaps)
GROUP BY nameorig, session HAVING count(*) >= 3
"""


def stream_cashout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for transfers whose recipient cashed out the same amount within 24 hours."""
    warehouse = create_scratch_warehouse(spark)
    for folder in _replay_payments(spark, data_dir):
        alerts_table = raise_cashout_alerts(warehouse, folder)
    return alerts_table.read()


STREAM_CASHOUT_ALERTS_SQL = """
SELECT t.row_id AS transfer_row_id, c.row_id AS cashout_row_id, t.namedest AS account, t.amount,
       c.step - t.step AS hours_between
FROM payments t JOIN payments c ON c.nameorig = t.namedest AND c.amount = t.amount
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND t.amount > 0
  AND c.step::BIGINT - t.step BETWEEN 0 AND 24
"""


def stream_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream review decisions out of order and return the review state of both registries."""
    warehouse = create_scratch_warehouse(
        spark,
        sql_candidates=read_table(spark, data_dir, "sql_candidates"),
        report_candidates=read_table(spark, data_dir, "report_candidates"),
    )
    decisions = read_table(spark, data_dir, "review_decisions")
    for folder in replay_rows(decisions, order=F.hash(*decisions.columns)):
        apply_new_decisions(warehouse, folder)
    state_cols = ["id", "status", "reviewed_at", "reviewed_by"]
    candidates = warehouse.sql_candidates.read().select(
        F.lit(SQL_STAGE).alias("stage"), *state_cols
    )
    return candidates.union(
        warehouse.report_candidates.read().select(F.lit(REPORT_STAGE), *state_cols)
    )


STREAM_REVIEW_DECISIONS_SQL = f"""
SELECT 'sql' AS stage, id, status, reviewed_at, reviewed_by FROM ({REVIEW_SQL_SQL})
UNION ALL
SELECT 'report', id, status, reviewed_at, reviewed_by FROM ({REVIEW_REPORT_SQL})
"""


def _replay_payments(spark: SparkSession, data_dir: str) -> Iterator[str]:
    return replay_rows(
        read_table(spark, data_dir, "payments"), order=F.unix_micros("landed_at")
    )
