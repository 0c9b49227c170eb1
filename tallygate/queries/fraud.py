"""Fraud analytics queries over the gold table."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.analytics import fraud
from tallygate.queries.inputs import read_gold
from tallygate.queries.shared_sql import GOLD_CTE


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the saved reports' measures over a cube of date, account type and alert flag."""
    return fraud.build_fraud_cube(read_gold(spark, data_dir))


FRAUD_CUBE_SQL = f"""
WITH {GOLD_CTE}
SELECT ['date,accounttype,isflaggedfraud', 'date,accounttype', 'date,isflaggedfraud', 'date',
        'accounttype,isflaggedfraud', 'accounttype', 'isflaggedfraud', 'total'
       ][grouping(date, accounttype, isflaggedfraud) + 1] AS grouped_by,
       date, accounttype, isflaggedfraud, count(*) AS payment_count,
       count(*) FILTER (isfraud = 1) AS fraud_count, avg(amount) AS avg_amount
FROM gold GROUP BY CUBE (date, accounttype, isflaggedfraud)
"""


def rolling_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 7-day fraud rate, daily change and running total per account type."""
    return fraud.rolling_fraud_rate(read_gold(spark, data_dir))


ROLLING_FRAUD_RATE_SQL = f"""
WITH {GOLD_CTE},
daily AS (
    SELECT accounttype, date, count(*) AS payment_count,
           count(*) FILTER (isfraud = 1) AS fraud_count
    FROM gold WHERE date IS NOT NULL GROUP BY ALL
)
SELECT d.*,
       sum(e.fraud_count) FILTER (e.date > d.date - 7)
           / sum(e.payment_count) FILTER (e.date > d.date - 7) AS fraud_rate_7d,
       max(d.fraud_count - e.fraud_count) FILTER (e.date = d.date - 1) AS fraud_change,
       sum(e.fraud_count)::BIGINT AS fraud_to_date
FROM daily d JOIN daily e ON e.accounttype IS NOT DISTINCT FROM d.accounttype AND e.date <= d.date
GROUP BY ALL
"""


def fraud_by_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by exact amount decile within each account type."""
    return fraud.fraud_by_amount_decile(read_gold(spark, data_dir))


FRAUD_BY_AMOUNT_DECILE_SQL = """
SELECT type AS accounttype, decile::INT AS decile, count(*) AS payment_count,
       min(amount) AS min_amount, max(amount) AS max_amount,
       count(*) FILTER (isfraud = 1) AS fraud_count
FROM (SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY type ORDER BY amount, row_id) - 1)
                    // count(*) OVER (PARTITION BY type) AS decile
      FROM payments WHERE amount > 0)
GROUP BY ALL
"""


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by weekday and hour of day, with counts pivoted by payment type."""
    return fraud.fraud_by_hour(read_gold(spark, data_dir))


FRAUD_BY_HOUR_SQL = """
SELECT isodow(paid_at)::INT AS weekday, hour(paid_at)::INT AS hour_of_day,
       count(*) AS payment_count,
       count(*) FILTER (isfraud = 1 AND type = 'TRANSFER') AS transfer_fraud,
       count(*) FILTER (isfraud = 1 AND type = 'CASH_OUT') AS cash_out_fraud,
       count(*) FILTER (isfraud = 1) - transfer_fraud - cash_out_fraud AS other_fraud,
       count(*) FILTER (isfraud = 1) / count(*) AS fraud_rate
FROM (SELECT *, TIMESTAMP '2020-01-01' + to_hours(step) AS paid_at FROM payments WHERE step >= 0)
GROUP BY 1, 2
"""


def top_fraud_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest fraudulent payments for each day."""
    return fraud.top_fraud_payments(read_gold(spark, data_dir))


TOP_FRAUD_PAYMENTS_SQL = f"""
WITH {GOLD_CTE}
SELECT date, row_number() OVER (PARTITION BY date ORDER BY amount DESC, row_id)::INT AS place,
       row_id, accounttype, amount
FROM gold WHERE isfraud = 1 AND date IS NOT NULL AND amount IS NOT NULL QUALIFY place <= 10
"""


def flag_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the source alert flag's confusion matrix, precision and recall per account type."""
    return fraud.flag_rule_accuracy(read_gold(spark, data_dir))


FLAG_RULE_ACCURACY_SQL = """
SELECT type AS accounttype,
       count(*) FILTER (isfraud = 1 AND isflaggedfraud = 1) AS caught,
       count(*) FILTER (isfraud = 1 AND isflaggedfraud <> 1) AS missed,
       count(*) FILTER (isfraud <> 1 AND isflaggedfraud = 1) AS false_alerts,
       count(*) FILTER (isfraud <> 1 AND isflaggedfraud <> 1) AS cleared,
       count(*) - caught - missed - false_alerts - cleared AS unknown_count,
       caught / nullif(caught + false_alerts, 0) AS alert_precision,
       caught / nullif(caught + missed, 0) AS alert_recall,
       coalesce(sum(amount) FILTER (isfraud = 1 AND isflaggedfraud <> 1), 0) AS missed_amount
FROM payments GROUP BY type
"""


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics that must be restated because of late-arriving payments."""
    return fraud.find_report_restatements(read_gold(spark, data_dir))


REPORT_RESTATEMENT_SQL = f"""
WITH {GOLD_CTE}
SELECT date, accounttype, count(*) FILTER (seen) AS reported_rows, count(*) AS final_rows,
       count(*) FILTER (seen AND isfraud = 1) AS reported_fraud,
       count(*) FILTER (isfraud = 1) AS final_fraud,
       avg(amount) FILTER (seen) AS reported_avg_amount, avg(amount) AS final_avg_amount
FROM (SELECT *, epoch_us(landed_at) < epoch_us(date + INTERVAL 30 HOUR) AS seen FROM gold)
GROUP BY date, accounttype HAVING NOT bool_and(seen)
"""
