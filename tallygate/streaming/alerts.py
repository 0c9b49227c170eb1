"""Alerts for a transfer whose receiver withdraws the same amount soon after.

Either payment may arrive first and arbitrarily late, so a stream-stream join could never evict
state, and it would keep all duplicates of a payment in one partition. Earlier payments are stored
in a table instead. Each batch reads only the week partitions it can match, and uses a batch join
whose skewed keys can be split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.analytics.accounts import CASH_OUT_HOURS
from tallygate.functions.dates import STEPS_PER_WEEK, step_to_week
from tallygate.functions.integers import floor_div
from tallygate.schemas import (
    BOOLEAN,
    BRONZE,
    CASH_OUT,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TRANSFER,
    build_schema,
)
from tallygate.sources.tables import Table
from tallygate.sources.warehouse import Warehouse
from tallygate.streaming.runner import process_available_batches, read_parquet_stream

_LEG_SCHEMA = build_schema(
    row_id=LONG,
    is_transfer=BOOLEAN,
    account=STRING,
    amount=DOUBLE,
    step=LONG,
    batch=STRING,
    week=LONG,
)
_ALERT_SCHEMA = build_schema(
    transfer_row_id=LONG,
    cashout_row_id=LONG,
    account=STRING,
    amount=DOUBLE,
    hours_between=INT,
)


def raise_cashout_alerts(warehouse: Warehouse, folder: str) -> Table:
    """Append the alerts triggered by new payments, exactly once, and return the alerts table."""
    legs = warehouse.restricted_table("cashout_legs", _LEG_SCHEMA, partition_by="week")
    alerts = warehouse.restricted_table("cashout_alerts", _ALERT_SCHEMA)

    def process_batch(payments: DataFrame, token: str) -> None:
        batch_legs = _extract_transaction_legs(payments).withColumn(
            "batch", F.lit(token)
        )
        legs.append(batch_legs, token)
        candidate_week = _explode_time_buckets(
            -CASH_OUT_HOURS, CASH_OUT_HOURS, STEPS_PER_WEEK
        ).alias("week")
        (weeks,) = batch_legs.select(candidate_week).agg(F.collect_set("week")).first()
        candidate_legs = legs.read().filter(F.col("week").isin(weeks))
        is_new = F.col("batch") == token
        new_legs = candidate_legs.filter(is_new)
        existing_legs = candidate_legs.filter(~is_new)
        alerts.append(
            _match_transfers_to_withdrawals(new_legs, candidate_legs).union(
                _match_transfers_to_withdrawals(existing_legs, new_legs)
            ),
            token,
        )

    process_available_batches(
        warehouse,
        "alerts",
        read_parquet_stream(warehouse.spark, folder, BRONZE),
        process_batch,
    )
    return alerts


def _extract_transaction_legs(payments: DataFrame) -> DataFrame:
    """Return transfers keyed by receiver account and withdrawals keyed by sender account."""
    is_transfer = F.col("type") == TRANSFER
    eligible_payments = payments.filter(
        F.col("type").isin(TRANSFER, CASH_OUT) & (F.col("amount") > 0)
    )
    return eligible_payments.select(
        "row_id",
        is_transfer.alias("is_transfer"),
        F.when(is_transfer, F.col("namedest"))
        .otherwise(F.col("nameorig"))
        .alias("account"),
        "amount",
        F.col("step").cast("long"),
        step_to_week(F.col("step")).alias("week"),
    ).dropna()


def _explode_time_buckets(
    start_offset: int, end_offset: int, bucket_hours: int
) -> Column:
    """Emit one row per time bucket that overlaps ``[step + start_offset, step + end_offset]``."""
    step = F.col("step")
    first_bucket = floor_div(step + start_offset, bucket_hours)
    last_bucket = floor_div(step + end_offset, bucket_hours)
    return F.explode(F.sequence(first_bucket, last_bucket))


def _match_transfers_to_withdrawals(
    transfer_legs: DataFrame, withdrawal_legs: DataFrame
) -> DataFrame:
    # Include the time bucket in the join key so that a recurring payment is not compared with
    # its own distant occurrences.
    bucket_hours = CASH_OUT_HOURS + 1
    transfers = transfer_legs.filter("is_transfer").select(
        "account",
        "amount",
        _explode_time_buckets(0, CASH_OUT_HOURS, bucket_hours).alias("period"),
        F.col("row_id").alias("transfer_row_id"),
        F.col("step").alias("transfer_step"),
    )
    withdrawals = withdrawal_legs.filter(~F.col("is_transfer")).withColumns(
        {
            "period": floor_div(F.col("step"), bucket_hours),
            "cashout_row_id": F.col("row_id"),
        }
    )
    return (
        transfers.join(withdrawals, ["account", "amount", "period"])
        .withColumn("hours_between", F.col("step") - F.col("transfer_step"))
        .filter(F.col("hours_between").between(0, CASH_OUT_HOURS))
        .select(*_ALERT_SCHEMA.names)
    )
