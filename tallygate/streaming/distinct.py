"""Deduplicate payments that the feed redelivers.

A duplicate may arrive arbitrarily late, so ``dropDuplicates`` would keep a second copy of every
payment in its state store and shuffle all duplicates of a payment to the same task. Each batch is
deduplicated against the output table instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import step_to_week
from tallygate.operators.repeats import deduplicate_new_payments
from tallygate.schemas import BRONZE, LONG, PAYMENT_KEY_COLUMNS, build_schema
from tallygate.sources.tables import Table
from tallygate.sources.warehouse import Warehouse
from tallygate.streaming.runner import process_available_batches, read_parquet_stream

_DISTINCT_PAYMENTS_SCHEMA = build_schema(
    *(BRONZE[name] for name in ("row_id", *PAYMENT_KEY_COLUMNS)), week=LONG
)


def append_distinct_payments(warehouse: Warehouse, folder: str) -> Table:
    """Append previously unseen payments to the distinct payments table and return the table."""
    distinct_payments = warehouse.restricted_table(
        "distinct_payments", _DISTINCT_PAYMENTS_SCHEMA, partition_by="week"
    )

    def process_batch(payments: DataFrame, token: str) -> None:
        new_payments = deduplicate_new_payments(
            payments, distinct_payments.read(), "row_id", F.min
        )
        distinct_payments.append(
            new_payments.withColumn("week", step_to_week(F.col("step"))), token
        )

    process_available_batches(
        warehouse,
        "distinct",
        read_parquet_stream(warehouse.spark, folder, BRONZE),
        process_batch,
    )
    return distinct_payments
