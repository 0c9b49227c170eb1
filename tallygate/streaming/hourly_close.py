"""Finalize each hourly window a day after it ends and divert late payments to a separate table.

Lateness is determined by a payment's own ``landed_at``. A watermark would determine it from the
previous batch and drop late rows silently, so hourly aggregates are kept in tables instead of the
state store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import EPOCH, hours_after_midnight
from tallygate.functions.measures import is_fraud, sum_or_zero
from tallygate.operators.lookups import LookupTable
from tallygate.runtime.dispatch import run_concurrently
from tallygate.schemas import BRONZE, DOUBLE, INT, LONG, TIMESTAMP, build_schema
from tallygate.sources.warehouse import Warehouse
from tallygate.streaming.runner import process_available_batches, read_parquet_stream

GRACE_HOURS = 24

_METRIC_COLUMNS = ("payment_count", "fraud_count", "total_amount")
_HOURLY_TOTALS_SCHEMA = build_schema(
    step=INT, payment_count=LONG, fraud_count=LONG, total_amount=DOUBLE
)
_BATCH_TOTALS_SCHEMA = build_schema(*_HOURLY_TOTALS_SCHEMA, landed_at=TIMESTAMP)


class HourlyClose:
    """Maintains per-batch totals (``tallies``), ``closed`` windows and late rows (``diverted``)."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.tallies = warehouse.report_table("hour_tallies", _BATCH_TOTALS_SCHEMA)
        self.closed = warehouse.report_table("closed_hours", _HOURLY_TOTALS_SCHEMA)
        self.diverted = warehouse.restricted_table("diverted_payments", BRONZE)

    def catch_up(self, folder: str) -> None:
        """Aggregate or divert new payments, then close windows whose grace period has expired."""
        payments = read_parquet_stream(self.warehouse.spark, folder, BRONZE)
        process_available_batches(self.warehouse, "close", payments, self._store)

    def close_all(self) -> None:
        """Close all remaining open windows. Call this once the feed has ended."""
        self._close(F.lit(True))

    def summary(self) -> DataFrame:
        """Return the finalized metrics and the number of diverted payments for each step."""
        diverted_counts = (
            self.diverted.read()
            .groupBy("step")
            .agg(F.count("*").alias("diverted_count"))
        )
        columns = [*_METRIC_COLUMNS, "diverted_count"]
        return (
            self.closed.read()
            .unionByName(diverted_counts, allowMissingColumns=True)
            .groupBy("step")
            .agg(*(F.sum(name).alias(name) for name in columns))
            .fillna(0, columns)
        )

    def _store(self, payments: DataFrame, token: str) -> None:
        is_on_time = F.coalesce(F.col("landed_at") < _window_close_time(), F.lit(False))
        batch_totals = payments.groupBy("step").agg(
            F.count_if(is_on_time).alias("payment_count"),
            F.count_if(is_on_time & is_fraud()).alias("fraud_count"),
            sum_or_zero(F.when(is_on_time, F.col("amount"))).alias("total_amount"),
            F.max("landed_at").alias("landed_at"),
        )
        # Files may arrive out of order. Batch totals for a closed window are never used again, so
        # any further payments for that window are diverted.
        closed_steps = self.closed.read().select("step", F.lit(True).alias("is_closed"))
        flagged_payments = LookupTable(closed_steps, "step").attach_to(
            payments, "row_id"
        )
        late_payments = flagged_payments.filter(~is_on_time | F.col("is_closed")).drop(
            "is_closed"
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self.tallies.append(batch_totals, token),
            lambda: self.diverted.append(late_payments, token),
        )
        max_landed_at = self.tallies.read().agg(F.max("landed_at")).scalar()
        self._close(_window_close_time() <= max_landed_at)

    def _close(self, is_due: Column) -> None:
        due_totals = self.tallies.read().filter(is_due & F.col("step").isNotNull())
        hourly_totals = due_totals.groupBy("step").agg(
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
        )
        self.closed.append_missing(hourly_totals, key=["step"])


def _window_close_time() -> Column:
    return hours_after_midnight(
        F.lit(EPOCH), F.col("step").cast("long") + 1 + GRACE_HOURS
    )
