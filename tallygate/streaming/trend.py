"""Incrementally update daily metrics per account type as payments arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.measures import fraud_count, payment_count
from tallygate.operators.layers import bronze_to_gold
from tallygate.runtime.sessions import create_child_session
from tallygate.schemas import BRONZE, DATE, DOUBLE, LONG, STRING, build_schema
from tallygate.sources.tables import Table
from tallygate.sources.warehouse import Warehouse
from tallygate.streaming.runner import process_available_batches, read_parquet_stream

# Only partial aggregates per day and type reach the state store, and each partition adds files.
_STATE_PARTITIONS = "4"
_GROUP_COLUMNS = ("date", "accounttype")
_TREND_SCHEMA = build_schema(
    date=DATE,
    accounttype=STRING,
    payment_count=LONG,
    fraud_count=LONG,
    avg_amount=DOUBLE,
)


def update_daily_trend(warehouse: Warehouse, folder: str) -> Table:
    """Upsert the groups changed by new payments into the report table and return the table.

    There is no watermark: a late payment updates its own day, and the state is one row per group.
    """
    trend = warehouse.report_table("daily_trend", _TREND_SCHEMA)
    metric_columns = [
        name for name in _TREND_SCHEMA.names if name not in _GROUP_COLUMNS
    ]

    def process_batch(updates: DataFrame, _token: str) -> None:
        # Metrics are cumulative, so the row with the highest payment count is the latest.
        latest_metrics = F.max_by(F.struct(*metric_columns), "payment_count").alias(
            "figures"
        )
        merged = (
            trend.read().union(updates).groupBy(*_GROUP_COLUMNS).agg(latest_metrics)
        )
        trend.replace(merged.select(*_GROUP_COLUMNS, "figures.*"))

    session = create_child_session(
        warehouse.spark, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
    )
    totals = (
        bronze_to_gold(read_parquet_stream(session, folder, BRONZE))
        .groupBy(*_GROUP_COLUMNS)
        .agg(payment_count(), fraud_count(), F.avg("amount").alias("avg_amount"))
    )
    process_available_batches(warehouse, "trend", totals, process_batch)
    return trend
