"""Sessionize payments by sender account to detect bursts.

Without a watermark, ``session_window`` can only emit its entire state, and an arbitrarily late
payment may merge two sessions. Sessions are therefore stored in a table. Each partition value
encodes the week its sessions end in, how many weeks earlier they may start, and their account
bucket. A batch reads only the partitions that can overlap its time range and rewrites only those
that change.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.dates import step_to_week
from tallygate.functions.measures import fraud_count, payment_count, sum_or_zero
from tallygate.runtime.scratch import materialize_with_aggregates
from tallygate.schemas import BRONZE, DOUBLE, INT, LONG, STRING, build_schema
from tallygate.sources.tables import Table
from tallygate.sources.warehouse import Warehouse
from tallygate.streaming.runner import process_available_batches, read_parquet_stream

MAX_GAP_HOURS = 3
MIN_BURST_PAYMENTS = 3
# Part of the partition layout: changing this requires rebuilding the table.
ACCOUNT_BUCKETS = 8

_METRIC_COLUMNS = ("payment_count", "total_amount", "fraud_count")
_SESSIONS_SCHEMA = build_schema(
    account=STRING,
    first_step=INT,
    last_step=INT,
    payment_count=LONG,
    total_amount=DOUBLE,
    fraud_count=LONG,
    part=STRING,
)


def update_sessions(warehouse: Warehouse, folder: str) -> Table:
    """Merge new payments into the sender sessions table and return the table."""
    sessions = warehouse.restricted_table(
        "sender_sessions", _SESSIONS_SCHEMA, partition_by="part"
    )
    payments = read_parquet_stream(warehouse.spark, folder, BRONZE).dropna(
        subset=["nameorig", "step"]
    )
    process_available_batches(
        warehouse,
        "sessions",
        payments,
        lambda batch, token: _merge_sessions(sessions, batch, token),
    )
    return sessions


def filter_burst_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions with at least ``MIN_BURST_PAYMENTS`` payments."""
    return sessions.filter(F.col("payment_count") >= MIN_BURST_PAYMENTS).drop("part")


def _merge_sessions(sessions: Table, payments: DataFrame, token: str) -> None:
    if sessions.is_staged(token):
        sessions.commit(token)
        return
    step = F.col("first_step").cast("long")
    gap_bounds = {"before": step - MAX_GAP_HOURS, "after": step + MAX_GAP_HOURS}
    week_bucket_aggs = {
        name: F.collect_set(F.array(step_to_week(gap_bounds[name]), _account_bucket()))
        for name in gap_bounds
    }
    hourly_sessions, stats = materialize_with_aggregates(
        _build_hourly_sessions(payments), "hours", **week_bucket_aggs
    )
    week_buckets = {tuple(pair) for name in gap_bounds for pair in stats[name]}
    if not week_buckets:
        return

    candidate_partitions = [
        partition
        for partition in sessions.partition_values()
        if _partition_overlaps(partition, week_buckets)
    ]
    candidate_sessions = sessions.read(candidate_partitions).join(
        hourly_sessions, "account", "semi"
    )
    segments, stats = materialize_with_aggregates(
        _get_changed_session_segments(candidate_sessions, hourly_sessions),
        "pieces",
        left=F.collect_set("part"),
    )
    merged = segments.groupBy("account", "session").agg(
        F.min("first_step").alias("first_step"),
        F.max("last_step").alias("last_step"),
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
    )
    merged, merged_stats = materialize_with_aggregates(
        merged.drop("session").withColumn("part", _session_partition()),
        "merged",
        entered=F.collect_set("part"),
    )
    changed_partitions = {*stats["left"], *merged_stats["entered"]}
    unchanged_sessions = sessions.read(changed_partitions).join(
        segments, ["account", "first_step"], "anti"
    )
    sessions.replace_partitions(
        unchanged_sessions.unionByName(merged), changed_partitions, token
    )


def _account_bucket() -> Column:
    return F.pmod(F.xxhash64("account"), F.lit(ACCOUNT_BUCKETS))


def _session_partition() -> Column:
    """Return a session's partition value, with lookback weeks rounded up to 0, 1, 3, 7, etc."""
    first_week = step_to_week(F.col("first_step"))
    last_week = step_to_week(F.col("last_step"))
    lookback_weeks = (
        F.pow(F.lit(2), F.length(F.ltrim(F.bin(last_week - first_week), F.lit("0"))))
        - 1
    )
    return F.format_string(
        "w%d_%d_%d", last_week, lookback_weeks.cast("long"), _account_bucket()
    )


def _partition_overlaps(partition: str, week_buckets: set[tuple[int, int]]) -> bool:
    """Return whether the partition may contain a session in any of the (week, bucket) pairs."""
    last_week, lookback_weeks, partition_bucket = map(
        int, partition.removeprefix("w").split("_")
    )
    return any(
        bucket == partition_bucket and last_week - lookback_weeks <= week <= last_week
        for week, bucket in week_buckets
    )


def _build_hourly_sessions(payments: DataFrame) -> DataFrame:
    """Pre-aggregate to one session per sender and hour, bounding the row count for hot senders."""
    return (
        payments.groupBy(
            F.col("nameorig").alias("account"), F.col("step").alias("first_step")
        )
        .agg(
            payment_count(), sum_or_zero("amount").alias("total_amount"), fraud_count()
        )
        .withColumn("last_step", F.col("first_step"))
    )


def _get_changed_session_segments(
    stored_sessions: DataFrame, hourly_sessions: DataFrame
) -> DataFrame:
    """Assign ``session`` numbers to stored and new segments, keeping sessions with new data."""
    segments = stored_sessions.withColumn("is_new", F.lit(False)).unionByName(
        hourly_sessions.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    account_window = Window.partitionBy("account").orderBy("first_step", "is_new")
    max_previous_step = F.max("last_step").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = F.col("first_step").cast("long") - max_previous_step > MAX_GAP_HOURS
    return (
        segments.withColumn("after_gap", is_after_gap)
        .withColumn("session", F.count_if("after_gap").over(account_window))
        .withColumn(
            "has_news", F.max("is_new").over(Window.partitionBy("account", "session"))
        )
        .filter("has_news")
        .select(*_SESSIONS_SCHEMA.names, "session")
    )
