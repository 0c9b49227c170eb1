"""Incrementally update both registries from duplicated, out-of-order review decisions.

The first decision for a registry triggers hash bucketing by id. After that, each batch reads and
writes only the buckets that contain its ids, in both the registry and the decision log.

The registry, log and batch can all be large, so sort-merge joins are hinted. Otherwise Spark
estimates their size from a fraction of the compressed file size and broadcasts ids that take many
times as much memory.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.operators.reviews import (
    REPORT_REVIEW,
    SQL_REVIEW,
    ReviewStage,
    apply_decisions,
    resolve_effective_decisions,
)
from tallygate.runtime.dispatch import map_concurrently
from tallygate.schemas import (
    APPROVED,
    INT,
    REJECTED,
    REVIEW_DECISIONS,
    TIMESTAMP,
    build_schema,
)
from tallygate.sources.table_versions import HashBucketSpec
from tallygate.sources.tables import Table
from tallygate.sources.warehouse import Warehouse
from tallygate.streaming.runner import process_available_batches, read_parquet_stream

MIN_BUCKETS = 16
ROWS_PER_BUCKET = 250_000

# A review applies to a single draft: a redrafted report has a new ``created_at``.
_REVIEW_KEY_COLUMNS = ["id", "created_at"]
_DECISION_LOG_SCHEMA = build_schema(*REVIEW_DECISIONS, created_at=TIMESTAMP, bucket=INT)


def apply_new_decisions(warehouse: Warehouse, folder: str) -> None:
    """Merge newly arrived decisions into both registries.

    The earliest decision takes precedence even if it arrives last. Decisions on pending rows are
    therefore logged, and an earlier decision can override a logged row until it is published. Rows
    that were decided outside this stream never change.
    """
    registries = {
        SQL_REVIEW: warehouse.sql_candidates,
        REPORT_REVIEW: warehouse.report_candidates,
    }
    merge_tasks = [
        partial(
            _merge_decisions, stage, registry, _get_decision_log_table(warehouse, stage)
        )
        for stage, registry in registries.items()
    ]

    def process_batch(decisions: DataFrame, token: str) -> None:
        map_concurrently(
            warehouse.spark, lambda merge: merge(decisions, token), merge_tasks
        )

    process_available_batches(
        warehouse,
        "decisions",
        read_parquet_stream(warehouse.spark, folder, REVIEW_DECISIONS),
        process_batch,
    )


def _merge_decisions(
    stage: ReviewStage, registry: Table, log: Table, decisions: DataFrame, token: str
) -> None:
    is_decided = F.col("status").isin(APPROVED, REJECTED)
    decisions = decisions.filter((F.col("stage") == stage.name) & is_decided)
    if decisions.isEmpty():
        return
    bucket = _get_buckets(registry).number()
    (affected_buckets,) = decisions.agg(F.collect_set(bucket)).first()

    registry_rows = registry.read(affected_buckets)
    logged_decisions = log.read(affected_buckets).hint("merge")
    decided_by_stream = registry_rows.filter(is_decided).join(
        logged_decisions, _REVIEW_KEY_COLUMNS, "left_semi"
    )
    review_keys = (
        registry_rows.filter(stage.is_waiting())
        .select(*_REVIEW_KEY_COLUMNS)
        .union(decided_by_stream.select(*_REVIEW_KEY_COLUMNS))
    )
    log.append(
        review_keys.join(decisions.hint("merge"), "id").withColumn("bucket", bucket),
        token,
    )

    updatable_rows = registry_rows.filter(stage.is_waiting() | is_decided).hint("merge")
    effective_decisions = resolve_effective_decisions(
        log.read(affected_buckets).join(
            updatable_rows, _REVIEW_KEY_COLUMNS, "left_semi"
        )
    )
    updated_rows = apply_decisions(
        registry_rows, effective_decisions, stage, overrule=True
    )
    registry.replace_partitions(updated_rows, affected_buckets, token)


def _get_decision_log_table(warehouse: Warehouse, stage: ReviewStage) -> Table:
    return warehouse.report_table(
        f"{stage.name}_decisions", _DECISION_LOG_SCHEMA, partition_by="bucket"
    )


def _get_buckets(registry: Table) -> HashBucketSpec:
    if registry.version.buckets is None:
        num_buckets = max(MIN_BUCKETS, registry.read().count() // ROWS_PER_BUCKET)
        registry.replace(registry.read(), HashBucketSpec("id", num_buckets))
    return registry.version.buckets
