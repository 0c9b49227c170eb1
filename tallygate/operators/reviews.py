"""Build review queues and apply decisions for the SQL and report review stages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.sql_text import normalize_whitespace
from tallygate.functions.text import is_non_empty, default_if_empty
from tallygate.operators.ordering import as_of_join, add_row_numbers
from tallygate.schemas import (
    APPROVED,
    PENDING,
    READY_FOR_BUSINESS,
    REJECTED,
    REPORT_STAGE,
    SQL_STAGE,
)

DEFAULT_APPROVER = "approver"


@dataclass(frozen=True)
class ReviewStage:
    """A review stage, with the status of its pending rows and the columns a decision updates."""

    name: str
    waiting_status: str
    records: tuple[str, ...]

    def is_waiting(self) -> Column:
        return F.col("status") == self.waiting_status


SQL_REVIEW = ReviewStage(SQL_STAGE, PENDING, ("status", "reviewed_at"))
REPORT_REVIEW = ReviewStage(
    REPORT_STAGE, READY_FOR_BUSINESS, ("status", "reviewed_at", "reviewed_by")
)


def is_complete_candidate() -> Column:
    """Return a predicate for candidates that have both a report name and SQL text."""
    return is_non_empty("report_name") & is_non_empty("generated_sql")


def filter_approved_sql(candidates_df: DataFrame) -> DataFrame:
    """Return the approved, complete candidates, which are eligible to become views and drafts."""
    return candidates_df.filter(
        (F.col("status") == APPROVED) & is_complete_candidate()
    ).select("id", "report_name", "generated_sql", "created_by", "created_at")


def filter_approved_reports(reports_df: DataFrame) -> DataFrame:
    """Return the approved reports that have a link, which are eligible for publishing."""
    return reports_df.filter((F.col("status") == APPROVED) & is_non_empty("report_url"))


def pending_sql_queue(candidates_df: DataFrame) -> DataFrame:
    """Return the SQL candidates pending review, numbered oldest first."""
    pending_df = candidates_df.filter(SQL_REVIEW.is_waiting()).select(
        "id", "report_name", "prompt", "generated_sql", "status", "notes", "created_at"
    )
    return _add_queue_position(pending_df, "created_at")


def build_report_review_queue(reports_df: DataFrame) -> DataFrame:
    """Return the drafts pending review, numbered so that previously published ones come last."""
    pending_df = reports_df.filter(REPORT_REVIEW.is_waiting()).select(
        "id",
        "report_name",
        "view_name",
        "filters",
        "report_owner",
        "status",
        "export_format",
        F.col("report_url").alias("draft_paths"),
        "published_at",
    )
    return _add_queue_position(pending_df, "published_at")


def resolve_effective_decisions(decisions_df: DataFrame) -> DataFrame:
    """Return the effective ``decision`` per ``stage`` and ``id``, from batch or streaming input.

    The earliest approval or rejection applies. Ties prefer rejection, then the smallest reviewer name.
    """
    decision = F.struct(
        F.col("decided_at").alias("reviewed_at"),
        (F.col("status") == APPROVED).alias("approves"),
        default_if_empty("reviewed_by", DEFAULT_APPROVER).alias("reviewed_by"),
        "status",
    )
    valid_df = decisions_df.filter(F.col("status").isin(APPROVED, REJECTED))
    return valid_df.groupBy("stage", "id").agg(F.min(decision).alias("decision"))


def apply_decisions(
    registry_df: DataFrame,
    effective_decisions_df: DataFrame,
    stage: ReviewStage,
    *,
    overrule: bool = False
) -> DataFrame:
    """Return the full registry with the stage's effective decisions applied.

    Only pending rows are updated, unless ``overrule`` is set to override earlier decisions. There
    can be a decision for every row, so the decisions are never broadcast.
    """
    stage_decisions_df = (
        effective_decisions_df.filter(F.col("stage") == stage.name)
        .select("id", "decision")
        .hint("merge")
    )
    decision = F.col("decision")
    should_update = (
        decision.isNotNull() if overrule else decision.isNotNull() & stage.is_waiting()
    )
    updates = {
        name: F.when(should_update, decision[name]).otherwise(F.col(name))
        for name in stage.records
    }
    return (
        registry_df.join(stage_decisions_df, "id", "left")
        .withColumns(updates)
        .select(*registry_df.columns)
    )


def sql_drift(candidates_df: DataFrame) -> DataFrame:
    """Compare each pending query with its report's latest approved query as of staging time.

    Queries are compared by a hash of their whitespace-normalized text to avoid shuffling the text.
    """
    digest = F.unhex(F.sha2(normalize_whitespace("generated_sql"), 256)).alias("digest")

    def select_by_status(status: str, time_col: str) -> DataFrame:
        filtered_df = candidates_df.filter(
            is_complete_candidate() & (F.col("status") == status)
        )
        return filtered_df.select(
            "id", "report_name", F.col(time_col).alias("time"), digest
        )

    matched_df = as_of_join(
        select_by_status(PENDING, "created_at"),
        select_by_status(APPROVED, "reviewed_at"),
        on="report_name",
        at="time",
        row_key="id",
    )
    drift_status = (
        F.when(F.col("match").isNull(), "first")
        .when(F.col("match.digest") == F.col("digest"), "same")
        .otherwise("changed")
    )
    return matched_df.select(
        "id",
        "report_name",
        F.col("match.id").alias("approved_id"),
        drift_status.alias("verdict"),
    )


def _add_queue_position(pending_df: DataFrame, order_col: str) -> DataFrame:
    numbered_df = add_row_numbers(pending_df, [], [order_col, "id"])
    return numbered_df.select(
        F.col("position").alias("queue_position"), *pending_df.columns
    )
