"""Workflow audits: throughput, review backlog and consistency checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.dates import to_utc_date, whole_seconds_between
from tallygate.functions.names import view_name
from tallygate.functions.text import is_non_empty
from tallygate.operators.definitions import attach_definitions
from tallygate.operators.ordering import compute_lower_medians
from tallygate.operators.publishing import explode_report_links
from tallygate.operators.reviews import (
    REPORT_REVIEW,
    SQL_REVIEW,
    ReviewStage,
    filter_approved_sql,
    is_complete_candidate,
)
from tallygate.schemas import APPROVED, PENDING, PUBLISHED, READY_FOR_BUSINESS, REJECTED


def approval_funnel(candidates: DataFrame, reports: DataFrame) -> DataFrame:
    """Count the candidates at each stage of the approval funnel, per report name."""
    status = F.col("status")
    report_status = F.when(status == APPROVED, F.col("report_status"))
    stage_conditions = {
        "sql_pending": status == PENDING,
        "sql_approved": status == APPROVED,
        "sql_rejected": status == REJECTED,
        "drafted": report_status.isNotNull(),
        "report_waiting": report_status == READY_FOR_BUSINESS,
        "report_approved": report_status == APPROVED,
        "report_rejected": report_status == REJECTED,
        "published": report_status == PUBLISHED,
    }
    return (
        candidates.join(
            reports.select("id", status.alias("report_status")), "id", "left"
        )
        .groupBy("report_name")
        .agg(
            F.count("*").alias("staged"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in stage_conditions.items()
            ),
        )
    )


def review_backlog(candidates: DataFrame, reports: DataFrame) -> DataFrame:
    """Return opened, closed and waiting counts and the median wait, per review stage and UTC day.

    Reviewed items are excluded if their review time is null or precedes their creation time.
    """
    items = _select_review_items(candidates, SQL_REVIEW).union(
        _select_review_items(reports, REPORT_REVIEW)
    )
    event_days = F.array_compact(
        F.array(to_utc_date(F.col("opened_at")), to_utc_date(F.col("closed_at")))
    )
    daily_counts = (
        items.select("stage", F.posexplode(event_days).alias("event", "day"))
        .groupBy("stage", "day")
        .agg(
            F.count_if(F.col("event") == 0).alias("opened"),
            F.count_if(F.col("event") == 1).alias("closed"),
        )
    )
    wait_times = items.dropna(subset="closed_at").select(
        "stage",
        "id",
        to_utc_date(F.col("closed_at")).alias("day"),
        whole_seconds_between(F.col("opened_at"), F.col("closed_at")).alias("wait"),
    )
    medians = compute_lower_medians(wait_times, ["stage", "day"], "wait", row_key="id")
    cumulative_window = Window.partitionBy("stage").orderBy("day")
    return daily_counts.join(medians, ["stage", "day"], "left").select(
        *daily_counts.columns,
        F.sum(F.col("opened") - F.col("closed"))
        .over(cumulative_window)
        .alias("waiting"),
        F.col("median").alias("median_wait_seconds"),
    )


def audit_registries(candidates: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per id and ``finding`` for each skipped or incomplete workflow step."""
    # Compare SQL by hash to avoid shuffling the full query text.
    candidate_df = candidates.select(
        "id",
        F.col("status").alias("sql_status"),
        F.unhex(F.sha2("generated_sql", 256)).alias("proposed_sql"),
        is_complete_candidate().alias("is_complete"),
    )
    report_df = reports.select(
        "id",
        F.col("status").alias("report_status"),
        F.unhex(F.sha2("report_sql", 256)).alias("drafted_sql"),
        "reviewed_at",
        "published_at",
    )
    sql_status = F.col("sql_status")
    report_status = F.col("report_status")
    is_matched = sql_status.isNotNull() & report_status.isNotNull()
    is_unreviewed = F.col("reviewed_at").isNull() | (
        F.col("reviewed_at") > F.col("published_at")
    )
    rules = {
        "no_sql_candidate": sql_status.isNull(),
        "sql_not_approved": is_matched & (sql_status != APPROVED),
        "sql_differs": is_matched
        & ~F.col("proposed_sql").eqNullSafe(F.col("drafted_sql")),
        "published_unreviewed": (report_status == PUBLISHED) & is_unreviewed,
        "never_drafted": (sql_status == APPROVED)
        & F.col("is_complete")
        & report_status.isNull(),
    }
    findings = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in rules.items()))
    )
    return candidate_df.join(report_df, "id", "full").select(
        "id", F.explode(findings).alias("finding"), sql_status, report_status
    )


def find_view_name_collisions(candidates: DataFrame) -> DataFrame:
    """Find report names whose approved SQL maps to one view, which the newest silently overwrites."""
    name_stats = (
        filter_approved_sql(candidates)
        .groupBy(view_name("report_name").alias("view_name"), "report_name")
        .agg(F.count("*").alias("candidates"), F.max("created_at").alias("newest_at"))
    )
    collision_count = F.count("*").over(Window.partitionBy("view_name")) - 1
    return name_stats.withColumn("rival_names", collision_count).filter(
        F.col("rival_names") > 0
    )


def find_outdated_reports(reports: DataFrame, live_definitions: DataFrame) -> DataFrame:
    """Find active reports that have drifted from their live definition, and the changed settings."""
    settings = (
        "certify",
        "dashboard",
        "export_format",
        "filters",
        "notify",
        "widget_title",
    )
    active_reports = reports.filter(
        F.col("status").isin(READY_FOR_BUSINESS, APPROVED, PUBLISHED)
    ).select("id", "report_name", "status", F.struct(*settings).alias("drafted"))
    changed_settings = (
        F.when(~F.col("drafted")[name].eqNullSafe(F.col(name)), name)
        for name in settings
    )
    return (
        attach_definitions(active_reports, live_definitions)
        .filter(F.col("definition").isNotNull())
        .select(
            "id",
            "report_name",
            "status",
            F.concat_ws(",", *changed_settings).alias("settings"),
        )
        .filter(is_non_empty("settings"))
    )


def summarize_recipient_access(reports: DataFrame) -> DataFrame:
    """Return publication counts and the latest publication time per recipient and report name."""
    addresses = F.array_distinct(
        F.transform("notify", lambda address: F.lower(F.trim(address)))
    )
    return (
        reports.filter(F.col("status") == PUBLISHED)
        .withColumn("recipient", F.explode(addresses))
        .filter(is_non_empty("recipient"))
        .groupBy("recipient", "report_name")
        .agg(
            F.count("*").alias("publications"),
            F.count_if(~F.col("certify").eqNullSafe(True)).alias("uncertified"),
            F.max("published_at").alias("last_published_at"),
        )
    )


def find_orphan_files(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Find stored files that no report references, and report links to missing files."""
    linked_paths = (
        explode_report_links(reports)
        .select("id", "path")
        .distinct()
        .groupBy("path")
        .agg(F.count("*").alias("report_count"))
    )
    stored_files = files.select(
        "path",
        F.octet_length("content").cast("long").alias("size_bytes"),
        "modified_at",
    )
    problem = F.when(F.col("report_count").isNull(), "orphan").when(
        F.col("size_bytes").isNull(), "dead_link"
    )
    return (
        linked_paths.join(stored_files, "path", "full")
        .filter(problem.isNotNull())
        .select(
            "path",
            problem.alias("problem"),
            F.coalesce("report_count", F.lit(0)).alias("report_count"),
            "size_bytes",
            "modified_at",
        )
    )


def _select_review_items(registry: DataFrame, stage: ReviewStage) -> DataFrame:
    valid_df = registry.filter(
        stage.is_waiting() | (F.col("reviewed_at") >= F.col("created_at"))
    )
    return valid_df.select(
        F.lit(stage.name).alias("stage"),
        "id",
        F.col("created_at").alias("opened_at"),
        F.when(~stage.is_waiting(), F.col("reviewed_at")).alias("closed_at"),
    )
