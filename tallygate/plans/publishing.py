"""Publish approved report drafts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import resolve_run_time
from tallygate.functions.links import link_to_store_path
from tallygate.operators.manifests import finalize_manifest_lines
from tallygate.operators.publishing import (
    get_first_promoted_links,
    mark_published,
    build_notifications,
    plan_file_moves,
)
from tallygate.runtime.dispatch import run_concurrently
from tallygate.runtime.scratch import materialize
from tallygate.sources.warehouse import Warehouse


def publish_reports(
    warehouse: Warehouse,
    base_url: str,
    *,
    default_recipient: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Promote approved drafts, queue notifications and return the newly published reports.

    A report with at least one promoted file is marked published; the rest stay approved. The
    registry is written last and every earlier step is idempotent, so retrying an interrupted run
    neither loses files nor duplicates notifications.
    """
    now = resolve_run_time(now)
    registry = warehouse.report_candidates
    reports = registry.read()
    moves = promote_drafts(warehouse, base_url)
    links = materialize(
        get_first_promoted_links(moves.filter(F.col("error").isNull())), "links"
    )
    published = mark_published(reports.join(links, "id", "left_semi"), links, now)
    manifest_failures, _ = run_concurrently(
        warehouse.spark,
        lambda: _write_final_manifests(warehouse, published),
        lambda: queue_notifications(warehouse, published, default_recipient),
    )
    failures = manifest_failures.union(moves.select("src", "error"))
    warehouse.record_failures("publish_reports", failures, "path", now)
    registry.replace(mark_published(reports, links, now))
    return published


def promote_drafts(warehouse: Warehouse, base_url: str) -> DataFrame:
    """Move approved report files to their final paths and return each move with its ``error``."""
    moves = plan_file_moves(warehouse.report_candidates.read(), base_url)
    return moves.join(warehouse.files.move(moves), "dst", "left")


def queue_notifications(
    warehouse: Warehouse, reports: DataFrame, default_recipient: str | None = None
) -> None:
    """Add a notification to the outbox for each publication that lacks one. Nothing is sent."""
    notifications = build_notifications(reports, default_recipient)
    warehouse.outbox.append_missing(notifications, key=["id", "report_url"])


def _write_final_manifests(warehouse: Warehouse, published: DataFrame) -> DataFrame:
    """Write the final manifests and return the failed writes.

    The draft manifests are retained as a record of what was approved.
    """
    store = warehouse.files
    paths = published.select(
        link_to_store_path(F.col("draft_manifest_path")).alias("path")
    )
    return store.write_lines(
        finalize_manifest_lines(store.read_lines(store.parts(paths)))
    )
