"""Fetch reports, review drafts and verify exports. Only logs and draft diffs are written."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import resolve_run_time
from tallygate.operators.draft_changes import compare_drafts
from tallygate.operators.manifests import MANIFEST_SUFFIX, verify_manifests
from tallygate.operators.report_sql import InvalidReport
from tallygate.operators.reviews import filter_approved_sql
from tallygate.operators.rivals import choose_newest
from tallygate.plans.views import report_session
from tallygate.runtime.dispatch import create_local_dataframe
from tallygate.schemas import STRING, build_schema
from tallygate.sources.file_store import TableBackedFileStore
from tallygate.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """The full query ``result`` of candidate ``id``, with its schema and ordering preserved."""

    id: str
    sql: str
    result: DataFrame


def fetch_report(warehouse: Warehouse, name: str) -> Report:
    """Return the report with this exact name, or raise ``InvalidReport`` with the reason."""
    reports, errors = fetch_reports(warehouse, [name])
    if name not in reports:
        raise InvalidReport(
            errors.get(name, f"No SQL is approved for a report named {name!r}")
        )
    return reports[name]


def fetch_reports(
    warehouse: Warehouse,
    names: Collection[str] | None = None,
    now: datetime | None = None,
) -> tuple[dict[str, Report], dict[str, str]]:
    """Return the requested reports (default: all) and the errors of failed ones, keyed by name.

    Each report uses its latest approved candidate whose query runs to completion. Errors are also
    written to the failure log.
    """
    approved = filter_approved_sql(warehouse.sql_candidates.read())
    if names is not None:
        approved = approved.filter(F.col("report_name").isin(list(names)))
    selection = choose_newest(report_session(warehouse), approved, "report_name")
    reports = {
        row.report_name: Report(
            row.id, row.generated_sql, selection.results[row.generated_sql]
        )
        for row in selection.winners
    }
    latest_errors = {row.report_name: error for row, error in selection.failed}
    errors = {
        name: error for name, error in latest_errors.items() if name not in reports
    }
    if errors:
        failures = create_local_dataframe(
            warehouse.spark, errors.items(), build_schema(name=STRING, error=STRING)
        )
        warehouse.record_failures(
            "fetch_reports", failures, "name", resolve_run_time(now)
        )
    return reports, errors


def review_drafts(
    warehouse: Warehouse,
    base_url: str,
    key_fields: int,
    files: TableBackedFileStore | None = None,
) -> DataFrame:
    """Return each pending draft's link and how many records differ from its last publication.

    Overwrites the ``draft_differences`` table with the differing records. Reads from the
    warehouse's file store unless an archive is passed as ``files``.
    """
    reports = warehouse.report_candidates.read()
    comparison = compare_drafts(reports, files or warehouse.files, base_url, key_fields)
    warehouse.draft_differences.replace(comparison.differences)
    return comparison.summary


def verify_exports(warehouse: Warehouse) -> DataFrame:
    """Verify every stored export part against its manifest, using manifest paths as IDs."""
    manifests = warehouse.files.scan(f"*{MANIFEST_SUFFIX}").withColumnRenamed(
        "path", "manifest_id"
    )
    return verify_manifests(manifests, warehouse.files, in_parts=True)
