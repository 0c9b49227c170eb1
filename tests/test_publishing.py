"""Tests for drafting and publishing reports against a real file system."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tallygate.functions.links import strip_draft_marker, link_to_store_path
from tallygate.plans.lifecycle import read_published_metrics, run_lifecycle
from tallygate.plans.publishing import publish_reports
from tallygate.plans.reading import verify_exports
from tallygate.schemas import (
    APPROVED,
    PUBLISHED,
    READY_FOR_BUSINESS,
    REJECTED,
    REPORT_CANDIDATES,
)
from tallygate.sources import file_store
from tallygate.sources.tables import Table
from tests.building import (
    hours_after_epoch,
    definitions,
    make_df,
    local_path,
    payments,
    reopen_warehouse,
    stopped_at,
)
from tests.comparing import assert_same_rows

HOST = "https://files.example.com"


def _store(warehouse, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = local_path(warehouse.files.folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)


def _read_stored_files(warehouse) -> dict[str, str]:
    return {row.path: row.content.decode() for row in warehouse.files.scan().collect()}


def _seed_report_candidates(spark, warehouse, **links: str) -> None:
    common_fields = {"status": APPROVED, "notify": ["desk@example.com"]}
    rows = (
        {"id": report_id, "report_url": link} | common_fields
        for report_id, link in links.items()
    )
    warehouse.report_candidates.replace(make_df(spark, REPORT_CANDIDATES, *rows))


def _get_statuses(warehouse) -> dict[str, str]:
    return dict(warehouse.report_candidates.read().select("id", "status").collect())


def _approve_drafts(warehouse) -> None:
    registry = warehouse.report_candidates
    registry.replace(registry.read().withColumn("status", F.lit(APPROVED)))


def _assert_manifests_match_files(warehouse) -> None:
    """Assert that each report's current manifest lists exactly its part files and their checksums."""
    files = _read_stored_files(warehouse)
    for report in warehouse.report_candidates.read().collect():
        export_path = report.report_url.partition("/files/")[2]
        manifest = json.loads(
            files[export_path.removesuffix(".csv") + ".manifest.json"]
        )
        part_files = {
            name: text for name, text in files.items() if name.startswith(export_path)
        }
        assert part_files and all(
            name.startswith(f"{export_path}/part-") for name in part_files
        )
        assert manifest["sql"] == report.report_sql
        assert manifest["row_count"] == sum(
            text.count("\n") - 1 for text in part_files.values()
        )
        assert {
            artifact["path"]: artifact["sha256"] for artifact in manifest["artifacts"]
        } == {
            name: hashlib.sha256(text.encode()).hexdigest()
            for name, text in part_files.items()
        }
    assert {row.verdict for row in verify_exports(warehouse).collect()} == {"ok"}


def test_links_resolve_to_final_store_paths(spark):
    cases = {
        "/files/r/x_DRAFT.csv": "r/x.csv",
        " https://example.com:8/files/r/x_DRAFT.csv ": "r/x.csv",
        "store:/files/x_DRAFT.a_DRAFT.csv": "files/x_DRAFT.a.csv",
        "//files/old_DRAFT.d/x.csv": "files/old_DRAFT.d/x.csv",
        "r/x_DRAFT": "r/x_DRAFT",
    }
    paths_df = spark.range(1).select(
        *(strip_draft_marker(link_to_store_path(F.lit(link))) for link in cases)
    )
    assert list(paths_df.first()) == list(cases.values())


def test_retry_after_file_moves_preserves_files_without_duplicate_notifications(
    spark, warehouse
):
    _store(
        warehouse,
        {"a_DRAFT.csv": "new", "a.csv": "old", "b.csv": "final", "c_DRAFT.pdf": "c"},
    )
    _seed_report_candidates(
        spark,
        warehouse,
        replaces="/files/a_DRAFT.csv",
        shares="store:/a_DRAFT.csv",
        final="b.csv",
        second="['gone_DRAFT.csv', 'c_DRAFT.pdf']",
        missing="gone_DRAFT.csv",
    )
    with stopped_at(Table, "replace"):
        publish_reports(warehouse, HOST)
    warehouse = reopen_warehouse(warehouse)
    published_df = publish_reports(warehouse, HOST + "/")
    final_paths = {
        "replaces": "a.csv",
        "shares": "a.csv",
        "final": "b.csv",
        "second": "c.pdf",
    }
    expected_links = [
        (report_id, f"{HOST}/files/{path}") for report_id, path in final_paths.items()
    ]
    assert_same_rows(published_df.select("id", "report_url"), expected_links)

    assert publish_reports(warehouse, HOST).count() == 0
    assert _read_stored_files(warehouse) == {
        "a.csv": "new",
        "b.csv": "final",
        "c.pdf": "c",
    }
    assert _get_statuses(warehouse) == dict.fromkeys(final_paths, PUBLISHED) | {
        "missing": APPROVED
    }
    assert_same_rows(warehouse.outbox.read().select("id", "report_url"), expected_links)


def test_publish_rejects_path_traversal_and_unsafe_directory_moves(spark, warehouse):
    files = {
        "old_DRAFT.d/x.csv": "x",
        "taken_DRAFT.csv": "draft",
        "taken.csv/other.csv": "y",
    }
    _store(warehouse, files | {"../outside_DRAFT.csv": "secret"})
    links = {
        "up": "../outside_DRAFT.csv",
        "folder": "old_DRAFT.d",
        "taken": "taken_DRAFT.csv",
    }
    _seed_report_candidates(spark, warehouse, **links)
    assert publish_reports(warehouse, HOST).count() == 0
    assert _read_stored_files(warehouse) == files
    assert (local_path(warehouse.root) / "outside_DRAFT.csv").exists()
    assert warehouse.failures.read().count() == 3


@pytest.mark.parametrize("steps_before_stop", range(4))
def test_publish_overwrites_directory_in_place_and_writes_success_marker_last(
    spark, warehouse, steps_before_stop
):
    old_files = {"a.csv/_SUCCESS": "", "a.csv/part-0": "old", "a.csv/part-1": "old"}
    draft_files = {
        "a_DRAFT.csv/_SUCCESS": "",
        "a_DRAFT.csv/part-1": "new",
        "a_DRAFT.csv/part-2": "new",
    }
    _store(warehouse, old_files | draft_files)
    _seed_report_candidates(spark, warehouse, folder="a_DRAFT.csv")
    final_dir = local_path(warehouse.files.folder) / "a.csv"
    original_inode = final_dir.stat().st_ino
    steps = iter(range(4))
    with stopped_at(
        file_store, "materialize", when=lambda *_: next(steps) == steps_before_stop
    ):
        publish_reports(warehouse, HOST)
    assert not (final_dir / "_SUCCESS").exists()

    assert publish_reports(warehouse, HOST).count() == 1
    assert _read_stored_files(warehouse) == {
        "a.csv/part-1": "new",
        "a.csv/part-2": "new",
    }
    assert (
        final_dir / "_SUCCESS"
    ).exists() and final_dir.stat().st_ino == original_inode


def test_publishing_requires_sql_and_report_approval(spark, warehouse):
    def make_approver(rejected_name: str):
        status = F.when(F.col("report_name") == rejected_name, REJECTED).otherwise(
            APPROVED
        )
        return lambda pending_df: pending_df.filter(
            "report_name <> 'undecided'"
        ).select("id", status.alias("status"), F.lit("rule").alias("reviewed_by"))

    common_fields = {"dimensions": ["type"], "measures": ["SUM(amount) AS total"]}
    common_fields["notify"] = ["desk@example.com"]
    names = ["good", "bad_sql", "bad_draft", "undecided"]
    definitions_df = definitions(
        spark, *({"report_name": name} | common_fields for name in names)
    )
    run_lifecycle(
        warehouse,
        payments(
            spark, {"type": " A", "amount": 2.0}, {"type": " A", "amount": 3.0}, {}
        ),
        definitions_df,
        sql_approver=make_approver("bad_sql"),
        report_approver=make_approver("bad_draft"),
        base_url=HOST,
    )
    assert_same_rows(
        read_published_metrics(warehouse, definitions_df),
        [
            ("good", " A", "total", 5.0, PUBLISHED),
            ("good", "", "total", None, PUBLISHED),
        ],
    )
    assert_same_rows(warehouse.outbox.read().select("report_name"), [("good",)])
    paths = [path for path in _read_stored_files(warehouse) if ".csv" in path]
    exports = {(path.split("/")[3], "_DRAFT" in path) for path in paths}
    assert exports == {("good", False), ("bad_draft", True)}
