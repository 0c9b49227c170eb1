"""Tests that drafts sharing a published baseline are each compared with the full file."""

import pytest

from tallygate.operators import lookups
from tallygate.operators.draft_changes import compare_drafts
from tallygate.sources.file_store import TableBackedFileStore
from tests.comparing import assert_same_rows

DRAFTS, RECORDS = 30, 200


@pytest.mark.parametrize("broadcast_bytes", [0, lookups.MAX_BROADCAST_BYTES])
def test_compares_many_drafts_with_shared_baseline(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # Version 0 is the baseline. Draft n drops its first n records, updates its last and appends n.
    versions_df = spark.range(DRAFTS + 1).toDF("n")
    reports_df = versions_df.selectExpr(
        "string(n) AS id",
        "'daily' AS report_name",
        "IF(n = 0, 'published', 'ready_for_business') AS status",
        "concat(n, '.csv') AS report_url",
        "timestamp_seconds(n) AS created_at",
        "timestamp_seconds(0) AS published_at",
    )
    record_expr = f"key -> concat(key, ',', IF(key = {RECORDS}, n, 0))"
    content_expr = f"concat_ws(char(10), 'key,value', transform(sequence(n + 1, n + {RECORDS}), {record_expr}))"
    files_df = versions_df.selectExpr(
        "concat(n, '.csv') AS path", f"binary({content_expr}) AS content"
    )

    summary_df = compare_drafts(
        reports_df, TableBackedFileStore(files_df), "https://example.com", 1
    ).summary
    assert_same_rows(
        summary_df.select(
            "id", "rows_added", "rows_removed", "rows_changed", "rows_same"
        ),
        [(str(n), n, n, 1, RECORDS - n - 1) for n in range(1, DRAFTS + 1)],
    )
