"""Tests for audit and monitoring queries, using small inputs and hand-computed results."""

from tallygate import schemas
from tallygate.analytics.quality import arrival_delay_distribution
from tallygate.operators.audits import (
    find_outdated_reports,
    summarize_recipient_access,
    find_view_name_collisions,
)
from tallygate.operators.authoring import summarize_model_replies
from tallygate.operators.definitions import find_invalid_files
from tallygate.operators.draft_changes import compare_drafts
from tallygate.operators.layers import bronze_to_gold
from tallygate.operators.line_checks import summarize_files
from tallygate.sources.file_store import TableBackedFileStore
from tests.building import (
    hours_after_epoch,
    make_sql_candidates,
    definitions,
    make_df,
    payments,
)
from tests.comparing import assert_same_rows


def test_invalid_files_are_reported_with_reasons(spark):
    # Most of these contents are intentionally invalid.
    reason_by_content = {
        "[]": None,
        ' [{"closing_digest": {}}] ': None,
        " \n": "empty",
        "{}": "not_an_array",
        "[1]": "malformed_array",
        '[{"report_name":"a"}],[]] junk': "malformed_array",
        '[],[{"closing_digest":""}]] junk': "malformed_array",
    }
    uploads = ({"team": text, "content": text} for text in reason_by_content)
    files_df = make_df(spark, schemas.DEFINITION_FILES, *uploads)
    expected = [item for item in reason_by_content.items() if item[1]]
    assert_same_rows(find_invalid_files(files_df).select("team", "reason"), expected)


def test_duplicate_file_is_flagged_but_reordered_file_is_not(spark):
    files = {
        "a": ["amount", "1.5", "x", "", "2"],
        "c": ["amount", "2", "x", "", "1.5"],
        "d": ["amount"],
    }
    rows = (
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in (files | {"b": files["a"]}).items()
        for line_no, line in enumerate(lines, 1)
    )
    assert_same_rows(
        summarize_files(make_df(spark, schemas.DELIVERED_LINES, *rows)),
        [
            ("a", 2, 1, 3.5, None),
            ("b", 2, 1, 3.5, "a"),
            ("c", 2, 1, 3.5, None),
            ("d", 0, 0, None, None),
        ],
    )


def test_reply_summary_normalizes_whitespace_when_counting_distinct_queries(spark):
    # Synthetic model replies.
    replies = [
        {"reply": text}
        for text in ("SELECT 1", "So: SELECT \n1;", "SELECT 2", "No.", "")
    ]
    replies.append({"reply": "SELECT 3", "error_text": "timeout"})
    summary_df = summarize_model_replies(
        make_df(spark, schemas.MODEL_REPLIES, *replies)
    )
    assert_same_rows(summary_df, [(None, 6, 2, 1, 3, 2)])


def test_view_name_collisions_require_distinct_report_names(spark):
    names = ["A-b", "a b", "A-b", "alone", "alone"]
    approved_df = make_sql_candidates(
        spark, *((str(index), name, "x") for index, name in enumerate(names))
    )
    expected = [
        ("vw_a_b", "A-b", 2, hours_after_epoch(2), 1),
        ("vw_a_b", "a b", 1, hours_after_epoch(1), 1),
    ]
    assert_same_rows(find_view_name_collisions(approved_df), expected)


def test_only_active_reports_with_changed_definitions_are_outdated(spark):
    current = {
        "report_name": "r",
        "status": "published",
        "export_format": "csv",
        "notify": [],
    }
    current |= {
        "widget_title": "r",
        "filters": "amount > 0",
        "dashboard": "",
        "certify": False,
    }
    stale = current | {"filters": "", "certify": True}
    rows = [
        current,
        stale,
        stale | {"status": schemas.REJECTED},
        stale | {"report_name": "gone"},
    ]
    rows_with_ids = (row | {"id": str(index)} for index, row in enumerate(rows))
    reports_df = make_df(spark, schemas.REPORT_CANDIDATES, *rows_with_ids)
    definitions_df = definitions(spark, {"report_name": "r", "filters": "amount > 0"})
    assert_same_rows(
        find_outdated_reports(reports_df, definitions_df),
        [("1", "r", "published", "certify,filters")],
    )


def test_recipients_are_deduplicated_per_publication(spark):
    published = {"report_name": "r", "status": schemas.PUBLISHED}
    reports_df = make_df(
        spark,
        schemas.REPORT_CANDIDATES,
        published
        | {
            "notify": [" A@example.com", "a@example.com", " "],
            "published_at": hours_after_epoch(2),
        },
        published
        | {
            "notify": ["a@example.com"],
            "published_at": hours_after_epoch(1),
            "certify": True,
        },
        published | {"notify": ["b@example.com"], "status": schemas.APPROVED},
    )
    assert_same_rows(
        summarize_recipient_access(reports_df),
        [("a@example.com", "r", 2, 1, hours_after_epoch(2))],
    )


def test_arrival_delay_is_measured_from_end_of_event_hour(spark):
    rows = [
        {"step": 0, "type": "A", "landed_at": hours_after_epoch(hour)}
        for hour in (0.5, 24.9, 25, 73)
    ]
    delays_df = arrival_delay_distribution(
        bronze_to_gold(payments(spark, *rows, {"type": "A"}))
    )
    assert_same_rows(
        delays_df, [("A", 0, 2, 0, 0.5), ("A", 1, 1, 0, 0.75), ("A", 3, 1, 0, 1.0)]
    )


def test_records_with_duplicate_keys_are_matched_in_file_order(spark):
    old_file = {"path": "old.csv", "content": b'k,v\na,1\na,2\n"b,c",3\ngone,4\n'}
    new_file = {"path": "new.csv", "content": b'k,v\n\na,1\n"a",2\na,9\nb,c\n'}
    files_df = make_df(spark, schemas.STORED_FILES, old_file, new_file)
    published = {
        "report_name": "r",
        "status": schemas.PUBLISHED,
        "report_url": "old.csv",
    }
    draft = {
        "report_name": "r",
        "status": schemas.READY_FOR_BUSINESS,
        "created_at": hours_after_epoch(5),
    }
    reports_df = make_df(
        spark,
        schemas.REPORT_CANDIDATES,
        published | {"id": "before", "published_at": hours_after_epoch(5)},
        published | {"id": "after", "published_at": hours_after_epoch(6)},
        draft | {"id": "d", "report_url": "['lost.csv', '/files/new.csv']"},
    )
    comparison = compare_drafts(
        reports_df, TableBackedFileStore(files_df), "", key_fields=1
    )
    assert_same_rows(
        comparison.summary, [("d", "r", "/files/new.csv", "before", 2, 2, 1, 1)]
    )
    assert_same_rows(
        comparison.differences.select("old_line", "new_line"),
        [
            ("a,2", '"a",2'),
            (None, "a,9"),
            (None, "b,c"),
            ('"b,c",3', None),
            ("gone,4", None),
        ],
    )
