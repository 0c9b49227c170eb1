"""Tests that untrusted SQL has no side effects and that views and comparisons use only SQL that runs."""

import json

import pytest

from tallygate.operators.equivalence import check_sql_equivalence
from tallygate.operators.layers import bronze_to_gold
from tallygate.operators.previews import preview_pending_sql
from tallygate.operators.report_sql import InvalidReport, ReportSession
from tallygate.operators.reports import compute_reports
from tallygate.plans.reading import fetch_report
from tallygate.schemas import BRONZE, PENDING
from tests.building import hours_after_epoch, make_sql_candidates, definitions, payments
from tests.comparing import assert_same_rows

COUNT_SQL = "SELECT COUNT(*) FROM customer_enriched"


@pytest.fixture
def gold(spark):
    rows = [("A", 0.1), ("A", 0.2), ("B", 7.0), (None, None)]
    return bronze_to_gold(payments(spark, *({"type": t, "amount": a} for t, a in rows)))


def test_string_literal_resembling_sql_injection_is_returned_unchanged(gold):
    literal = "${env:HOME}; DROP TABLE x; reflect(y)"
    assert (
        ReportSession.over(gold).query(f"SELECT '{literal}' -- why not").first()[0]
        == literal
    )


def test_preview_returns_rows_or_error(spark, gold):
    queries = [
        "SELECT id AS n FROM range(50) ORDER BY n DESC",
        "SELECT (SELECT id FROM range(2))",
    ]
    pending_df = make_sql_candidates(
        spark, ("a", "x", queries[0]), ("b", "x", queries[1]), status=PENDING
    )
    succeeded, failed = (
        preview_pending_sql(pending_df, ReportSession.over(gold))
        .orderBy("id")
        .collect()
    )
    assert [json.loads(row)["n"] for row in succeeded.rows] == list(range(49, 29, -1))
    assert failed.rows is None and "SCALAR_SUBQUERY_TOO_MANY_ROWS" in failed.error


def test_sql_comments_do_not_bypass_validation_or_break_valid_definitions(spark, gold):
    # Synthetic SQL injection payloads, used only for this test.
    reflect_call = "reflect('java.lang.Math', 'abs', -7)"
    entries = {
        "hidden_measure": {"measures": ["1 AS a --", f"{reflect_call} AS b"]},
        "hidden_filter": {
            "measures": ["COUNT(*) AS a --"],
            "filters": f"{reflect_call} = '7'",
        },
        "hidden_subquery": {
            "measures": ["COUNT(*) AS a --"],
            "filters": f"(SELECT {reflect_call}) = '7'",
        },
        "remark": {
            "dimensions": ["type"],
            "measures": ["COUNT(*) n"],
            "filters": "amount > 1 --",
        },
        "dated": {"measures": ["COUNT(*) AS n", "MAX(date) AS last_day"]},
    }
    definitions_df = definitions(
        spark, *({"report_name": name} | entry for name, entry in entries.items())
    )
    metrics_df, outcomes_df = compute_reports(gold, definitions_df)
    expected = [
        ("remark", "B", "n", 1.0),
        ("dated", "", "n", 4.0),
        ("dated", "", "last_day", None),
    ]
    assert_same_rows(metrics_df, expected)
    rejected_names = {
        row.report_name for row in outcomes_df.collect() if "Java" in (row.error or "")
    }
    assert rejected_names == {"hidden_measure", "hidden_filter", "hidden_subquery"}


def test_preview_reports_runtime_error_beyond_row_limit(spark):
    steps_df = spark.range(2000, numPartitions=2).selectExpr("int(id) AS step")
    gold_df = bronze_to_gold(steps_df.to(BRONZE))
    sql = "SELECT 1 / (step - 1500) FROM customer_enriched"
    pending_df = make_sql_candidates(spark, ("a", "r", sql), status=PENDING)
    assert (
        "DIVIDE_BY_ZERO"
        in preview_pending_sql(pending_df, ReportSession.over(gold_df)).first().error
    )


def test_fetch_report_returns_all_rows_in_order_or_raises_with_reason(spark, warehouse):
    approved = [
        ("a", "r", "SELECT id FROM range(99) ORDER BY id DESC"),
        ("b", "r", "SELECT 1 / 0"),
    ]
    warehouse.sql_candidates.append(
        make_sql_candidates(spark, *approved, ("c", "broken", "SELECT nothing"))
    )
    warehouse.sql_candidates.append(
        make_sql_candidates(spark, ("d", "waiting", COUNT_SQL), status=PENDING)
    )
    assert [row.id for row in fetch_report(warehouse, "r").result.collect()] == [
        *range(98, -1, -1)
    ]
    for name, reason in (
        ("broken", "UNRESOLVED_COLUMN"),
        ("waiting", "No SQL is approved"),
    ):
        with pytest.raises(InvalidReport, match=reason):
            fetch_report(warehouse, name)


def test_equivalence_compares_columns_by_position_with_tolerance_and_counts_duplicates(
    spark, gold
):
    def build_values_sql(total: str, *rows: str) -> str:
        return f"SELECT * FROM VALUES ('A', {total}), {', '.join(rows)}"

    cases = {
        build_values_sql("0.3", "('B', 7)", "(NULL, NULL)"): "same",
        build_values_sql("0.3000000001D", "(NULL, NULL)", "('B', 7)"): "same",
        build_values_sql("0.300000001D", "('B', 7)", "(NULL, NULL)"): "different",
        build_values_sql("0.3", "('b', 7)", "(NULL, NULL)"): "different",
        build_values_sql("0.3", "('B', 7)", "(NULL, 0)"): "different",
        build_values_sql("0.3", "('B', 7)", "('B', 7)"): "different",
        "SELECT SUM(amount), type FROM customer_enriched GROUP BY type": "different",
        "SELECT type, SUM(amount) AS total FROM customer_enriched GROUP BY type": "same",
        "SELECT type, 1 / 0 FROM customer_enriched": "invalid",
    }
    entry = {
        "report_name": "r",
        "dimensions": ["type"],
        "measures": ["SUM(amount) AS total"],
    }
    pending_df = make_sql_candidates(spark, *((sql, "r", sql) for sql in cases))
    verdicts_df = check_sql_equivalence(
        pending_df, definitions(spark, entry), ReportSession.over(gold)
    )
    assert dict(verdicts_df.select("id", "verdict").collect()) == cases
