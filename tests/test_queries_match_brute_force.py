"""Compare workflow queries that have no static SQL equivalent with pure-Python reference implementations."""

import json
import re
import uuid
from numbers import Number

from tallygate.queries import definitions, exports, reports, reviews, streams
from tallygate.queries.inputs import RUN_TIME, RUN_USER
from tallygate.schemas import DEFINITION, GOLD, PAYMENT_KEY_COLUMNS
from tests import brute_force as plain
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb


def _get_expected_preview(result: plain.Answer | None) -> tuple:
    if result is None:
        return False, None, None
    return True, ",".join(result.columns), min(len(result.rows), 20)


def test_metadata_report(spark, data_dir):
    expected = [
        row
        for name in plain.get_active_definitions(data_dir)
        for row in plain.compute_report_measures(data_dir, name, "<null>")
    ]
    assert expected
    assert_same_rows(reports.metadata_report(spark, data_dir), expected)


def test_run_report_sql(spark, data_dir):
    approved_rows = sorted(
        plain.get_rows_with_status(data_dir, "sql_candidates", "APPROVED"),
        key=lambda r: r["id"],
    )
    first_id_by_sql = {
        row["generated_sql"]: row["id"]
        for row in reversed(approved_rows)
        if row["generated_sql"]
    }
    expected = []
    for sql, first_id in first_id_by_sql.items():
        result = plain.answer(data_dir, sql)
        if result is None:
            expected.append((first_id, 0, None, None, None, None))
            continue
        for col_index, name in enumerate(result.columns):
            values = [
                row[col_index] for row in result.rows if row[col_index] is not None
            ]
            total = (
                float(sum(values)) if values and isinstance(values[0], Number) else None
            )
            expected.append(
                (first_id, col_index + 1, name, len(result.rows), len(values), total)
            )
    assert_same_rows(reports.run_report_sql(spark, data_dir), expected)


def test_fetch_report_results(spark, data_dir):
    latest_by_report = {
        row["report_name"]: (row["id"], result)
        for row in plain.get_approved_candidates(data_dir)
        if (result := plain.answer(data_dir, row["generated_sql"]))
    }

    def to_numeric_and_text(value) -> tuple:
        if isinstance(value, Number):
            return float(value), None
        return None, None if value is None else str(value)

    expected = []
    for name, (candidate_id, result) in latest_by_report.items():
        rows = sorted(
            result.rows, key=lambda row: [(value is not None, value) for value in row]
        )
        for row_no, row in [*enumerate(rows, 1)] or [(0, [None] * len(result.columns))]:
            for position, (column, value) in enumerate(
                zip(result.columns, row, strict=True), 1
            ):
                expected.append(
                    (
                        name,
                        candidate_id,
                        row_no,
                        position,
                        column,
                        *to_numeric_and_text(value),
                    )
                )
    assert_same_rows(reports.fetch_report_results(spark, data_dir), expected)


def test_preview_sql(spark, data_dir):
    expected = [
        (
            row["id"],
            *_get_expected_preview(plain.answer(data_dir, row["generated_sql"])),
        )
        for row in plain.get_rows_with_status(data_dir, "sql_candidates", "PENDING")
    ]
    assert_same_rows(reviews.preview_sql(spark, data_dir), expected)


def test_preview_view(spark, data_dir):
    results_by_view = {
        row["view_name"]: result
        for row in plain.sort_by_created_at(
            plain.rows_of(data_dir, "report_candidates")
        )
        if plain.is_simple_identifier(row["view_name"])
        and (result := plain.answer(data_dir, row["report_sql"]))
    }
    expected = [
        (
            row["id"],
            row["view_name"],
            *_get_expected_preview(results_by_view.get(row["view_name"])),
        )
        for row in plain.get_rows_with_status(
            data_dir, "report_candidates", "ready_for_business"
        )
    ]
    assert_same_rows(reviews.preview_view(spark, data_dir), expected)


def test_sql_matches_definition(spark, data_dir):
    def get_expected_verdict(row: dict) -> str:
        definition = plain.get_active_definitions(data_dir).get(row["report_name"], {})
        template_result = plain.answer(data_dir, plain.build_template_sql(definition))
        candidate_result = plain.answer(data_dir, row["generated_sql"])
        if template_result is None or candidate_result is None:
            return "invalid" if template_result else "no_template"
        try:
            assert len(candidate_result.columns) == len(template_result.columns)
            assert_same_rows(candidate_result.rows, template_result.rows)
        except AssertionError:
            return "different"
        return "same"

    pending_rows = plain.get_rows_with_status(data_dir, "sql_candidates", "PENDING")
    expected = [
        (row["id"], row["report_name"], get_expected_verdict(row))
        for row in pending_rows
    ]
    assert_same_rows(reviews.sql_matches_definition(spark, data_dir), expected)


def test_export_plan(spark, data_dir):
    expected = []
    for row in plain.get_approved_candidates(data_dir):
        slug = plain.slugify(row["report_name"])
        requested_format = plain.export_format(data_dir, row["report_name"])
        for pos, file_format in enumerate(
            ["csv", "xlsx", "pdf"] if requested_format == "all" else [requested_format]
        ):
            action = "write" if file_format == "csv" else "skipped"
            plan_fields = (
                action,
                f"kyc/reports/20200501/{slug}",
                f"{slug}_HEX_DRAFT.{file_format}",
            )
            plan_fields = (
                plan_fields
                if plain.is_simple_identifier(slug)
                else ("refused", None, None)
            )
            expected.append((row["id"], pos, file_format, *plan_fields))

    plan_rows = exports.export_plan(spark, data_dir).collect()
    hex_pattern = re.compile("[0-9a-f]{8}(?=_DRAFT)")
    masked_rows = (
        (*row[:-1], row.file_name and hex_pattern.sub("HEX", row.file_name))
        for row in plan_rows
    )
    assert_same_rows(masked_rows, expected)
    file_rows = [row for row in plan_rows if row.file_name]
    assert len({row.file_name for row in file_rows}) == len(file_rows)
    id_suffix_pairs = {
        (row.id, hex_pattern.search(row.file_name)[0]) for row in file_rows
    }
    assert len(id_suffix_pairs) == len({row.id for row in file_rows})


def test_fallback_sql(spark, data_dir):
    expected = []
    entries = connect_duckdb(data_dir).sql(definitions.DEFINITIONS_SCAN_SQL).fetchall()
    for file_id, pos, *fields in entries:
        entry = dict(zip(DEFINITION.names, fields, strict=True))
        if entry["report_name"]:
            prompt = entry["natural_language"] or "Generate report"
            expected.append(
                (
                    file_id,
                    pos,
                    entry["report_name"],
                    prompt,
                    plain.build_template_sql(entry),
                )
            )
    compiled_df = definitions.fallback_sql(spark, data_dir)
    assert_same_rows(compiled_df.drop("full_prompt"), expected)
    columns = [f"{field.name} {field.dataType.simpleString()}" for field in GOLD]
    for row in compiled_df.collect():
        assert all(
            part in row.full_prompt
            for part in [row.prompt, "customer_enriched", *columns]
        )


def test_generate_sql_candidates(spark, data_dir):
    extracted_rows = (
        connect_duckdb(data_dir).sql(definitions.EXTRACT_SQL_SQL).fetchall()
    )
    sql_by_reply_id = {reply_id: sql for reply_id, _, sql in extracted_rows}
    replies = plain.rows_of(data_dir, "model_replies")
    replies = sorted(
        replies, key=lambda reply: (reply["requested_at"], reply["reply_id"])
    )
    latest_sql_by_report = {
        reply["report_name"]: sql_by_reply_id[reply["reply_id"]] for reply in replies
    }
    expected = [
        (
            name,
            entry["natural_language"] or "Generate report",
            sql,
            "PENDING",
            RUN_USER,
            RUN_TIME,
        )
        for name, entry in plain.get_active_definitions(data_dir).items()
        if (sql := latest_sql_by_report.get(name) or plain.build_template_sql(entry))
    ]
    staged_rows = definitions.generate_sql_candidates(spark, data_dir).collect()
    assert_same_rows((row[1:] for row in staged_rows), expected)
    assert len({uuid.UUID(row.id) for row in staged_rows}) == len(staged_rows)


def test_stream_distinct_payments(spark, data_dir):
    distinct_df = streams.stream_distinct_payments(spark, data_dir)
    sql = f"SELECT DISTINCT {', '.join(PAYMENT_KEY_COLUMNS)} FROM payments"
    assert_matches_sql(distinct_df.drop("row_id"), sql, data_dir)
    payments_by_id = {row["row_id"]: row for row in plain.rows_of(data_dir, "payments")}
    assert all(
        row.asDict().items() <= payments_by_id[row.row_id].items()
        for row in distinct_df.collect()
    )
