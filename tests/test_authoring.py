"""Tests for generating, staging and reviewing SQL from report definitions."""

import pytest

from tallygate.operators.authoring import MODEL_CONF_KEY, generate_sql, make_live_model
from tallygate.plans.authoring import review_sql, stage_report_sql
from tallygate.queries.definitions import definitions_scan, model_sql_generation
from tallygate.schemas import GOLD, GOLD_TABLE, PENDING, REVIEW_DECISIONS
from tallygate.sources.definition_files import read_definitions
from tests.building import hours_after_epoch, make_sql_candidates, definitions, make_df
from tests.comparing import assert_same_rows

COUNT_DEFINITION = {"measures": ["COUNT(*) AS hidden_alias"]}
TEMPLATE_SQL = "SELECT COUNT(*) AS hidden_alias FROM customer_enriched"


# These file contents are intentionally invalid.
@pytest.mark.parametrize(
    "content", ['{"report_name": "a"}', '[{"report_name": "a"', "[] []", ""]
)
def test_read_definitions_requires_json_array(spark, tmp_path, content):
    (tmp_path / "reports.json").write_text(content)
    with pytest.raises(ValueError, match="JSON array"):
        read_definitions(spark, str(tmp_path / "reports.json"))


def test_model_failures_are_isolated_and_prompts_are_sent_once(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    # Stub model that raises, returns an empty reply or wraps SQL in prose, depending on the prompt.
    def complete(prompt: str) -> str:
        with call_log_path.open("a") as log:
            log.write(f"{'hidden_alias' in prompt}\n")
        if prompt.endswith("fail"):
            raise TimeoutError
        return "" if prompt.endswith("silence") else "Try:\n```sql\nSELECT 2 AS n;\n```"

    requests = {"a": "fail", "b": "silence", "c": "answer", "d": "answer"}
    entries = [
        {"report_name": key, "natural_language": requests[key]} | COUNT_DEFINITION
        for key in requests
    ]
    definitions_df = definitions(
        spark, *entries, {"report_name": "e", "natural_language": "fail"}
    )
    generated_df = generate_sql(
        definitions_df, GOLD_TABLE, GOLD, make_live_model(complete, parallel_calls=2)
    )
    for _ in range(2):
        assert_same_rows(
            generated_df.select("report_name", "generated_sql", "author", "error_text"),
            [
                ("a", TEMPLATE_SQL, "template", "TimeoutError()"),
                ("b", TEMPLATE_SQL, "template", "The model gave no reply"),
                *((name, "SELECT 2 AS n", "model", None) for name in "cd"),
                (
                    "e",
                    None,
                    None,
                    "TimeoutError(), and there are no measures for the template",
                ),
            ],
        )
    assert call_log_path.read_text().split() == ["False"] * 3


def test_live_model_is_loaded_from_session_config(spark, small_dir, configure):
    offline_rows = model_sql_generation(spark, small_dir).collect()
    assert {row.author for row in offline_rows} == {"template", None}
    assert (
        len(offline_rows)
        == definitions_scan(spark, small_dir).filter("report_name <> ''").count()
    )
    assert all(row.error_text.startswith("No model") for row in offline_rows)
    # Stub the model with a function that echoes the prompt.
    configure({MODEL_CONF_KEY: "textwrap:dedent"})
    generated_rows = model_sql_generation(spark, small_dir).collect()
    assert {row.author for row in generated_rows} == {"model"}
    assert all(row.prompt.strip() in row.generated_sql for row in generated_rows)


def test_staging_preserves_existing_rows_and_returns_stored_ids(spark, warehouse):
    warehouse.sql_candidates.append(
        make_sql_candidates(spark, ("old", "a", "SELECT 1"))
    )
    staged_df = stage_report_sql(
        warehouse, definitions(spark, {"report_name": "a"} | COUNT_DEFINITION)
    )
    stored_df = warehouse.sql_candidates.read()
    assert_same_rows(
        stored_df.filter("id <> 'old'").select(*staged_df.columns), staged_df
    )
    assert stored_df.count() == 2
    assert staged_df.first().created_by


def test_review_decision_cannot_be_overwritten(spark, warehouse):
    pending_df = make_sql_candidates(
        spark, ("a", "x", "SELECT 1"), ("b", "x", "SELECT 2"), status=PENDING
    )
    warehouse.sql_candidates.append(pending_df)
    for status, hour in (("REJECTED", 9), ("REJECTED", 9), ("APPROVED", 8)):
        decision = {
            "id": "a",
            "stage": "sql",
            "status": status,
            "decided_at": hours_after_epoch(hour),
        }
        review_sql(warehouse, make_df(spark, REVIEW_DECISIONS, decision))
    assert_same_rows(
        warehouse.sql_candidates.read().select("id", "status", "reviewed_at"),
        [("a", "REJECTED", hours_after_epoch(9)), ("b", PENDING, None)],
    )
