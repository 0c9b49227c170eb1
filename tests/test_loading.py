"""Tests for ingesting delivery files into the bronze, silver and gold layers."""

import gzip
import json
from datetime import date

import pytest
from pyspark.errors import NumberFormatException

from tallygate.operators.layers import bronze_to_gold, cast_step
from tallygate.operators.line_checks import ParsedDelivery, validate_archived_lines
from tallygate.operators.reports import daily_fraud_trend, fraud_by_account_type
from tallygate.plans import loading
from tallygate.plans.refresh import refresh
from tallygate.queries.inputs import create_scratch_warehouse
from tallygate.schemas import QUARANTINE, SOURCE_FIELDS
from tallygate.sources.datasets import read_table
from tallygate.sources.deliveries import read_delivery
from tallygate.sources.replay import write_delivery_files
from tallygate.sources.runs import JobRun
from tallygate.sources.table_versions import Version
from tallygate.sources.tables import Table
from tests.building import make_df, payments, reopen_warehouse, stopped_at
from tests.comparing import assert_same_rows


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    """Create a delivery directory and a report definitions file, and return their paths."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in/feed.csv").write_text(
        "step,type,amount,isFraud,nameOrig,branch\n3,DEBIT,8.5,0,A,north\n30,DEBIT,70,1,B,south\n"
    )
    definition = {"report_name": "count", "measures": ["COUNT(*) AS n"]}
    (tmp_path / "reports.json").write_text(json.dumps([definition]))
    return str(tmp_path / "in"), str(tmp_path / "reports.json")


def _make_delivery(spark, *rows: dict) -> ParsedDelivery:
    rejected_df = make_df(
        spark, QUARANTINE, {"file_name": "f", "line_no": 2, "line": "x"}
    )
    return ParsedDelivery(make_df(spark, SOURCE_FIELDS, *rows), rejected_df)


def _get_layer_row_counts(warehouse) -> list[int]:
    return [layer.read().count() for layer in warehouse.layers.values()]


def test_gold_truncates_dates_toward_epoch_and_preserves_null_flags(spark):
    cases = [
        (23, 1, date(2020, 1, 1), 1),
        (24, 0, date(2020, 1, 2), 0),
        (47, 2, date(2020, 1, 2), 0),
        (-23, None, date(2020, 1, 1), None),
        (-25, 0, date(2019, 12, 31), 0),
        (None, 0, None, 0),
    ]
    gold_df = bronze_to_gold(
        payments(spark, *({"step": c[0], "isfraud": c[1]} for c in cases))
    )
    assert_same_rows(gold_df.select("step", "isfraud", "date", "fraud_flag"), cases)


def test_cast_step_raises_on_invalid_value_unless_lenient(spark):
    df = spark.sql("SELECT 'noon' AS step")
    assert_same_rows(cast_step(df, lenient=True), [(None,)])
    with pytest.raises(NumberFormatException):
        cast_step(df).collect()


def test_saved_reports_are_sorted(spark):
    rows = [(50, "A", 0), (None, "B", 1), (1, "C", 1), (25, "C", 1)]
    bronze_df = payments(
        spark, *({"step": s, "type": t, "isfraud": f} for s, t, f in rows)
    )
    gold_df = bronze_to_gold(bronze_df)
    assert [row.accounttype for row in fraud_by_account_type(gold_df).collect()] == [
        "C",
        "B",
        "A",
    ]
    days = [row.date and row.date.day for row in daily_fraud_trend(gold_df).collect()]
    assert days == [None, 1, 2, 3]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_headers_and_line_numbers_are_preserved_across_input_splits(
    spark, odd_dir, configure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "tallygate.operators.lookups.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    lines_df = read_table(spark, odd_dir, "payment_lines")
    delivery_dir = write_delivery_files(lines_df)
    configure({"spark.sql.files.maxPartitionBytes": "9000"})
    from_files = read_delivery(spark, delivery_dir)
    from_table = validate_archived_lines(lines_df)
    assert_same_rows(from_files.payments, from_table.payments)
    assert_same_rows(from_files.rejected, from_table.rejected)


def test_bad_line_near_end_of_large_file_is_quarantined_with_correct_line_number(
    spark, warehouse
):
    lines_df = spark.range(1, 200_011).selectExpr(
        "'big.csv' AS file_name",
        "id AS line_no",
        "CASE id WHEN 1 THEN 'step' WHEN 200005 THEN 'x' ELSE string(id) END AS line",
    )
    loading.load_delivery(warehouse, write_delivery_files(lines_df))
    assert_same_rows(
        warehouse.quarantine.read(), [("big.csv", 200_005, "x", "bad_number", "step")]
    )
    assert warehouse.bronze.read().count() == 200_008
    written_df = spark.read.parquet(
        warehouse.bronze.folder.path, recursiveFileLookup=True
    )
    assert written_df.count() == lines_df.count()


def test_hidden_files_skipped_by_spark_are_reported(spark, tmp_path):
    for name in ("a.csv", "_b.csv", ".c.CSV", "_SUCCESS"):
        (tmp_path / name).write_text("step\n1\n")
    delivery = read_delivery(spark, str(tmp_path))
    assert delivery.payments.count() == 1
    expected = [
        (name, None, None, "hidden_file", None) for name in ("_b.csv", ".c.CSV")
    ]
    assert_same_rows(delivery.rejected, expected)


def test_read_delivery_handles_bom_crlf_gzip_and_empty_files(spark, tmp_path):
    (tmp_path / "a+b c.csv").write_bytes("﻿step,type\r\n1,A\r\nx,A\r\n".encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"type,step\nB,2"))
    (tmp_path / "empty.csv").touch()
    delivery = read_delivery(spark, str(tmp_path))
    assert_same_rows(delivery.payments.select("step", "type"), [(1, "A"), (2, "B")])
    assert_same_rows(delivery.rejected, [("a+b c.csv", 3, "x,A", "bad_number", "step")])


def test_load_delivery_is_idempotent(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text("step\n1\n1\nx\n")
    for _ in range(2):
        loading.load_delivery(warehouse, str(tmp_path))
    assert warehouse.bronze.read().select("row_id").distinct().count() == 2
    assert warehouse.quarantine.read().count() == 1


def test_resumed_refresh_stages_sql_exactly_once(warehouse, inputs):
    assert refresh(warehouse, *inputs, stop_after="silver") == ["bronze", "silver"]
    with stopped_at(JobRun, "mark_done", when=lambda _run, task: task == "generate"):
        refresh(reopen_warehouse(warehouse), *inputs)
    warehouse = reopen_warehouse(warehouse)
    assert refresh(warehouse, *inputs) == ["generate"]
    assert warehouse.sql_candidates.read().count() == 1
    assert refresh(warehouse, *inputs) == ["bronze", "silver", "gold", "generate"]
    assert (
        _get_layer_row_counts(warehouse),
        warehouse.sql_candidates.read().count(),
    ) == ([2, 2, 2], 2)


def test_reset_discards_partial_refresh(warehouse, inputs):
    refresh(warehouse, *inputs, stop_after="bronze")
    warehouse.reset()
    assert refresh(warehouse, *inputs, stop_after="bronze") == ["bronze"]


def test_inferred_columns_pass_through_to_gold(warehouse, inputs):
    refresh(warehouse, *inputs, infer_schema=True, stop_after="gold")
    gold_df = warehouse.gold.read()
    assert "nameorig" not in map(str.lower, gold_df.columns)
    expected = [("north", 8.5, 0), ("south", 70.0, 1)]
    assert_same_rows(gold_df.select("branch", "amount", "fraud_flag"), expected)


@pytest.mark.parametrize("broadcast_hashes", [0, 100])
def test_merge_inserts_only_new_payments_deduplicated_by_max_flag(
    spark, warehouse, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(
        "tallygate.operators.repeats.MAX_BROADCAST_HASHES", broadcast_hashes
    )
    loading.merge_delivery(warehouse, _make_delivery(spark, {"step": 1}, {}))
    next_batch = [
        {"step": 1, "isflaggedfraud": 1},
        {},
        {"step": 2},
        {"step": 2, "isflaggedfraud": 1},
    ]
    for _ in range(2):
        loading.merge_delivery(warehouse, _make_delivery(spark, *next_batch))
    gold_df = warehouse.gold.read()
    assert_same_rows(
        gold_df.select("step", "isflaggedfraud"), [(None, None), (1, None), (2, 1)]
    )
    assert gold_df.select("row_id").distinct().count() == 3
    assert warehouse.quarantine.read().count() == 1


def test_next_merge_completes_merge_interrupted_between_layers(spark, warehouse):
    with stopped_at(
        Table, "commit", when=lambda table, _token: table is warehouse.gold
    ):
        loading.merge_delivery(warehouse, _make_delivery(spark, {"step": 1}))
    assert _get_layer_row_counts(warehouse) == [1, 1, 0]
    warehouse = reopen_warehouse(warehouse)
    loading.merge_delivery(warehouse, _make_delivery(spark, {"step": 1}, {"step": 2}))
    assert _get_layer_row_counts(warehouse) == [2, 2, 2]


def test_backfill_fully_overwrites_only_requested_date_partitions(spark):
    stale_df = bronze_to_gold(
        payments(spark, {"step": -48}, {"step": 30}, {"step": None})
    )
    steps = [-49, -47, -24, -23, 23, 48, None]
    bronze_df = payments(spark, *({"step": step} for step in steps))
    warehouse = create_scratch_warehouse(
        spark, gold_by_date=True, gold=stale_df, bronze=bronze_df
    )
    with stopped_at(Version, "saved"):
        loading.backfill_gold(warehouse, date(2019, 12, 31), date(2020, 1, 2))
    assert_same_rows(warehouse.gold.read(), stale_df)
    (warehouse := reopen_warehouse(warehouse)).bootstrap()
    expected = [(-48,), (-47,), (-24,), (-23,), (23,), (None,)]
    assert_same_rows(warehouse.gold.read().select("step"), expected)
    loading.backfill_gold(warehouse, date(2019, 12, 31), date(2020, 1, 2))
    assert_same_rows(warehouse.gold.read().select("step"), expected)
