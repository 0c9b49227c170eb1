"""Test that streaming jobs process each row exactly once despite late data and restarts."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallygate.schemas import (
    BRONZE,
    PENDING,
    PUBLISHED,
    READY_FOR_BUSINESS,
    REPORT_CANDIDATES,
    REVIEW_DECISIONS,
)
from tallygate.sources.tables import Table
from tallygate.streaming.alerts import raise_cashout_alerts
from tallygate.streaming.decisions import apply_new_decisions
from tallygate.streaming.distinct import append_distinct_payments
from tallygate.streaming.hourly_close import HourlyClose
from tallygate.streaming.layers import load_new_files
from tallygate.streaming.sessions import update_sessions
from tallygate.streaming.trend import update_daily_trend
from tests.building import (
    hours_after_epoch,
    make_sql_candidates,
    make_df,
    write_landing_file,
    local_path,
    reopen_warehouse,
    stopped_at,
    make_transfer,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Write a landing file and run a job twice, simulating a crash before the checkpoint commit."""

    def run_with_replay(job, *rows: dict, schema=BRONZE):
        write_landing_file(tmp_path, schema, *rows)
        job(reopen_warehouse(warehouse), str(tmp_path))
        (commits_dir,) = local_path(warehouse.root).glob("streams/*/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]"))
        for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / file_name).unlink(missing_ok=True)
        result = job(reopen_warehouse(warehouse), str(tmp_path))
        assert (commits_dir / str(last_batch_id)).exists()
        return result

    return run_with_replay


def test_file_is_loaded_exactly_once_after_failure_between_layers(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text("step,type\n1,A\nbad,A\n")
    with stopped_at(
        Table, "commit", when=lambda table, _token: table is warehouse.silver
    ):
        load_new_files(warehouse, str(tmp_path))
    (tmp_path / "b [1] 5%.csv").write_text("TYPE,step\nA,1\nB,2\n")
    (tmp_path / "_c.csv").write_text("step\n3\n")
    warehouse = reopen_warehouse(warehouse)
    load_new_files(warehouse, str(tmp_path))
    for layer in warehouse.layers.values():
        assert_same_rows(
            layer.read().select("step", "type"), [(1, "A"), (1, "A"), (2, "B")]
        )
        assert layer.read().select("row_id").distinct().count() == 3
    quarantined_df = warehouse.quarantine.read().select("file_name", "line_no")
    assert_same_rows(quarantined_df, [("a.csv", 3), ("_c.csv", None)])


def test_late_payment_updates_trend_for_its_event_day(deliver):
    deliver(update_daily_trend, {"step": 1, "amount": 2.0}, {"step": 900}, {})
    trend = deliver(update_daily_trend, {"step": 2, "amount": 4.0}, {})
    assert_same_rows(
        trend.read().select("payment_count", "avg_amount"),
        [(2, 3.0), (1, None), (2, None)],
    )


def test_deduplicates_payments_across_restarts(deliver):
    deliver(
        append_distinct_payments,
        {"row_id": 5, "amount": 0.0},
        {"row_id": 6, "amount": 0.0},
    )
    deduplicated = deliver(
        append_distinct_payments, {"row_id": 1, "amount": -0.0}, {"row_id": 2}
    )
    assert_same_rows(deduplicated.read().select("row_id"), [(5,), (2,)])


def test_late_data_does_not_change_closed_hour_totals(warehouse, deliver):
    def run_hourly_close(reopened_warehouse, landing_dir: str) -> HourlyClose:
        hourly_close = HourlyClose(reopened_warehouse)
        hourly_close.catch_up(landing_dir)
        return hourly_close

    def make_payment(step: int | None, arrival_hour: float) -> dict:
        return {
            "step": step,
            "amount": 1.0,
            "landed_at": hours_after_epoch(arrival_hour),
        }

    hourly_close = deliver(
        run_hourly_close,
        make_payment(0, 24.9),
        make_payment(0, 25),
        make_payment(1, 25),
        make_payment(None, 1),
    )
    assert_same_rows(hourly_close.closed.read(), [(0, 1, 0, 1.0)])
    hourly_close = deliver(run_hourly_close, make_payment(0, 3), make_payment(1, 25.5))
    hourly_close.close_all()
    assert_same_rows(
        hourly_close.summary(),
        [(0, 1, 0, 1.0, 2), (1, 2, 0, 2.0, 0), (None, 0, 0, 0.0, 1)],
    )


def test_late_payment_merges_sessions_across_weeks(deliver):
    def make_payments(account: str, *steps: int) -> list[dict]:
        return [{"nameorig": account, "step": step} for step in steps]

    deliver(
        update_sessions,
        *make_payments("a", 165, 171, 500),
        *make_payments("long", *range(0, 400, 3)),
    )
    sessions = deliver(
        update_sessions, *make_payments("a", 168, 175), *make_payments("long", -3, 1)
    )
    assert_same_rows(
        sessions.read().select("account", "first_step", "last_step", "payment_count"),
        [
            ("a", 165, 171, 3),
            ("a", 175, 175, 1),
            ("a", 500, 500, 1),
            ("long", -3, 399, 136),
        ],
    )


def test_late_payment_reads_and_rewrites_only_affected_partition(deliver):
    history = [
        {"nameorig": account, "step": week * 168 + 50}
        for account in "abcd"
        for week in range(5)
    ]
    files_before = set(deliver(update_sessions, *history).read().inputFiles())
    with mock.patch.object(
        Table, "read", autospec=True, side_effect=Table.read
    ) as read_spy:
        sessions = deliver(update_sessions, {"nameorig": "a", "step": 51})
    assert (
        len(
            {
                partition
                for call in read_spy.call_args_list
                for partition in call.args[1]
            }
        )
        == 1
    )
    assert (
        len(files_before) > 5
        and len(files_before - set(sessions.read().inputFiles())) == 1
    )
    assert sessions.read().count() == len(history)


def test_cashout_alerts_match_payments_in_either_arrival_order(deliver):
    def make_cashout(row_id: int, step: int) -> dict:
        return {
            "row_id": row_id,
            "type": "CASH_OUT",
            "nameorig": "m",
            "step": step,
            "amount": 9.0,
        }

    first_batch = [
        make_cashout(1, 184),
        make_cashout(2, 185),
        make_transfer("v", "m", 900, row_id=3, amount=9.0),
    ]
    assert deliver(raise_cashout_alerts, *first_batch).read().count() == 0
    late_batch = [
        make_transfer("v", "m", 160, row_id=4, amount=9.0),
        make_cashout(5, 900),
        make_cashout(6, 161),
    ]
    alerts_df = (
        deliver(raise_cashout_alerts, *late_batch).read().drop("account", "amount")
    )
    assert_same_rows(alerts_df, [(4, 1, 24), (3, 5, 0), (4, 6, 1)])


def test_earliest_decision_takes_precedence_when_it_arrives_last(
    spark, warehouse, deliver
):
    def make_decision(candidate_id: str, status: str, hour: int) -> dict:
        return {
            "id": candidate_id,
            "stage": "sql",
            "status": status,
            "decided_at": hours_after_epoch(hour),
        }

    warehouse.sql_candidates.append(
        make_sql_candidates(spark, ("open", "r", "x"), status=PENDING)
    )
    warehouse.sql_candidates.append(make_sql_candidates(spark, ("closed", "r", "x")))
    deliver(
        apply_new_decisions,
        make_decision("open", "APPROVED", 9),
        schema=REVIEW_DECISIONS,
    )
    earlier_decisions = [
        make_decision(candidate_id, "REJECTED", 8)
        for candidate_id in ("open", "closed", "unknown")
    ]
    deliver(apply_new_decisions, *earlier_decisions, schema=REVIEW_DECISIONS)
    assert_same_rows(
        reopen_warehouse(warehouse)
        .sql_candidates.read()
        .select("id", "status", "reviewed_at"),
        [("open", "REJECTED", hours_after_epoch(8)), ("closed", "APPROVED", None)],
    )


def test_decisions_are_merged_without_broadcast_join(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    original_stage = Table.stage

    def explain_and_stage(table, df, *args, **kwargs):
        df.explain()
        original_stage(table, df, *args, **kwargs)

    warehouse.sql_candidates.append(
        make_sql_candidates(spark, ("open", "r", "x"), status=PENDING)
    )
    decision = {
        "id": "open",
        "stage": "sql",
        "status": "APPROVED",
        "decided_at": hours_after_epoch(9),
    }
    write_landing_file(tmp_path, REVIEW_DECISIONS, decision)
    monkeypatch.setattr(Table, "stage", explain_and_stage)
    apply_new_decisions(warehouse, str(tmp_path))
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert_same_rows(
        warehouse.sql_candidates.read().select("id", "status"), [("open", "APPROVED")]
    )


def test_decision_rewrites_one_bucket_and_preserves_published_status(
    spark, warehouse, deliver
):
    def approve_and_list_files(candidate_id: str) -> set[str]:
        decision = {
            "id": candidate_id,
            "stage": "report",
            "status": "APPROVED",
            "decided_at": hours_after_epoch(99),
        }
        deliver(apply_new_decisions, decision, schema=REVIEW_DECISIONS)
        registries = reopen_warehouse(warehouse).registries.values()
        return {
            file for registry in registries for file in registry.read().inputFiles()
        }

    drafts = (
        {"id": str(n), "status": READY_FOR_BUSINESS, "created_at": hours_after_epoch(0)}
        for n in range(60)
    )
    warehouse.report_candidates.replace(make_df(spark, REPORT_CANDIDATES, *drafts))
    warehouse.sql_candidates.replace(make_sql_candidates(spark, ("1", "r", "x")))
    files_before = approve_and_list_files("1")
    assert (
        len(files_before) > 10 and len(files_before - approve_and_list_files("2")) == 1
    )

    registry = reopen_warehouse(warehouse).report_candidates
    registry.replace(registry.read().replace("APPROVED", PUBLISHED))
    approve_and_list_files("2")
    status_counts_df = (
        reopen_warehouse(warehouse)
        .report_candidates.read()
        .groupBy("status")
        .agg(F.count("*"))
    )
    assert_same_rows(status_counts_df, [(PUBLISHED, 2), (READY_FOR_BUSINESS, 58)])
