"""Tests for the graph jobs on long chains, cycles and hubs."""

from collections import Counter, defaultdict

import pytest

from tallygate.analytics import rings, risk, tracing
from tallygate.queries.accounts import (
    TRACE_FRAUD_FUNDS_SQL,
    account_risk_rank,
    trace_fraud_funds,
)
from tests import brute_force as plain
from tests.building import payments, make_transfer
from tests.comparing import assert_matches_sql, assert_same_rows


def test_long_chain_and_hub_each_form_one_fraud_ring(spark):
    chain = [make_transfer(f"c{n + 1:04}", f"c{n:04}", isfraud=1) for n in range(600)]
    hub = [make_transfer("hub", f"h{n:04}", isfraud=1) for n in range(300)] * 2
    noise = [
        make_transfer("hub", "c0001"),
        *(make_transfer(sender, "me", isfraud=1) for sender in ("me", None)),
    ]
    members = rings.fraud_rings(payments(spark, *chain, *hub, *noise)).collect()
    expected = {("c0000", 601, 600): 601, ("h0000", 301, 600): 301}
    assert Counter(row[1:] for row in members) == expected


@pytest.mark.parametrize("broadcast_limit", [0, tracing.MAX_BROADCAST_ARRIVALS])
def test_tracing_moves_forward_in_time_and_stops_at_cash_outs(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tracing, "MAX_BROADCAST_ARRIVALS", broadcast_limit)
    hops_and_rows = [
        (0, make_transfer("victim", "a", -10, isfraud=1)),
        (1, make_transfer("a", "b", 38)),
        (None, make_transfer("a", "x", 39)),
        (None, make_transfer("a", "x", -11)),
        (2, make_transfer("b", "c", 38)),
        (3, make_transfer("c", "b", 38)),
        (3, make_transfer("c", None, 40)),
        (3, make_transfer("c", "agent", 60) | {"type": "CASH_OUT"}),
        (None, make_transfer("agent", "x", 60)),
        (None, make_transfer(None, "x", 40)),
    ]
    traced_df = tracing.trace_fraud_funds(
        payments(spark, *(row for _, row in hops_and_rows))
    )
    expected = [
        (row_id, hops)
        for row_id, (hops, _) in enumerate(hops_and_rows, 1)
        if hops is not None
    ]
    assert_same_rows(traced_df.select("row_id", "hops"), expected)


def test_tracing_finds_minimum_hops_on_long_chain_with_shortcut(spark, monkeypatch):
    monkeypatch.setattr(tracing, "HOPS_BEFORE_LEAPING", 1)
    chain = [
        make_transfer(f"a{n}", f"a{n + 1}", n, isfraud=int(n == 0)) for n in range(500)
    ]
    shortcut = make_transfer("a490", "a497", 490)
    traced_df = tracing.trace_fraud_funds(payments(spark, *chain, shortcut))
    expected_hops = [*range(497), 491, 492, 493, 490]
    assert_same_rows(traced_df.select("row_id", "hops"), enumerate(expected_hops, 1))


def test_multi_hop_jumps_match_reference_sql_on_dense_graph(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(tracing, "HOPS_BEFORE_LEAPING", 0)
    assert_matches_sql(
        trace_fraud_funds(spark, odd_dir), TRACE_FRAUD_FUNDS_SQL, odd_dir
    )


def test_risk_rank_matches_reference_personalized_pagerank(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(risk, "EDGES_PER_LANE", 3)
    out_neighbors, seeds, accounts = defaultdict(set), set(), set()
    for row in plain.rows_of(data_dir, "payments"):
        endpoints = {row["nameorig"], row["namedest"]} - {None}
        if row["type"] == "TRANSFER" and len(endpoints) == 2:
            out_neighbors[row["nameorig"]].add(row["namedest"])
            accounts |= endpoints
            seeds |= {row["namedest"]} if row["isfraud"] == 1 else set()

    ranks = {account: (account in seeds) / len(seeds) for account in accounts}
    for _ in range(10):
        next_ranks = dict.fromkeys(accounts, 0.0)
        for account, rank in ranks.items():
            outgoing_rank = 0.85 * rank if out_neighbors[account] else 0.0
            for neighbor in out_neighbors[account]:
                next_ranks[neighbor] += outgoing_rank / len(out_neighbors[account])
            for seed in seeds:
                next_ranks[seed] += (rank - outgoing_rank) / len(seeds)
        ranks = next_ranks
    expected = [(account, account in seeds, ranks[account]) for account in accounts]
    assert_same_rows(account_risk_rank(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job", [rings.fraud_rings, tracing.trace_fraud_funds, risk.account_risk_rank]
)
def test_graph_jobs_return_no_rows_without_fraud(spark, job):
    assert job(payments(spark, make_transfer("a", "b", isfraud=0))).count() == 0
