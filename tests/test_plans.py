"""Physical plan tests for column pruning, predicate pushdown, cross joins and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame

from tallygate.analytics import tracing
from tallygate.analytics.accounts import amount_outliers, payee_velocity
from tallygate.operators.layers import bronze_to_gold
from tallygate.operators.reports import build_report
from tallygate.queries.index import discover_queries
from tallygate.queries.inputs import read_gold
from tallygate.sources.datasets import read_table


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("fraud_by_account_type", "type:string,amount:double,isfraud:int"),
        ("daily_fraud_trend", "step:int,isfraud:int"),
        ("draft_links", "id:string,status:string,report_url:string"),
    ],
)
def test_scan_prunes_unused_columns(spark, small_dir, plan_of, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plan_of(
        discover_queries()[name](spark, small_dir)
    )


def test_report_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    report_df = build_report(
        read_gold(spark, small_dir), ["date"], ["COUNT(*)"], "amount > 0"
    )
    assert "GreaterThan(amount,0.0)" in plan_of(report_df)


def test_bronze_to_gold_does_not_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(
        bronze_to_gold(read_table(spark, small_dir, "payments"))
    )


@pytest.mark.parametrize("name", ["top_fraud_payments", "review_sample"])
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, plan_of, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(discover_queries()[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "capped_extract",
        "csv_schema_inference",
        "definition_changes",
        "duplicate_payments",
        "export_plan",
        "fraud_by_amount_decile",
        "heavy_payees",
        "payment_anomaly_scores",
        "pending_sql_queue",
        "review_backlog",
        "sql_drift",
        "transfer_cashout_pairs",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_dir, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, small_dir))
    assert not re.search("NestedLoop|Cartesian|SinglePartition|EvalPython|MapIn", plan)


@pytest.fixture
def skewed_bronze(spark, configure) -> DataFrame:
    """Return payments with 90% of rows on one account, and configure AQE to treat it as skewed."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    account_expr = "IF(id % 10 = 0, string(id), 'hot')"
    return spark.range(100_000, numPartitions=8).selectExpr(
        "id AS row_id",
        f"{account_expr} AS nameorig",
        f"{account_expr} AS namedest",
        "int(id DIV 99999) AS step",
        "double(id + 1) AS amount",
    )


@pytest.mark.parametrize("job", [amount_outliers, payee_velocity])
def test_join_to_aggregate_uses_skew_join_for_hot_key(skewed_bronze, plan_of, job):
    result_df = job(skewed_bronze)
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_tracing_uses_skew_join_for_hot_sender_above_broadcast_limit(
    spark, skewed_bronze, plan_of
):
    arrivals_df = spark.range(1000).selectExpr(
        "named_struct('account', IF(id = 1, 'hot', string(id)), 'step', id % 1) AS arrival",
        "id AS hops",
    )
    result_df = tracing._join_subsequent_payments(
        skewed_bronze, arrivals_df, tracing.MAX_BROADCAST_ARRIVALS + 1, 48
    )
    assert len(result_df.collect()) == 90_100
    assert "skew=true" in plan_of(result_df)
