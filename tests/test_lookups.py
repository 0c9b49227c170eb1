"""Tests that broadcast and salted lookup joins return the same rows."""

import pytest
from pyspark.sql import functions as F

from tallygate.operators import lookups
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("limit", "mark"), [(1_000, "BroadcastHashJoin"), (10, "_salt")]
)
def test_broadcast_threshold_changes_join_strategy_but_not_result(
    spark, monkeypatch, capsys, limit, mark
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(200).selectExpr("nullif(least(id, 4), 0) AS key", "id")
    lookup_df = spark.range(2, 9).selectExpr("id AS key", "string(id) AS label")
    joined_df = lookups.LookupTable(lookup_df, "key").attach_to(df, row_key="id")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    joined_df.explain()
    assert mark in capsys.readouterr().out


@pytest.mark.parametrize("row_key", ["id", "key"])
def test_large_lookup_is_not_broadcast_despite_small_size_on_disk(
    spark, capsys, row_key
):
    df = spark.range(200).selectExpr("id % 7 AS key", "id")
    lookup_df = spark.range(40_000).selectExpr(
        "id AS key", "repeat('x', 1000) AS label"
    )
    lookups.LookupTable(lookup_df, "key").attach_to(df, row_key).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_skew_join_summary_salts_only_hot_keys(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(30_000).selectExpr("least(id, 100) AS key", "id")
    summary_df = df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.max("id").alias("last")
    )
    joined_df = lookups.skew_join_summary(df, summary_df, "key", row_key="id")
    assert joined_df.exceptAll(df.join(summary_df.drop("n_rows"), "key")).isEmpty()
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 8_000
