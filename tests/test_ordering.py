"""Tests that range-partitioned ordering matches window functions and splits large groups across tasks."""

from random import Random

import pytest
from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

from tallygate.operators.ordering import (
    as_of_join,
    forward_fill,
    assign_ntiles,
    take_first_rows,
    compute_lower_medians,
    add_row_numbers,
)
from tallygate.schemas import DOUBLE, INT, STRING, build_schema
from tests.building import make_df
from tests.comparing import assert_same_rows

SCHEMA = build_schema(id=INT, key=STRING, time=DOUBLE, note=STRING)


def _ordered_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("time", "id")


def _generate_skewed_rows(num_rows: int) -> list[dict]:
    rng = Random(num_rows)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", None, f"cold{rng.randrange(200)}"]),
            "time": rng.choice(
                [None, 0.0, -0.0, 7.0, 7.0, float(rng.randrange(-9, 9))]
            ),
            "note": f"note{row_id}" if rng.random() < 0.004 else None,
        }
        for row_id in range(num_rows)
    ]


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_add_row_numbers_matches_window_function(spark, size):
    df = make_df(spark, SCHEMA, *_generate_skewed_rows(size))
    numbered_df = add_row_numbers(df, ["key"], ["time", "id"])
    expected_df = df.select(
        "id",
        F.row_number().over(_ordered_window()),
        F.count("*").over(Window.partitionBy("key")),
        F.first("id").over(_ordered_window()),
    )
    assert_same_rows(
        numbered_df.select("id", "position", "group_size", "group_first.key1"),
        expected_df,
    )


def test_take_first_rows_returns_global_top_n(spark):
    df = make_df(spark, SCHEMA, *_generate_skewed_rows(3000))
    top_df = take_first_rows(df, [-F.col("id")], 250).select("position", "id")
    assert_same_rows(
        top_df, [(position, 3000 - position) for position in range(1, 251)]
    )


@pytest.mark.parametrize("partitions", ["8", "20000"])
def test_assign_ntiles_matches_window_function(spark, configure, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    df = make_df(spark, SCHEMA, *_generate_skewed_rows(3000))
    row_index = F.row_number().over(_ordered_window()) - 1
    group_size = F.count("*").over(Window.partitionBy("key"))
    expected_df = df.withColumn("class", 1 + F.floor(7 * row_index / group_size))
    assert_same_rows(
        assign_ntiles(df, ["key"], ["time", "id"], 7, "class"), expected_df
    )


def test_forward_fill_propagates_across_all_null_partitions(spark):
    df = make_df(spark, SCHEMA, *_generate_skewed_rows(3000))
    preceding_window = _ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumn(
        "seen", F.last("note", ignorenulls=True).over(preceding_window)
    )
    assert_same_rows(
        forward_fill(df, ["key"], ["time", "id"], "note", "seen"), expected_df
    )


def test_as_of_join_matches_brute_force_search(spark):
    rows = _generate_skewed_rows(900)
    probes, events = rows[::2], rows[1::2]

    def find_latest_event_id(probe: dict) -> int | None:
        candidates = [
            (event["time"], event["id"])
            for event in events
            if None not in (probe["key"], probe["time"], event["time"])
            and event["key"] == probe["key"]
            and event["time"] <= probe["time"]
        ]
        return max(candidates, default=(None, None))[1]

    input_dfs = (make_df(spark, SCHEMA, *side) for side in (probes, events))
    matched_df = as_of_join(*input_dfs, on="key", at="time", row_key="id")
    assert_same_rows(
        matched_df.select("id", "match.id"),
        [(row["id"], find_latest_event_id(row)) for row in probes],
    )


def test_median_of_even_sized_group_is_lower_middle_value(spark):
    values = {"even": [4.0, 1.0, 9.0, 2.0], "odd": [3.0, 8.0, 5.0]}
    rows = [
        {"key": key, "time": v, "id": n}
        for key in values
        for n, v in enumerate(values[key])
    ]
    medians_df = compute_lower_medians(
        make_df(spark, SCHEMA, *rows), ["key"], "time", row_key="id"
    )
    assert_same_rows(medians_df, [("even", 2.0, 4), ("odd", 5.0, 3)])


def test_hot_key_with_tied_rows_is_split_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_df(
        spark, SCHEMA, *({"id": n, "key": "hot", "time": 1.0} for n in range(20_000))
    )
    numbered_df = add_row_numbers(df, ["key"], ["time", "id"]).filter(
        F.col("position") > 0
    )
    partition_sizes = [
        row["count"]
        for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 20_000 / 3
