"""Skew-resistant row numbering, quantiles, forward fill and as-of joins.

A window sends each group to one task, which fails when a single account, type or report holds a
large share of the data. These operators take range boundaries from a bounded sample and split each
group into buckets at its boundaries: a skewed group gets many buckets and most groups stay unsplit.
Windows run per bucket, and a bucket summary, with at most twice as many rows as there are
boundaries, supplies the offsets and values from preceding buckets.

The boundaries only affect how work is distributed. Results are exact and no row is shuffled twice.
The input is scanned several times, so it must be deterministic and should be cheap to read.

Throughout, ``order_by`` sorts ascending with nulls first and must be unique within each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallygate.functions.integers import truncating_div
from tallygate.functions.text import evaluate_once
from tallygate.runtime.scratch import materialize
from tallygate.runtime.sessions import get_shuffle_partitions

Keys = Sequence[Column | str]

BOUNDARIES_PER_PARTITION = 4
MIN_CUTS, MAX_CUTS = 256, 65_536
SAMPLES_PER_BOUNDARY = 8

_GROUP = "_group"
_ORDER = "_order"
_SLICE = "_slice"
_IS_CUT = "_is_cut"


def add_row_numbers(df: DataFrame, group_by: Keys, order_by: Keys) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``group_first`` holds the ``order_by`` values of the group's first row as ``key0``, ``key1``
    and so on. If ``group_by`` is empty, all rows form one group.
    """
    return _add_positions(_add_bucket_offsets(df, group_by, order_by), df.columns)


def take_first_rows(df: DataFrame, order_by: Keys, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``. Later buckets are never shuffled."""
    head_df = _add_bucket_offsets(df, [], order_by).filter(
        F.col("_from").isNull() | (F.col("_from") <= limit)
    )
    return _add_positions(head_df, df.columns).filter(F.col("position") <= limit)


def compute_lower_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str, row_key: str
) -> DataFrame:
    """Return each group's ``group_size`` and exact ``median``, using the lower of two middle values.

    For a skewed group, only the bucket containing the median is shuffled.
    """

    def median_position(size_col: str) -> Column:
        return truncating_div(F.col(size_col) + 1, 2)

    contains_median = F.col("_from").isNull() | median_position("_size").between(
        F.col("_from"), F.col("_to")
    )
    return (
        _add_positions(
            _add_bucket_offsets(df, group_by, [value_col, row_key]).filter(
                contains_median
            ),
            df.columns,
        )
        .filter(F.col("position") == median_position("group_size"))
        .select(*group_by, F.col(value_col).alias("median"), "group_size")
    )


def assign_ntiles(
    df: DataFrame, group_by: Keys, order_by: Keys, num_tiles: int, output_col: str
) -> DataFrame:
    """Split each group into ``num_tiles`` equal tiles and add the 1-based tile as ``output_col``.

    Only buckets that span more than one tile have to be shuffled and sorted.
    """

    def tile_at(position_col: str, size_col: str) -> Column:
        return (
            1 + truncating_div(num_tiles * (F.col(position_col) - 1), F.col(size_col))
        ).cast("int")

    bucketed_df = _add_bucket_offsets(df, group_by, order_by)
    is_single_tile = (tile_at("_from", "_size") == tile_at("_to", "_size")).eqNullSafe(
        True
    )
    bucket_tile = tile_at("_from", "_size").alias(output_col)
    single_tile_df = bucketed_df.filter(is_single_tile).select(*df.columns, bucket_tile)
    numbered_df = _add_positions(bucketed_df.filter(~is_single_tile), df.columns)
    return single_tile_df.union(
        numbered_df.select(*df.columns, tile_at("position", "group_size"))
    )


def forward_fill(
    df: DataFrame, group_by: Keys, order_by: Keys, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` among the group's preceding rows."""
    bucketed_df = _assign_range_buckets(df, group_by, order_by)
    last_in_bucket = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col(_ORDER))
    )
    preceding_buckets = _across_buckets_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary_df = _aggregate_by_bucket(bucketed_df, last_in_bucket.alias("last")).select(
        _GROUP,
        _SLICE,
        F.last("last", ignorenulls=True).over(preceding_buckets).alias("_carried"),
    )
    preceding_rows = _within_bucket_window().rowsBetween(Window.unboundedPreceding, -1)
    filled_value = F.coalesce(
        F.last(value_col, ignorenulls=True).over(preceding_rows), "_carried"
    )
    joined_df = bucketed_df.join(F.broadcast(summary_df), [_GROUP, _SLICE], "left")
    return joined_df.select(*df.columns, filled_value.alias(output_col))


def as_of_join(
    left_df: DataFrame, right_df: DataFrame, *, on: str, at: str, row_key: str
) -> DataFrame:
    """Match each left row to the latest right row with the same key at or before its timestamp.

    The right row is added as the struct ``match``. Both sides need the columns ``on``, ``at`` and
    ``row_key``. Timestamp ties go to the highest ``row_key``. Null keys and timestamps never match.
    To avoid a range join, the two sides are unioned, materialized once, sorted and forward-filled.
    """
    events_df = right_df.dropna(subset=[on, at]).select(
        on, at, row_key, F.struct(*right_df.columns).alias("_event")
    )
    is_left_row = F.col("_event").isNull()
    timeline_df = materialize(
        left_df.unionByName(events_df, allowMissingColumns=True), "timeline"
    )
    matched_df = forward_fill(
        timeline_df, [on], [at, is_left_row, row_key], "_event", "match"
    )
    return matched_df.filter(is_left_row).drop("_event")


def _add_bucket_offsets(df: DataFrame, group_by: Keys, order_by: Keys) -> DataFrame:
    """Bucket the rows, adding each bucket's position range and its group's size and first sort key.

    These columns are null for groups that are not split.
    """
    bucketed_df = _assign_range_buckets(df, group_by, order_by)
    group_window = Window.partitionBy(_GROUP)
    last_position = F.sum("size").over(_across_buckets_window())
    summary_df = _aggregate_by_bucket(
        bucketed_df, F.count("*").alias("size"), F.min(_ORDER).alias("first")
    ).select(
        _GROUP,
        _SLICE,
        (last_position - F.col("size") + 1).alias("_from"),
        last_position.alias("_to"),
        F.sum("size").over(group_window).alias("_size"),
        F.min("first").over(group_window).alias("_first"),
    )
    return bucketed_df.join(F.broadcast(summary_df), [_GROUP, _SLICE], "left")


def _add_positions(bucketed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    bucket_window = _within_bucket_window()
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bucketed_df.select(
        *columns,
        (F.coalesce("_from", F.lit(1)) - 1 + F.row_number().over(bucket_window)).alias(
            "position"
        ),
        F.coalesce("_size", F.count("*").over(full_bucket_window)).alias("group_size"),
        F.coalesce("_first", F.first(_ORDER).over(full_bucket_window)).alias(
            "group_first"
        ),
    )


def _assign_range_buckets(df: DataFrame, group_by: Keys, order_by: Keys) -> DataFrame:
    """Add each row's group key, sort key and bucket index, and whether its group is split."""
    sort_key = _keys_to_struct(order_by)
    # A literal key for "all rows" would be constant-folded, resulting in nested-loop joins.
    group_key = _keys_to_struct(group_by or [F.pmod(F.hash(sort_key), F.lit(1))])
    keyed_df = df.withColumns({_GROUP: group_key, _ORDER: sort_key})
    num_partitions = get_shuffle_partitions(df.sparkSession)
    target_boundaries = min(
        max(BOUNDARIES_PER_PARTITION * num_partitions, MIN_CUTS), MAX_CUTS
    )
    max_boundaries = 2 * target_boundaries - 1
    boundaries_df = materialize(
        _sample_range_boundaries(keyed_df, target_boundaries, max_boundaries), "cuts"
    )
    bucketed_df = keyed_df.join(F.broadcast(boundaries_df), _GROUP, "left")

    # Binary search for the number of boundaries at or before the row. Each step references the
    # previous one three times, so the optimizer must not inline the steps into one expression.
    bucketed_df = bucketed_df.withColumns(
        {_SLICE: F.lit(0), _IS_CUT: F.col("_cuts").isNotNull()}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"{_SLICE} + {1 << bit}"
        bucket_index = F.expr(
            f"IF(get(_cuts, {candidate} - 1) <= {_ORDER}, {candidate}, {_SLICE})"
        )
        bucketed_df = bucketed_df.withColumn(_SLICE, bucket_index)
    return bucketed_df.drop("_cuts").withColumn(_SLICE, evaluate_once(F.col(_SLICE)))


def _sample_range_boundaries(
    keyed_df: DataFrame, target_boundaries: int, max_boundaries: int
) -> DataFrame:
    """Return the sorted range boundaries of each large group.

    There are about ``target_boundaries`` in total, and never more than ``max_boundaries``. Sampling
    is hash-based, so a retried task produces the same boundaries.
    """
    row_hash = F.xxhash64(_GROUP, _ORDER)
    sample_interval = keyed_df.count() // (target_boundaries * SAMPLES_PER_BOUNDARY) + 1
    sample_df = (
        keyed_df.filter(F.pmod(row_hash, F.lit(sample_interval)) == 0)
        .select(_GROUP, _ORDER)
        .orderBy(row_hash, _GROUP, _ORDER)
        .limit(max_boundaries * SAMPLES_PER_BOUNDARY)
    )
    boundaries = F.filter(
        F.sort_array(F.collect_list(_ORDER)),
        lambda _, index: (index + 1) % SAMPLES_PER_BOUNDARY == 0,
    )
    return (
        sample_df.groupBy(_GROUP)
        .agg(boundaries.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )


def _keys_to_struct(keys: Keys) -> Column:
    """Combine the keys into one struct, so that comparisons are null-safe."""
    columns = (F.col(key) if isinstance(key, str) else key for key in keys)
    return F.struct(
        *(column.alias(f"key{index}") for index, column in enumerate(columns))
    )


def _aggregate_by_bucket(bucketed_df: DataFrame, *aggregates: Column) -> DataFrame:
    return bucketed_df.filter(_IS_CUT).groupBy(_GROUP, _SLICE).agg(*aggregates)


def _across_buckets_window() -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(_SLICE)


def _within_bucket_window() -> WindowSpec:
    # The leading hash lets the sort order most rows without comparing structs.
    return Window.partitionBy(F.xxhash64(_GROUP, _SLICE), _GROUP, _SLICE).orderBy(
        _ORDER
    )
