"""Deduplicate incoming payments against those already stored."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import step_to_week
from tallygate.runtime.scratch import materialize, materialize_with_aggregates
from tallygate.schemas import PAYMENT_KEY_COLUMNS

# Each hash is eight bytes.
MAX_BROADCAST_HASHES = 2_000_000


def deduplicate_new_payments(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Return one row per incoming payment that is not already stored.

    ``agg_func`` selects the ``value_col`` to keep among duplicates. ``stored_df`` needs a ``week``
    column, and only the weeks present in the incoming batch are read. For a small batch, a
    broadcast semi join filters those rows further without a shuffle. Both sides are partially
    aggregated before the shuffle, so a heavily duplicated payment does not cause skew.
    """
    step = F.col("step")
    key_hash = F.xxhash64(*PAYMENT_KEY_COLUMNS)
    deduplicated_df, batch_stats = materialize_with_aggregates(
        incoming_df.groupBy(*PAYMENT_KEY_COLUMNS).agg(
            agg_func(value_col).alias(value_col)
        ),
        "arrived",
        size=F.count("*"),
        first=F.min(step),
        last=F.max(step),
        weeks=F.collect_set(step_to_week(step)),
    )
    # The first filter prunes partitions, and the second skips files using their statistics.
    pruned_df = stored_df.filter(
        F.col("week").isin(batch_stats["weeks"]) | F.col("week").isNull()
    ).filter(step.between(batch_stats["first"], batch_stats["last"]) | step.isNull())
    if batch_stats["size"] <= MAX_BROADCAST_HASHES:
        hashes_df = F.broadcast(deduplicated_df.select(key_hash.alias("_hash")))
        pruned_df = pruned_df.join(hashes_df, key_hash == F.col("_hash"), "semi")

    join_key = F.struct(*PAYMENT_KEY_COLUMNS).alias("identity")
    stored_keys_df = materialize(
        pruned_df.select(*PAYMENT_KEY_COLUMNS).distinct(), "known"
    ).select(join_key)
    new_df = deduplicated_df.select(join_key, value_col).join(
        stored_keys_df, "identity", "anti"
    )
    return new_df.select("identity.*", value_col)
