"""Metrics computed from mergeable sketches, where exact aggregation would need a large shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.measures import payment_count
from tallygate.operators.layers import step_to_date
from tallygate.schemas import BINARY, DATE, LONG, build_schema

ACTIVITY_SKETCH_SCHEMA = build_schema(
    date=DATE, payment_count=LONG, senders=BINARY, receivers=BINARY
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def build_activity_sketches(bronze: DataFrame) -> DataFrame:
    """Return the daily payment count and HyperLogLog sketches of senders and receivers."""
    return (
        step_to_date(bronze.filter(F.col("step").isNotNull()))
        .groupBy("date")
        .agg(
            payment_count(),
            F.hll_sketch_agg("nameorig", _HLL_LG_CONFIG_K).alias("senders"),
            F.hll_sketch_agg("namedest", _HLL_LG_CONFIG_K).alias("receivers"),
        )
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders and receivers per day, per week (starting Monday), and overall."""
    period_starts = {
        "day": F.col("date"),
        "week": F.trunc("date", "week"),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    )
    period_sketches = sketches.select("*", F.inline(F.array(*periods)))
    return period_sketches.groupBy("period", "period_start").agg(
        *_sketch_merge_aggregates()
    )


def estimate_active_accounts_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct senders and receivers in an inclusive date range, using only sketches."""
    return sketches.filter(F.col("date").between(start_date, end_date)).agg(
        *_sketch_merge_aggregates()
    )


def estimate_amount_quantiles(
    gold: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Return approximate amount percentiles per account type."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        gold.filter(F.col("amount").isNotNull())
        .groupBy("accounttype")
        .agg(
            F.count("*").alias("amount_count"),
            F.percentile_approx("amount", fractions, _QUANTILE_ACCURACY).alias(
                "amount"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("accounttype", "amount_count", F.inline(F.arrays_zip("pct", "amount")))
        .select("accounttype", "pct", "amount_count", "amount")
    )


def heavy_payees(bronze: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Return the accounts that receive at least ``1 / inverse_support`` of all payments.

    The first pass counts payments in a fixed number of hash buckets, as in a count-min sketch. A
    heavy hitter can only be in a bucket that meets the threshold, so the second pass counts only
    the accounts in those buckets, and the long tail is never shuffled.
    """
    payees = bronze.select(F.col("namedest").alias("account")).dropna()
    bucket = F.pmod(F.xxhash64("account"), F.lit(32 * inverse_support))
    total_count = payees.count()
    meets_threshold = F.col("count") * inverse_support >= total_count
    # At most ``inverse_support`` buckets can meet the threshold, which bounds the broadcast size.
    heavy_buckets = (
        payees.groupBy(bucket.alias("bucket")).count().filter(meets_threshold)
    )
    return (
        payees.join(F.broadcast(heavy_buckets), bucket == F.col("bucket"), "semi")
        .groupBy("account")
        .count()
        .filter(meets_threshold)
        .select(
            "account",
            F.col("count").alias("estimated_count"),
            F.lit(total_count).cast("long").alias("total_count"),
        )
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("payment_count").alias("payment_count"),
        F.hll_sketch_estimate(F.hll_union_agg("senders", True)).alias("senders"),
        F.hll_sketch_estimate(F.hll_union_agg("receivers", True)).alias("receivers"),
    ]
