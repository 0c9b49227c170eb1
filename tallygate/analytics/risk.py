"""Risk propagation from known receivers of fraud through the transfer graph.

Each iteration is checkpointed to the shared scratch directory, so losing an executor requires
recomputing at most one iteration.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.analytics.rings import build_transfer_edges
from tallygate.functions.measures import is_fraud, sum_or_zero
from tallygate.runtime.scratch import (
    materialize_with_count,
    materialize_with_aggregates,
    release_materialized,
)
from tallygate.runtime.sessions import get_shuffle_partitions

EDGES_PER_LANE = 100_000


def account_risk_rank(
    bronze: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank on the distinct transfer edges, restarting at receivers of fraud.

    Risk scores sum to 1. The result is empty if there are no suspect accounts.
    """
    grouped_edges = build_transfer_edges(bronze).groupBy("sender", "receiver")
    is_suspect = (F.count_if(is_fraud()) > 0).alias("is_suspect")
    edges, edge_count = materialize_with_count(grouped_edges.agg(is_suspect), "edges")
    senders = edges.select(F.col("sender").alias("account"), F.lit(1).alias("degree"))
    receivers = edges.select(F.col("receiver").alias("account"), "is_suspect")
    accounts, metrics = materialize_with_aggregates(
        _sum_by_account(senders, receivers.withColumn("risk", F.lit(0.0))),
        "accounts",
        suspects=F.count_if("is_suspect"),
    )
    suspect_count = metrics["suspects"]
    if suspect_count == 0:
        return accounts.drop("degree").limit(0)

    ranks = _add_restart_mass(accounts, 1 / suspect_count)
    salted_edges = _partition_edges(edges, edge_count, accounts).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    stale_checkpoints = []
    try:
        for _ in range(iterations):
            propagated = _sum_by_account(
                ranks.drop("risk"),
                _compute_edge_contributions(ranks, salted_edges, damping),
            )
            propagated, metrics = materialize_with_aggregates(
                propagated, "risk", passed_on=F.sum("risk")
            )
            ranks = _add_restart_mass(
                propagated, (1 - metrics["passed_on"]) / suspect_count
            )
            release_materialized(*stale_checkpoints)
            stale_checkpoints = [propagated]
    finally:
        salted_edges.unpersist()
    return ranks.drop("degree")


def _salt_bucket_count() -> Column:
    """Return the number of salt buckets for a sender, so a hub's edges do not skew one task."""
    return F.ceil(F.col("degree") / EDGES_PER_LANE)


def _partition_edges(
    edges: DataFrame, edge_count: int, accounts: DataFrame
) -> DataFrame:
    """Salt the edges, then partition and sort by the join key so iterations don't reshuffle them."""
    spark = edges.sparkSession
    # Adaptive query execution does not coalesce an explicit partition count, so size it to the data.
    target_partitions = max(
        edge_count // EDGES_PER_LANE, spark.sparkContext.defaultParallelism
    )
    degrees = accounts.select(F.col("account").alias("sender"), "degree")
    return (
        edges.join(degrees, "sender")
        .select(
            "sender",
            F.pmod(F.xxhash64("receiver"), _salt_bucket_count()).alias("lane"),
            "receiver",
        )
        .repartition(
            min(target_partitions, get_shuffle_partitions(spark)), "sender", "lane"
        )
        .sortWithinPartitions("sender", "lane")
    )


def _compute_edge_contributions(
    ranks: DataFrame, salted_edges: DataFrame, damping: float
) -> DataFrame:
    """Return the risk that each edge contributes to its receiver."""
    sender_shares = ranks.filter((F.col("degree") > 0) & (F.col("risk") > 0)).select(
        F.col("account").alias("sender"),
        F.explode(F.sequence(F.lit(0), _salt_bucket_count() - 1)).alias("lane"),
        (damping * F.col("risk") / F.col("degree")).alias("risk"),
    )
    contributions = salted_edges.join(sender_shares, ["sender", "lane"])
    return contributions.select(F.col("receiver").alias("account"), "risk")


def _add_restart_mass(accounts: DataFrame, mass_per_suspect: float) -> DataFrame:
    """Add to each suspect its share of the risk that was not propagated along an edge."""
    restart_mass = F.when(F.col("is_suspect"), mass_per_suspect).otherwise(0.0)
    return accounts.withColumn("risk", F.col("risk") + restart_mass)


def _sum_by_account(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames that each have a subset of the columns, and aggregate by account."""
    return (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy("account")
        .agg(
            F.sum("degree").alias("degree"),
            (F.count_if("is_suspect") > 0).alias("is_suspect"),
            sum_or_zero("risk").alias("risk"),
        )
    )
