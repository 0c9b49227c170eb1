"""Tracing of stolen funds forward in time through the transfer graph.

The search nodes are arrivals: distinct (account, step) pairs at which traced funds were received.
Each payment is therefore compared with at most one arrival per hour, even for a hot account. Each
iteration is checkpointed to the shared scratch directory, so losing an executor requires
recomputing at most one iteration.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallygate.functions.integers import floor_div
from tallygate.functions.measures import is_fraud
from tallygate.operators.ordering import as_of_join
from tallygate.runtime.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
    allocate_scratch_folder,
)
from tallygate.schemas import CASH_OUT, TRANSFER

MAX_BROADCAST_ARRIVALS = 250_000
# Most paths end within this many hops. Beyond that, the search also uses path doubling.
HOPS_BEFORE_LEAPING = 16

_ARRIVALS = "arrival struct<account: string, step: long>, hops long"


def trace_fraud_funds(bronze: DataFrame, max_hours: int = 48) -> DataFrame:
    """Return transfers and cash-outs reachable from fraudulent transfers, with minimum ``hops``.

    A payment follows a transfer if the transfer's receiver makes it within ``max_hours``. Cash-outs
    end a path, and the search depth is unbounded.
    """
    is_transfer = F.col("type") == TRANSFER
    payments = bronze.filter(
        F.col("type").isin(TRANSFER, CASH_OUT) & F.col("step").isNotNull()
    )
    transfers = payments.filter(is_transfer & F.col("namedest").isNotNull()).select(
        "row_id", "nameorig", "namedest", "step", "isfraud"
    )
    arrivals, arrival_count = _breadth_first_search(
        materialize(transfers, "transfers"), max_hours
    )

    output_cols = ["row_id", "type", "step"]
    return (
        _join_subsequent_payments(payments, arrivals, arrival_count, max_hours)
        .select(*output_cols, (F.col("hops") + 1).alias("hops"))
        .union(payments.filter(is_transfer & is_fraud()).select(*output_cols, F.lit(0)))
        .groupBy(*output_cols)
        .agg(F.min("hops").cast("int").alias("hops"))
    )


def _breadth_first_search(
    transfers: DataFrame, max_hours: int
) -> tuple[DataFrame, int]:
    """Return each reachable ``arrival`` with its minimum ``hops``, and the number of arrivals.

    The frontier holds the arrivals that are new or have a lower hop count than before. It is
    expanded one hop at a time until it is empty. Each iteration writes only its own frontier, and
    the minimum across all frontiers is computed once, at the end.
    """
    spark = transfers.sparkSession
    dest_arrival = _arrival_key("namedest", "step")
    hops = F.col("hops")
    frontiers_dir = allocate_scratch_folder(spark, "frontiers")
    doubling_paths = _iter_doubling_paths(transfers, max_hours)
    frontiers_dir.create()
    candidates = transfers.filter(is_fraud()).select(
        dest_arrival, F.lit(0).cast("long")
    )
    for iteration in count():
        visited = spark.read.schema(_ARRIVALS).parquet(
            frontiers_dir.path, recursiveFileLookup=True
        )
        candidates, candidate_count = materialize_with_count(
            _min_hops_per_arrival(candidates), "offers"
        )
        frontier_path = (frontiers_dir / str(iteration)).path
        observation = Observation()
        improved = _filter_improved_arrivals(candidates, candidate_count, visited)
        improved.observe(observation, F.count("*").alias("rows")).write.parquet(
            frontier_path
        )
        release_materialized(candidates)
        if observation.get["rows"] == 0:
            return materialize_with_count(_min_hops_per_arrival(visited), "arrivals")

        frontier = spark.read.schema(_ARRIVALS).parquet(frontier_path)
        next_transfers = _join_subsequent_payments(
            transfers, frontier, observation.get["rows"], max_hours
        )
        candidates = next_transfers.select(dest_arrival, hops + 1)
        if (
            iteration >= HOPS_BEFORE_LEAPING
            and (shortcuts := next(doubling_paths, None)) is not None
        ):
            reachable_shortcuts = shortcuts.join(
                visited.union(frontier), F.col("start") == F.col("arrival")
            )
            candidates = candidates.union(
                reachable_shortcuts.select("end", hops + F.col("length"))
            )


def _min_hops_per_arrival(arrivals: DataFrame) -> DataFrame:
    return (
        arrivals.toDF("arrival", "hops")
        .groupBy("arrival")
        .agg(F.min("hops").alias("hops"))
    )


def _filter_improved_arrivals(
    candidates: DataFrame, candidate_count: int, visited: DataFrame
) -> DataFrame:
    """Return the candidates that are new or have fewer hops than recorded in ``visited``.

    A small candidate set is broadcast to pre-filter ``visited``, avoiding a full shuffle of it.
    """
    if candidate_count <= MAX_BROADCAST_ARRIVALS:
        visited = visited.join(F.broadcast(candidates), "arrival", "left_semi")
    is_not_improved = (F.col("arrival") == F.col("known")) & (
        F.col("hops") >= F.col("known_hops")
    )
    return candidates.join(
        visited.toDF("known", "known_hops"), is_not_improved, "left_anti"
    )


def _iter_doubling_paths(transfers: DataFrame, max_hours: int) -> Iterator[DataFrame]:
    """Yield paths of ``length`` 1, 2, 4 and so on from arrival ``start`` to arrival ``end``.

    Only one path is kept per ``end``, so the tables never grow. These shortcuts (pointer jumping)
    let the search traverse a long chain in a logarithmic number of iterations. If a shorter path
    exists, single-hop expansion still finds it.
    """
    sent = transfers.withColumnRenamed("nameorig", "account")
    received = transfers.select(F.col("namedest").alias("account"), "step", "row_id")
    paths, path_count = materialize_with_count(
        as_of_join(sent, received, on="account", at="step", row_key="row_id")
        .filter(F.col("step").cast("long") - F.col("match.step") <= max_hours)
        .groupBy(_arrival_key("namedest", "step").alias("end"))
        .agg(F.max(_arrival_key("account", "match.step")).alias("start")),
        "paths",
    )
    length = 1
    while length <= path_count:
        yield paths.withColumn("length", F.lit(length).cast("long"))
        doubled = paths.toDF("end", "middle").join(
            paths.toDF("middle", "start"), "middle"
        )
        paths = materialize(doubled.drop("middle"), "paths")
        length = 2 * length


def _arrival_key(account: str, step: str) -> Column:
    return F.struct(
        F.col(account).alias("account"), F.col(step).cast("long").alias("step")
    )


def _join_subsequent_payments(
    payments: DataFrame, arrivals: DataFrame, arrival_count: int, max_hours: int
) -> DataFrame:
    """Range-join payments to the arrivals they follow, using account and time bucket as join keys."""
    bucket_hours = max_hours + 1
    arrival_step = F.col("arrival.step")
    buckets = F.sequence(
        floor_div(arrival_step, bucket_hours),
        floor_div(arrival_step + max_hours, bucket_hours),
    )
    bucketed_arrivals = arrivals.withColumn("period", F.explode(buckets))
    if arrival_count <= MAX_BROADCAST_ARRIVALS:
        bucketed_arrivals = F.broadcast(bucketed_arrivals)
    join_conditions = [
        F.col("nameorig") == F.col("arrival.account"),
        floor_div(F.col("step"), bucket_hours) == F.col("period"),
        F.col("step").between(arrival_step, arrival_step + max_hours),
    ]
    return payments.join(bucketed_arrivals, join_conditions)
