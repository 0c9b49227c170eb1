"""Distributed connected components for graphs of any size.

Each iteration is materialized in the shared scratch folder, which truncates lineage and limits
recomputation after an executor failure to one iteration. Skew from high-degree nodes is handled by
partial aggregation and adaptive query execution, which can split a hot key because both sides of
each join are materialized.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.runtime.scratch import (
    materialize,
    materialize_scoped,
    materialize_with_count,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with a representative ``component`` node.

    Uses randomized contraction: every node merges into the neighbour with the smallest hash, and
    the hash is reseeded each iteration (Bögeholz et al., "In-database connected component
    analysis", ICDE 2020). The graph shrinks by a constant factor per iteration, even if it is one
    long chain.
    """
    return materialize_scoped(
        edges.sparkSession, lambda: _contract_graph(edges), "components"
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    mappings = []
    for iteration in count():
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(
                _node_priority("a", iteration), _node_priority("b", iteration)
            ).alias("lot"),
        )
        mapping = endpoints.groupBy("node").agg(F.min("lot")["node"].alias("component"))
        mappings.append(materialize(mapping, "merges"))
        contracted = (
            edges.join(mappings[-1].toDF("a", "new_a"), "a")
            .join(mappings[-1].toDF("b", "new_b"), "b")
            .filter(F.col("new_a") != F.col("new_b"))
            .select(
                F.least("new_a", "new_b").alias("a"),
                F.greatest("new_a", "new_b").alias("b"),
            )
        )
        edges, edge_count = materialize_with_count(contracted.distinct(), "edges")
        if edge_count == 0:
            break

    # Compose the mappings in reverse, smallest first, so the full node list is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        ).select("node", F.coalesce("later", "component").alias("component"))
    return labels


def _node_priority(node_column: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(iteration), node_column).alias("draw"),
        F.col(node_column).alias("node"),
    )
