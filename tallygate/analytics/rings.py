"""Fraud ring detection using connected components of the fraudulent transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.measures import is_fraud
from tallygate.operators.graphs import connected_components
from tallygate.operators.lookups import skew_join_summary
from tallygate.runtime.scratch import materialize
from tallygate.schemas import TRANSFER


def build_transfer_edges(bronze: DataFrame) -> DataFrame:
    """Return one edge per transfer between two different, non-null accounts."""
    is_edge = (F.col("type") == TRANSFER) & (F.col("nameorig") != F.col("namedest"))
    return bronze.filter(is_edge).select(
        F.col("nameorig").alias("sender"),
        F.col("namedest").alias("receiver"),
        "isfraud",
    )


def fraud_rings(bronze: DataFrame) -> DataFrame:
    """Return accounts linked by fraudulent transfers, with their ring's ID, size and edge count."""
    edges = (
        build_transfer_edges(bronze)
        .filter(is_fraud())
        .groupBy("sender", "receiver")
        .count()
    )
    edges = materialize(edges.toDF("a", "b", "links"), "links")
    components = connected_components(edges)
    out_degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    rings = (
        components.join(out_degrees, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring"),
            F.count("*").alias("ring_size"),
            F.sum("links").alias("ring_links"),
        )
        .withColumn("n_rows", F.col("ring_size"))
    )
    return skew_join_summary(components, rings, "component", "node").select(
        F.col("node").alias("account"), "ring", "ring_size", "ring_links"
    )
