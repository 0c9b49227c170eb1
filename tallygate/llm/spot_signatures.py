"""Document fingerprinting using SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Stop words distinguish prose from menus and lists, so they serve as anchors. A signature is an
anchor plus the chain of content words that follows it, and a fingerprint is a text's signature set.
Similar sets must have similar lengths, so sets are partitioned by length and Jaccard similarity is
computed only within a partition and between adjacent partitions.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygate.llm.documents import (
    combine_hashes,
    sanitize_text,
    hash_words,
    split_words,
)
from tallygate.llm.tasks import make_row_udf
from tallygate.operators.graphs import connected_components
from tallygate.operators.lookups import skew_join_summary
from tallygate.runtime.scratch import materialize

# Articles, auxiliary verbs and other common function words in English, German, French and Spanish.
STOP_WORDS = """
    a an the is are was were be been have has had do does did can will of and to in that it for with
    der die das den dem des ein eine ist sind war hat wird und zu von mit nicht auf für
    le la les un une du de est sont et que qui dans pour par sur avec pas au
    el los las una es son y en del por con para se no al
"""

SETS_PER_SLICE = 1024

_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for spot signature extraction.

    A chain takes every ``spot_distance``-th content word after an anchor, ``chain_length`` words in
    total. Before the first anchor, and after ``max_gap`` words without one, every word acts as an
    anchor. This ensures that short texts and texts in other languages also get fingerprints.
    """

    anchors: frozenset[str] = frozenset(STOP_WORDS.split())
    chain_length: int = 2
    spot_distance: int = 1
    max_gap: int = 16

    def signatures(self, text: str) -> np.ndarray:
        """Return the distinct signature hashes of a text in ascending order."""
        word_hashes = hash_words(split_words(text))
        is_anchor = (
            self._anchor_hashes[np.searchsorted(self._anchor_hashes, word_hashes)]
            == word_hashes
        )
        positions = np.arange(len(word_hashes))
        last_anchor = np.maximum.accumulate(
            np.where(is_anchor, positions, -self.max_gap - 1)
        )
        is_spot = is_anchor | (positions - last_anchor > self.max_gap)

        lookahead = self.chain_length * self.spot_distance
        content_hashes = np.append(
            word_hashes[~is_anchor], np.zeros(lookahead, np.uint64)
        )
        signatures = word_hashes[is_spot]
        chain_starts = np.cumsum(~is_anchor)[is_spot]
        for offset in range(self.spot_distance - 1, lookahead, self.spot_distance):
            signatures = combine_hashes(
                signatures, content_hashes[chain_starts + offset]
            )
        return np.unique(signatures.view(np.int64), return_counts=True)[0]

    @cached_property
    def _anchor_hashes(self) -> np.ndarray:
        """Sorted anchor hashes, with a max-value sentinel to keep ``searchsorted`` in bounds."""
        return np.append(np.sort(hash_words(self.anchors)), np.uint64(2**64 - 1))


def spot_signature_column(
    spark: SparkSession,
    column: str,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> Column:
    """Return the sorted signatures of the text in ``column``, empty if the text has no words."""
    return make_row_udf(spark, "array<long>", SpotSignatureConfig.signatures, config)(
        sanitize_text(column)
    )


def fingerprint_documents(
    documents: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Return ``doc_id`` and a ``fingerprint`` that depends only on the words of the text.

    Null and empty texts have an empty fingerprint, and fingerprint size grows with text length.
    Duplicate rows and null IDs are preserved. Extra columns are ignored, and empty input produces
    empty output.
    """
    fingerprint = spot_signature_column(documents.sparkSession, "text", config)
    return documents.select("doc_id", fingerprint.alias("fingerprint"))


def jaccard_similarity(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    ``threshold`` must be positive. The intersection is computed only if the set lengths allow the
    threshold to be reached. Two empty sets have similarity 1.
    """
    min_size, max_size = (
        func(F.size(left), F.size(right)) for func in (F.least, F.greatest)
    )
    partition_distance = _length_partition(max_size, threshold) - _length_partition(
        min_size, threshold
    )

    def compute_similarity(intersection_size: Column) -> Column:
        jaccard = intersection_size / (min_size + max_size - intersection_size)
        return F.when(jaccard >= threshold, jaccard).otherwise(0.0)

    return (
        F.when(max_size == 0, 1.0)
        .when((partition_distance > 1) | (min_size / max_size < threshold), 0.0)
        .otherwise(
            F.transform(
                F.array(F.size(F.array_intersect(left, right))), compute_similarity
            )[0]
        )
    )


def cluster_similar_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Return ``doc_id`` and its cluster's minimum ID as ``class_id``.

    Clusters are the connected components of similar fingerprints. The result is exact, but avoids
    all-pairs comparison within a cluster of near-duplicates. The sets in each posting list of the
    inverted index are first compared with the list's head. Then only the sets outside the list's
    largest component are compared with the others. This is expensive when many sets share their
    rarest signatures but fall below the threshold.

    Texts without words form a single cluster. Duplicate rows are preserved, and ``class_id`` is
    null only if every ID in the cluster is null. Extra columns are ignored, and empty input
    produces empty output.
    """
    fingerprints_df = fingerprint_documents(documents, config)
    node_id = F.unhex(F.md5(F.col("fingerprint").cast("string")))
    fingerprints_df = materialize(
        fingerprints_df.withColumn("node", node_id), "fingerprints"
    )
    sets_df = fingerprints_df.groupBy("node").agg(
        F.first("fingerprint").alias("fingerprint"),
        F.min("doc_id").alias("own_id"),
        _row_count(),
    )
    sets_df = materialize(sets_df, "signature-sets")
    postings_df = materialize(_build_prefix_index(sets_df, threshold), "postings")

    heads_df = postings_df.groupBy("list").agg(
        F.min("node").alias("head"), _row_count()
    )
    head_pairs_df = skew_join_summary(postings_df, heads_df, "list", "node").select(
        "head", "node"
    )
    edges_df = _filter_similar_pairs(head_pairs_df, sets_df, threshold)
    edges_df = edges_df.union(
        _filter_similar_pairs(
            _find_unconnected_pairs(postings_df, edges_df), sets_df, threshold
        )
    )

    members_df = materialize(
        _add_components(sets_df.drop("fingerprint"), edges_df), "members"
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("own_id").alias("class_id"), _row_count()
    )
    assignments_df = skew_join_summary(
        members_df, clusters_df, "component", "node"
    ).drop("component", "own_id")
    indexed_df = fingerprints_df.select(
        "doc_id", "node", F.col("_metadata.row_index").alias("serial")
    )
    return skew_join_summary(indexed_df, assignments_df, "node", "serial").select(
        "doc_id", "class_id"
    )


def _length_partition(length: Column, threshold: float) -> Column:
    """Return the length partition. Bounds grow by the maximum length ratio of two similar sets."""
    return F.floor(
        F.log(F.greatest(length, F.lit(1))) / (_EPSILON - math.log(threshold))
    )


def _build_prefix_index(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of ``(node, list)`` postings from each set's rarest signatures.

    Each set is indexed in its own length partition and the next. Two sets that share none of these
    signatures have too few remaining to reach the threshold (prefix filtering).
    """
    postings_df = sets_df.select(
        "node",
        F.size("fingerprint").alias("length"),
        F.explode("fingerprint").alias("signature"),
    )
    frequencies_df = postings_df.groupBy("signature").agg(
        F.count("*").alias("uses"), _row_count()
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("node").orderBy("uses", "signature")
    )
    max_unmatched = F.col("length") - F.ceil(F.col("length") * threshold - _EPSILON)
    partition = _length_partition(F.col("length"), threshold)
    list_keys = F.array(
        *(F.xxhash64("signature", partition + offset) for offset in (0, 1))
    )
    return (
        skew_join_summary(postings_df, frequencies_df, "signature", "node")
        .withColumn("rarity", rarity_rank)
        .filter((F.col("rarity") <= max_unmatched + 1) & (F.col("uses") > 1))
        .select("node", F.explode(list_keys).alias("list"))
    )


def _find_unconnected_pairs(postings_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return candidate pairs that share a posting list but are not yet connected by ``edges_df``.

    Long lists are hash-partitioned into slices, and the sets outside a list's largest component are
    replicated to every slice.
    """
    labeled_df = materialize(_add_components(postings_df, edges_df), "classed-postings")
    list_stats_df = (
        labeled_df.groupBy("list", "component")
        .count()
        .groupBy("list")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.sum("count").alias("n_rows"),
            F.count("*").alias("classes"),
        )
        .filter(F.col("classes") > 1)
        .withColumn("slices", F.ceil(F.col("n_rows") / SETS_PER_SLICE))
    )
    multi_component_df = skew_join_summary(labeled_df, list_stats_df, "list", "node")
    slice_id = F.pmod(F.xxhash64("node"), F.col("slices"))
    salted_df = multi_component_df.select(
        "list", slice_id.alias("slice"), "node", "component"
    )
    replicated_df = multi_component_df.filter("component != largest").select(
        "list",
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.col("node").alias("other"),
        F.col("component").alias("other_component"),
    )
    candidates_df = salted_df.join(replicated_df, ["list", "slice"])
    return candidates_df.filter("component != other_component").select("node", "other")


def _filter_similar_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs whose similarity meets ``threshold``.

    The joins are salted because the head of a large cluster appears in many pairs.
    """
    ordered_df = pairs_df.select(
        F.least(*pairs_df.columns), F.greatest(*pairs_df.columns)
    ).toDF("a", "b")
    joined_df = distinct_df = materialize(
        ordered_df.filter("a != b").distinct(), "pairs"
    )
    for join_key, salt_key, side in (("a", "b", "left"), ("b", "a", "right")):
        fingerprints_df = sets_df.select("node", "fingerprint").toDF(join_key, side)
        lookup_df = (
            distinct_df.groupBy(join_key)
            .agg(_row_count())
            .join(fingerprints_df, join_key)
        )
        joined_df = skew_join_summary(joined_df, lookup_df, join_key, salt_key)
    edges_df = joined_df.filter(
        jaccard_similarity(F.col("left"), F.col("right"), threshold) > 0
    )
    return materialize(edges_df.select("a", "b"), "links")


def _add_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    labeled_df = nodes_df.join(connected_components(edges_df), "node", "left")
    return labeled_df.withColumn("component", F.coalesce("component", "node"))


def _row_count() -> Column:
    return F.count("*").alias("n_rows")
