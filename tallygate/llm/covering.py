"""Hamming-distance similarity join of 64-bit fingerprints using anchor points.

The anchors form a covering code: every fingerprint has a home (nearest) anchor within the covering
radius. Replicating a fingerprint to all anchors within that radius plus the distance threshold
therefore co-locates it with each neighbor at that neighbor's home anchor (Afrati et al.,
"Anchor-points algorithms for Hamming and edit distances using MapReduce", 2014).

The code is the product of two binary Golay codes on the lowest 46 bits, giving 2**24 anchors and a
covering radius of 6. Each pair would be compared at both home anchors, so replicas for anchors
below a fingerprint's own home anchor are skipped. That leaves about 170 for a threshold of 3.
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.tasks import make_row_udf

# The perfect [23, 12] Golay code: its generator polynomial, length, dimension and covering radius.
_GENERATOR = 0b110001110101
_LENGTH = 23
_DIMENSION = 12
_RADIUS = 3

COVERING_RADIUS = 2 * _RADIUS
SLICE_SIZE = 2048
MAX_CROWDED_ANCHORS = 1 << 18

_SAMPLES_PER_SLICE = 16
_COMPARISON_BATCH_SIZE = 1 << 20
_EDGE_BATCH_SIZE = 1 << 18


def find_spanning_edges(
    fingerprints_df: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return edges ``a``-``b`` spanning the components formed by pairs within ``max_distance`` bits.

    ``fingerprints_df`` has ``num_fingerprints`` distinct values in its ``fingerprint`` column. All
    candidate pairs are compared, but each task emits only a spanning forest of the edges it finds.
    """
    anchors_udf = make_row_udf(
        fingerprints_df.sparkSession, "array<int>", anchors_of, max_distance
    )

    def replicate_to_anchors(df: DataFrame) -> DataFrame:
        exploded_anchors = F.posexplode(anchors_udf("fingerprint")).alias(
            "place", "anchor"
        )
        return df.select("fingerprint", exploded_anchors).withColumn(
            "at_home", F.col("place") == 0
        )

    # A cluster of near-duplicates skews a few anchors. For those, salt the build side ("resident":
    # rows at their home anchor) and the probe side ("visitor": all replicas) into slices, and
    # compare each build/probe slice pair in its own cell. Sampling affects only load balancing.
    build_slice_size = max(slice_size, num_fingerprints // MAX_CROWDED_ANCHORS)
    probe_slice_size = max(slice_size, 128 * num_fingerprints // MAX_CROWDED_ANCHORS)
    sample_modulus = max(1, build_slice_size // _SAMPLES_PER_SLICE)
    sample_df = fingerprints_df.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
    )
    skewed_anchors_df = (
        replicate_to_anchors(sample_df)
        .groupBy("anchor")
        .agg(
            F.ceil(F.count_if("at_home") * sample_modulus / build_slice_size).alias(
                "resident_slices"
            ),
            F.ceil(F.count("*") * sample_modulus / probe_slice_size).alias(
                "visitor_slices"
            ),
        )
        .filter(F.greatest("resident_slices", "visitor_slices") > 1)
        .orderBy(F.desc(F.col("resident_slices") + F.col("visitor_slices")), "anchor")
        .limit(MAX_CROWDED_ANCHORS)
    )
    partitioned_df = (
        replicate_to_anchors(fingerprints_df)
        .join(F.broadcast(skewed_anchors_df), "anchor", "left")
        .transform(_assign_cells)
        .repartition(F.shiftright("seat", 1))
        .sortWithinPartitions("seat")
    )
    return partitioned_df.mapInArrow(
        partial(_compare_per_cell, max_distance), "a long, b long"
    )


def anchors_of(max_distance: int, fingerprint: int) -> np.ndarray:
    """Return the home anchor, then the higher anchors within covering radius plus threshold."""
    search_radius = COVERING_RADIUS + max_distance
    block_mask = (1 << _LENGTH) - 1
    high_distances = np.bitwise_count(
        _generate_codewords() ^ (fingerprint >> _LENGTH & block_mask)
    )
    low_distances = np.bitwise_count(_generate_codewords() ^ (fingerprint & block_mask))
    near_high = np.flatnonzero(high_distances <= search_radius - low_distances.min())
    near_low = np.flatnonzero(low_distances <= search_radius - high_distances.min())
    rows, columns = np.nonzero(
        high_distances[near_high, None] + low_distances[near_low] <= search_radius
    )
    anchors = (near_high[rows] << _DIMENSION | near_low[columns]).astype(np.int32)
    return anchors[
        anchors >= (high_distances.argmin() << _DIMENSION | low_distances.argmin())
    ]


@cache
def _generate_codewords() -> np.ndarray:
    codewords = np.zeros(1, np.uint32)
    for shift in range(_DIMENSION):
        codewords = np.concatenate([codewords, codewords ^ (_GENERATOR << shift)])
    return codewords


def _assign_cells(replicas: DataFrame) -> DataFrame:
    """Assign each ``fingerprint`` its ``seat`` sort keys: twice the cell id, plus 1 for probe rows.

    At its home anchor, a fingerprint is on both the build and probe sides. Cell id collisions only
    cause extra comparisons.
    """

    def num_slices(side: str) -> Column:
        return F.greatest(F.col(f"{side}_slices"), F.lit(1))

    sides = F.when(F.col("at_home"), F.lit([0, 1])).otherwise(F.lit([1]))
    probe_flag = F.col("visits")
    other_slice = F.col("other_slice")
    num_own_slices = F.when(probe_flag == 1, num_slices("visitor")).otherwise(
        num_slices("resident")
    )
    num_other_slices = F.when(probe_flag == 1, num_slices("resident")).otherwise(
        num_slices("visitor")
    )
    salt = F.pmod(F.hash("fingerprint"), num_own_slices)
    cell_id = F.when(probe_flag == 1, F.hash("anchor", other_slice, salt)).otherwise(
        F.hash("anchor", salt, other_slice)
    )
    return (
        replicas.withColumn("visits", F.explode(sides))
        .withColumn(
            "other_slice", F.explode(F.sequence(F.lit(0), num_other_slices - 1))
        )
        .select((cell_id.cast("long") * 2 + probe_flag).alias("seat"), "fingerprint")
    )


def _compare_per_cell(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_edges = [], 0
    for left, right in _iter_candidate_pairs(batches):
        distances = np.bitwise_count((left ^ right).view(np.uint64))
        is_edge = (distances > 0) & (distances <= max_distance)
        edge_buffer.append(np.stack([left[is_edge], right[is_edge]]))
        num_edges += is_edge.sum()
        if num_edges >= _EDGE_BATCH_SIZE:
            yield _build_spanning_forest(np.hstack(edge_buffer))
            edge_buffer, num_edges = [], 0
    if num_edges:
        yield _build_spanning_forest(np.hstack(edge_buffer))


def _iter_candidate_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cross join the probe and build rows of each cell, buffering only build rows across batches."""
    build_cells = build_values = np.empty(0, np.int64)
    for batch in batches:
        sort_keys, fingerprints = (column.to_numpy() for column in batch.columns)
        is_probe = sort_keys & 1 == 1
        in_current_cell = build_cells == sort_keys[0] >> 1
        build_cells = np.concatenate(
            [build_cells[in_current_cell], sort_keys[~is_probe] >> 1]
        )
        build_values = np.concatenate(
            [build_values[in_current_cell], fingerprints[~is_probe]]
        )
        probe_cells, probe_values = sort_keys[is_probe] >> 1, fingerprints[is_probe]
        match_starts = np.searchsorted(build_cells, probe_cells)
        match_counts = (
            np.searchsorted(build_cells, probe_cells, side="right") - match_starts
        )
        chunk_size = max(1, _COMPARISON_BATCH_SIZE // match_counts.max(initial=1))
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(probe_cells), chunk_size)
        ):
            offsets = np.repeat(
                match_starts[chunk]
                + match_counts[chunk]
                - np.cumsum(match_counts[chunk]),
                match_counts[chunk],
            )
            yield np.repeat(probe_values[chunk], match_counts[chunk]), build_values[
                offsets + np.arange(len(offsets))
            ]


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node in the 2 x N ``edges`` array to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[parent[is_non_root]], "b": nodes[is_non_root]})
