"""Anchor-based SimHash clustering agrees with a brute-force all-pairs comparison."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallygate.llm import queries
from tallygate.llm.covering import anchors_of, find_spanning_edges
from tallygate.llm.simhash import (
    drop_near_duplicates,
    fingerprint_of,
    group_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    stored,
)


def _compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def _flip_random_bits(rng: Random, value: int, num_bits: int, among: int = 64) -> int:
    return (
        value + 2**63 ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))
    ) - 2**63


def _compute_expected_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [_compute_simhash(text) for _, text in rows]
    components = find_connected_components(
        set(fingerprints), lambda left, right: _hamming_distance(left, right) <= 3
    )
    doc_components = [
        (row[0], components[fingerprint])
        for row, fingerprint in zip(rows, fingerprints)
        if row[0] is not None
    ]
    min_doc_ids = {
        component: doc_id for doc_id, component in sorted(doc_components, reverse=True)
    }
    return [
        (row[0], f"{fingerprint:016x}", min_doc_ids.get(components[fingerprint]))
        for row, fingerprint in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    long_text = generate_text(7, 900)
    near_duplicates = [
        (100 + n, f"{long_text} {generate_text(n, n)}") for n in range(1, 25)
    ]
    return (
        make_edge_case_rows()
        + near_duplicates
        + [(n, generate_text(8, 20).upper()) for n in range(200, 900)]
        + [(None, long_text)]
    )


@pytest.mark.parametrize("threshold", [0, 3, 5])
def test_fingerprints_within_threshold_share_a_primary_anchor(threshold):
    rng = Random(threshold)
    for _ in range(3000):
        left = rng.getrandbits(64) - 2**63
        right = _flip_random_bits(rng, left, threshold, among=46)
        left_anchors = anchors_of(threshold, left)
        right_anchors = anchors_of(threshold, right)
        assert left_anchors[0] in right_anchors or right_anchors[0] in left_anchors


@pytest.mark.parametrize("slice_size", [8, 2048])
def test_edges_span_chains_and_dense_clusters_without_listing_all_pairs(
    spark, configure, slice_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = Random(1)
    fingerprints = [-1]
    for step in range(150):
        fingerprints.append(
            _flip_random_bits(rng, fingerprints[-1], 4 if step % 10 == 0 else 3)
        )
    fingerprints = {
        *fingerprints,
        *(_flip_random_bits(rng, 12345, rng.randrange(3)) for _ in range(400)),
    }
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": sorted(fingerprints)})
    )
    edges = set(
        map(
            frozenset,
            find_spanning_edges(
                fingerprints_df, len(fingerprints), 3, slice_size
            ).collect(),
        )
    )
    components = find_connected_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    )
    assert components == find_connected_components(
        fingerprints, lambda *pair: _hamming_distance(*pair) <= 3
    )
    assert len(edges) < 8 * len(fingerprints)


def test_single_shingle_fingerprint_equals_its_hash(spark):
    (shingle_hash,) = spark.range(1).select(F.xxhash64(F.lit("É b"))).first()
    assert fingerprint_of(3, "\x0bÉ\r\nB ".encode()) == shingle_hash


def test_clusters_edge_case_rows_and_large_duplicate_group(spark, rows):
    assert_same_rows(
        group_near_duplicates(make_documents_df(spark, rows)),
        _compute_expected_clusters(rows),
    )


def test_keeps_exactly_one_row_per_cluster(spark, rows):
    input_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    # Two different texts share doc_id 51, so it is the ID of two clusters.
    expected_ids = [
        *{cluster_id for _, _, cluster_id in _compute_expected_clusters(rows)},
        51,
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
    assert_input_columns_preserved(deduplicated_df, input_df)


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_matches_brute_force_on_stored_corpus(spark, small_dir):
    expected = _compute_expected_clusters(list(stored(small_dir).items()))
    assert_same_rows(queries.near_duplicates(spark, small_dir), expected)
