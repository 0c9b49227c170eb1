"""Test spot signatures against unhashed word chains, and the pruned index against brute force."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallygate.llm.documents import split_words
from tallygate.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint_documents,
    jaccard_similarity,
    cluster_similar_documents,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    stored,
)


def _extract_spot_signatures(
    text: str | None, rule: SpotSignatureConfig = SpotSignatureConfig()
) -> set[tuple]:
    words, chains = split_words(text or ""), set()
    for position, word in enumerate(words):
        preceding_words = words[max(0, position - rule.max_gap) : position]
        if word in rule.anchors or rule.anchors.isdisjoint(preceding_words):
            following_words = words[position + 1 : position + 2000]
            content_words = [
                candidate
                for candidate in following_words
                if candidate not in rule.anchors
            ]
            chain = content_words[rule.spot_distance - 1 :: rule.spot_distance][
                : rule.chain_length
            ]
            chains.add((word, *chain))
    return chains


def _jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def test_chains_skip_stop_words():
    text = "The rally of the Senate is a weeklong campaign"
    assert _extract_spot_signatures(text) == {
        ("the", "rally", "senate"),
        ("of", "senate", "weeklong"),
        ("the", "senate", "weeklong"),
        ("is", "weeklong", "campaign"),
        ("a", "weeklong", "campaign"),
    }
    assert len(SpotSignatureConfig().signatures(text)) == 5
    assert set(SpotSignatureConfig().signatures(f"{text} | Home | Login")) == set(
        SpotSignatureConfig().signatures(text)
    )


@pytest.mark.parametrize(
    "rule",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(chain_length=3, spot_distance=2, max_gap=4),
    ],
)
def test_signature_overlap_matches_word_chain_overlap(small_dir, rule):
    for text in list(stored(small_dir).values())[:25]:
        full_signatures, half_signatures = (
            set(rule.signatures(part)) for part in (text, text[len(text) // 2 :])
        )
        assert len(full_signatures) == len(_extract_spot_signatures(text, rule))
        assert len(full_signatures & half_signatures) == len(
            _extract_spot_signatures(text, rule)
            & _extract_spot_signatures(text[len(text) // 2 :], rule)
        )


def test_fingerprints_edge_case_rows(spark):
    expected = [
        (doc_id, SpotSignatureConfig().signatures(text or "").tolist())
        for doc_id, text in make_edge_case_rows()
    ]
    assert [len(signatures) for _, signatures in expected[:5]] == [0, 0, 0, 2, 1]
    assert_same_rows(
        fingerprint_documents(make_documents_df(spark, make_edge_case_rows())), expected
    )
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_length_pruning_has_no_false_negatives(spark):
    pairs = [
        (list(range(a)), list(range(a % 2, b))) for a in range(41) for b in range(41)
    ]
    pairs_df = spark.createDataFrame(
        pa.table(dict(zip(("left", "right"), zip(*pairs), strict=True)))
    )
    thresholds = (0.02, 0.5, 0.8, 1.0)
    result_df = pairs_df.select(
        "*", *(jaccard_similarity(F.col("left"), F.col("right"), t) for t in thresholds)
    )
    for left, right, *similarities in result_df.collect():
        exact_similarity = _jaccard(set(left), set(right))
        assert similarities == [
            exact_similarity if exact_similarity >= threshold else 0.0
            for threshold in thresholds
        ]


@pytest.mark.parametrize("split_small_groups", [False, True])
def test_clusters_match_all_pairs_comparison(spark, monkeypatch, split_small_groups):
    if split_small_groups:
        monkeypatch.setattr("tallygate.llm.spot_signatures.SETS_PER_SLICE", 2)
        monkeypatch.setattr("tallygate.operators.lookups.MIN_ROWS_PER_SALT", 2)
    rng = Random(0)
    texts = [None, "", *(generate_text(seed, 60) for seed in range(8))]
    for _ in range(160):
        words = rng.choice(texts[2:]).split()
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(9)] = generate_text(
            len(texts), rng.randrange(6)
        ).split()
        texts.append(" ".join(words))
    signature_sets = list(map(_extract_spot_signatures, texts))
    clusters = find_connected_components(
        range(len(texts)),
        lambda a, b: _jaccard(signature_sets[a], signature_sets[b]) >= 0.8,
    )
    assert 10 < len(set(clusters.values())) < 100
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[3]),
        (None, generate_text(999, 30)),
    ]
    expected = [*clusters.items(), (3, 3), (None, 3), (None, None)]
    assert_same_rows(
        cluster_similar_documents(make_documents_df(spark, rows)), expected
    )


def test_empty_input_yields_no_clusters(spark):
    assert cluster_similar_documents(make_documents_df(spark, [])).collect() == []
