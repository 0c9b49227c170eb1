"""Test FTRL against a reference update rule, and the toxicity classifier on held-out documents."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tallygate.llm import queries
from tallygate.llm.toxicity import (
    SparseFeatures,
    FtrlConfig,
    features_of,
    fit_shard_weights,
    score_toxicity,
    train_toxicity,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    stored,
)

# "Zorblat" is a made-up insult used as the toxic term in these tests.
TRAINING_ROWS = [
    (doc_id, f"{generate_text(doc_id, 12)} {'Zorblat!' * (doc_id % 4 == 0)}")
    for doc_id in range(100, 500)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in TRAINING_ROWS]


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        make_documents_df(spark, TRAINING_ROWS), make_labels_df(spark, "toxic", LABELS)
    )


def test_weights_match_per_coordinate_ftrl_update():
    ftrl = FtrlConfig(alpha=0.5, beta=1.0, l1=0.3, l2=0.1, epochs=2)
    examples = [
        (features_of(text), float(doc_id % 4 == 0))
        for doc_id, text in TRAINING_ROWS[:30]
    ]
    z = defaultdict(float)
    grad_sq_sum = defaultdict(float)

    def compute_weight(index: int) -> float:
        thresholded_z = math.copysign(max(abs(z[index]) - ftrl.l1, 0), z[index])
        return -thresholded_z / (
            (ftrl.beta + math.sqrt(grad_sq_sum[index])) / ftrl.alpha + ftrl.l2
        )

    for features, label in examples * ftrl.epochs:
        values = dict(
            zip(features.slots.tolist(), features.values.tolist(), strict=True)
        )
        probability = 1 / (
            1
            + math.exp(-sum(compute_weight(index) * values[index] for index in values))
        )
        for index, value in values.items():
            gradient = (probability - label) * value
            grad_norm_delta = math.sqrt(grad_sq_sum[index] + gradient**2) - math.sqrt(
                grad_sq_sum[index]
            )
            z[index] += gradient - grad_norm_delta / ftrl.alpha * compute_weight(index)
            grad_sq_sum[index] += gradient**2
    assert ftrl.fit(examples)[list(z)] == pytest.approx(
        list(map(compute_weight, z)), abs=1e-4
    )


def test_model_is_sparse_and_generalizes_to_unseen_texts(spark, model):
    assert 0 < len(model.slots) < 50
    toxic_rows = [
        (1, "zorblat"),
        (2, "What ZORBLATS"),
        (3, f"{generate_text(6, 60_000)} zorblat"),
    ]
    assert (
        score_toxicity(make_documents_df(spark, toxic_rows), model)
        .filter("score <= 0.5")
        .collect()
        == []
    )
    scored_rows = score_toxicity(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert_same_rows(
        [row[:1] for row in scored_rows], [row[:1] for row in make_edge_case_rows()]
    )
    assert all(0 < row.score < 0.5 for row in scored_rows)


def test_learns_word_order_from_skip_grams():
    def make_example(seed: int) -> tuple[SparseFeatures, float]:
        word_pair = ["you", "fool"] if seed % 2 else ["fool", "you"]
        return features_of(f" {generate_text(seed, 1)} ".join(word_pair)), float(
            seed % 2
        )

    weights = FtrlConfig().fit(list(map(make_example, range(200))))
    for (indices, values), label in map(make_example, range(200, 220)):
        assert (weights[indices] @ values > 0) == label


def test_distinguishes_toxic_stem_from_benign_words_with_shared_prefix():
    def make_example(seed: int) -> tuple[SparseFeatures, float]:
        is_toxic = seed % 4 == 0
        word = ("zorbl" if is_toxic else "zorbe") + generate_text(seed + 9000, 1)
        return features_of(f"{generate_text(seed, 30)} {word}"), float(is_toxic)

    weights = fit_shard_weights(list(map(make_example, range(200))))
    for (indices, values), label in map(make_example, range(200, 260)):
        assert (weights[indices] @ values > 0) == label


def test_words_common_to_both_classes_get_zero_weight():
    shared_text = generate_text(1, 200)
    examples = [
        (features_of(f"{shared_text} {text}"), float(doc_id % 4 == 0))
        for doc_id, text in TRAINING_ROWS
    ]
    weights = fit_shard_weights(examples)
    assert not weights[features_of(shared_text).slots[:-1]].any()
    assert (weights[features_of("zorblat").slots[:-1]] > 0).all()


def test_training_ignores_invalid_labels_and_row_order(spark, model):
    invalid_labels = [(0, None), (1, 7), (50, 0), (50, 1), (None, 1), (9999, 1)]
    input_df = make_documents_df(spark, make_edge_case_rows() + TRAINING_ROWS[::-1])
    retrained_model = train_toxicity(
        input_df, make_labels_df(spark, "toxic", LABELS * 2 + invalid_labels)
    )
    assert np.array_equal(retrained_model.slots, model.slots) and np.array_equal(
        retrained_model.weights, model.weights
    )


def test_averages_weights_across_shards(spark):
    input_df = make_documents_df(spark, TRAINING_ROWS)
    averaged_model = train_toxicity(
        input_df, make_labels_df(spark, "toxic", LABELS), shard_bytes=30_000
    )
    assert_same_rows(
        score_toxicity(input_df, averaged_model).selectExpr(
            "doc_id", "int(score >= 0.5)"
        ),
        LABELS,
    )


def test_empty_training_set_yields_neutral_scores(spark):
    untrained_model = train_toxicity(
        make_documents_df(spark, []), make_labels_df(spark, "toxic", [])
    )
    assert score_toxicity(make_documents_df(spark, []), untrained_model).collect() == []
    assert_same_rows(
        score_toxicity(make_documents_df(spark, [(1, "words")]), untrained_model),
        [(1, 0.5)],
    )


def test_held_out_recall_on_stored_corpus(spark, large_dir):
    true_labels = stored(large_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert len(rows) == len(stored(large_dir))
    for label, min_recall in ((1, 0.9), (0, 0.99)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)
