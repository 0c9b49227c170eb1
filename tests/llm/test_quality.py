"""Test the quality classifier's co-training, score calibration and held-out recall."""

import numpy as np
import pytest

from tallygate.llm import queries
from tallygate.llm.logistic import fit_calibrated
from tallygate.llm.quality import (
    CoTrainingConfig,
    co_train,
    extract_view_features,
    score_quality,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    stored,
)


def _make_page(doc_id: int, site: str) -> tuple:
    """Build a document row with prose for an even ID and synthetic keyword spam for an odd ID."""
    text = generate_text(doc_id, 40)
    return doc_id, text.upper().replace(" ", " | ") if doc_id % 2 else text, site


TRAINING_ROWS = [_make_page(doc_id, "mixed") for doc_id in range(100, 300)]
LABELS = [(doc_id, 1 - doc_id % 2) for doc_id, _, _ in TRAINING_ROWS]


def test_page_view_learns_unlabelled_sites_from_content_view(spark):
    unlabelled_rows = [
        _make_page(doc_id, "spam" if doc_id % 2 else "news")
        for doc_id in range(1000, 1600)
    ]
    features_df = extract_view_features(
        make_documents_df(spark, TRAINING_ROWS + unlabelled_rows), ["lang"]
    )
    same_text_df = make_documents_df(
        spark, [(1, "x | y", "news"), (2, "x | y", "spam")]
    )
    test_features_df = extract_view_features(same_text_df, ["lang"])

    def news_logit_margin(rounds: int) -> float:
        models = co_train(
            features_df,
            make_labels_df(spark, "quality", LABELS),
            CoTrainingConfig(rounds, 0.9),
        )
        news_score, spam_score = (
            row.page_score
            for row in sorted(score_quality(test_features_df, models).collect())
        )
        return np.log(news_score / (1 - news_score)) - np.log(
            spam_score / (1 - spam_score)
        )

    assert news_logit_margin(rounds=0) == pytest.approx(0, abs=1e-6)
    assert news_logit_margin(rounds=1) > 1


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    x_train, x_calibration = rng.normal(size=(2, 4000, 1))
    noisy_labels = (
        rng.random(4000) < 1 / (1 + np.exp(-2 * x_calibration[:, 0]))
    ).astype(float)
    model = fit_calibrated(
        (x_train, (x_train[:, 0] > 0).astype(float)),
        np.ones(4000),
        (x_calibration, noisy_labels),
    )
    assert (model.weights[0], model.intercept) == pytest.approx((2, 0), abs=0.2)


def test_handles_edge_case_rows_and_invalid_labels_with_bounded_sample(spark):
    features_df = extract_view_features(
        make_documents_df(spark, TRAINING_ROWS + make_edge_case_rows()),
        ["lang", "score"],
    )
    invalid_labels = [(0, None), (1, 7), (50, 0), (50, 1), (None, 1), (9999, 1)]
    config = CoTrainingConfig(rounds=1, max_labelled=60, max_exchanged=3)
    models = co_train(
        features_df,
        make_labels_df(spark, "quality", LABELS * 2 + invalid_labels),
        config,
    )
    scored_rows = score_quality(features_df, models).collect()
    assert_same_rows(
        [row[:1] for row in scored_rows],
        [row[:1] for row in TRAINING_ROWS + make_edge_case_rows()],
    )
    assert all(0 <= score <= 1 for row in scored_rows for score in row[1:])
    assert set(LABELS) <= {(row.doc_id, round(row.score)) for row in scored_rows}


def test_empty_training_set_yields_neutral_scores(spark):
    empty_df = extract_view_features(make_documents_df(spark, []))
    untrained_models = co_train(
        empty_df, make_labels_df(spark, "quality", []), CoTrainingConfig(rounds=1)
    )
    assert score_quality(empty_df, untrained_models).collect() == []
    single_row_df = extract_view_features(make_documents_df(spark, [(1, "words")]))
    assert_same_rows(
        score_quality(single_row_df, untrained_models), [(1, 0.5, 0.5, 0.5)]
    )


def test_held_out_recall_on_stored_corpus(spark, large_dir):
    true_labels = stored(large_dir, "labels", "quality")
    rows = queries.quality_scores(spark, large_dir).collect()
    assert len(rows) == len(stored(large_dir))
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)
