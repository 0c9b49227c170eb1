"""Test rank-order language profiles against a Python reference and on held-out documents."""

from collections import Counter
from zlib import crc32

import pytest
import regex

from tallygate.llm import queries
from tallygate.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_profiles,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored,
)

SAMPLES = {
    "en": "The quick brown fox jumps over the lazy dog, and then the dog runs to the house.",
    "de": "Der schnelle braune Fuchs springt über den faulen Hund, und dann läuft der Hund weg.",
    "ru": "Быстрая бурая лиса прыгает через ленивую собаку, а потом собака бежит домой.",
    "xx": generate_text(9, 400),
}
TRAINING_ROWS = [(0, text, language) for language, text in SAMPLES.items()]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [
        (1, "unlabelled", None),
        (2, None, "no text"),
        (3, "123", "no letters"),
    ]
    return train_language_profiles(
        make_documents_df(spark, TRAINING_ROWS + invalid_rows), size=120
    )


def _get_top_ngrams(text: str, size: int) -> list[str]:
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    ngrams = (
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def _predict_language(text: str | None) -> tuple[str, float]:
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    doc_ngrams = _get_top_ngrams(text, 50)

    def rank_distance(language: str) -> int:
        profile = _get_top_ngrams(SAMPLES[language], 120)
        offsets = (
            profile.index(ngram) - rank if ngram in profile else 120
            for rank, ngram in enumerate(doc_ngrams)
        )
        return sum(map(abs, offsets))

    best_language = min(sorted(SAMPLES), key=rank_distance)
    return best_language, 1 - rank_distance(best_language) / (120 * len(doc_ngrams))


def test_predicts_language_with_lowest_rank_distance_for_edge_cases(spark, profiles):
    rows = make_edge_case_rows() + [
        (60, "the house dog", "de"),
        (61, "Der Hund läuft"),
        (62, "собака и лиса"),
    ]
    assert [_predict_language(row[1])[0] for row in rows[-3:]] == ["en", "de", "ru"]
    assert_same_rows(
        identify_languages(make_documents_df(spark, rows), profiles, document_size=50),
        [(row[0], *_predict_language(row[1])) for row in rows],
    )


def test_breaks_ties_by_language_name(spark):
    same_text_df = make_documents_df(
        spark, [(1, "same words", "b"), (2, "same words", "a")]
    )
    predictions_df = identify_languages(
        same_text_df, train_language_profiles(same_text_df)
    )
    assert_same_rows(predictions_df, [(1, "a", 1.0), (2, "a", 1.0)])


def test_filters_out_unknown_scripts_and_unselected_languages(spark, profiles):
    texts = [SAMPLES["en"], SAMPLES["de"], "γρήγορη καφέ αλεπού", "42", None]
    input_df = make_documents_df(
        spark, [*enumerate(texts), (None, SAMPLES["en"]), (0, SAMPLES["en"])]
    )
    filtered_df = filter_by_language(input_df, profiles)
    assert_same_rows(filtered_df.select("doc_id"), [(0,), (0,), (1,), (None,)])
    assert_input_columns_preserved(filtered_df, input_df)
    assert_same_rows(
        filter_by_language(input_df, profiles, ["de"]).select("doc_id"), [(1,)]
    )


def test_empty_profiles_filter_out_only_texts_without_letters(spark):
    empty_df = make_documents_df(spark, [])
    input_df = make_documents_df(spark, [(1, "words"), (2, "42")])
    profiles = train_language_profiles(empty_df)
    assert identify_languages(empty_df, profiles).collect() == []
    assert_same_rows(
        identify_languages(input_df, profiles), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_same_rows(filter_by_language(input_df, profiles).select("doc_id"), [(1,)])


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3"):
        train_language_profiles(
            make_documents_df(spark, TRAINING_ROWS), max_languages=3
        )


def test_held_out_accuracy_on_stored_corpus(spark, medium_dir):
    rows = queries.document_languages(spark, medium_dir).collect()
    true_labels = stored(medium_dir, column="lang")
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
