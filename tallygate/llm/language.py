"""Language identification using rank-order n-gram profiles.

A profile lists the top character n-grams of a text or language in descending order of frequency.
Each text is assigned the language whose profile has the smallest out-of-place distance to its own
(Cavnar and Trenkle, "N-gram-based text categorization", 1994). N-grams are one to three characters
of a lowercased, space-padded word. Frequency ties are broken by length and then by code point.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.llm.documents import sanitize_text
from tallygate.llm.tasks import prepare_workers, make_row_udf

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 1000
MIN_SCORE = 0.5

_BLANK, _CODE_POINT_BITS = ord(" "), 21
_TEXT_BATCH_SIZE = 128


class LanguageProfiles:
    """Ranked n-grams for each language, with each n-gram packed into an integer."""

    def __init__(self, ranked_ngrams: Mapping[str, Sequence[int]], size: int):
        self.languages = sorted(ranked_ngrams)
        self.size = size
        entries = sorted(
            (ngram, language_index, rank)
            for language_index, language in enumerate(self.languages)
            for rank, ngram in enumerate(ranked_ngrams[language])
        )
        columns = np.array(entries, np.int64).reshape(-1, 3).T.copy()
        self._grams, self._language, self._rank = columns

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance to each language. A missing n-gram costs ``size``."""
        first_match = np.searchsorted(self._grams, profile)
        match_counts = np.searchsorted(self._grams, profile, side="right") - first_match
        ranks = np.repeat(np.arange(len(profile)), match_counts)
        entry_indices = (
            np.arange(len(ranks))
            + (first_match - np.cumsum(match_counts) + match_counts)[ranks]
        )
        match_scores = np.maximum(
            self.size - np.abs(self._rank[entry_indices] - ranks), 0
        )
        language_scores = np.bincount(
            self._language[entry_indices], match_scores, len(self.languages)
        )
        return len(profile) * self.size - language_scores


def train_language_profiles(
    documents: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Build a profile for each ``lang`` by ranking n-gram counts across its documents.

    Counts are pre-aggregated map-side, so a dominant language does not cause skew. Rows with a null
    ``lang`` or no letters are ignored, and duplicate rows are counted each time. To bound the model
    size, raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    prepare_workers(documents.sparkSession)
    texts = documents.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    profiles = (
        texts.mapInArrow(
            _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", rank)
        .filter(F.col("place") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"])
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages")
    return LanguageProfiles(dict(profiles), size)


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    document_size: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Predict each document's language from its text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is ``1 - distance / max_distance``. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if ``profiles`` is empty. Ties go to the first language by name.
    Duplicate rows and null ids are preserved, extra columns are ignored, and empty input produces
    empty output.
    """
    prediction = _predict_language(documents, profiles, document_size)
    return documents.select("doc_id", prediction.alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    document_size: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Texts that are null or have no letters are always dropped. If ``profiles`` is empty and
    ``languages`` is None, there is nothing to filter on, so all other rows are kept.
    """
    if not profiles.languages and languages is None:
        return documents.filter(sanitize_text().rlike(r"\p{L}"))
    allowed_languages = sorted(
        set(profiles.languages if languages is None else languages) - {UNDETERMINED}
    )
    prediction = _predict_language(documents, profiles, document_size)
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(
    documents: DataFrame, profiles: LanguageProfiles, document_size: int
) -> Column:
    spark = documents.sparkSession
    return_type = "struct<lang_pred: string, score: double>"
    return make_row_udf(
        spark, return_type, _find_nearest_language, profiles, document_size
    )(sanitize_text())


def _find_nearest_language(
    profiles: LanguageProfiles, size: int, text: str
) -> tuple[str, float]:
    if not profiles.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    ngrams, counts = _count_ngrams(text)
    profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
    distances = profiles.distances(profile)
    nearest = distances.argmin()
    return profiles.languages[nearest], 1 - distances[nearest] / (
        len(profile) * profiles.size
    )


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_language = defaultdict(list)
        for row in batch.to_pylist():
            texts_by_language[row["lang"]].append(row["text"])
        for language, texts in texts_by_language.items():
            for text_batch in batched(texts, _TEXT_BATCH_SIZE):
                ngrams, counts = _count_ngrams(" ".join(text_batch))
                language_column = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": language_column, "gram": ngrams, "count": counts}
                )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order, along with their counts."""
    unigrams = _case_folding_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ]
    in_word = unigrams != _BLANK
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    ngrams = (
        unigrams[in_word],
        bigrams[in_word[:-1] | in_word[1:]],
        trigrams[in_word[1:-1]],
    )
    return np.unique(np.concatenate(ngrams), return_counts=True)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup that maps letters and marks to lowercase and the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _BLANK
        )
        for character in characters
    )
    return np.fromiter(folded, np.int64)
