"""Vectorized pre-tokenization matches the reference regex, and the cache stays bounded."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallygate.llm.documents import split_words
from tallygate.llm.pieces import SPLIT_PATTERN, Memo, Texts

_TEXT_FRAGMENTS = [*"astmd1 \n\t'!é٣😀  \x1c\x85\u0558", " ", "'", "re", "ve", "ll"]
REFERENCE_PRE_TOKENIZER = Split(Regex(SPLIT_PATTERN), "removed", invert=True)
TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=12)


@settings(deadline=None, max_examples=1500)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_pieces_match_reference_pre_tokenizer(strings):
    texts = Texts.of(pa.array(["skipped", *strings], pa.string())[1:])
    byte_ranges = pairwise(np.flatnonzero(texts.byte_level_starts()))
    assert [
        texts.content[start:end].tobytes().decode() for start, end in byte_ranges
    ] == [
        piece
        for text in strings
        for piece, _ in REFERENCE_PRE_TOKENIZER.pre_tokenize_str(text)
    ]


@settings(deadline=None)
@given(TEXT_STRATEGY)
def test_words_are_runs_of_letters_marks_and_digits(text):
    assert split_words(text) == regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


def test_full_cache_retains_oldest_entries():
    cache = Memo(str, capacity=9)
    assert [cache[number] for number in range(100)] == list(map(str, range(100)))
    assert len(cache) <= 9 and 0 in cache
