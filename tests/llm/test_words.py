"""Tests for word and shingle hashing against the reference definitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm.words import karp_rabin, shingle_sets, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(st.none() | st.text("aAb é\n\x00", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = split_words(pa.array(["skipped", *texts], pa.string())[1:]).hashes
    words = [words_of(text) for text in texts]
    assert hashes.sizes.tolist() == [len(text_words) for text_words in words]
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


def test_short_texts_have_one_shingle_and_empty_texts_have_none():
    shingles = shingle_sets(
        pa.array([*EDGE_CASE_TEXTS, "a b c d e f", "a b c d"], pa.string())
    )
    assert shingles.sizes.tolist() == [0, 0, 0, 1, 1, 3, 1, 1, 1, 2, 1]
    assert shingles[3] == shingles[4] and shingles[7] != shingles[8]


def test_rolling_hash_depends_on_content_not_position():
    hashes = karp_rabin(np.array([5, 6, 7, 5, 6, 5]), 2).tolist()
    assert hashes[0] == hashes[3] and len(set(hashes)) == 4
