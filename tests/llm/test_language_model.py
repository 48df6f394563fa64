"""Test PPM and unigram scores against reference implementations."""

from collections import Counter, defaultdict
from math import log2, log10

import pytest
from pyspark.sql import functions as F

from tarn.llm.language_model import BOUNDARY, ppm_scores, unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    random_words,
    with_null_and_duplicate_ids,
    words_of,
)

TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(random_words(n % 7, 20 + n)) for n in range(12)),
            "zq zqz",
        ]
    )
)
TRAINING_TEXTS = [text for doc_id, text in TEXTS.items() if doc_id % 3]


def context_byte_pairs(text, order):
    data = (
        bytes([BOUNDARY] * order)
        + " ".join(words_of(text)).encode()
        + bytes([BOUNDARY])
    )
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def code_bits(text, trie, order):
    bits = 0.0
    for context, symbol in context_byte_pairs(text, order):
        excluded = set()
        for backoff in range(order + 1):
            counts = {
                s: n for s, n in trie[context[backoff:]].items() if s not in excluded
            }
            if counts:
                bits += log2(
                    (sum(counts.values()) + len(counts))
                    / counts.get(symbol, len(counts))
                )
            if symbol in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(("order", "broadcast_bytes"), [(4, 4000), (1, 0)])
def test_ppm_scores_match_reference_trie(spark, order, broadcast_bytes):
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in TRAINING_TEXTS for pair in context_byte_pairs(text, order)
    ):
        for backoff in range(order + 1):
            trie[context[backoff:]][symbol] += 1
    docs_df = make_documents_df(spark, with_null_and_duplicate_ids(TEXTS))
    scores = index_by_id(
        ppm_scores(docs_df, F.col("doc_id") % 3 != 0, order, broadcast_bytes)
    )
    assert scores.keys() == TEXTS.keys()
    for doc_id, text in TEXTS.items():
        bits = code_bits(text, trie, order)
        expected = (len(context_byte_pairs(text, order)), -bits * log10(2), bits)
        assert scores[doc_id][1:] == pytest.approx(expected)


def test_unigram_scores_use_laplace_smoothing(spark):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*words_of(text), None]
    )
    total = counts.total()
    scores = index_by_id(
        unigram_scores(make_documents_df(spark, TEXTS), F.col("doc_id") % 3 != 0, 2000)
    )
    for doc_id, text in TEXTS.items():
        frequencies = [counts[token] for token in [*words_of(text), None]]
        score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        assert scores[doc_id][1:] == pytest.approx(
            (len(frequencies), sum(map(bool, frequencies)), total, score)
        )


def test_untrained_ppm_uses_eight_bits_per_byte(spark):
    (row,) = ppm_scores(
        make_documents_df(spark, {1: "abc"}), F.lit(None), order=2
    ).collect()
    assert row.code_bits == pytest.approx(32)


def test_empty_input_returns_no_scores(spark):
    for score_fn in (ppm_scores, unigram_scores):
        assert score_fn(make_documents_df(spark, {}), F.lit(True)).isEmpty()
