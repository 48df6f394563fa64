"""Test greedy string tiling against a reference, and detection of injected benchmark items."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm.arrays import permute_uint64
from tarn.llm.decontamination import (
    BLOCK_BYTES,
    contamination_report,
    drop_contaminated,
    find_leaks,
    greedy_tiles,
)
from tarn.sources.files import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    random_words,
    with_null_and_duplicate_ids,
)

ITEM_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(0, 2), max_size=25)


def reference_greedy_tiling(item, doc, min_words):
    item, doc, tiles = list(item), list(doc), []

    def match_length(i, j):
        is_match = i < len(item) and j < len(doc) and item[i] == doc[j]
        return 1 + match_length(i + 1, j + 1) if is_match else 0

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i, j in product(range(len(item)), range(len(doc)))
        ]
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if (n := -neg_length) < min_words:
            return tiles
        item[i : i + n], doc[j : j + n] = ["marked"] * n, ["taken"] * n
        tiles.append((i, j, n))


@settings(deadline=None, database=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiling_matches_reference(item, doc, min_words):
    hashed = (permute_uint64(np.array(tokens, np.int64)) for tokens in (item, doc))
    assert greedy_tiles(*hashed, min_words) == reference_greedy_tiling(
        item, doc, min_words
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 300])
def test_detects_verbatim_reordered_and_reformatted_items(spark, block_bytes):
    item = random_words(1, 30)
    other_item = random_words(2, 20)
    filler = random_words(3, 50)
    injected_docs = {
        20: filler + item + filler,
        21: item[20:] + filler + item[10:20] + item[:10],
        22: [f"{word.upper()}," for word in item],
        23: item[:18],
        24: item[:17],
        25: item[:10] * 3,
        26: item[::-1],
        27: item + other_item,
    }
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        n: " ".join(words) for n, words in injected_docs.items()
    }
    items = [(1, " ".join(item))] * 2 + [
        (None, " ".join(other_item)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    docs_df = make_documents_df(spark, with_null_and_duplicate_ids(texts))
    benchmark_df = create_dataframe(spark, items, ITEM_SCHEMA)
    leaks = find_leaks(docs_df, benchmark_df, block_bytes=block_bytes).collect()
    assert sorted(((*row[:3], len(row.tiles)) for row in leaks), key=str) == [
        (20, 1, 1.0, 1),
        (21, 1, 1.0, 3),
        (22, 1, 1.0, 1),
        (23, 1, 0.6, 1),
        (27, 1, 1.0, 1),
        (27, None, 1.0, 1),
    ]
    report = index_by_id(contamination_report(docs_df, benchmark_df))
    assert report.keys() == texts.keys() and report[27].n_items == 2
    assert {n for n in texts if report[n].contaminated} == {20, 21, 22, 23, 27}
    clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert index_by_id(clean_df).keys() == texts.keys() - {20, 21, 22, 23, 27}


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    text = " ".join(random_words(1, 30))
    assert find_leaks(
        make_documents_df(spark, {1: text}), create_dataframe(spark, [], ITEM_SCHEMA)
    ).isEmpty()
    assert find_leaks(
        make_documents_df(spark, {}), create_dataframe(spark, [(1, text)], ITEM_SCHEMA)
    ).isEmpty()
