"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import os
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tarn.llm.jaccard import regions, similarity_join
from tarn.llm.jaccard.neighbourhoods import neighbourhoods
from tarn.llm.jaccard.pivots import SetSpace
from tarn.llm.jaccard.regions import LOAD_PER_SET, MAX_LOAD
from tarn.llm.jaccard.sketches import find_candidate_pairs, sketch_sets
from tarn.llm.words import shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    replace_words,
    random_words,
    with_null_and_duplicate_ids,
    words_of,
)


def make_corpus():
    rng = random.Random(0)
    original = random_words(1, 120)
    long_text = random_words(2, 500)
    footer = random_words(3, 60)
    cluster = [
        replace_words(original, rng.sample(range(120), n % 4), n) for n in range(90)
    ]
    sliding_windows = [long_text[start : start + 80] for start in range(0, 420, 6)]
    with_footer = [random_words(100 + n, 1 + n) + footer for n in range(25)]
    # Two pairs that share 40 and 39 of 50 shingles. Only the first meets the 80% threshold.
    boundary_cases = [
        random_words(4, 44),
        random_words(4, 54),
        random_words(5, 43),
        random_words(5, 54),
    ]
    unrelated = [random_words(200 + n, 3 + 9 * n) for n in range(10)]
    texts = [
        *map(
            " ".join,
            cluster + sliding_windows + with_footer + boundary_cases + unrelated,
        )
    ]
    rng.shuffle(texts)
    return dict(enumerate([*EDGE_CASE_TEXTS, *texts, texts[0].upper()], start=-3))


def find_similar_pairs(texts):
    def make_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    sets = {doc_id: make_shingles(words_of(text)) for doc_id, text in texts.items()}
    pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    return sets, pairs + [(b, a) for a, b in pairs]


def expected_rows(texts):
    sets, pairs = find_similar_pairs(texts)
    component_ids = {doc_id: doc_id for doc_id in texts}
    while updates := {
        a: component_ids[b] for a, b in pairs if component_ids[b] < component_ids[a]
    }:
        component_ids |= updates
    return {
        i: (i, len(sets[i]), component_ids[i], sum(a == i for a, _ in pairs))
        for i in texts
    }


@pytest.mark.parametrize(
    ("count_links", "max_load"),
    [
        (True, MAX_LOAD),
        (True, 24 * LOAD_PER_SET),
        (False, 24 * LOAD_PER_SET),
    ],
)
def test_similarity_join_matches_brute_force(spark, count_links, max_load):
    texts = make_corpus()
    docs_df = make_documents_df(spark, with_null_and_duplicate_ids(texts))
    actual = index_by_id(
        similarity_join(docs_df, count_links=count_links, max_load=max_load)
    )
    assert actual == {
        i: row[: 3 + count_links] for i, row in expected_rows(texts).items()
    }


def test_pivots_keep_all_similar_pairs_and_prune_most_comparisons():
    texts = dict(enumerate(text for text in make_corpus().values() if words_of(text)))
    space = SetSpace(shingle_sets(pa.array(texts.values())).to_lists(), Fraction(4, 5))
    indices = np.arange(len(texts))
    pairs = np.hstack(list(space.links(indices, indices)))
    assert sorted(map(tuple, pairs.T.tolist())) == sorted(find_similar_pairs(texts)[1])
    in_partition, in_window, _ = space.assign(
        indices, space.choose_pivots(indices[::13])
    )
    assert in_partition.sum(axis=0) @ in_window.sum(axis=0) < len(indices) ** 2 / 2


def collect_neighbourhoods(spark, texts, **options):
    sets = shingle_sets(pa.array(map(" ".join, texts))).to_lists()
    nodes_df = spark.createDataFrame(
        pa.table({"node": range(len(texts)), "shingles": sets})
    )
    return dict(neighbourhoods(nodes_df, Fraction(4, 5), **options).collect())


def test_shared_phrases_do_not_merge_unrelated_texts_into_one_region(spark):
    # Synthetic near-duplicate pairs. Each pair shares one phrase with the next.
    texts = [
        random_words(n, 200) + random_words(100 + n + offset, 5)
        for n in range(30)
        for offset in (0, 1)
    ]
    assert collect_neighbourhoods(spark, texts) == {
        node: node - node % 2 for node in range(60)
    }


def test_group_too_large_for_sketch_comparison_stays_in_one_region(spark):
    texts = [random_words(1, 30) + [f"end{n}"] for n in range(1100)]
    assert collect_neighbourhoods(spark, texts) == dict.fromkeys(range(1100), 0)


def test_sketches_of_varying_lengths_have_no_false_negatives():
    texts = [text for text in make_corpus().values() if words_of(text)]
    texts += [
        " ".join(random_words(6, n))
        for n in (244, 304, 500, 516, 517, 624, 40_000, 49_000)
    ]
    sets = shingle_sets(pa.array(texts))
    candidates = find_candidate_pairs(
        sketch_sets(sets), sets.sizes, Fraction(4, 5)
    ).T.tolist()
    similar_pairs = find_similar_pairs(dict(enumerate(texts)))[1]
    assert set(map(frozenset, similar_pairs)) <= set(map(frozenset, candidates))
    assert len(candidates) < len(texts) ** 2 / 4


def test_multi_pass_shuffle_keeps_similar_sets_in_same_region(spark):
    texts = [words for words in map(words_of, make_corpus().values()) if words]
    region_by_node = collect_neighbourhoods(spark, texts, n_passes=3)
    _, pairs = find_similar_pairs(dict(enumerate(map(" ".join, texts))))
    assert all(region_by_node[a] == region_by_node[b] for a, b in pairs)


def test_dense_cluster_is_joined_in_batches_without_missing_pairs(spark, monkeypatch):
    tile_batches = []
    original_join_tiles = regions._join_tiles

    def join_tiles_spy(tiles, threshold):
        tile_batches.append(tiles)
        return original_join_tiles(tiles, threshold)

    monkeypatch.setattr(regions, "_join_tiles", join_tiles_spy)
    # Synthetic near-duplicates with similarities close to the threshold.
    rng = random.Random(0)
    original = random_words(1, 1000)
    texts = {
        n: " ".join(replace_words(original, rng.sample(range(1000), 12), n))
        for n in range(110)
    }
    result_df = similarity_join(
        make_documents_df(spark, texts), max_load=8 * LOAD_PER_SET
    )
    assert index_by_id(result_df) == expected_rows(texts) and len(tile_batches) > 1


def test_similarity_join_uses_one_python_worker_per_task(spark, monkeypatch, tmp_path):
    texts = {
        n: " ".join(replace_words(random_words(1, 200), [100], n)) for n in range(4)
    }
    docs_df = make_documents_df(spark, texts)
    original_map_in_arrow = type(docs_df).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        def wrapper(batches):
            (tmp_path / f"{TaskContext.get().taskAttemptId()}.{os.getpid()}").touch()
            return func(batches)

        return original_map_in_arrow(df, wrapper, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_spy)
    assert index_by_id(similarity_join(docs_df)) == expected_rows(texts)
    workers_per_task = Counter(path.stem for path in tmp_path.iterdir())
    assert set(workers_per_task.values()) == {1}


def test_empty_input_returns_no_groups(spark):
    assert similarity_join(make_documents_df(spark, {})).isEmpty()
