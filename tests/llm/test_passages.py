"""Tests for passage deduplication, using brute-force references and injected duplicates."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from tarn.llm.arrays import RaggedArray, find_true_runs, permute_uint64
from tarn.llm.passages import (
    PassageRule,
    dedup,
    find_repeats,
    remove_repeats,
    signatures,
)
from tarn.llm.passages.holders import ShingleIndex
from tarn.llm.passages.windows import (
    SourceShingleIndex,
    build_compact_windows,
    find_candidate_ranges,
)
from tarn.llm.words import ngrams, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    replace_words,
    random_words,
    with_null_and_duplicate_ids,
    words_of,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=4), st.integers(1, 6)
)
def test_each_passage_maps_to_one_window_with_its_min_hash(texts, width):
    tokens = RaggedArray.of_sizes(
        np.array(sum(texts, []), np.int64), [len(text) for text in texts]
    )
    hashes = RaggedArray(permute_uint64(tokens.values, 3), tokens.bounds)
    expected = [
        (text_idx, start, text_hashes[start : start + width].min())
        for text_idx, text_hashes in enumerate(hashes)
        for start in range(len(text_hashes) - width + 1)
    ]
    windows = build_compact_windows(tokens, width, 3).T
    actual = [
        (text_idx, start, min_hash)
        for text_idx, min_hash, first, last in windows
        for start in range(first, last + 1)
    ]
    assert sorted(actual) == expected


def count_missed_pairs(rule, n_pairs):
    originals = permute_uint64(np.arange(n_pairs * 46)).reshape(n_pairs, 46)
    copies = originals.copy()
    copies[:, 20:25] += 1

    def compute_min_hashes(passages, seed):
        shingles = RaggedArray.of_sizes(passages.ravel(), np.full(n_pairs, 46))
        text_indices, min_hashes, _, _ = build_compact_windows(
            shingles, rule.width, seed
        )
        return min_hashes[np.argsort(text_indices)]

    seeds = range(rule.n_hashes)
    n_matches = sum(
        compute_min_hashes(originals, seed) == compute_min_hashes(copies, seed)
        for seed in seeds
    )
    return (n_matches < rule.n_agreeing).sum()


def test_candidate_recall_for_shortest_passages_at_similarity_threshold():
    assert count_missed_pairs(PassageRule(), 100_000) <= 20


def test_only_sources_of_overlapping_windows_are_candidates():
    windows = np.array([[7, 100, 110], [8, 110, 120], [9, 121, 130], [7, 112, 115]]).T
    assert find_candidate_ranges(windows, PassageRule()) == [(7, 50, 215), (8, 60, 220)]


WINDOWS = st.tuples(st.integers(-1, 1), st.integers(0, 60), st.integers(0, 9))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(WINDOWS, min_size=1, max_size=25), min_size=1, max_size=4))
def test_batched_window_merge_matches_per_text_reference(windows_by_text):
    rule = PassageRule(n_words=5, n_hashes=3)
    windows_by_text = [
        [(source, first, first + n) for source, first, n in windows]
        for windows in windows_by_text
    ]
    window_type = pa.struct(
        {"source_id": pa.int64(), "first": pa.int32(), "last": pa.int32()}
    )
    merged = dedup._join_windows(pa.array(windows_by_text, pa.list_(window_type)), rule)
    for windows, *actual in zip(
        windows_by_text, *(column.to_pylist() for column in merged), strict=True
    ):
        depth, candidate_masks = np.zeros(90, int), {
            source: np.zeros(90, bool) for source in (-1, 0, 1)
        }
        for _, first, last in windows:
            depth[first : last + 1] += 1
        for source, first, last in windows:
            candidate_masks[source][max(first - 5, 0) : last + 10] |= (
                depth[first : last + 1].max() >= 2
            )
        expected = [
            (source, *run)
            for source in candidate_masks
            for run in find_true_runs(candidate_masks[source])
        ]
        assert sorted(tuple(candidate.values()) for candidate in actual[0]) == expected
        assert actual[1:] == [find_true_runs(depth >= 3), find_true_runs(depth >= 2)]


def test_embedded_exact_duplicate_skips_similarity_check(monkeypatch):
    monkeypatch.delattr(SourceShingleIndex, "_are_similar")
    source_index = SourceShingleIndex(permute_uint64(np.arange(20, 90)), PassageRule())
    assert list(source_index.repeats(permute_uint64(np.arange(120)))) == [(20, 94)]


@pytest.mark.parametrize(
    ("n_changed", "expected"), [(0, [(0, 50)]), (5, [(0, 50)]), (6, [])]
)
def test_verification_applies_exact_similarity_threshold(n_changed, expected):
    excerpt = permute_uint64(np.arange(46))
    excerpt[20 : 20 + n_changed] += 1
    assert (
        list(
            SourceShingleIndex(
                permute_uint64(np.arange(-9, 60)), PassageRule()
            ).repeats(excerpt)
        )
        == expected
    )


def test_removes_duplicate_passages_from_all_but_first_document(spark):
    passage = random_words(1, 51)
    long_passage = random_words(2, 200)
    line = random_words(3, 30)
    injected = {
        20: passage,
        21: long_passage,
        22: replace_words(long_passage, [70, 140]),
        23: long_passage[:100] + ["inserted"] + long_passage[100:],
        24: [word.upper() for word in passage],
        25: line,
        26: line,
        27: passage[:49],
        **dict.fromkeys(range(30, 330), passage),
    }
    unique_words = {
        n: [f"{word}{n}" for word in random_words(1000 + n, n % 60 + 1 + n % 70)]
        for n in injected
    }
    context = {
        n: (words[: n % 60], words[n % 60 :]) for n, words in unique_words.items()
    }
    texts = {
        n: " ".join(context[n][0] + words + context[n][1])
        for n, words in injected.items()
    }
    docs_df = make_documents_df(
        spark,
        with_null_and_duplicate_ids(
            dict(enumerate(EDGE_CASE_TEXTS + ["same " * 100])) | texts
        ),
    )
    repeats_df = find_repeats(docs_df)

    source_ids = {22: 21, 23: 21, 24: 20, **dict.fromkeys(range(30, 330), 20)}
    expected = {
        n: (n, n % 60, n % 60 + len(injected[n]), source_id)
        for n, source_id in source_ids.items()
    }
    earliest_df = repeats_df.groupBy("doc_id", "first_word", "end_word").min(
        "source_id"
    )
    assert index_by_id(earliest_df) == expected | {9: (9, 0, 100, 6)}
    cleaned = index_by_id(remove_repeats(docs_df, repeats_df))
    assert [cleaned[n].text for n in range(10)] == [*EDGE_CASE_TEXTS, ""]
    for n, text in texts.items():
        assert cleaned[n].text == (
            " ".join(sum(context[n], [])) if n in source_ids else text
        )
        assert cleaned[n].n_removed_words == len(injected[n]) * (n in source_ids)
        assert cleaned[n].has_repeat == (n not in (25, 26, 27))


def test_finds_exact_duplicates_when_all_shingles_occur_earlier(spark, as_if_large):
    rng = random.Random(0)
    passage = random_words(1, 60)
    lines = [random_words(n, 20) for n in range(2, 8)]
    texts = [
        passage[:45] + random_words(8, 5),
        random_words(9, 5) + passage[15:],
        passage,
        ["so", *passage],
    ]
    texts += [sum(rng.choices(lines, k=rng.randint(2, 7)), []) for _ in range(150)]
    texts = dict(enumerate(map(" ".join, texts)))
    first_doc_ids, expected = {}, set()
    for doc_id, words in enumerate(map(words_of, texts.values())):
        for start in range(len(words) - 49):
            source_id = first_doc_ids.setdefault(
                tuple(words[start : start + 50]), doc_id
            )
            if source_id < doc_id:
                expected |= {
                    (doc_id, source_id, pos) for pos in range(start, start + 50)
                }

    repeats = find_repeats(make_documents_df(spark, texts)).collect()
    actual = {(*ids, pos) for *ids, first, end in repeats for pos in range(first, end)}
    assert (3, 2, 1) in expected and len(expected - actual) == 0
    assert min(row.doc_id for row in repeats) >= 2


def repeated_words(repeats_df):
    rows = repeats_df.collect()
    return {
        (row.doc_id, pos) for row in rows for pos in range(row.first_word, row.end_word)
    }


def brute_force_repeated_words(texts):
    shingles = [
        [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
        for words in texts
    ]
    passages = [
        [set(doc_shingles[pos : pos + 46]) for pos in range(len(doc_shingles) - 45)]
        for doc_shingles in shingles
    ]
    repeated = set()
    for source_id, doc_id in combinations(range(len(texts)), 2):
        source_shingles, is_covered = set(shingles[source_id]), np.zeros(
            len(shingles[doc_id]), bool
        )
        for start, passage in enumerate(passages[doc_id]):
            candidates = (
                passages[source_id]
                if len(passage & source_shingles) / len(passage) >= 0.8
                else []
            )
            if any(
                len(passage & candidate) / len(passage | candidate) >= 0.8
                for candidate in candidates
            ):
                is_covered[start : start + 46] = True
        for run_start, run_end in find_true_runs(is_covered):
            shared_positions = [
                pos
                for pos in range(run_start, run_end)
                if shingles[doc_id][pos] in source_shingles
            ]
            if shared_positions[-1] + 5 - shared_positions[0] >= 50:
                repeated |= {
                    (doc_id, pos)
                    for pos in range(shared_positions[0], shared_positions[-1] + 5)
                }
    return repeated


def test_finds_near_duplicates_when_earlier_documents_contain_fragments(
    spark, as_if_large
):
    # The texts and word replacements are synthetic.
    rng = random.Random(0)
    lines = [random_words(n, 20) for n in range(2, 8)]
    texts = []
    for seed in (1, *range(10, 15)):
        passage = random_words(seed, 60)
        texts += [
            passage[:45] + random_words(8, 5),
            random_words(9, 5) + passage[15:],
            passage,
        ]
        texts.append(replace_words(["so", *passage], [30]))
    for n in range(80):
        words = sum(rng.choices(lines, k=rng.randint(2, 5)), [])
        texts.append(replace_words(words, rng.sample(range(len(words)), n % 3), n))

    expected = brute_force_repeated_words(texts)
    repeats_df = find_repeats(
        make_documents_df(spark, dict(enumerate(map(" ".join, texts))))
    )
    assert (3, 2, 1, 61) in repeats_df.collect()
    assert repeated_words(repeats_df) == expected


def test_verification_continues_past_partial_matches_in_source():
    passage = permute_uint64(np.arange(46))
    filler = permute_uint64(np.arange(100, 160))
    source = np.concatenate([passage[:9], filler, passage[-9:], filler[::-1], passage])
    passage[20:25] += 1
    assert list(SourceShingleIndex(source, PassageRule()).repeats(passage)) == [(0, 50)]


def make_near_duplicates(original, n_copies):
    # Synthetic copies with a few words replaced, deleted or inserted.
    rng = random.Random(0)
    copies = [list(original) for _ in range(n_copies)]
    for words in copies[1:]:
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 3)] = rng.choices(
                "ab", k=rng.randint(0, 1)
            )
    return copies


@pytest.mark.parametrize(
    "original",
    [
        random_words(1, 130),
        random_words(2, 30) * 4,
        random_words(3, 9) * 8 + random_words(4, 50),
    ],
)
def test_shingle_index_marks_same_words_as_per_source_indexes(original):
    shingles = ngrams(
        split_words(pa.array(map(" ".join, make_near_duplicates(original, 50)))).hashes,
        5,
    )
    index = ShingleIndex(
        np.arange(len(shingles)), shingles, shingles.values, PassageRule()
    )
    source_indexes = [
        SourceShingleIndex(doc_shingles, PassageRule()) for doc_shingles in shingles
    ]
    for doc_id, excerpt in enumerate(shingles):
        expected, is_unmatched = np.ones((2, len(excerpt) + 4), bool)
        for source_index in source_indexes[:doc_id]:
            for first, end in source_index.repeats(excerpt):
                expected[first:end] = False
        assert all(
            match[0] < doc_id for match in index.check(doc_id, excerpt, is_unmatched)
        )
        assert is_unmatched.tolist() == expected.tolist()


def test_near_duplicates_avoid_all_pairs_shuffle(spark, monkeypatch):
    excerpt_counts = []
    original_excerpts = dedup._excerpts

    def excerpts_spy(candidates_df):
        excerpt_counts.append(original_excerpts(candidates_df).count())
        return original_excerpts(candidates_df)

    monkeypatch.setattr(dedup, "_excerpts", excerpts_spy)
    monkeypatch.setattr(dedup, "_PIECE_LOAD", 1 << 16)
    texts = make_near_duplicates(random_words(1, 110), 100)
    repeats_df = find_repeats(
        make_documents_df(spark, dict(enumerate(map(" ".join, texts))))
    )
    assert repeated_words(repeats_df) == brute_force_repeated_words(texts)
    assert 0 < sum(excerpt_counts[1:]) < 5 * len(texts)


def test_windows_unique_to_one_document_are_not_materialized(spark, monkeypatch):
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    texts = {n: " ".join(random_words(n, 500)) for n in range(100)} | {
        100: " ".join(random_words(0, 60))
    }
    assert find_repeats(make_documents_df(spark, texts)).collect() == [(100, 0, 0, 60)]
    assert 0 < sum(row_counts) < 5 * len(texts)


def test_large_duplicate_group_is_matched_in_passage_runs(spark, monkeypatch):
    row_counts = []

    def shared_signatures_spy(*args, **kwargs):
        shared_df = signatures.shared_signatures(*args, **kwargs)
        if "low_half" in shared_df.columns:
            row_counts.append(shared_df.count())
        return shared_df

    monkeypatch.setattr(dedup, "shared_signatures", shared_signatures_spy)
    texts = dict.fromkeys(range(600), " ".join(random_words(1, 90)))
    repeats_df = find_repeats(make_documents_df(spark, texts))
    assert sorted(repeats_df.collect()) == [(n, 0, 0, 90) for n in range(1, 600)]
    assert 0 < sum(row_counts) < 2 * len(texts)


def test_exact_duplicate_runs_stay_contiguous_across_frequent_and_rare_passages(spark):
    texts = (
        make_near_duplicates(random_words(1, 80), 300)[::-1] * 2
        + [random_words(1, 80)] * 1500
    )
    first_doc_ids, duplicate_starts = {}, {}
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            source_id = first_doc_ids.setdefault(
                tuple(words[start : start + 50]), doc_id
            )
            if source_id < doc_id:
                duplicate_starts.setdefault(
                    (doc_id, source_id), np.zeros(len(words), bool)
                )[start] = True
    expected = [
        (*ids, run_start, run_end + 49, [[run_start, run_end]])
        for ids, start_mask in duplicate_starts.items()
        for run_start, run_end in find_true_runs(start_mask)
    ]
    docs_df = make_documents_df(spark, dict(enumerate(map(" ".join, texts))))
    docs_df = docs_df.selectExpr(
        "*", "array(array(0L, size(split(text, ' ')) - 49L)) AS starts"
    )
    assert sorted(dedup._exact_repeats(docs_df, PassageRule()).collect()) == sorted(
        expected
    )


def test_empty_table_has_no_repeats(spark):
    docs_df = make_documents_df(spark, {})
    assert remove_repeats(docs_df, find_repeats(docs_df)).isEmpty()
