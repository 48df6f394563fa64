"""Tests for exact top-k vector search against a brute-force inner product ranking."""

import random

import pytest
from pyspark.sql import functions as F

from tarn.llm.vector_search import quantize, search
from tarn.sources.files import create_dataframe

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    scores = {}
    for query_id, query in queries:
        for vec_id, vector in candidates:
            score = max(
                min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
            )
            query_scores = scores.setdefault(query_id, {})
            query_scores[vec_id] = max(score, query_scores.get(vec_id, score))
    rows = []
    for query_id, query_scores in sorted(scores.items()):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in query_scores.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(("k", "block_components"), [(10, 60), (500, 10**6)])
def test_blockwise_search_returns_exact_top_k_and_breaks_ties_by_smaller_id(
    spark, k, block_components
):
    rng = random.Random(0)
    rows = [(n, [rng.choice([-2, 0, 0, 1]) for _ in range(6)]) for n in range(-10, 110)]
    rows += [
        (200, []),
        (205, [0] * 6),
        (210, [1] * 9),
        (215, [2**62, 2**62]),
        (5, [3]),
        (7, [0, 9]),
    ]
    invalid_rows = [(None, [1]), (300, None), (305, [1, None])]
    vectors_df = create_dataframe(spark, rows + invalid_rows, VECTOR_SCHEMA).withColumn(
        "block", F.lit("extra")
    )
    actual_df = search(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, k, block_components
    )
    assert sorted(actual_df.collect()) == brute_force_top_k(
        [r for r in rows if r[0] % 5 == 0], rows, k
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.0001, 0.0001],
        [float("nan")],
        [float("-inf")],
        [None, 1.0],
        None,
        [],
    ]
    vectors_df = create_dataframe(
        spark, [(vector,) for vector in vectors], "v array<float>"
    )
    actual = [row[0] for row in vectors_df.select(quantize(F.col("v"))).collect()]
    assert actual == [[512, -1, 0], None, None, None, None, []]


def test_search_returns_no_rows_without_queries_or_candidates(spark):
    single_df = create_dataframe(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = create_dataframe(spark, [], VECTOR_SCHEMA)
    assert all(
        search(*inputs).isEmpty()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    )
