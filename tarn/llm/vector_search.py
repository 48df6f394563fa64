"""Exact top-k inner product search using term-at-a-time scoring.

Queries and candidates are partitioned into size-bounded blocks. Each block pair (a tile) is
processed in one task, so neither side has to be small enough to broadcast. The task builds an
inverted index of its candidates, with one posting list per dimension. Each query scatter-adds the
weighted postings of its nonzero components into a dense score array and selects its top k with
``np.partition``. Spark then merges the per-tile results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.arrays import RaggedArray, concat_ranges
from tarn.llm.tasks import Columns, map_groups
from tarn.operators.ordering import top_k

BLOCK_COMPONENTS = 1 << 18

_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Candidates with the query's own id are
    excluded, and ties are broken by ascending id.

    Edge cases: rows with a null id, vector or component are dropped. Shorter vectors are treated
    as zero-padded. Rows with the same id are deduplicated, keeping the highest score. Scores are
    clamped to the int64 range. Other columns are ignored, and the result is empty if either input
    is empty.
    """
    queries, n_query_blocks = _assign_blocks(queries, block_components)
    candidates, n_candidate_blocks = _assign_blocks(candidates, block_components)

    def explode_block_ids(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = F.col("block")
    other_block = F.col("other")
    tiled_queries = queries.withColumn(
        "other", explode_block_ids(n_candidate_blocks)
    ).withColumns(
        {"tile": block * n_candidate_blocks + other_block, "is_query": F.lit(True)}
    )
    tiled_candidates = candidates.withColumn(
        "other", explode_block_ids(n_query_blocks)
    ).withColumns(
        {
            "tile": other_block.cast("long") * n_candidate_blocks + block,
            "is_query": F.lit(False),
        }
    )
    tiles = tiled_queries.union(tiled_candidates).select(
        "tile", "is_query", "vec_id", "vector"
    )
    schema = "query_id long, vec_id long, score long"
    tile_matches = map_groups(tiles, "tile", partial(_search_tile, k=k), schema)
    ranked = top_k(tile_matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


class Postings:
    """Inverted index of a block, mapping each dimension to its nonzero rows and their weights."""

    def __init__(self, vectors: RaggedArray) -> None:
        nonzero_indices = np.flatnonzero(vectors.values)
        terms = concat_ranges(0, vectors.sizes)[nonzero_indices]
        sorted_indices = nonzero_indices[np.argsort(terms, kind="stable")]
        sizes = np.bincount(terms)
        self._rows = list(RaggedArray.of_sizes(vectors.owners[sorted_indices], sizes))
        self._weights = list(
            RaggedArray.of_sizes(vectors.values[sorted_indices], sizes)
        )
        self._n_vectors = len(vectors)
        self._largest = np.abs(vectors.values.astype(float)).max(initial=0)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Compute the inner product of the query with every indexed vector."""
        query = query[: len(self._rows)]
        may_overflow = np.abs(query.astype(float)).sum() * self._largest > _LONG.max / 2
        dtype = object if may_overflow else np.int64
        scores = np.zeros(self._n_vectors, dtype)
        for term in np.flatnonzero(query).tolist():
            weighted = int(query[term]) * self._weights[term].astype(dtype, copy=False)
            np.add.at(scores, self._rows[term], weighted)
        return (
            scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            if may_overflow
            else scores
        )


def _assign_blocks(df: DataFrame, block_components: int) -> tuple[DataFrame, int]:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    df = df.where(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
    n_components = df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    n_blocks = ceil(n_components / block_components)
    return (
        df.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))),
        n_blocks,
    )


def _search_tile(tile: pa.RecordBatch, k: int) -> Iterator[Columns]:
    tile = tile.sort_by("vec_id")
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"]))
    if not len(queries) or not len(candidates):
        return
    postings = Postings(RaggedArray.of_lists(candidates["vector"]))
    candidate_ids, first_indices = np.unique(candidates["vec_id"], return_index=True)
    query_ids, row_counts = np.unique(queries["vec_id"], return_counts=True)
    query_vectors = iter(RaggedArray.of_lists(queries["vector"]))
    matches = []
    for query_id, n in zip(query_ids, row_counts):
        scores = np.maximum.reduce(
            [postings.scores(next(query_vectors)) for _ in range(n)]
        )
        is_not_self = candidate_ids != query_id
        scores = np.maximum.reduceat(scores, first_indices)[is_not_self]
        top_indices = _top_k_indices(scores, k)
        matches.append(
            (
                np.full(len(top_indices), query_id),
                candidate_ids[is_not_self][top_indices],
                scores[top_indices],
            )
        )
    yield [np.concatenate(column) for column in zip(*matches)]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores without sorting. Ties favor the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]
