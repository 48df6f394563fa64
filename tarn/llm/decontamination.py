"""Detect benchmark contamination with greedy string tiling, even when passages are reordered.

Text is split into tokens on ASCII whitespace and punctuation, with ASCII letters lowercased. Short
token n-grams (*seeds*) are the join keys between documents and benchmark items. A pair is tiled if
its shared seeds could cover enough of the item: the longest common runs are marked first, and no
token is used twice.

The benchmark is split into blocks by byte size and broadcast, with one pass over the documents per
block, so the documents are never shuffled.

Edge cases: null texts and items shorter than the minimum tile length match nothing. Duplicate items
count once, and items with a null id still match. Documents with a null ``doc_id`` are dropped, and
duplicate ids keep the text that sorts last. Other columns are ignored. With an empty benchmark, no
document is contaminated.
"""

from __future__ import annotations

import heapq
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.arrays import RaggedArray, find_true_runs
from tarn.llm.corpus import select_texts_by_id, deduplicate_by_doc_id
from tarn.llm.tasks import make_text_udf
from tarn.llm.words import karp_rabin, ngrams, split_words
from tarn.operators.relational import union_all
from tarn.workspace import checkpoint_with_metrics, materialize_to_parquet

BLOCK_BYTES = 8 << 20

_SEPARATORS = string.whitespace + string.punctuation
_BYTES_PER_ITEM = 32
_LEAKS_TYPE = (
    "array<struct<item_id long, coverage double, "
    "tiles array<struct<item_word int, doc_word int, n_words int>>>>"
)


@dataclass(frozen=True)
class TilingRule:
    """An item has leaked if tiles of at least ``min_words`` cover ``min_coverage`` of its words."""

    min_words: int = 4
    min_coverage: float = 0.6


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: TilingRule = TilingRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each leaked (``doc_id``, ``item_id``) pair with its ``coverage`` and ``tiles``."""
    docs, leak_columns = select_texts_by_id(docs), _iter_leak_columns(
        benchmark, rule, block_bytes
    )
    return union_all(
        [
            materialize_to_parquet(docs.select("doc_id", F.inline(leaks)), "leaks")
            for leaks in leak_columns
        ]
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: TilingRule = TilingRule()
) -> DataFrame:
    """Report ``contaminated``, ``n_items`` and the highest-coverage item for each ``doc_id``.

    Coverage ties go to the lowest ``item_id``.
    """
    best_match = F.min_by(
        F.struct("item_id", "coverage", "tiles"),
        F.struct(-F.col("coverage"), "item_id"),
    )
    leaks = find_leaks(docs, benchmark, rule).groupBy("doc_id")
    leaks = leaks.agg(F.count("*").alias("n_items"), best_match.alias("best"))
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(leaks, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull("best.coverage").alias("coverage"),
        F.zeroifnull(F.array_size("best.tiles")).alias("n_tiles"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: TilingRule = TilingRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    for block_id, leaks in enumerate(_iter_leak_columns(benchmark, rule, block_bytes)):
        # Run a separate pass per block so that a task holds only one block at a time.
        docs = (materialize_to_parquet(docs, "clean") if block_id else docs).where(
            F.size(leaks) == 0
        )
    return docs


def greedy_tiles(
    item: np.ndarray, doc: np.ndarray, min_words: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (item offset, document offset, length), longest first.

    Uses Running Karp-Rabin: hashes at the current search length find alignments with a match at
    least that long, those matches are marked, and the search length is halved.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)

    def find_unmarked_matches(
        i: int, j: int, n: int, min_length: int
    ) -> list[tuple[int, int, int]]:
        item_span = slice(i, i + n)
        doc_span = slice(j, j + n)
        runs = find_true_runs(
            (item[item_span] == doc[doc_span])
            & item_unmarked[item_span]
            & doc_unmarked[doc_span]
        )
        return [
            (start - end, i + start, j + start)
            for start, end in runs
            if end - start >= min_length
        ]

    tiles, search_length = [], 2 * len(item)
    while search_length > min_words and item_unmarked.sum() >= min_words:
        search_length = max(search_length // 2, min_words)
        heap = []
        for offset in _find_alignment_offsets(
            karp_rabin(item, search_length), karp_rabin(doc, search_length)
        ):
            i, j = max(-offset, 0), max(offset, 0)
            heap += find_unmarked_matches(
                i, j, min(len(item) - i, len(doc) - j), search_length
            )
        heapq.heapify(heap)
        while heap and item_unmarked.any():
            neg_length, i, j = match = heapq.heappop(heap)
            submatches = find_unmarked_matches(i, j, -neg_length, search_length)
            if submatches == [match]:
                item_unmarked[i : i - neg_length] = doc_unmarked[j : j - neg_length] = (
                    False
                )
                tiles.append((i, j, -neg_length))
            else:
                for submatch in submatches:
                    heapq.heappush(heap, submatch)
    return tiles


class SeedIndex:
    """Word hashes for a block of benchmark items, with an inverted index from seeds to items."""

    def __init__(self, items: pa.Table, rule: TilingRule) -> None:
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        self.words = split_words(items["text"].combine_chunks(), _SEPARATORS).hashes
        seeds = ngrams(self.words, rule.min_words)
        self._seeds, counts = np.unique(seeds.values, return_counts=True)
        self._items = RaggedArray.of_sizes(
            seeds.owners[np.argsort(seeds.values)], counts
        )
        self._item_sizes = self.words.sizes
        # A single-hash Bloom filter lets nearly all document n-grams skip the binary search.
        self._may_be_seed = np.zeros(16 << len(self._seeds).bit_length(), bool)
        self._may_be_seed[self._slots(self._seeds)] = True

    def candidates(self, docs: RaggedArray) -> Iterator[tuple[int, int]]:
        """Yield (document, item) index pairs whose shared seeds could reach ``min_coverage``."""
        doc_ngrams = ngrams(docs, self.rule.min_words)
        doc_ngrams = doc_ngrams.where(self._may_be_seed[self._slots(doc_ngrams.values)])
        seed_indices = np.minimum(
            np.searchsorted(self._seeds, doc_ngrams.values), len(self._seeds) - 1
        )
        shared_seeds, _ = (
            RaggedArray(seed_indices, doc_ngrams.bounds)
            .where(self._seeds[seed_indices] == doc_ngrams.values)
            .counted()
        )
        for doc_idx in np.flatnonzero(shared_seeds.sizes).tolist():
            items, n_seeds = np.unique(
                self._items.take(shared_seeds[doc_idx]).values, return_counts=True
            )
            max_coverage = n_seeds * self.rule.min_words / self._item_sizes[items]
            yield from (
                (doc_idx, item_idx)
                for item_idx in items[max_coverage >= self.rule.min_coverage].tolist()
            )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & (len(self._may_be_seed) - 1)


def _iter_leak_columns(
    benchmark: DataFrame, rule: TilingRule, block_bytes: int
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing the block's items that leaked into ``text``."""
    spark = benchmark.sparkSession
    items = (
        benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    )
    items, metrics = checkpoint_with_metrics(
        items, n=F.sum(F.octet_length("text") + _BYTES_PER_ITEM)
    )
    n_blocks = ceil((metrics["n"] or 1) / block_bytes)
    for block_id in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        index = spark.sparkContext.broadcast(SeedIndex(block.toArrow(), rule))
        yield make_text_udf(
            spark, partial(_find_batch_leaks, shared=index), _LEAKS_TYPE
        )("text")


def _find_batch_leaks(
    texts: pa.Array, shared: Broadcast[SeedIndex]
) -> list[list[tuple]]:
    index = shared.value
    words = split_words(texts, _SEPARATORS).hashes
    leaks = [[] for _ in range(len(texts))]
    for doc_idx, item_idx in index.candidates(words):
        tiles = greedy_tiles(
            index.words[item_idx], words[doc_idx], index.rule.min_words
        )
        coverage = sum(n_words for _, _, n_words in tiles) / len(index.words[item_idx])
        if coverage >= index.rule.min_coverage:
            leaks[doc_idx].append((index.item_ids[item_idx], coverage, tiles))
    return leaks


def _find_alignment_offsets(
    item_hashes: np.ndarray, doc_hashes: np.ndarray
) -> set[int]:
    """Return the offsets (document position minus item position) at which hashes match."""
    hits = np.flatnonzero(np.isin(doc_hashes, item_hashes))
    offsets = set()
    for item_pos in np.flatnonzero(np.isin(item_hashes, doc_hashes[hits])):
        offsets.update(
            (hits[doc_hashes[hits] == item_hashes[item_pos]] - item_pos).tolist()
        )
    return offsets
