"""Verify an excerpt against a block of candidate source documents.

Most documents that share shingles with an excerpt cannot contribute new repeats. Vectorized upper
bounds over the whole block prune them, and only the remaining documents are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarn.llm.arrays import RaggedArray, concat_ranges
from tarn.llm.passages.windows import (
    PassageRule,
    SourceShingleIndex,
    max_missing_shingles,
    flag_repetitive_positions,
    rolling_sum,
)
from tarn.llm.words import SHINGLE_WORDS

_CELLS_PER_STEP = 1 << 16


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, using a hash table."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


class ShingleIndex:
    """Inverted index from ``query_shingles`` to texts, which must be in ascending ``ids`` order."""

    def __init__(
        self,
        ids: np.ndarray,
        texts: RaggedArray,
        query_shingles: np.ndarray,
        rule: PassageRule,
    ) -> None:
        self._ids = ids
        self._texts = texts
        self._rule = rule
        self._sources: dict[int, SourceShingleIndex] = {}
        positions = np.flatnonzero(hash_isin(texts.values, query_shingles))
        positions = positions[np.argsort(texts.values[positions], kind="stable")]
        shingles = texts.values[positions]
        doc_indices = texts.owners[positions]
        # Each posting represents all occurrences of one shingle in one document.
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (shingles[1:] != shingles[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        bounds = np.flatnonzero(is_boundary)
        self._shingles = shingles[bounds[:-1]]
        self._owners = doc_indices[bounds[:-1]]
        self._first = positions[bounds[:-1]]
        self._last = positions[bounds[1:] - 1]
        is_repetitive = flag_repetitive_positions(texts.values, rule.width)[positions]
        self._is_repetitive = RaggedArray(is_repetitive, bounds).sums()

    def check(
        self, doc_id: int, excerpt: np.ndarray, is_unresolved: np.ndarray
    ) -> Iterator[tuple[int, int, int, list[list[int]]]]:
        """Yield ``SourceShingleIndex.check`` matches, each prefixed with its source id.

        Stops when no earlier document matches an unresolved word. Matched words are cleared from
        ``is_unresolved`` in place.
        """
        low, high = (
            np.searchsorted(self._shingles, excerpt, side) for side in ("left", "right")
        )
        n_earlier = np.searchsorted(self._ids, doc_id)
        postings = concat_ranges(low, high - low)
        positions = np.arange(len(excerpt)).repeat(high - low)
        doc_indices = self._owners[postings]
        n_matched = np.bincount(doc_indices)[:n_earlier]
        candidates = np.flatnonzero(
            n_matched >= self._rule.width - self._rule.max_lacking
        )
        batch_size = _CELLS_PER_STEP // len(is_unresolved) + 1
        for offset in range(0, len(candidates), batch_size):
            if not is_unresolved.any():
                return
            batch_docs = candidates[offset : offset + batch_size]
            # Postings of documents outside this batch go to an extra last row, which is discarded.
            row_by_doc = np.full(len(self._ids), len(batch_docs))
            row_by_doc[batch_docs] = np.arange(len(batch_docs))
            posting_matrix = np.full(
                (len(batch_docs) + 1, len(excerpt) + self._rule.n_words), -1
            )
            posting_matrix[row_by_doc[doc_indices], positions] = postings
            may_repeat = self._may_repeat(posting_matrix[:-1], excerpt)[
                :, : len(is_unresolved)
            ]
            for row in np.flatnonzero((may_repeat & is_unresolved).any(axis=1)):
                if (may_repeat[row] & is_unresolved).any():
                    for first, end, copied in self._source(batch_docs[row]).check(
                        excerpt
                    ):
                        is_unresolved[first:end] = False
                        yield int(self._ids[batch_docs[row]]), first, end, copied

    def _source(self, doc_index: int) -> SourceShingleIndex:
        if doc_index not in self._sources:
            self._sources[doc_index] = SourceShingleIndex(
                self._texts[doc_index], self._rule
            )
        return self._sources[doc_index]

    def _may_repeat(
        self, posting_matrix: np.ndarray, excerpt: np.ndarray
    ) -> np.ndarray:
        """Return a document-by-word mask of possible repeats, with no false negatives.

        ``posting_matrix`` holds each document's posting for each excerpt shingle, or -1 if absent.
        Rows are padded by more than a passage so they can be flattened and processed as one text.
        """
        rule = self._rule
        width = self._rule.width
        postings = posting_matrix.ravel()
        is_matched = postings >= 0
        matched_positions = np.flatnonzero(is_matched)
        is_repetitive = self._is_repetitive[posting_matrix] & (posting_matrix >= 0)
        is_repetitive[:, : len(excerpt)] |= flag_repetitive_positions(excerpt, width)
        n_required = width - max_missing_shingles(is_repetitive.ravel(), rule)
        n_matched = rolling_sum(is_matched, width)
        starts = np.flatnonzero(n_matched >= n_required)
        starts = starts[starts % posting_matrix.shape[1] + width <= len(excerpt)]
        low = (np.cumsum(is_matched) - is_matched)[starts]
        high = low + n_matched[starts]
        n_required = n_required[starts]
        is_candidate = np.zeros(len(starts), bool)
        for min_matches in np.flatnonzero(np.bincount(n_required)):
            mask = n_required == min_matches
            prefix_sums = np.concatenate(
                [
                    [0],
                    np.cumsum(
                        self._begins_close(postings[matched_positions], min_matches)
                    ),
                ]
            )
            is_candidate[mask] = (
                prefix_sums[high[mask] - min_matches + 1] > prefix_sums[low[mask]]
            )
        starts = starts[is_candidate]
        low = low[is_candidate]
        high = high[is_candidate]

        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = np.diff(starts) > width
        first = matched_positions[low[is_boundary[:-1]]]
        end = matched_positions[high[is_boundary[1:]] - 1] + SHINGLE_WORDS
        may_repeat = np.zeros(posting_matrix.size, bool)
        may_repeat[
            concat_ranges(first, (end - first) * (end - first >= rule.n_words))
        ] = True
        return may_repeat.reshape(posting_matrix.shape)

    def _begins_close(self, postings: np.ndarray, min_matches: int) -> np.ndarray:
        """Flag postings that could be the first of ``min_matches`` shared by two passages.

        The last one must come at least ``min_matches - 1`` postings later and occur within a
        passage width of the first in the source document.
        """
        width = self._rule.width
        first = self._first[postings]
        last = self._last[postings]
        window_end = last + width
        is_close = np.zeros(len(postings), bool)
        for gap in range(min_matches - 1, min(width, len(postings))):
            head = slice(len(postings) - gap)
            is_close[head] |= (first[gap:] < window_end[head]) & (
                first[head] < window_end[gap:]
            )
        return is_close
