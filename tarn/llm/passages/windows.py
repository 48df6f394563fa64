"""Compact windows, candidate generation by interval join, and candidate verification.

A *passage* is a fixed number of consecutive words, and its tokens are its shingles. In the
Cartesian tree of a text's token hashes, every passage that lies within a node's subtree and covers
the node has that node as its min-hash. One *compact window* per node therefore represents all those
passages, and a text has about two windows per passage length, instead of one signature per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tarn.llm.arrays import RaggedArray, find_true_runs, permute_uint64
from tarn.llm.words import SHINGLE_WORDS, karp_rabin

# Multiplying positions by this odd number breaks ties pseudo-randomly, which keeps the tree
# shallow for repetitive texts.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_32_BITS_MASK = 2**32 - 1
_PASSAGES_PER_CHECK = 4096
_PASSAGES_PER_MATMUL = 256
_EPSILON = 1e-9


@dataclass(frozen=True)
class PassageRule:
    """Passages of ``n_words`` are duplicates if their shingles reach the Jaccard ``similarity``.

    A passage is a candidate if ``n_agreeing`` of its ``n_hashes`` min-hashes occur in earlier
    documents.
    """

    n_words: int = 50
    similarity: float = 0.8
    n_hashes: int = 8
    n_agreeing: int = 2

    def __post_init__(self) -> None:
        if self.n_words < SHINGLE_WORDS or not 0 < self.n_agreeing <= self.n_hashes:
            raise ValueError(
                "a passage needs a whole shingle, and some of its hashes must agree"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.n_words - SHINGLE_WORDS + 1

    @property
    def max_lacking(self) -> int:
        """The maximum number of shingle positions in a duplicate with no match in its source."""
        return int(self.width * (1 - self.similarity) + _EPSILON)


def build_compact_windows(shingles: RaggedArray, width: int, seed: int) -> np.ndarray:
    """Return windows as four rows: text index, min-hash, and first and last passage start.

    The Cartesian trees of all texts are built together, top down and one level at a time, stopping
    at subtrees too small to hold a passage.
    """
    hashes = permute_uint64(shingles.values, seed)
    keys = (
        hashes & ~_LOW_32_BITS_MASK
        | np.arange(len(hashes)) * _HASH_MULTIPLIER & _LOW_32_BITS_MASK
    )
    keys = np.append(keys, 0)
    windows = [np.zeros((4, 0), np.int64)]
    subtrees = np.stack([shingles.bounds[:-1], shingles.bounds[1:]], axis=1)
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        left, right = subtrees.T
        root = (
            np.minimum.reduceat(keys, subtrees.ravel())[::2] * _HASH_MULTIPLIER_INVERSE
            & _LOW_32_BITS_MASK
        )
        text_idx = np.searchsorted(shingles.bounds, root, "right") - 1
        starts = [np.maximum(left, root - width + 1), np.minimum(root, right - width)]
        windows.append(
            np.stack([text_idx, hashes[root], *(starts - shingles.bounds[text_idx])])
        )
        subtrees = np.stack([left, root, root + 1, right], axis=1).reshape(-1, 2)
    return np.hstack(windows)


def find_candidate_ranges(
    windows: np.ndarray, rule: PassageRule
) -> list[tuple[int, int, int]]:
    """Interval-join one text's matched windows, given as rows of source, first and last start.

    Where enough windows overlap, each of their sources is a candidate. Returns the source and the
    start and end of the word range to verify, padded by one passage length on both sides.
    """
    starts, ends = find_matched_starts(windows, rule.n_agreeing)
    _, first, last = windows
    is_candidate = np.searchsorted(starts, last, "right") > np.searchsorted(
        ends, first, "right"
    )
    sources, first, last = windows[:, is_candidate]
    by_first = np.lexsort([first, sources])
    by_last = np.lexsort([last, sources])
    starts = np.maximum(first[by_first] - rule.n_words, 0)
    ends = last[by_last] + 2 * rule.n_words
    sources = sources[by_first]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (sources[1:] != sources[:-1]) | (starts[1:] > ends[:-1])
    ranges = sources[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]
    return list(zip(*(column.tolist() for column in ranges)))


def find_matched_starts(windows: np.ndarray, min_matches: int) -> np.ndarray:
    """Return runs of passage starts in at least ``min_matches`` windows, as start and end rows."""
    _, first, last = windows
    starts = np.sort(first)[min_matches - 1 :]
    ends = np.sort(last)[: len(starts)] + 1
    starts, ends = starts[starts < ends], ends[starts < ends]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return np.stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])


def subtract_intervals(
    intervals: list[list[int]], excluded: list[list[int]]
) -> list[list[int]]:
    """Return the parts of ``intervals`` outside ``excluded``, all as ``[start, end]`` pairs."""
    is_remaining = np.zeros(max((end for _, end in intervals), default=0), bool)
    for start, end in intervals:
        is_remaining[start:end] = True
    for start, end in excluded:
        is_remaining[start:end] = False
    return find_true_runs(is_remaining)


def rolling_sum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the sum of every ``width`` consecutive values."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return prefix_sums[width:] - prefix_sums[:-width]


def flag_repetitive_positions(shingles: np.ndarray, width: int) -> np.ndarray:
    """Flag each position covered by a passage that may contain a duplicate shingle.

    Only the upper 32 bits of each hash are compared. A false positive just costs a full comparison.
    """
    keys = np.sort(shingles & ~_LOW_32_BITS_MASK | np.arange(len(shingles)))
    order = keys & _LOW_32_BITS_MASK
    dup_idx = np.flatnonzero(np.diff(keys).view(np.uint64) < width)
    if not len(dup_idx):
        return np.zeros(len(shingles), bool)
    coverage = _count_interval_coverage(
        np.maximum(order[dup_idx + 1] - width + 1, 0), order[dup_idx] + width
    )
    is_repetitive = np.zeros(len(shingles), bool)
    is_repetitive[: len(coverage)] = coverage[: len(shingles)] > 0
    return is_repetitive


def max_missing_shingles(is_repetitive: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Return, per passage, how many of its shingles may be missing from a similar passage.

    Unless either passage is repetitive, each missing shingle also grows their union by one.
    """
    strict_limit = int(
        rule.width * (1 - rule.similarity) / (1 + rule.similarity) + _EPSILON
    )
    is_non_repetitive = (
        rolling_sum(is_repetitive, rule.width) < rule.width - rule.max_lacking
    )
    return np.where(is_non_repetitive, strict_limit, rule.max_lacking)


def find_covered_ranges(
    is_duplicate: np.ndarray, in_source: np.ndarray, width: int
) -> Iterator[tuple[int, int]]:
    """Yield word ranges covered by flagged passages, trimming unmatched shingles from both ends."""
    merged: list[tuple[int, int]] = []
    for start, run_end in find_true_runs(is_duplicate):
        if merged and start <= merged[-1][1]:
            start, _ = merged.pop()
        merged.append((start, run_end + width - 1))
    for start, end in merged:
        matched = start + np.flatnonzero(in_source[start:end])
        if len(matched) and matched[-1] - matched[0] + 1 >= width:
            yield int(matched[0]), int(matched[-1]) + SHINGLE_WORDS


class SourceShingleIndex:
    """An index of an earlier document's shingles, used to verify candidate excerpts."""

    def __init__(self, shingles: np.ndarray, rule: PassageRule) -> None:
        self._shingles, self._rule = shingles, rule
        self._distinct, self._positions = np.unique(shingles, return_index=True)
        self._passages = np.sort(karp_rabin(shingles, rule.width))

    def copies(self, excerpt: np.ndarray) -> np.ndarray:
        """Flag each passage of the excerpt that has an exact match in the source."""
        return _search_sorted(self._passages, karp_rabin(excerpt, self._rule.width))[1]

    def check(self, excerpt: np.ndarray) -> Iterator[tuple[int, int, list[list[int]]]]:
        """Yield each range from ``repeats`` with the runs of exact-match starts within it."""
        is_exact = self.copies(excerpt)
        if len(is_exact) and is_exact.all():
            yield 0, len(excerpt) + SHINGLE_WORDS - 1, [[0, len(is_exact)]]
            return
        for start, end in self.repeats(excerpt, is_exact):
            runs = find_true_runs(is_exact[start : end - self._rule.n_words + 1])
            yield start, end, [
                [start + run_start, start + run_end] for run_start, run_end in runs
            ]

    def repeats(
        self, excerpt: np.ndarray, is_exact: np.ndarray | None = None
    ) -> Iterator[tuple[int, int]]:
        """Return the word ranges covered by similar passages, trimming ends not in the source.

        Confirmed passages give a lower bound on the ranges and candidates give an upper bound, so
        the comparisons stop as soon as the bounds are equal.
        """
        width = self._rule.width
        is_duplicate = self.copies(excerpt) if is_exact is None else is_exact.copy()
        indices, in_source = _search_sorted(self._distinct, excerpt)

        def get_ranges(passage_mask: np.ndarray) -> list[tuple[int, int]]:
            return list(find_covered_ranges(passage_mask, in_source, width))

        prefix_counts = np.concatenate([[0], np.cumsum(in_source)])
        n_missing = width - (prefix_counts[width:] - prefix_counts[:-width])
        if (confirmed := get_ranges(is_duplicate)) == get_ranges(
            n_missing <= self._rule.max_lacking
        ):
            return iter(confirmed)
        is_repetitive = (
            flag_repetitive_positions(excerpt, width)
            | self._is_repetitive[indices] & in_source
        )
        is_candidate = n_missing <= max_missing_shingles(is_repetitive, self._rule)
        if confirmed == (upper_bound := get_ranges(is_candidate)):
            return iter(confirmed)
        matched = np.flatnonzero(in_source)
        shifts = self._positions[indices[matched]] - matched
        # An insertion or deletion shifts the alignment, so try anchoring at both ends of a passage.
        for anchors in (prefix_counts[:-width], prefix_counts[width:] - 1):
            pending = np.flatnonzero(is_candidate & ~is_duplicate)
            for offset in range(0, len(pending), _PASSAGES_PER_CHECK):
                starts = pending[offset : offset + _PASSAGES_PER_CHECK]
                is_duplicate[starts] = self._are_similar(
                    excerpt, starts, shifts[anchors[starts]]
                )
            if get_ranges(is_duplicate) == upper_bound:
                return iter(upper_bound)
        # Those alignments use a shingle's first occurrence in the source, possibly the wrong one.
        pending = np.flatnonzero(is_candidate & ~is_duplicate)
        for offset in range(0, len(pending), _PASSAGES_PER_MATMUL):
            starts = pending[offset : offset + _PASSAGES_PER_MATMUL]
            is_duplicate[starts] = self._have_similar(
                excerpt[starts[:, None] + np.arange(width)]
            )
        return iter(get_ranges(is_duplicate))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each shingle's index in the sorted array of distinct shingles."""
        return np.searchsorted(self._distinct, self._shingles)

    @cached_property
    def _is_repetitive(self) -> np.ndarray:
        """Whether each distinct shingle occurs in any repetitive passage of the source."""
        codes = self._codes[flag_repetitive_positions(self._shingles, self._rule.width)]
        return np.bincount(codes, minlength=len(self._distinct)) > 0

    @cached_property
    def _distinct_starts(self) -> np.ndarray:
        return np.unique(
            karp_rabin(self._shingles, self._rule.width), return_index=True
        )[1]

    def _have_similar(self, passages: np.ndarray) -> np.ndarray:
        """Compare passages with every source passage that shares enough of their shingles."""
        width = self._rule.width
        similarity = self._rule.similarity
        indices, in_source = _search_sorted(self._distinct, passages)
        is_shared = np.bincount(indices[in_source], minlength=len(self._distinct)) > 0
        columns = np.cumsum(is_shared) * is_shared
        n_columns = is_shared.sum()
        indicators = _build_indicator_matrix(columns[indices] * in_source, n_columns)
        sizes = _count_distinct_per_row(passages)
        n_shared = rolling_sum(is_shared[self._codes], width)[self._distinct_starts]
        starts = self._distinct_starts[n_shared / sizes.min() >= similarity]
        has_similar = np.zeros(len(passages), bool)
        for offset in range(0, len(starts), _PASSAGES_PER_MATMUL):
            batch_starts = starts[offset : offset + _PASSAGES_PER_MATMUL]
            source_codes = self._codes[batch_starts[:, None] + np.arange(width)]
            intersection = (
                indicators @ _build_indicator_matrix(columns[source_codes], n_columns).T
            ).astype(np.int64)
            union = (
                sizes[:, None] + _count_distinct_per_row(source_codes) - intersection
            )
            has_similar |= (intersection / union >= similarity).any(axis=1)
        return has_similar

    def _are_similar(
        self, excerpt: np.ndarray, starts: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        offsets = np.arange(self._rule.width)
        aligned = (starts + shifts).clip(0, len(self._shingles) - len(offsets))
        query = excerpt[starts[:, None] + offsets]
        source = self._shingles[aligned[:, None] + offsets]
        union = _count_distinct_per_row(np.hstack([query, source]))
        return (
            _count_distinct_per_row(query) + _count_distinct_per_row(source) - union
        ) / union >= self._rule.similarity


def _count_interval_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Count the intervals that cover each position."""
    end_counts = np.bincount(ends)
    return np.cumsum(np.bincount(starts, minlength=len(end_counts)) - end_counts)


def _search_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return indices, sorted_values[indices] == values


def _build_indicator_matrix(rows: np.ndarray, n_columns: int) -> np.ndarray:
    """Multi-hot encode the values from 1 to ``n_columns`` in each row."""
    matrix = np.zeros((len(rows), n_columns + 1), np.float32)
    matrix[np.arange(len(rows))[:, None], rows] = rows > 0
    return matrix


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1)
