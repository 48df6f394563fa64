"""In-memory Voronoi partitioning for sets that fit in a single task.

Each set is assigned to one *home* region. A region's *window* contains every set that the triangle
inequality cannot rule out as a match for its home sets, so all of a set's matches can be found
within its home region.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tarn.llm.arrays import RaggedArray

N_CANDIDATES = 16
# Stop splitting when a split leaves more than this fraction of the work.
USEFUL_SHRINK = 0.75
# Widen windows and narrow cores by this margin so rounding errors cannot affect which sets match.
ROUNDING_TOLERANCE = 1e-9

_DIRECT_PAIRS = 256
_COLUMNS_PER_PRODUCT = 2048


class SetSpace:
    """A Jaccard metric space over nonempty shingle sets, indexed by row number."""

    def __init__(self, shingles: pa.ListArray, threshold: Fraction) -> None:
        encoded = shingles.flatten().dictionary_encode()
        self._sets = RaggedArray.of_sizes(
            encoded.indices.to_numpy(), shingles.value_lengths().to_numpy()
        )
        self._n_shingles = len(encoded.dictionary)
        self._threshold = threshold
        self._radius = float(1 - threshold)

    def choose_pivots(self, candidates: np.ndarray) -> np.ndarray:
        """Greedily select well-separated pivots, starting with the most central candidate."""
        distances = self._distances(candidates, candidates)
        selected = []
        for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
            if (distances[candidate, selected] > 2 * self._radius).all():
                selected.append(candidate)
        return candidates[selected]

    def assign(self, rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return row-by-region matrices ``is_home``, ``in_window`` and ``distance`` to the pivot.

        Each set is assigned to its nearest pivot, or to a final outlier region if none is close.
        """
        distances = self._distances(rows, pivots)
        radius = self._radius + ROUNDING_TOLERANCE
        min_distance = distances.min(axis=1, keepdims=True)
        cutoff = 2 * self._radius
        home_region = np.where(
            min_distance <= cutoff, distances.argmin(axis=1, keepdims=True), len(pivots)
        )
        in_window = distances <= np.minimum(min_distance + 2 * radius, cutoff + radius)
        return (
            home_region == np.arange(len(pivots) + 1),
            np.hstack([in_window, min_distance > cutoff - radius]),
            np.hstack([distances, np.ones_like(min_distance)]),
        )

    def links(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield matching (query, candidate) pairs as ``(2, n)`` arrays, excluding self-matches."""
        if len(queries) * len(candidates) > _DIRECT_PAIRS:
            pivots = self.choose_pivots(queries[:: -(-len(queries) // N_CANDIDATES)])
            is_home = self.assign(queries, pivots)[0]
            in_window = self.assign(candidates, pivots)[1]
            n_pairs = is_home.sum(axis=0) @ in_window.sum(axis=0)
            if n_pairs <= USEFUL_SHRINK * len(queries) * len(candidates):
                for query_mask, candidate_mask in zip(is_home.T, in_window.T):
                    yield from self.links(
                        queries[query_mask], candidates[candidate_mask]
                    )
                return
        intersection, union = self._overlaps(queries, candidates)
        is_similar = (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
        left, right = np.nonzero(is_similar & (queries[:, None] != candidates))
        yield np.stack([queries[left], candidates[right]])

    def _distances(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        intersection, union = self._overlaps(rows, columns)
        return 1 - intersection / union

    def _overlaps(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute intersection and union sizes using matrix products over the shared shingles."""
        left = self._sets.take(rows)
        right = self._sets.take(columns)
        is_present = np.zeros((2, self._n_shingles), bool)
        is_present[0, left.values] = is_present[1, right.values] = True
        is_shared = is_present.all(axis=0)
        intersection = np.zeros((len(left), len(right)))
        for left_matrix, right_matrix in zip(
            _iter_indicator_matrices(left, is_shared),
            _iter_indicator_matrices(right, is_shared),
        ):
            intersection += left_matrix @ right_matrix.T
        intersection = intersection.astype(np.int64)
        return intersection, left.sizes[:, None] + right.sizes - intersection


def label_connected_components(n_rows: int, pairs: np.ndarray) -> np.ndarray:
    """Label each row with the minimum row index in its connected component."""
    labels = np.arange(n_rows)
    while pairs.size:
        np.minimum.at(labels, pairs.max(axis=0), pairs.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        pairs = labels[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return labels


def _iter_indicator_matrices(
    sets: RaggedArray, is_shared: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indicator matrix of sets by shared shingles, in blocks of bounded width."""
    shared = sets.where(is_shared[sets.values])
    n_shared = is_shared.sum()
    columns = (np.cumsum(is_shared) - 1)[shared.values]
    order = np.argsort(columns)
    rows = shared.owners[order]
    columns = columns[order]
    for start in range(0, n_shared, _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, n_shared - start)
        block = slice(*np.searchsorted(columns, [start, start + width]))
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[rows[block], columns[block] - start] = 1
        yield matrix
