"""XOR bitmap sketches that prune dissimilar pairs using one or two bits per shingle.

Each shingle flips one bit of its set's sketch. Shared shingles cancel out, so the Hamming distance
between two sketches is a lower bound on the size of their sets' symmetric difference.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from tarn.llm.arrays import RaggedArray

_WORD_BITS = 64
_MIN_BITS, _MAX_BITS = 1 << 8, 1 << 15


def sketch_sets(sets: RaggedArray) -> RaggedArray:
    """Build sketches as 64-bit words. Power-of-two lengths allow XOR-folding to shorter widths."""
    n_bits = 1 << np.ceil(np.log2(sets.sizes.clip(_MIN_BITS, _MAX_BITS))).astype(
        np.int64
    )
    bits = (np.cumsum(n_bits) - n_bits).repeat(
        sets.sizes
    ) + sets.values % n_bits.repeat(sets.sizes)
    parity = np.bincount(bits, minlength=n_bits.sum()) & 1
    return RaggedArray.of_sizes(
        np.packbits(parity).view(np.int64), n_bits // _WORD_BITS
    )


def find_candidate_pairs(
    sketches: RaggedArray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the pairs that pass both the sketch and size filters, as a ``(2, n)`` index array."""
    widths = sketches.sizes
    is_candidate = np.zeros((len(sizes), len(sizes)), bool)
    for width in set(widths.tolist()):
        rows = np.flatnonzero(widths >= width)
        folded_rows = [
            np.bitwise_xor.reduce(sketches[row].reshape(-1, width)) for row in rows
        ]
        folded = np.stack(folded_rows).view(np.uint64)
        for row, sketch in zip(rows, folded):
            if widths[row] == width:
                hamming_distance = np.bitwise_count(folded ^ sketch).sum(
                    axis=1, dtype=np.int64
                )
                min_difference = np.maximum(
                    hamming_distance, np.abs(sizes[rows] - sizes[row])
                )
                total_size = sizes[rows] + sizes[row]
                intersection = total_size - min_difference
                union = total_size + min_difference
                is_candidate[row, rows] = (
                    intersection * threshold.denominator >= union * threshold.numerator
                )
    return np.stack(np.nonzero(is_candidate))
