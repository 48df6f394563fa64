"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tarn.llm.arrays import RaggedArray, sliding_uint64, concat_ranges, permute_uint64

SHINGLE_WORDS = 5

_KARP_RABIN_BASE = np.int64(0x2545F4914F6CDD1D)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``hashes`` for each text. ``starts`` and ``ends`` are byte offsets into ``texts``."""

    hashes: RaggedArray
    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: str = string.whitespace) -> Words:
    """Split texts on the ASCII ``separators`` and hash each word, ignoring ASCII case."""
    original = RaggedArray.of_texts(texts)
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    normalized = np.frombuffer(
        original.values.tobytes().translate(translation_table), np.uint8
    )
    in_word = normalized != ord(" ")
    continues_word = np.zeros(len(normalized) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[original.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = _hash_byte_ranges(normalized, starts, ends - starts)
    return Words(
        RaggedArray(hashes, np.searchsorted(starts, original.bounds)),
        original,
        starts,
        ends,
    )


def karp_rabin(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute the polynomial rolling hash of each ``n``-value window in time independent of ``n``."""
    if len(hashes) < n:
        return hashes[:0]
    base_inverse = np.uint64(pow(int(_KARP_RABIN_BASE), -1, 2**64)).view(np.int64)
    prefix_sums = np.zeros(len(hashes) + 1, np.int64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _KARP_RABIN_BASE)), out=prefix_sums[1:]
    )
    return (prefix_sums[n:] - prefix_sums[:-n]) * np.cumprod(
        np.full(len(hashes) - n + 1, base_inverse)
    )


def ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Return each text's word n-gram hashes in order. Texts under ``n`` words produce none."""
    sizes = np.maximum(words.sizes - n + 1, 0)
    return RaggedArray.of_sizes(
        karp_rabin(words.values, n)[concat_ranges(words.bounds[:-1], sizes)], sizes
    )


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> RaggedArray:
    """Return each text's distinct ``n``-word shingle hashes.

    Texts with 1 to ``n - 1`` words are padded to form a single shingle.
    """
    words = split_words(texts).hashes
    pad_sizes = np.where(words.sizes > 0, np.maximum(n - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    return ngrams(RaggedArray.of_sizes(padded, words.sizes + pad_sizes), n).counted()[0]


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Most words fit in the first chunk."""
    windows = sliding_uint64(data)
    hashes = (
        permute_uint64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths
    )
    long_indices = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_indices] - 1) // 8
    range_indices = np.repeat(long_indices, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        windows[starts[range_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - offsets, 8)]
    )
    hashes[long_indices] += RaggedArray.of_sizes(
        permute_uint64(permute_uint64(tail_chunks) + offsets), n_tail_chunks
    ).sums()
    return permute_uint64(hashes)
