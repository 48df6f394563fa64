"""Select the probe shingles used to look up a document's remaining candidate sources.

A similar passage can be missing at most k of a passage's shingles, so it must contain one of any
k + 1. Probing the rarest avoids pairing up all documents that share a boilerplate line.
"""

from __future__ import annotations

import numpy as np

from tarn.llm.arrays import concat_ranges, find_true_runs
from tarn.llm.passages.windows import (
    PassageRule,
    find_covered_ranges,
    max_missing_shingles,
    rolling_sum,
)
from tarn.llm.words import SHINGLE_WORDS


def choose_probes(
    shared_shingles: np.ndarray, matched_ranges: list[list[int]], rule: PassageRule
) -> tuple[list[list[int]], list[tuple[int, ...]]]:
    """Return possibly duplicated word ranges outside ``matched_ranges``, and their probes.

    A probe holds a shingle hash, its frequency, the first document containing it, and the first and
    last start positions of the passages that use it. ``shared_shingles`` describes the shingles
    that also occur in earlier documents, in five rows: position, hash, frequency, first document,
    and whether any document is repetitive around the shingle.
    """
    width = rule.width
    size = shared_shingles[0].max() + rule.n_words
    dense = np.zeros((4, size), np.int64)
    dense[:, shared_shingles[0]] = shared_shingles[1:]
    hashes, counts, _, is_repetitive = dense
    max_missing = max_missing_shingles(is_repetitive, rule)
    is_candidate = rolling_sum(counts == 0, width) <= max_missing
    is_unresolved = np.zeros(size + SHINGLE_WORDS - 1, bool)
    for first, end in find_covered_ranges(is_candidate, counts > 0, width):
        is_unresolved[first:end] = True
    for first, end in matched_ranges:
        is_unresolved[first:end] = False

    starts = np.flatnonzero(
        is_candidate & (rolling_sum(is_unresolved, rule.n_words) > 0)
    )
    if not len(starts):
        return [], []
    starts, positions = _select_cheapest_positions(
        starts, max_missing[starts], counts, np.flatnonzero(is_unresolved), rule
    )
    starts = starts[counts[positions] > 0]
    positions = positions[counts[positions] > 0]
    order = np.lexsort([starts, hashes[positions]])
    _, group_starts, group_sizes = np.unique(
        hashes[positions[order]], return_index=True, return_counts=True
    )
    first = order[group_starts]
    last = order[group_starts + group_sizes - 1]
    probes = np.vstack([dense[:3, positions[first]], starts[first], starts[last]])
    return find_true_runs(is_unresolved), list(zip(*probes.tolist()))


def _select_cheapest_positions(
    starts: np.ndarray,
    max_missing: np.ndarray,
    counts: np.ndarray,
    unresolved_words: np.ndarray,
    rule: PassageRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of passage starts and their lowest-cost probe positions.

    Any source matching a passage's ``unresolved_words`` contains one of its selected shingles.
    """
    ranks = np.arange(min(rule.max_lacking + 1, rule.width))
    order = np.argsort(counts[starts[:, None] + np.arange(rule.width)], kind="stable")
    rarest = starts[:, None] + order[:, ranks]
    is_required = ranks <= max_missing[:, None]
    # Unmatched passage ends are not removed, so a source must match a shingle on each side of an
    # unresolved word to cover it.
    first_word = unresolved_words[np.searchsorted(unresolved_words, starts)]
    last_word = unresolved_words[
        np.searchsorted(unresolved_words, starts + rule.n_words) - 1
    ]
    low = np.maximum([starts - rule.max_lacking, first_word - SHINGLE_WORDS + 1], 0)
    high = np.minimum(
        [last_word + 1, starts + rule.width + rule.max_lacking], len(counts)
    )
    prefix_sums = np.concatenate([[0], np.cumsum(counts)])
    costs = [
        (counts[rarest] * is_required).sum(axis=1),
        *(prefix_sums[high] - prefix_sums[low]),
    ]
    is_cheapest = np.argmin(costs, axis=0) == np.arange(len(costs))[:, None]
    is_required &= is_cheapest[0][:, None]
    sizes = ((high - low) * is_cheapest[1:]).ravel()
    passage_starts = np.tile(starts, len(costs)).repeat(
        np.append(is_required.sum(axis=1), sizes)
    )
    return passage_starts, np.append(
        rarest[is_required], concat_ranges(low.ravel(), sizes)
    )
