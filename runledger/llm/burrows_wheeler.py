"""Longest common prefix (LCP) arrays from the Burrows-Wheeler transform (Beller et al., 2013).

The text is treated as cyclic, so suffixes wrap around to the start and need no sentinel.
"""

import numpy as np

from runledger.llm.batches import expand_ranges
from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions, sorted by at least the first ``depth`` bytes.

    Each pass packs the ranks of several consecutive prefixes into one integer sort key.
    """
    keys = np.ndarray(len(text), ">u8", np.resize(text, len(text) + 7), strides=(1,))
    keys, sorted_depth = keys.astype(np.uint64), 8
    suffix_array = np.argsort(keys)
    while sorted_depth < depth:
        ranks = np.zeros(len(text), np.uint64)
        sorted_keys = keys[suffix_array]
        ranks[suffix_array[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        rank_bits = max(int(ranks[suffix_array[-1]]).bit_length(), 1)
        ranks_per_key = min(64 // rank_bits, -(-depth // sorted_depth))
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * sorted_depth)
        suffix_array = np.argsort(keys)
        sorted_depth = sorted_depth * ranks_per_key
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    ``bwt`` holds the byte preceding each suffix; suffixes only need to be sorted to depth
    ``max_lcp``. Suffixes with a common prefix form an interval. A breadth-first search extends each
    interval backward by every byte it contains. If the LCP at the end of a new interval is unset,
    it is set to the current length, and only those intervals are extended further.
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable").astype(np.int32)
    same_byte = bwt[byte_order[1:]] == bwt[byte_order[:-1]]
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[byte_order] = np.arange(size)
    prev_occurrence[byte_order] = np.concatenate(
        [[-1], np.where(same_byte, byte_order[:-1], -1)]
    )
    next_occurrence[byte_order] = np.concatenate(
        [np.where(same_byte, byte_order[1:], size), [size]]
    )

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts, stops = np.array([[0], [size]], np.int32)
    for length in range(max_lcp):
        rows = expand_ranges(starts, stops)
        # A byte's first and last occurrences in an interval map to the extended interval's bounds.
        is_first = prev_occurrence[rows] < np.repeat(starts, stops - starts)
        is_last = next_occurrence[rows] >= np.repeat(stops, stops - starts)
        starts = np.sort(lf_mapping[rows[is_first]])
        stops = np.sort(lf_mapping[rows[is_last]]) + 1
        is_unset = lcp[stops] == max_lcp
        starts, stops = starts[is_unset], stops[is_unset]
        lcp[stops] = length
    return lcp[:size]


def lcp_interval_ids(text: np.ndarray, length: int) -> np.ndarray:
    """Return an id per position, shared by positions that start with the same ``length`` bytes."""
    suffix_array = build_suffix_array(text, length)
    interval_ids = np.empty(len(text), np.int32)
    interval_ids[suffix_array] = (
        np.cumsum(build_lcp_array(text[suffix_array - 1], length) < length) - 1
    )
    return interval_ids
