"""Find all occurrences of many short patterns in a text using a suffix array."""

import numpy as np


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a byte array, sorted by at least their first ``depth`` bytes (zero-padded).

    Uses prefix doubling (Manber and Myers, 1993), starting with eight-byte prefixes.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    keys = np.ndarray(len(text) + 1, ">u8", padded, strides=1).astype(np.uint64)
    order, prefix_len = np.argsort(keys), 8
    while prefix_len < depth:
        sorted_keys = keys[order]
        ranks = np.cumsum(
            np.concatenate([[False], sorted_keys[1:] != sorted_keys[:-1]])
        )
        rank_by_position = np.zeros(len(keys) + prefix_len, np.int64)
        rank_by_position[order] = ranks
        keys = rank_by_position[:-prefix_len] << 32 | rank_by_position[prefix_len:]
        order = order[np.argsort(keys[order], kind="stable")]
        prefix_len *= 2
    return order[order < len(text)].astype(np.int32)


def find_occurrences(
    text: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and pattern index of every match.

    ``patterns`` has one row of bytes per pattern, and empty patterns never match. A pattern's matches form a
    contiguous range of the suffix array, which is narrowed by binary search one byte at a time.
    """
    depth = patterns.shape[1]
    suffixes = build_suffix_array(text, depth)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    low = np.zeros(len(patterns), np.int64)
    high = np.where(lengths > 0, len(text), 0)
    for offset in range(depth):
        active = np.flatnonzero((lengths > offset) & (low < high))
        targets = patterns[active, offset].astype(np.int16)
        low[active] = _lower_bound(
            padded[offset:], suffixes, targets, low[active], high[active]
        )
        high[active] = _lower_bound(
            padded[offset:], suffixes, targets + 1, low[active], high[active]
        )
    counts = high - low
    pattern_ids = np.repeat(np.arange(len(patterns), dtype=np.int32), counts)
    positions = suffixes[
        np.arange(len(pattern_ids)) + np.repeat(high - np.cumsum(counts), counts)
    ]
    in_bounds = positions + lengths[pattern_ids] <= len(text)
    return positions[in_bounds], pattern_ids[in_bounds]


def _lower_bound(
    text: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the index of the first suffix in each range whose byte in ``text`` is at least the target byte."""
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        below_target = text[suffixes[middle]] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
    return low
