"""Multikey quicksort (Bentley and Sedgewick 1997) for equal-length byte strings stored in a single buffer."""

import numpy as np

SYMBOL_BYTES = 8


def view_as_symbols(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian integer, which preserves their lexicographic order."""
    return np.ndarray(max(len(data) - SYMBOL_BYTES + 1, 0), ">u8", data, strides=1)


def rank_substrings(
    data: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Rank each string ``data[start : start + length]`` by the count of smaller strings. ``length`` must be at least 8.

    If ``groups`` is given, strings are sorted by group first. Each pass does a three-way partition of every unsorted
    range around a random pivot symbol, and only the equal partition advances to its next symbol. A string's rank is
    the start offset of its range, so no swaps are needed.
    """
    symbols = view_as_symbols(data)
    ranks = np.empty(len(starts), np.intp)
    active = np.random.default_rng(0).permutation(len(starts))
    groups = np.zeros_like(active) if groups is None else groups[active]
    _, range_ids, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    offsets = np.cumsum(sizes) - sizes
    depths = np.zeros_like(sizes)
    keys = symbols[starts[active]].astype(np.uint64)
    while len(active):
        is_unsorted = (sizes > 1) & (depths < length)
        unsorted_ranges = np.flatnonzero(is_unsorted)
        if sizes[unsorted_ranges].sum() < len(active):
            is_pending = is_unsorted[range_ids]
            finished = np.flatnonzero(~is_pending)
            pending = np.flatnonzero(is_pending)
            ranks[active[finished]] = offsets[range_ids[finished]]
            active = active[pending]
            range_ids = range_ids[pending]
            keys = keys[pending]
        dense_ids = (np.cumsum(is_unsorted) - 1)[range_ids]
        range_pivots = np.empty(len(unsorted_ranges), np.uint64)
        range_pivots[dense_ids] = keys
        pivots = range_pivots[dense_ids]
        range_ids = dense_ids + len(unsorted_ranges) * np.add(
            keys >= pivots, keys > pivots, dtype=np.intp
        )
        sizes = np.bincount(range_ids, minlength=3 * len(unsorted_ranges))
        (n_less, n_equal, _), offsets, depths = (
            sizes.reshape(3, -1),
            offsets[unsorted_ranges],
            depths[unsorted_ranges],
        )
        tied = np.flatnonzero(keys == pivots)
        # The last symbol overlaps bytes that are already known to be equal.
        next_depths = np.minimum(depths + SYMBOL_BYTES, length - SYMBOL_BYTES)
        keys[tied] = symbols[starts[active[tied]] + next_depths[dense_ids[tied]]]
        offsets = np.concatenate(
            [offsets, offsets + n_less, offsets + n_less + n_equal]
        )
        depths = np.concatenate([depths, depths + SYMBOL_BYTES, depths])
    return ranks
