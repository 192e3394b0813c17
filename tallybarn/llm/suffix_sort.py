"""Frequent phrase counting with a multikey three-way quicksort of suffix pointers.

Each partition holds suffixes with a common prefix. It is split on the pivot's next word into less-than, equal and
greater-than partitions (Bentley and Sedgewick, 1997). The size of the equal partition is the count of the phrase
ending at the pivot, and only that partition advances to the next word. Partitions below the minimum count cannot
contain a frequent phrase and are pruned without sorting. All active partitions are split in one vectorised pass.
"""

from __future__ import annotations

import numpy as np

# Sentinel code that terminates every suffix.
END = -1
# Row index of the equal partitions, between the less-than and greater-than rows.
_EQUAL = 1


def find_frequent_prefixes(
    words: np.ndarray,
    weights: np.ndarray,
    is_required: np.ndarray,
    pointers: np.ndarray,
    sizes: np.ndarray,
    min_count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and count of each phrase that is a prefix of at least ``min_count`` suffixes.

    Args:
        words: Word codes, with ``END`` after each suffix, which bounds the search depth.
        weights: For each position, the number of occurrences its suffix represents.
        is_required: For each position, whether to count the phrase ending there even if it is below ``min_count``.
        pointers: Start positions of the suffixes.
        sizes: Lengths of the consecutive, non-empty runs of pointers. Each run is counted separately.
    """
    rng = np.random.default_rng(0)
    cursors, depths = pointers, np.zeros_like(sizes)
    results = [np.empty((3, 0), np.int64)]
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        pivots = cursors[starts + rng.integers(sizes)]
        keys = words.take(cursors)
        pivot_keys = np.repeat(words[pivots], sizes)
        masks = keys < pivot_keys, keys == pivot_keys, keys > pivot_keys
        parts = [cursors.compress(mask) for mask in masks]
        sizes = np.stack(
            [np.add.reduceat(mask, starts, dtype=np.int32) for mask in masks]
        )

        counts = np.stack(
            [
                _reduce_runs(np.add, weights.take(part), run_lengths, np.int64)
                for part, run_lengths in zip(parts, sizes)
            ]
        )
        is_active = np.stack(
            [
                _reduce_runs(np.logical_or, is_required.take(part), run_lengths, bool)
                for part, run_lengths in zip(parts, sizes)
            ]
        )
        is_active |= counts >= min_count
        is_active[_EQUAL] &= words[pivots] != END
        results.append(
            np.stack([pivots - depths, depths + 1, counts[_EQUAL]])[
                :, is_active[_EQUAL]
            ]
        )

        parts[_EQUAL] += 1
        cursors = np.concatenate(parts)[np.repeat(is_active.ravel(), sizes.ravel())]
        sizes, depths = (
            sizes[is_active],
            np.stack([depths, depths + 1, depths])[is_active],
        )
    return tuple(np.concatenate(results, axis=1))


def _reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, run_lengths: np.ndarray, dtype: type
) -> np.ndarray:
    """Reduce consecutive runs of ``values`` with ``ufunc``. Empty runs reduce to zero."""
    reduced = np.zeros(len(run_lengths), dtype)
    non_empty = run_lengths > 0
    reduced[non_empty] = ufunc.reduceat(
        values, (np.cumsum(run_lengths) - run_lengths)[non_empty], dtype=dtype
    )
    return reduced
