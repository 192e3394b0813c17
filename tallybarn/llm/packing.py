"""Best-fit-decreasing bin packing on a histogram of sizes.

The best-fit bin for an item remains the best fit for items of the same size until it is full. Items of one size
are therefore assigned in bulk, and the cost scales with the number of sizes and bins, not the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# (size, item count) pairs in descending order of size. Sizes must be positive.
Histogram = Sequence[tuple[int, int]]


class BinAssignment(NamedTuple):
    """A range of same-size items, starting at index ``first``, assigned to one bin."""

    size: int
    first: int
    items: int
    bin: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Iterator[BinAssignment]:
    """Assign each item to the bin with the least free space that fits it, or open a new bin.

    Ties go to the lowest bin id. An item larger than the capacity gets its own bin.
    """
    open_bins, num_bins = OpenBins(), 0
    for size, count in histogram:
        placed = 0
        while placed < count:
            free_space, bin_id = open_bins.pop_tightest(size) or (capacity, num_bins)
            num_bins = max(num_bins, bin_id + 1)
            num_items = min(max(free_space // size, 1), count - placed)
            yield BinAssignment(size, placed, num_items, bin_id)
            placed += num_items
            if free_space > num_items * size:
                open_bins.add(free_space - num_items * size, bin_id)


def pack_balanced_bins(histogram: Histogram, num_bins: int) -> Iterator[BinAssignment]:
    """Run best-fit-decreasing with a fixed number of bins, using the average load as the capacity.

    An item that fits in no bin goes to the least loaded one, which is then closed, and the capacity is recomputed
    for the remaining bins. Because the capacity can shrink, the tree stores each bin's free space minus the
    capacity, i.e. its negated load.
    """
    open_bins = OpenBins()
    remaining_size = sum(size * count for size, count in histogram)
    for bin_id in range(num_bins):
        open_bins.add(0, bin_id)
    for size, count in histogram:
        placed = 0
        while placed < count:
            capacity = remaining_size // num_bins
            negated_load, bin_id = (
                open_bins.pop_tightest(size - capacity) or open_bins.pop_emptiest()
            )
            num_items = min(max((capacity + negated_load) // size, 1), count - placed)
            yield BinAssignment(size, placed, num_items, bin_id)
            placed = placed + num_items
            load = num_items * size - negated_load
            if load > capacity:
                remaining_size = remaining_size - load
                num_bins = num_bins - 1
            else:
                open_bins.add(-load, bin_id)


class OpenBins:
    """Bins with remaining capacity, stored in an AVL tree keyed by (free space, bin id)."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The height of the tree, which bounds the number of steps in a lookup."""
        return _height(self._root)

    def add(self, free_space: int, bin_id: int) -> None:
        """Insert a bin."""
        self._root = _insert(self._root, (free_space, bin_id))

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for an item and return its (free space, bin id), or None if no bin fits."""
        self._root, best_fit = _pop_ceiling(self._root, size)
        return best_fit

    def pop_emptiest(self) -> tuple[int, int]:
        """Remove and return the bin with the most free space, breaking ties by lowest bin id."""
        node = self._root
        while node.children[1]:
            node = node.children[1]
        return self.pop_tightest(node.key[0])


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    children: list[_Node | None]
    height: int = 1


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _Node(key, [None, None])
    side = key > node.key
    node.children[side] = _insert(node.children[side], key)
    return _rebalance(node)


def _pop_ceiling(
    node: _Node | None, min_free_space: int
) -> tuple[_Node | None, tuple[int, int] | None]:
    """Remove the smallest key with at least ``min_free_space``, and return the new root and that key."""
    if node is None:
        return None, None
    side = node.key[0] < min_free_space
    node.children[side], popped_key = _pop_ceiling(node.children[side], min_free_space)
    if popped_key is None and not side:
        popped_key = node.key
        if node.children[1] is None:
            return node.children[0], popped_key
        node.children[1], node.key = _pop_ceiling(node.children[1], min_free_space)
    return _rebalance(node), popped_key


def _rebalance(node: _Node) -> _Node:
    left_height, right_height = map(_height, node.children)
    if abs(left_height - right_height) <= 1:
        node.height = max(left_height, right_height) + 1
        return node
    side = right_height > left_height
    taller_child = node.children[side]
    if _height(taller_child.children[not side]) > _height(taller_child.children[side]):
        node.children[side] = _rotate(taller_child, not side)
    return _rotate(node, side)


def _rotate(node: _Node, side: bool) -> _Node:
    child = node.children[side]
    node.children[side], child.children[not side] = child.children[not side], node
    for rotated_node in (node, child):
        rotated_node.height = max(map(_height, rotated_node.children)) + 1
    return child
