"""Byte-pair encoding (BPE) merges using a segment tree over each piece's byte positions.

Each leaf stores the rank of the pair starting at its position, with the position packed into the low bits, and each
internal node stores the minimum of its children. The root is therefore the leftmost pair with the lowest rank. A
merge updates three leaves: the pair's left token, its right token (which is removed) and the preceding live token.
Each is an O(log n) point update, so a piece of *n* bytes takes O(n log n), however repetitive it is.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallybarn.llm.batches import concat_bytes, to_list_array, lengths_to_offsets

# Marks a position with no token, or a pair that cannot be merged. Greater than every valid rank.
NONE_SENTINEL = 2**31 - 1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_FINISHED_KEY = NONE_SENTINEL << _POSITION_BITS
# Below this many unfinished pieces, NumPy call overhead outweighs the benefit of vectorization.
_MIN_VECTORIZED_PIECES = 16
# A forest with this many leaves fits in the CPU cache.
_MAX_FOREST_LEAVES = 1 << 16


class PairRanks:
    """Merge rank lookup for token pairs whose concatenated bytes form a token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._by_key = {
            ranks[token[:split]] << 31 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._keys, self._ranks = pd.Index(self._by_key, np.int64), np.array(
            [*self._by_key.values(), NONE_SENTINEL]
        )

    def of_pair(self, left: int, right: int) -> int:
        """Return the rank of one pair, or ``NONE_SENTINEL`` if it cannot be merged."""
        return self._by_key.get(left << 31 | right, NONE_SENTINEL)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, with ``NONE_SENTINEL`` for pairs that cannot be merged."""
        return self._ranks[self._keys.get_indexer(left << 31 | right)]


def merge_pieces(pieces: pa.BinaryArray, pair_ranks: PairRanks) -> pa.ListArray:
    """Apply BPE merges until none remain and return each piece's token ids."""
    heights = np.frexp(pc.binary_length(pieces).to_numpy())[1]
    ids = [np.empty(0, np.int32)]
    counts = [np.empty(0, np.int64)]
    for height in np.unique(heights).tolist():
        same_height_pieces = pieces.filter(heights == height)
        batch_size = max(_MAX_FOREST_LEAVES >> height, 1)
        for start in range(0, len(same_height_pieces), batch_size):
            merged = _TournamentForest(
                same_height_pieces.slice(start, batch_size), height, pair_ranks
            ).merge_all()
            ids.append(merged[merged != NONE_SENTINEL].astype(np.int32))
            counts.append(np.count_nonzero(merged != NONE_SENTINEL, axis=1))
    ids_by_height = to_list_array(
        lengths_to_offsets(np.concatenate(counts)), np.concatenate(ids)
    )
    return ids_by_height.take(np.argsort(np.argsort(heights, kind="stable")))


class _TournamentForest:
    """Segment trees for pieces shorter than ``2 ** height``, stored contiguously in one array per level.

    Every piece is padded with at least one empty position, so no pair spans two pieces.
    """

    def __init__(
        self, pieces: pa.BinaryArray, height: int, pair_ranks: PairRanks
    ) -> None:
        byte_mask = (
            np.arange(1 << height) < pc.binary_length(pieces).to_numpy()[:, None]
        )
        positions = np.arange(byte_mask.size)
        self.pairs = pair_ranks
        self.ids = np.full(byte_mask.size, NONE_SENTINEL)
        self.ids[byte_mask.ravel()] = pair_ranks.of_byte[concat_bytes(pieces)]
        self.following = np.roll(positions, -1)
        self.preceding = np.roll(positions, 1)
        self.levels = [
            pair_ranks.of_pairs(self.ids, np.roll(self.ids, -1)) << _POSITION_BITS
            | positions
        ]
        for _ in range(height):
            self.levels.append(np.minimum(self.levels[-1][::2], self.levels[-1][1::2]))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return one row of token ids per piece, with ``NONE_SENTINEL`` where no token starts."""
        roots = self.levels[-1]
        while len(min_keys := roots[roots < _FINISHED_KEY]) >= _MIN_VECTORIZED_PIECES:
            self._merge_in_step(min_keys)
        for tree_idx in np.flatnonzero(roots < _FINISHED_KEY).tolist():
            self._finish(tree_idx)
        return self.ids.reshape(len(roots), -1)

    def _merge_in_step(self, min_keys: np.ndarray) -> None:
        """Apply one merge to every unfinished tree in a single vectorized step."""
        left_pos = min_keys & _POSITION_MASK
        right_pos = self.following[left_pos]
        next_pos = self.following[right_pos]
        self.ids[left_pos], self.ids[right_pos] = (
            min_keys >> _POSITION_BITS,
            NONE_SENTINEL,
        )
        self.following[left_pos], self.preceding[next_pos] = next_pos, left_pos
        affected_pos = np.concatenate([self.preceding[left_pos], left_pos])
        ranks = self.pairs.of_pairs(
            self.ids[affected_pos], self.ids[self.following[affected_pos]]
        )
        self.levels[0][affected_pos], self.levels[0][right_pos] = (
            ranks << _POSITION_BITS | affected_pos,
            _FINISHED_KEY,
        )
        nodes = np.concatenate([affected_pos, right_pos])
        for children, parents in pairwise(self.levels):
            parent_keys = np.minimum(children[nodes], children[nodes ^ 1])
            nodes >>= 1
            parents[nodes] = parent_keys

    def _finish(self, tree_idx: int) -> None:
        """Apply all remaining merges to a single tree."""
        ids, following, preceding = map(
            memoryview, (self.ids, self.following, self.preceding)
        )
        *levels, roots = map(memoryview, self.levels)

        def update(node: int) -> None:
            key = (
                self.pairs.of_pair(ids[node], ids[following[node]]) << _POSITION_BITS
                | node
            )
            for level in levels:
                if level[node] == key:
                    return
                level[node], key, node = key, min(key, level[node ^ 1]), node >> 1
            roots[node] = key

        while (min_key := roots[tree_idx]) < _FINISHED_KEY:
            left_pos = min_key & _POSITION_MASK
            right_pos = following[left_pos]
            next_pos = following[right_pos]
            ids[left_pos], ids[right_pos] = min_key >> _POSITION_BITS, NONE_SENTINEL
            following[left_pos], preceding[next_pos] = next_pos, left_pos
            for position in (right_pos, preceding[left_pos], left_pos):
                update(position)
