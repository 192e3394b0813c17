"""A distributed count-min sketch that scales with the corpus.

A fixed-size sketch saturates, and one that grows with the corpus is too large to broadcast. This sketch is sharded
into as many fixed-size *slices* as the corpus needs, with all counters for a fingerprint in the same slice. Texts
are hash-partitioned into *blocks* of bounded size. Each block sketches its own fingerprints and shuffles the non-zero
cells to their slices, which sum them and return the cells with an estimate above one. A fingerprint costs each
block one entry of a few bytes, regardless of its frequency.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.llm.batches import (
    collect_runs,
    flatten_list_column,
    repeat_per_element,
    lookup_indices,
)

SKETCH_SCHEMA = "slice int, block int, cells array<int>, counts array<smallint>"
MAX_COUNT = 2**15 - 1

# A cell id packs the index of a line of counters, followed by one column index per sketch row.
_LINE_BITS, _COLUMN_BITS, _ROWS = 18, 4, 3
_CELL_BITS = _LINE_BITS + _ROWS * _COLUMN_BITS


@dataclass(frozen=True)
class SlicedSketch:
    """Block and slice counts for a sketch. They affect memory use and the false positive rate, but not results."""

    blocks: int
    slices: int

    @classmethod
    def sized_for(
        cls, texts: DataFrame, block_bytes: int, slice_bytes: int = 6 << 20
    ) -> SlicedSketch:
        """Size a sketch from the ``text`` column. A slice holds about a million words at a 2% false positive rate."""
        total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
        cores = texts.sparkSession.sparkContext.defaultParallelism
        return cls(
            max(math.ceil(total_bytes / block_bytes), 4 * cores),
            math.ceil(total_bytes / slice_bytes),
        )

    def block_of(self, key: str) -> Column:
        """Assign each row to a block by hashing ``key``, a column that identifies the row."""
        return F.pmod(F.xxhash64(key), F.lit(self.blocks)).cast("int")

    def of_block(self, block_id: int, fingerprints: np.ndarray) -> pa.Table:
        """Build the sparse sketch for one block, with one row per slice."""
        addresses, counts = np.unique(self._addresses(fingerprints), return_counts=True)
        slices, cells = (
            part.astype(np.int32) for part in np.divmod(addresses, 1 << _CELL_BITS)
        )
        return _build_sketch_rows(slices, np.full_like(slices, block_id), cells, counts)

    @staticmethod
    def merge(sketches: DataFrame) -> DataFrame:
        """Sum the per-block sketches and return each block's cells with an estimate above one."""
        return sketches.groupBy("slice").applyInArrow(_merge_slice, SKETCH_SCHEMA)

    def estimate(
        self, cell_estimates: pa.Table, fingerprints: np.ndarray
    ) -> np.ndarray:
        """Estimate corpus-wide counts for a block's fingerprints. Never undercounts, but saturates at ``MAX_COUNT``."""
        repeated_addresses = repeat_per_element(
            cell_estimates, "slice", "cells"
        ).astype(np.int64) << _CELL_BITS | flatten_list_column(cell_estimates, "cells")
        counts = np.append(flatten_list_column(cell_estimates, "counts"), np.int16(1))
        return counts[lookup_indices(self._addresses(fingerprints), repeated_addresses)]

    def _addresses(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints % np.uint64(self.slices << _CELL_BITS)).view(np.int64)


def _merge_slice(sketches: pa.Table) -> pa.Table:
    cells = flatten_list_column(sketches, "cells")
    counts = flatten_list_column(sketches, "counts")
    line_offsets = cells >> _ROWS * _COLUMN_BITS << _COLUMN_BITS
    estimates = np.full(len(cells), np.inf)
    for row in range(_ROWS):
        counter_indices = (
            line_offsets | cells >> row * _COLUMN_BITS & (1 << _COLUMN_BITS) - 1
        )
        np.minimum(
            estimates,
            np.bincount(counter_indices, counts)[counter_indices],
            out=estimates,
        )
    is_repeated = estimates > 1
    slices, blocks = (
        repeat_per_element(sketches, name, "cells")[is_repeated]
        for name in ("slice", "block")
    )
    return _build_sketch_rows(
        slices, blocks, cells[is_repeated], estimates[is_repeated]
    )


def _build_sketch_rows(
    slices: np.ndarray, blocks: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> pa.Table:
    counts = np.minimum(counts, MAX_COUNT).astype(np.int16)
    return collect_runs(
        {"slice": slices, "block": blocks}, {"cells": cells, "counts": counts}
    )
