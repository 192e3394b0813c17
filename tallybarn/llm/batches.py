"""Array helpers for the Arrow batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_PER_ROW = 16


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into chunks with about ``max_bytes`` of ``text`` each."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        for start, end in pairwise(
            [*find_run_starts(np.cumsum(sizes) // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def to_bytes_array(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert texts to ``bytes`` objects, with nulls as empty bytes. Spark strings may contain invalid UTF-8."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def concat_bytes(values: pa.BinaryArray) -> np.ndarray:
    """Concatenate all values into one byte array. The input must not contain nulls."""
    return np.frombuffer(
        pc.binary_join(to_list_array(np.array([0, len(values)]), values), b"")[
            0
        ].as_buffer(),
        np.uint8,
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap ``data`` in a zero-copy binary array with one value per pair of adjacent offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(table[name]).to_numpy()


def repeat_per_element(table: pa.Table, name: str, list_column: str) -> np.ndarray:
    """Repeat each value of column ``name`` once per element in that row's ``list_column``."""
    return np.repeat(
        table[name].to_numpy(), pc.list_value_length(table[list_column]).to_numpy()
    )


def collect_runs(
    keys: dict[str, np.ndarray], values: dict[str, np.ndarray]
) -> pa.Table:
    """Collapse each run of equal ``keys`` into one row with lists of ``values``, which is far cheaper to shuffle."""
    starts = find_run_starts(*keys.values())
    key_columns = {name: pa.array(column[starts]) for name, column in keys.items()}
    list_columns = {
        name: to_list_array(np.append(starts, len(column)), column)
        for name, column in values.items()
    }
    return pa.table(key_columns | list_columns)


def lookup_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return each key's index in the distinct ``known_keys``, or ``len(known_keys)`` if it is not found."""
    return (
        pc.index_in(pa.array(keys), value_set=pa.array(known_keys))
        .fill_null(len(known_keys))
        .to_numpy()
    )
