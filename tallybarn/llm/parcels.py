"""Shuffle small text records to a large number of buckets by batching them into a few large rows (parcels).

With one row per bucket, rows would shrink to a few bytes each as the corpus and the bucket count grow. Instead, each
task buffers its records and flushes them as at most ``fan_out`` rows, one per bucket range. If a range covers more
than one bucket, the receiving task repartitions it in the same way. The row count therefore scales with data volume.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallybarn.llm.batches import to_list_array, find_run_starts

MAX_FAN_OUT = 1 << 16
_PARCEL_SCHEMA = "address int, pieces array<struct<bucket: int, label: string, size: int, words: binary>>"
_BUFFER_BYTES = 32 << 20
# Compresses unordered words about twice as well as the shuffle codec does.
_CODEC = "zstd"

Batches = Iterator[pa.RecordBatch]


def send_in_parcels(
    rows: DataFrame,
    to_pieces: Callable[[Batches], Batches],
    buckets: int,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Pack records into rows of ``pieces``, with the bucket id as ``address``. Read them with :func:`unpack`.

    ``to_pieces`` maps a task's input batches to batches of ``bucket``, ``label`` and ``words``. During packing, words
    with the same bucket and label are joined with spaces, in no guaranteed order.
    """
    range_size = math.ceil(buckets / fan_out)
    parcels = rows.mapInArrow(
        lambda batches: _pack_batches(to_pieces(batches), range_size), _PARCEL_SCHEMA
    )
    if range_size == 1:
        return parcels
    sorted_parcels = parcels.repartition("address").sortWithinPartitions("address")
    return send_in_parcels(
        sorted_parcels, lambda batches: map(unpack, batches), range_size, fan_out
    )


def unpack(parcels: pa.RecordBatch) -> pa.RecordBatch:
    """Flatten parcels into one row per piece and decompress the ``words`` column."""
    pieces = pa.RecordBatch.from_struct_array(parcels["pieces"].flatten())
    codec = pa.Codec(_CODEC)
    sizes = pieces["size"].to_pylist()
    words = [
        codec.decompress(payload.as_buffer(), size, asbytes=True)
        for payload, size in zip(pieces["words"], sizes)
    ]
    return pieces.drop_columns(["size", "words"]).append_column(
        "words", pa.array(words, pa.binary())
    )


def _pack_batches(batches: Iterable[pa.RecordBatch], range_size: int) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BUFFER_BYTES:
            yield _build_parcel_batch(buffer, range_size)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_parcel_batch(buffer, range_size)


def _build_parcel_batch(
    buffer: list[pa.RecordBatch], range_size: int
) -> pa.RecordBatch:
    pieces = pa.concat_batches(buffer).sort_by(
        [("bucket", "ascending"), ("label", "ascending")]
    )
    group_starts = find_run_starts(
        pieces["bucket"].to_numpy(),
        pieces["label"].dictionary_encode().indices.to_numpy(),
    )
    words = pc.binary_join(
        to_list_array(
            np.append(group_starts, len(pieces)), pieces["words"].cast(pa.binary())
        ),
        b" ",
    )
    codec = pa.Codec(_CODEC)
    compressed = pa.array(
        [codec.compress(payload.as_buffer(), asbytes=True) for payload in words],
        pa.binary(),
    )
    merged = pieces.drop_columns("words").take(group_starts)
    merged = merged.append_column("size", pc.binary_length(words)).append_column(
        "words", compressed
    )
    addresses = merged["bucket"].to_numpy() // range_size
    parcel_starts = find_run_starts(addresses)
    parcel_pieces = to_list_array(
        np.append(parcel_starts, len(merged)), merged.to_struct_array()
    )
    return pa.record_batch(
        {"address": addresses[parcel_starts], "pieces": parcel_pieces}
    )
