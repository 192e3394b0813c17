"""Vectorized word tokenization and n-gram hashing over batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallybarn.llm.batches import to_bytes_array, lengths_to_offsets

# Odd multipliers of the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with each text's offset into it."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts.fill_null("")))


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return their non-empty strings with each list's offset into the result."""
    strings = lists.flatten()
    non_empty_mask = pc.binary_length(strings).to_numpy() > 0
    return (
        strings.filter(non_empty_mask),
        lengths_to_offsets(non_empty_mask)[lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 128-bit hash of each word as a ``(2, n)`` array of 64-bit halves."""
    encoded = words.dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, to_bytes_array(encoded.dictionary)))
    return (
        np.frombuffer(digests, "<u8")
        .reshape(-1, 2)
        .T.take(encoded.indices.to_numpy(), axis=1)
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * _SPREAD
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _SCRAMBLE
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` words along the last axis by repeatedly doubling the span."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = combine_hashes(hashes[..., :-step], hashes[..., step:])
        span += step
    return hashes


def window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and text index of every window that fits within a single text."""
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    text_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return (
        np.arange(len(text_ids))
        + np.repeat(offsets[:-1] - lengths_to_offsets(counts)[:-1], counts),
        text_ids,
    )
