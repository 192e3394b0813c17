"""Build globally ordered shingle sets for adaptive prefix filtering.

Two sets with an overlap of at least ``a`` shingles share at least ``m`` among their first ``size - a + m``, for any
``m <= a`` (Wang, Li and Feng, SIGMOD 2012). A larger ``m`` means more index entries to scan but fewer false-positive
candidates to verify, so ``m`` is chosen per set. Shingles are ordered rarest first by a count-min sketch estimate
of their document frequency. The sketch never underestimates, so a shingle with a count of 1 occurs in no other set
and is not stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallybarn.llm.batches import (
    to_bytes_array,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    split_text_batches,
)
from tallybarn.llm.sketch import SKETCH_SCHEMA, SlicedSketch
from tallybarn.llm.words import hash_words, split_words, window_hashes, window_starts

_SET_SCHEMA = "wording binary, node long, size long, matches long, prefix long, centrality float, shared array<long>"

# Cost of verifying a candidate pair per shingle in the set, relative to scanning one index entry.
_VERIFICATION_COST = 0.25


def compute_text_digests(texts: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``wording``, a 128-bit digest of the lower-cased, whitespace-normalised text."""

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            digests = pa.array(
                map(xxhash.xxh3_128_digest, _normalise_texts(chunk)), pa.binary()
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "wording": digests})

    return texts.mapInArrow(digest_batches, "doc_id long, wording binary")


def build_shingle_sets(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    max_matches: int,
    block_bytes: int,
) -> DataFrame:
    """Return one row per text digest (``wording``), with a unique ``node`` id and the ``size`` of its shingle set.

    ``shared`` lists the shingles that may also occur in other sets, in global order. A similar set must contain at
    least ``matches`` of the first ``prefix`` of them, unless its own ``matches`` is lower. A set with too many unique
    shingles to be similar to any other has ``prefix`` 0 and an empty list. ``centrality`` is the mean log-frequency
    of a set's shingles; among near-duplicates it is highest for the original.
    """
    sketch = SlicedSketch.sized_for(texts, block_bytes)
    deduplicated = texts.select("text").mapInArrow(
        _deduplicate_texts, "wording binary, text binary"
    )
    blocks = deduplicated.withColumn("block", sketch.block_of("wording")).groupBy(
        "block"
    )
    frequencies = sketch.merge(
        blocks.applyInArrow(
            lambda block: _sketch_block(sketch, width, block), SKETCH_SCHEMA
        )
    )
    return blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
        lambda block, estimates: _order_block_shingles(
            sketch, width, threshold, max_matches, block, estimates
        ),
        _SET_SCHEMA,
    )


def choose_required_matches(
    frequencies: np.ndarray, base_prefix: int, most: int
) -> int:
    """Return the number of required matches ``m``, up to ``most``, that minimises the estimated cost.

    ``frequencies`` must be in ascending order. Scanning a prefix shingle costs one unit per other set containing it.
    Each candidate accounts for ``m`` of those index entries, so there are at most ``entries / m`` candidates, and
    never more than for a smaller ``m``.
    """
    entries = np.cumsum(frequencies[: base_prefix + most - 1] - 1, dtype=np.int64)[
        base_prefix - 1 :
    ]
    max_candidates = np.minimum.accumulate(entries // np.arange(1, len(entries) + 1))
    return (
        int(np.argmin(entries + _VERIFICATION_COST * len(frequencies) * max_candidates))
        + 1
    )


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _normalise_texts(chunk: pa.RecordBatch) -> Iterator[bytes]:
    return (b" ".join(text.lower().split()) for text in to_bytes_array(chunk["text"]))


def _deduplicate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate normalised texts within each partition, so that a heavily duplicated text cannot skew its block."""
    seen: set[bytes] = set()
    for chunk in split_text_batches(batches):
        new_texts = {
            digest: text
            for text in _normalise_texts(chunk)
            if (digest := xxhash.xxh3_128_digest(text)) not in seen
        }
        seen.update(new_texts)
        yield pa.record_batch(
            {
                "wording": pa.array(new_texts, pa.binary()),
                "text": pa.array(new_texts.values(), pa.binary()),
            }
        )


def _shingle_block(
    block: pa.Table, width: int
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct text digests, each text's sorted distinct shingles, and their offsets."""
    block = block.take(
        np.unique(to_bytes_array(block["wording"]), return_index=True)[1]
    )
    shingles, sizes = [], []
    for chunk in split_text_batches(block.to_batches()):
        words, offsets = split_words(chunk["text"].cast(pa.large_string(), safe=False))
        # Pad non-empty texts shorter than the shingle width, so that each produces a single shingle.
        padding = np.where(
            np.diff(offsets) > 0, np.maximum(width - np.diff(offsets), 0), 0
        )
        word_hashes = np.insert(
            hash_words(words)[0], np.repeat(offsets[1:], padding), 0
        )
        starts, row_idx = window_starts(offsets + lengths_to_offsets(padding), width)
        shingle_hashes = window_hashes(word_hashes, width)[starts]
        for start, end in pairwise([*find_run_starts(row_idx), len(row_idx)]):
            shingle_hashes[start:end].sort()
        distinct_idx = find_run_starts(row_idx, shingle_hashes)
        shingles.append(shingle_hashes[distinct_idx])
        sizes.append(np.bincount(row_idx[distinct_idx], minlength=len(chunk)))
    return (
        block["wording"],
        np.concatenate(shingles),
        lengths_to_offsets(np.concatenate(sizes)),
    )


def _sketch_block(sketch: SlicedSketch, width: int, block: pa.Table) -> pa.Table:
    return sketch.of_block(block["block"][0].as_py(), _shingle_block(block, width)[1])


def _order_block_shingles(
    sketch: SlicedSketch,
    width: int,
    threshold: Fraction,
    max_matches: int,
    block: pa.Table,
    estimates: pa.Table,
) -> pa.Table:
    digests, shingles, offsets = _shingle_block(block, width)
    frequencies = sketch.estimate(estimates, shingles)
    sizes = np.diff(offsets)
    min_overlap, min_overlap_same_size = (
        _ceil_fraction(sizes, fraction)
        for fraction in (threshold, 2 * threshold / (1 + threshold))
    )
    n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    n_shared[n_shared < min_overlap] = 0

    matches = np.zeros_like(sizes)
    centrality = np.zeros(len(sizes), np.float32)
    shared = [shingles[:0]]
    for row in np.flatnonzero(n_shared):
        row_slice = slice(offsets[row], offsets[row + 1])
        order = np.argsort(frequencies[row_slice], kind="stable")[-n_shared[row] :]
        shared.append(shingles[row_slice][order])
        # Most candidates are about the same size as this set, so estimate the cost from the shorter prefix they probe.
        base_prefix = max(n_shared[row] - min_overlap_same_size[row], 0) + 1
        matches[row] = choose_required_matches(
            frequencies[row_slice][order],
            base_prefix,
            min(max_matches, min_overlap[row]),
        )
        centrality[row] = np.log(frequencies[row_slice]).mean()
    return pa.table(
        {
            "wording": digests,
            "node": np.arange(len(sizes)) * sketch.blocks + block["block"][0].as_py(),
            "size": sizes,
            "matches": matches,
            "prefix": np.where(n_shared > 0, n_shared - min_overlap + matches, 0),
            "centrality": centrality,
            "shared": to_list_array(
                lengths_to_offsets(n_shared), np.concatenate(shared).view(np.int64)
            ),
        }
    )
