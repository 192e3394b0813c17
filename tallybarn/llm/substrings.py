"""Exact substring deduplication across documents, with a count-min sketch prefilter.

Texts are shuffled into blocks once, and the shuffle output is read three times:

1. Each block sketches its windows, and the sketches are merged (:mod:`tallybarn.llm.sketch`).
2. Only windows estimated to occur at least twice are grouped exactly, by 128-bit fingerprint: first within each
   block, then globally across the remaining candidates. The sketch never undercounts, so no duplicate is missed,
   and a passage that appears in every document shuffles only one entry per block.
3. Each block removes its duplicate windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybarn.llm.batches import (
    to_bytes_array,
    collect_runs,
    flatten_list_column,
    repeat_per_element,
    find_run_starts,
    split_text_batches,
)
from tallybarn.llm.frames import WHITESPACE, select_texts_with_id
from tallybarn.llm.sketch import SKETCH_SCHEMA, SlicedSketch
from tallybarn.llm.words import hash_words, split_words, window_hashes, window_starts

# A window is identified by its block and ``start``, the offset of its first word among all words in the block.
_CANDIDATE_SCHEMA = "slice int, block int, high array<long>, low array<long>, owner array<long>, start array<int>, lost array<int>"
_RESULT_SCHEMA = "doc_id long, text binary, n_words long, n_removed long, removed array<struct<start:long,end:long>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))


def remove_repeated_passages(
    documents: DataFrame, width: int = 50, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the original input, and
    passages repeated only within one document are kept. For each row, returns ``doc_id``, the remaining ``text`` with
    whitespace preserved, ``n_words``, ``n_removed`` and the ``removed`` spans as half-open ranges of word positions.

    Null text is treated as empty, and long texts are never truncated. Duplicate rows get the same result and are not
    deduplicated against each other. Rows with a null id are dropped before matching. Empty input produces empty
    output. Each task holds about ``block_bytes`` of text at a time.
    """
    if width < 1:
        raise ValueError("a window has at least one word")
    texts = select_texts_with_id(documents)
    sketch = SlicedSketch.sized_for(texts, block_bytes)
    blocks = texts.withColumn("block", sketch.block_of("doc_id")).groupBy("block")

    estimates = sketch.merge(
        blocks.applyInArrow(
            lambda block: _sketch_block(sketch, width, block), SKETCH_SCHEMA
        )
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda block, block_estimates: _emit_candidate_windows(
            sketch, width, block, block_estimates
        ),
        _CANDIDATE_SCHEMA,
    )
    duplicates = candidates.groupBy("slice").applyInArrow(
        _find_duplicate_windows, "block int, lost array<int>"
    )
    deduplicated = blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        lambda block, block_duplicates: _remove_block_duplicates(
            width, block, block_duplicates
        ),
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn("text", deduplicated["text"].cast("string"))


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so word offsets are deterministic across passes and retries, whatever the input row order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _fingerprint_windows(block: pa.Table, width: int) -> dict[str, np.ndarray]:
    """Return both fingerprint halves, the document id and the start offset of every window in a block."""
    parts, word_offset = [], 0
    for chunk in split_text_batches(_sort_block(block).to_batches()):
        words, offsets = split_words(chunk["text"])
        starts, rows = window_starts(offsets, width)
        high, low = (
            window_hashes(half, width)[starts].view(np.int64)
            for half in hash_words(words)
        )
        parts.append(
            (
                high,
                low,
                chunk["doc_id"].to_numpy()[rows],
                (starts + word_offset).astype(np.int32),
            )
        )
        word_offset += len(words)
    return dict(
        zip(("high", "low", "owner", "start"), map(np.concatenate, zip(*parts)))
    )


def _sketch_block(sketch: SlicedSketch, width: int, block: pa.Table) -> pa.Table:
    return sketch.of_block(
        block["block"][0].as_py(),
        _fingerprint_windows(block, width)["high"].view(np.uint64),
    )


def _emit_candidate_windows(
    sketch: SlicedSketch, width: int, block: pa.Table, estimates: pa.Table
) -> pa.Table:
    """Emit candidate windows by slice. Duplicates already found within the block are emitted as ``lost`` instead."""
    block_id = np.int32(block["block"][0].as_py())
    windows = _fingerprint_windows(block, width)
    is_candidate = sketch.estimate(estimates, windows["high"].view(np.uint64)) > 1
    windows = {name: column[is_candidate] for name, column in windows.items()}
    is_duplicate = _has_earlier_owner(windows["high"], windows["low"], windows["owner"])

    slices = (windows["low"] % sketch.slices).astype(np.int32)
    candidate_indices = np.flatnonzero(~is_duplicate)[
        np.argsort(slices[~is_duplicate], kind="stable")
    ]
    candidates = collect_runs(
        {
            "slice": slices[candidate_indices],
            "block": np.full(len(candidate_indices), block_id),
        },
        {name: column[candidate_indices] for name, column in windows.items()},
    )
    block_ids = np.full(is_duplicate.sum(), block_id)
    local_duplicates = collect_runs(
        {"slice": block_ids % sketch.slices, "block": block_ids},
        {"lost": windows["start"][is_duplicate]},
    )
    return pa.concat_tables([candidates, local_duplicates], promote_options="default")


def _find_duplicate_windows(rows: pa.Table) -> pa.Table:
    candidates = rows.filter(rows["lost"].is_null())
    local_duplicates = rows.filter(rows["lost"].is_valid())
    is_duplicate = _has_earlier_owner(
        *(flatten_list_column(candidates, name) for name in ("high", "low", "owner"))
    )
    global_duplicates = collect_runs(
        {"block": repeat_per_element(candidates, "block", "start")[is_duplicate]},
        {"lost": flatten_list_column(candidates, "start")[is_duplicate]},
    )
    return pa.concat_tables(
        [
            global_duplicates,
            local_duplicates.select(global_duplicates.column_names).cast(
                global_duplicates.schema
            ),
        ]
    )


def _has_earlier_owner(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    order = np.lexsort((low, high))
    group_starts = find_run_starts(high[order], low[order])
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], group_starts),
        np.diff(group_starts, append=len(order)),
    )
    return min_doc_ids < doc_ids


def _remove_block_duplicates(
    width: int, block: pa.Table, duplicates: pa.Table
) -> pa.Table:
    block = _sort_block(block)
    duplicate_starts = np.sort(flatten_list_column(duplicates, "lost")).astype(np.int64)
    texts = []
    n_words = []
    removed = []
    word_offset = 0
    for text in to_bytes_array(block["text"]):
        is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
        word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
        first, last = duplicate_starts.searchsorted(
            [word_offset, word_offset + len(word_starts)]
        )
        spans = (
            _covered_spans(duplicate_starts[first:last] - word_offset, width)
            if first < last
            else []
        )
        texts.append(
            _remove_spans(text, np.append(word_starts, len(text)), spans)
            if spans
            else text
        )
        n_words.append(len(word_starts))
        removed.append(spans)
        word_offset += len(word_starts)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": pa.array(texts, pa.binary()),
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(
                [sum(end - start for start, end in spans) for spans in removed],
                pa.int64(),
            ),
            "removed": pa.array(removed, _SPANS_TYPE),
        }
    )


def _covered_spans(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    gaps = np.flatnonzero(np.diff(starts) > width)
    return list(
        zip(starts[[0, *gaps + 1]].tolist(), (starts[[*gaps, -1]] + width).tolist())
    )


def _remove_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove the word spans from the text, including each removed word's trailing whitespace."""
    boundaries = [0, *word_starts[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
