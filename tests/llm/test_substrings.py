"""Tests for substring deduplication and its count-min sketch."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallybarn.llm.queries import substring_dedup
from tallybarn.llm.sketch import SlicedSketch
from tallybarn.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    assert_matches_statement,
    documents,
    get_executed_plan,
    random_words,
)
from tests.support import get_data_dir, collect_sorted_rows


def brute_force_deduplicate(rows, width):
    tokenized_docs = [
        (doc_id, (text or "").encode().split())
        for doc_id, text in rows
        if doc_id is not None
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(tokenized_docs):
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            i
            for i in range(len(words) - width + 1)
            if first_doc_by_ngram[tuple(words[i : i + width])] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_matches_brute_force(spark, rows, width, **kwargs):
    result = remove_repeated_passages(documents(spark, rows), width, **kwargs).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in result
    ]
    assert sorted(actual) == sorted(brute_force_deduplicate(rows, width))


@pytest.mark.parametrize("width", [1, 3, 8])
def test_small_vocabulary_texts_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (rng.getrandbits(63) - 2**62, " ".join(random_words(rng, n % 40, 3)))
        for n in range(200)
    ]
    assert_matches_brute_force(spark, rows, width, block_bytes=400)


def test_handles_edge_case_rows_and_text_spanning_multiple_slices(spark):
    rng = random.Random(1)
    long_doc_words = random_words(rng, 1_200_000)
    passage = " ".join(random_words(rng, 9))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, passage),
        (5, passage),
        (5, passage),
        (6, f"{passage} {passage}"),
    ]
    rows += [
        (7, " ".join(long_doc_words)),
        (8, " ".join(long_doc_words[-20:])),
        (4, " ".join(long_doc_words[600_000:600_006])),
        (9, passage.upper()),
    ]
    assert_matches_brute_force(spark, rows, 5)


def test_preserves_whitespace_and_reports_removed_word_spans(spark):
    rows = [
        (1, "a b c x y z a b c"),
        (2, "one\n\ntwo a  b\tc three\nx y z"),
        (3, "a b c"),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows), 3), "doc_id", "text", "removed"
    ) == [
        (1, "a b c x y z a b c", []),
        (2, "one\n\ntwo three\n", [(2, 5), (6, 9)]),
        (3, "a b c", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_merged_sketches_never_undercount_and_rarely_overcount(spark):
    rng = np.random.default_rng(0)
    duplicates = rng.integers(0, 2**64, 1000, np.uint64)
    blocks = [
        np.append(rng.integers(0, 2**64, 500_000, np.uint64), duplicates[n::2])
        for n in range(4)
    ]
    sketch = SlicedSketch(blocks=4, slices=2)
    partial_sketches = pa.concat_tables(
        sketch.of_block(block_id, block) for block_id, block in enumerate(blocks)
    )
    merged_counts = sketch.merge(spark.createDataFrame(partial_sketches)).toArrow()
    exact_counts = Counter(np.concatenate(blocks).tolist())
    estimates = sketch.estimate(merged_counts.filter(pc.field("block") == 2), blocks[2])
    overcounts = estimates - [
        exact_counts[fingerprint] for fingerprint in blocks[2].tolist()
    ]
    assert overcounts.min() == 0 and 0 < np.mean(overcounts > 0) < 0.04


def test_substring_dedup_matches_sql_and_shuffles_texts_once(spark):
    result_df = substring_dedup(spark, get_data_dir("sf0.01"))
    assert_matches_statement(result_df, "substring_dedup", get_data_dir("sf0.01"))
    assert get_executed_plan(result_df).count("ReusedExchange") == 2
