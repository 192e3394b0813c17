"""Tests for phrase counts and collocations against a brute-force reference. The texts are synthetic."""

import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybarn.llm import collocations, phrase_counts
from tallybarn.llm.collocations import find_frequent_phrases, mine_collocations
from tallybarn.llm.parcels import send_in_parcels
from tallybarn.llm.queries import phrase_collocations
from tallybarn.llm.suffix_sort import END, find_frequent_prefixes
from tests.llm.support import assert_matches_statement, documents, random_words
from tests.support import get_data_dir, collect_sorted_rows

SCHEMA = "lang string, text string"


def count_phrases(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, words[start:end]) for end in ends
                )
    return counts


def brute_force_collocations(rows, min_count, max_words, top):
    counts = count_phrases(rows, max_words)
    frequent = [
        (lang, words, n)
        for (lang, words), n in counts.items()
        if n >= min_count and len(words) > 1
    ]
    by_lang = {}
    for lang, words, n in frequent:
        phrase = " ".join(words)
        superphrase_counts = [
            m
            for other_lang, other_words, m in frequent
            if other_lang == lang and f" {phrase} " in f" {' '.join(other_words)} "
        ]
        if sum(100 * m >= 80 * n for m in superphrase_counts) == 1:
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            left, right = min(split_counts, key=lambda pair: 2_000_000 * n // sum(pair))
            scored = (
                phrase,
                n,
                left,
                right,
                counts[lang, ()],
                2_000_000 * n // (left + right),
            )
            by_lang.setdefault(lang, []).append(scored)
    return sorted(
        (lang, rank, *row)
        for lang, candidates in by_lang.items()
        for rank, row in enumerate(
            sorted(candidates, key=lambda row: (-row[-1], -row[1], row[0].encode()))[
                :top
            ],
            1,
        )
    )


def make_edge_case_corpus(seed):
    rng = random.Random(seed)
    words = ["the"] * 6 + [
        "The",
        "É",
        "é",
        "￿",
        "\U0001f33e",
        "a\xa0b",
        "winter wheat",
        "hay bale yard",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "\r\n", "?!"]
    rows = [
        (
            lang,
            "".join(
                rng.choice(words + random_words(rng, 3, 30)) + rng.choice(separators)
                for _ in range(60)
            ),
        )
        for lang in rng.choices(["en", "en", "de", None, "und", ""], k=60)
    ]
    return [
        *rows,
        rows[0],
        ("en", None),
        ("fr", ""),
        ("it", " .. "),
        (None, None),
        ("es", "uno"),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 3)
        ),
        min_size=1,
    ),
    st.integers(1, 6),
)
def test_frequent_prefix_counts_match_brute_force(suffixes, min_count):
    words = np.array([word for suffix, _ in suffixes for word in [*suffix, END]])
    weights = np.array([weight for suffix, weight in suffixes for _ in [*suffix, END]])
    suffix_starts = np.flatnonzero(np.roll(words, 1) == END)
    actual = find_frequent_prefixes(
        words,
        weights,
        words < END,
        suffix_starts,
        np.array([len(suffix_starts)]),
        min_count,
    )
    expected = Counter()
    for suffix, weight in suffixes:
        expected.update(
            {tuple(suffix[:length]): weight for length in range(1, len(suffix) + 1)}
        )
    assert sorted(
        (tuple(words[start : start + length]), count)
        for start, length, count in zip(*actual)
    ) == sorted(item for item in expected.items() if item[1] >= min_count)


@pytest.mark.parametrize(
    ("min_count", "max_words", "bucket_bytes"),
    [(1, 1, 1 << 20), (9, 4, 1 << 20), (3, 6, 50)],
)
def test_counts_are_exact_regardless_of_suffix_partitioning(
    spark, monkeypatch, min_count, max_words, bucket_bytes
):
    monkeypatch.setattr(
        phrase_counts, "send_in_parcels", partial(send_in_parcels, fan_out=10)
    )
    rows = make_edge_case_corpus(max_words)
    assert collect_sorted_rows(
        find_frequent_phrases(
            documents(spark, rows, SCHEMA), min_count, max_words, bucket_bytes
        )
    ) == sorted(
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in count_phrases(rows, max_words).items()
        if n >= min_count or not words
    )


@pytest.mark.parametrize(
    ("min_count", "max_words", "top"), [(2, 4, 40), (3, 5, 2000), (4, 2, 2000)]
)
def test_collocations_match_brute_force(spark, min_count, max_words, top):
    rows = make_edge_case_corpus(min_count)
    result = mine_collocations(
        documents(spark, rows, SCHEMA), min_count, max_words, top=top
    )
    assert collect_sorted_rows(result) == brute_force_collocations(
        rows, min_count, max_words, top
    )


def test_default_threshold_boundaries_with_conflicting_column_names(spark):
    frequencies = {"a b c": 32, "a b": 8, "d e f": 32, "d e": 9, "g h": 30, "i j": 29}
    rows = [("en", f"{phrase}. " * count) for phrase, count in frequencies.items()]
    conflicting_columns = [
        f"0 AS {name}"
        for name in ("phrase", "count", "rank", "words", "n_words", "total_words")
    ]
    actual = collect_sorted_rows(
        mine_collocations(
            documents(spark, rows, SCHEMA)
            .coalesce(2)
            .selectExpr("*", *conflicting_columns)
        )
    )
    assert sorted(row[2] for row in actual) == ["a b c", "d e", "d e f", "g h"]
    assert actual == brute_force_collocations(rows, 30, 4, 2000)


def test_counts_overlapping_occurrences_in_long_text(spark):
    assert collect_sorted_rows(
        mine_collocations(documents(spark, [("en", "ha " * 1_000_000)], SCHEMA))
    ) == [("en", 1, "ha ha ha ha", 999_997, 1_000_000, 999_998, 1_000_000, 999_997)]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(documents(spark, rows, SCHEMA)).collect() == []


def test_hot_bigram_does_not_skew_buckets(spark):
    rng = random.Random(5)
    rows = [("en", " of the ".join(random_words(rng, 100))) for _ in range(300)]
    partitioner = phrase_counts.PhrasePartitioner.sized_for(
        spark.createDataFrame(rows, SCHEMA), 4, bucket_bytes=10_000
    )
    batch = pa.record_batch(list(map(list, zip(*rows))), ["lang", "text"])
    partitioned = phrase_counts._SuffixBatch(batch, 4).routed(partitioner, salt=0)
    sizes = [suffixes.count(b"\n") for suffixes in partitioned["words"].to_pylist()]
    assert max(sizes) < 2 * sum(sizes) / partitioner.buckets


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 2**62
    counts = spark.createDataFrame(
        [
            ("en", "a", 1, large_count + 1, ["a"]),
            ("en", "b", 1, large_count, ["b"]),
            ("en", "a b", 2, large_count, ["a", "b"]),
        ],
        "lang string, phrase string, n_words int, count long, words array<string>",
    )
    assert collect_sorted_rows(
        collocations._score_weakest_split(counts.filter("n_words = 2"), counts), "score"
    ) == [(999_999,)]


def test_query_matches_reference_sql(spark):
    source_dir = get_data_dir("sf0.01")
    assert_matches_statement(
        phrase_collocations(spark, source_dir), "phrase_collocations", source_dir
    )
