"""Tests for the Jaccard similarity join."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallybarn.llm import jaccard
from tallybarn.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tallybarn.llm.queries import jaccard_join
from tallybarn.llm.shingles import choose_required_matches
from tests.llm.support import assert_matches_statement, documents, random_words
from tests.support import get_data_dir, collect_sorted_rows


def build_shingle_sets(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    return shingles


def all_links(shingles, threshold):
    for a, b in combinations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            yield a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])


def brute_force_clusters(rows, threshold, width):
    shingles = build_shingle_sets(rows, width)
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b, _ in all_links(shingles, threshold):
        low, high = sorted((component[a], component[b]))
        component = {
            doc_id: low if label == high else label
            for doc_id, label in component.items()
        }
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id]) for doc_id in shingles
    )


def edited(rng, words, num_edits, vocab_size):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocab_size
        )
    return words


def make_edit_chains(width, vocab_size):
    rng = random.Random(vocab_size)
    texts = [
        random_words(rng, rng.randrange(1, 16 * width), vocab_size) for _ in range(60)
    ]
    for _ in range(240):
        texts.append(edited(rng, rng.choice(texts), rng.randrange(7), vocab_size))
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("threshold", "width", "vocabulary"),
    [(0.75, 5, 40), (0.5, 1, 60), (0.8, 2, 6), (1, 1, 4)],
)
def test_edit_chain_clusters_match_brute_force(spark, threshold, width, vocabulary):
    rows = make_edit_chains(width, vocabulary)
    assert collect_sorted_rows(
        group_near_duplicates(documents(spark, rows), threshold, width)
    ) == brute_force_clusters(rows, threshold, width)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = make_edit_chains(3, 9)
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows) if text}
    pairs, members = find_similar_pairs(documents(spark, rows), 0.6, 3)
    assert collect_sorted_rows(members) == [
        (doc_id, first_id_by_text.get(text, doc_id)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(pairs) == list(
        all_links(
            build_shingle_sets(
                [rows[doc_id] for doc_id in sorted(first_id_by_text.values())], 3
            ),
            0.6,
        )
    )


def test_blank_texts_and_empty_input_return_no_pairs(spark):
    for rows in ([(1, None), (2, None), (3, " ")], []):
        pairs, members = find_similar_pairs(documents(spark, rows))
        assert (collect_sorted_rows(pairs), collect_sorted_rows(members)) == (
            [],
            [(doc_id, doc_id) for doc_id, _ in rows],
        )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_doc = random_words(random.Random(0), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Few  Words"),
        (5, "few\twords"),
        (6, "É"),
        (7, "é"),
        (None, "é"),
    ]
    rows += [
        (8, "a b c d e f g"),
        (8, "a b c d e f g"),
        (9, "a b c d e f g h"),
        (10, "a b c d e f"),
    ]
    rows += [(11, " ".join(long_doc)), (12, " ".join(long_doc[50_000:]))]
    df = documents(spark, rows)
    assert collect_sorted_rows(group_near_duplicates(df)) == [
        *[(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7)],
        *[
            (8, 3, 8),
            (8, 3, 8),
            (9, 4, 8),
            (10, 2, 10),
            (11, 299_996, 11),
            (12, 249_996, 11),
        ],
    ]
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated, "doc_id")] == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        11,
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original = random_words(rng, 120)
    rows = [
        (doc_id, " ".join(edited(rng, original, 2, 10**6))) for doc_id in range(3000)
    ]
    candidate_counts = []
    original_verify = jaccard._verify
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda candidates, *args: candidate_counts.append(candidates.count())
        or original_verify(candidates, *args),
    )
    assert collect_sorted_rows(
        group_near_duplicates(documents(spark, rows)).groupBy("component_id").count()
    ) == [(0, 3000)]
    assert sum(candidate_counts) < 50 * len(rows)


def test_prefix_is_extended_only_while_it_reduces_cost():
    assert choose_required_matches(np.full(100, 2), base_prefix=1, most=4) == 1
    assert choose_required_matches(np.full(100, 50), base_prefix=20, most=4) == 4
    assert (
        choose_required_matches(
            np.array([2] * 21 + [30_000] * 79), base_prefix=20, most=4
        )
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark):
    assert_matches_statement(
        jaccard_join(spark, get_data_dir("sf0.01")),
        "jaccard_join",
        get_data_dir("sf0.01"),
    )
