"""Tests for the conversation prefix trie against an in-memory reference. All chat turns are synthetic."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tallybarn.llm.id_digests import digest_ids
from tallybarn.llm.prefix_trie import build_prefix_trie, mark_unique_tails
from tallybarn.llm.queries import trie_summary
from tallybarn.llm.sketch import SlicedSketch
from tallybarn.llm.turn_prefixes import hash_turns, split_into_parts
from tests.llm.support import documents
from tests.support import sort_rows, collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["depth", "part", "tokens", "count", "owner"], F.lit("extra")
    )
    return documents(spark, rows, SCHEMA).withColumns(conflicting_columns)


def sha256(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def build_reference_trie(paths):
    members = {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }
    rows = []
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        saved_tokens = sum(
            (len(members[other]) - 1) * len(other[-1][1]) for other in subtree if other
        )
        leaf_count = sum(child_counts[other] == 0 for other in subtree)
        terminal_ids_digest = sha256(
            conv_id for conv_id in ids if paths[conv_id] == node
        )
        parent_id = min(members[node[:-1]]) if node else None
        rows.append(
            (
                min(ids),
                len(node),
                parent_id,
                len(ids),
                child_counts[node],
                leaf_count,
                saved_tokens,
                terminal_ids_digest,
            )
        )
    return sort_rows(rows)


def random_conversations(seed):
    rng = random.Random(seed)
    common_turns = [
        ("user", "hi"),
        ("user", "hi"),
        ("use", "rhi"),
        (None, "\U0001f33e é"),
        ("bot", None),
        ("bot", ""),
    ]
    rows, paths = [], {}
    for conv_id in rng.sample(range(-50, 5000), 150):
        turns = [
            rng.choice([*common_turns, ("bot", str(rng.random()))])
            for _ in range(rng.randrange(8))
        ]
        turn_numbers = [None, *sorted(rng.sample(range(-9, 99), 7))][rng.randrange(2) :]
        rows += [
            (conv_id, turn_number, *turn)
            for turn_number, turn in zip(turn_numbers, turns)
        ]
        paths[conv_id] = tuple((role or "", text or "") for role, text in turns)
    rng.shuffle(rows)
    return [*rows, (None, 0, "user", "lost")], paths


def summary(spark, rows, paths):
    return collect_sorted_rows(
        trie_summary(
            make_turns_df(spark, rows),
            spark.createDataFrame(zip([*paths, None]), "conv_id long"),
        )
    )


def test_nodes_match_reference_trie(spark):
    rows, paths = random_conversations(1)
    assert summary(spark, rows, paths) == build_reference_trie(paths)


def test_sketch_false_positives_do_not_affect_result(spark, monkeypatch):
    original_estimate = SlicedSketch.estimate

    class OvercountingSketch(SlicedSketch):
        def estimate(self, merged_counts, fingerprints):
            return original_estimate(self, merged_counts, fingerprints) + (
                fingerprints % np.uint64(3) > 0
            )

    monkeypatch.setattr("tallybarn.llm.prefix_trie.SlicedSketch", OvercountingSketch)
    rows, paths = random_conversations(2)
    assert summary(spark, rows, paths) == build_reference_trie(paths)


def test_splitting_conversations_does_not_affect_result(spark):
    rows, _ = random_conversations(3)
    tied_rows = [
        (conv_id, 7, "user", text) for conv_id in (9001, 9002) for text in "abcabcaaa"
    ]
    turns_df = make_turns_df(spark, [*rows, *tied_rows, (9002, 8, "bot", "more")])
    unsplit_trie = build_prefix_trie(turns_df)
    split_trie = build_prefix_trie(turns_df, part_turns=2)
    assert collect_sorted_rows(split_trie.nodes) == collect_sorted_rows(
        unsplit_trie.nodes
    ) and collect_sorted_rows(split_trie.members) == collect_sorted_rows(
        unsplit_trie.members
    )
    assert collect_sorted_rows(unsplit_trie.members.filter("conv_id > 9000")) == [
        (9001, 9, 9001, 0, 0),
        (9002, 10, 9002, 9, 9),
    ]


def test_duplicate_turns_do_not_exceed_part_size_limit(spark):
    turns_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS conv_id", "0 AS turn"
    )
    part_sizes_df = (
        split_into_parts(turns_df, ["turn"], 100)
        .filter("conv_id = -1")
        .groupBy("turns_before", "turns_after")
        .count()
    )
    assert {
        (size <= 100, before + size + after)
        for before, after, size in part_sizes_df.collect()
    } == {(True, 10_000)}


def test_marks_unique_tails_but_not_shared_prefixes(spark):
    turns_df = spark.range(20_000).selectExpr(
        "id div 10 AS conv_id",
        "id % 10 AS turn",
        "'user' AS role",
        "string(if(turn < 2, conv_id % 7, id)) AS text",
    )
    candidates_df = mark_unique_tails(hash_turns(turns_df, F.lit(1)), 4096).filter(
        "tail_position = 0"
    )
    counts_by_is_shared = dict(
        collect_sorted_rows(candidates_df.groupBy(F.col("depth") <= 2).count())
    )
    assert counts_by_is_shared[True] == 4000 and counts_by_is_shared.get(False, 0) < 20


def test_compares_long_texts_in_full_and_accepts_custom_token_counts(spark):
    long_prefix = "x" * 2_000_000
    turns_df = make_turns_df(
        spark,
        [
            (1, 0, "user", f"{long_prefix}a"),
            (2, 0, "user", f"{long_prefix}a"),
            (3, 0, "user", f"{long_prefix}b"),
        ],
    )
    nodes_df = build_prefix_trie(turns_df, tokens=F.lit(5)).nodes
    assert collect_sorted_rows(
        nodes_df, "conv_id", "depth", "n_convs", "n_ends", "saved_tokens", "turn"
    ) == [
        (1, 0, 3, 0, 5, None),
        (1, 1, 2, 2, 5, 0),
        (3, 1, 1, 1, 0, 0),
    ]


def test_empty_turns_produce_at_most_root_node(spark):
    assert summary(spark, [], {}) == []
    assert summary(spark, [], {10: (), 9: ()}) == [
        (9, 0, None, 2, 0, 1, 0, sha256([9, 10]))
    ]


def test_ids_are_hashed_in_numeric_order_across_ranges(spark):
    ids = [*range(-30, 3000, 7), 5, 2**63 - 1]
    ids_df = spark.createDataFrame(
        [*[("a", n) for n in ids], ("a", None), (None, 1)], "key string, id long"
    )
    assert collect_sorted_rows(digest_ids(ids_df, ["key"], "id", span=10)) == [
        (None, sha256([1])),
        ("a", sha256(ids)),
    ]
