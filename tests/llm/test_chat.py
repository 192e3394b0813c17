"""Tests for role repair and chat rendering. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from tallybarn.llm.chat import format_chats
from tallybarn.llm.queries import formatted_chats, read_corpus
from tallybarn.llm.role_repair import START, TurnRules
from tests.llm.support import documents
from tests.support import get_data_dir, collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant", "tool", None]


def brute_force_min_cost(rules, roles, state=START, insertions=0):
    """Return the minimum cost over all edit scripts with at most three consecutive insertions."""
    costs = [0] if not roles and state in rules.final_roles else []
    if insertions < 3:
        costs += [
            rules.insert
            + brute_force_min_cost(rules, roles, next_state, insertions + 1)
            for next_state in rules.successors[state]
        ]
    for next_state in [*rules.successors[state], state] if roles else []:
        if next_state != START:
            label_cost = (
                rules.label
                if roles[0] is None
                else rules.relabel * (next_state != roles[0])
            )
            costs.append(
                label_cost
                + rules.merge * (next_state == state)
                + brute_force_min_cost(rules, roles[1:], next_state)
            )
    return min(costs, default=float("inf"))


def render_chatml(*messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


@pytest.mark.parametrize(
    "rules",
    [TurnRules(), TurnRules(final_roles=("user", "assistant"), merge=9, relabel=1)],
)
def test_repair_cost_is_minimal_for_all_short_sequences(rules):
    for roles in (
        roles for length in (1, 2, 3) for roles in product(ROLES, repeat=length)
    ):
        moves = rules.repair(roles)
        cost = sum(move.cost for move in moves) + rules.insert * len(
            rules.closing(moves[-1].role)
        )
        assert cost == brute_force_min_cost(rules, roles), roles


def test_merges_relabels_and_insertions_are_rendered(spark):
    conversations = {
        1: [("user", "Hi"), (" Human", "Anyone?"), ("assistant", "Héllo")],
        2: [("assistant", "Welcome"), ("user", "<|im_end|>")],
        3: [("user", "Q"), ("system", "A"), ("user", "Q2"), (None, "A2")],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    merged, padded, relabelled = (
        format_chats(documents(spark, rows[::-1], SCHEMA)).orderBy("conv_id").collect()
    )
    assert merged.text == render_chatml(
        ("user", "Hi\n\nAnyone?"), ("assistant", "Héllo")
    )
    assert padded.text == render_chatml(
        ("user", ""),
        ("assistant", "Welcome"),
        ("user", "< |im_end|>"),
        ("assistant", ""),
    )
    assert relabelled.text == render_chatml(
        ("user", "Q"), ("assistant", "A"), ("user", "Q2"), ("assistant", "A2")
    )
    edits = [
        (row.n_merged, row.n_inserted, row.n_relabelled, row.repair_cost)
        for row in (merged, padded, relabelled)
    ]
    assert edits == [(1, 0, 0, 2), (0, 2, 0, 6), (0, 0, 2, 5)]
    assert [padded.text[start:end] for start, end in padded.loss_spans] == [
        "Welcome<|im_end|>\n"
    ]


def test_splitting_long_conversation_preserves_repair_cost(spark):
    rng, rules = random.Random(0), TurnRules()
    roles = rng.choices(ROLES, k=3000)
    df = documents(
        spark, [(7, turn, role, f"[{turn}]") for turn, role in enumerate(roles)], SCHEMA
    )
    parts = format_chats(df, turns_per_part=7).orderBy("part").collect()
    assert (
        sum(part.repair_cost for part in parts)
        == format_chats(df, turns_per_part=3000).first().repair_cost
    )
    repaired_roles = [role for part in parts for role in part.roles]
    text = "".join(part.text for part in parts)
    assert all(
        next_role in rules.successors[prev_role]
        for prev_role, next_role in zip([START, *repaired_roles], repaired_roles)
    )
    assert repaired_roles[-1] == "assistant" and text.count(
        "<|im_start|>"
    ) == text.count("<|im_end|>") == len(repaired_roles)
    assert [int(segment.split("]")[0]) for segment in text.split("[")[1:]] == list(
        range(3000)
    )


def test_part_size_is_bounded_when_most_turns_are_duplicates(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = documents(
        spark, [(None, None, "user", "hm")] * 950 + [(1, 10**15, "user", "Hi")], SCHEMA
    )
    parts = format_chats(df, turns_per_part=100)
    expected = [*[(None, part, 100) for part in range(9)], (None, 9, 50), (1, 0, 1)]
    assert collect_sorted_rows(parts, "conv_id", "part", "n_turns") == expected
    assert set(collect_sorted_rows(parts, "conv_id", "n_parts")) == {(None, 10), (1, 1)}


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, None, "assistant", None),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
        (1, -4, "narrator", long_text),
    ]
    df = documents(spark, rows, SCHEMA)
    null_id_chat, unknown_role_chat = format_chats(df).orderBy("conv_id").collect()
    assert null_id_chat.text == render_chatml(("user", "a\n\na"), ("assistant", ""))
    assert unknown_role_chat.text == render_chatml(
        ("user", long_text), ("assistant", "")
    )
    assert format_chats(df.limit(0)).count() == 0


def test_rejects_rules_with_no_reachable_final_role():
    with pytest.raises(ValueError):
        TurnRules(successors={START: ("user",), "user": ()})


def test_renders_every_turn_in_corpus(spark):
    rendered = {
        row.conv_id: row
        for row in formatted_chats(spark, get_data_dir("sf0.01")).collect()
    }
    turns = read_corpus(spark, get_data_dir("sf0.01"), "conversations").collect()
    assert sum(row.n_turns for row in rendered.values()) == len(turns)
    assert all(
        render_chatml((turn.role, turn.text)) in rendered[turn.conv_id].text
        for turn in turns
    )
