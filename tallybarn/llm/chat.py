"""Render conversations for training after a minimum-cost repair of their role sequences.

Conversations are split into *parts* of consecutive turns to bound the work per task. For a multi-part
conversation, each part is first reduced to a small table of costs between every pair of automaton states. The
minimum-cost path through those tables determines the state at each part boundary. The parts are then repaired
and rendered independently, and the combined repair is still globally optimal.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallybarn.llm.frames import checkpoint_and_release_shuffle
from tallybarn.llm.role_repair import START, TurnEdit, TurnRules, find_min_cost_paths
from tallybarn.operators.joins import join_dimension

# Maps alternative role names found in chat logs to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_TURN_ORDER = ("position", "role", "text")
_BOUNDARY_SCHEMA = "struct<start: string, end: string>"
_RENDERED_SCHEMA = (
    "text string, roles array<string>, loss_spans array<struct<start: long, end: long>>, n_turns int, "
    "n_merged int, n_relabelled int, n_inserted int, repair_cost double"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message formatting template, ChatML by default. ``reserved`` markers in a text are escaped with a space."""

    opening: str = "<|im_start|>{role}\n"
    ending: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    reserved: Sequence[str] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"

    def escape(self, text: str) -> str:
        """Escape reserved markers so the text cannot open or close a message."""
        for marker in self.reserved:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    aliases: Mapping[str, str] = ROLE_ALIASES,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Repair and render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per ``conv_id`` and ``part`` of up to ``turns_per_part`` turns. Concatenating ``text`` in order
    from part 0 gives the full conversation. ``roles`` lists the roles of the messages that start in the part, and
    ``loss_spans`` the code point ranges of the trained role's non-inserted messages, including end markers. Edit
    counts and the repair cost are also returned. ``n_parts`` is 1 if the row holds a complete conversation.

    Turns are never dropped and texts are never truncated. Roles are trimmed and lowercased; a null or unknown role
    is assigned the lowest-cost one. Null text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last and ties are broken by role and text, so a duplicate row counts as
    an additional turn. Other columns are ignored, and empty input gives empty output.
    """
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("position"),
        F.lower(F.trim(F.make_valid_utf8("role"))).alias("role"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    ).replace(dict(aliases), subset="role")
    long_conversations = checkpoint_and_release_shuffle(
        turns.groupBy("conversation").count().where(F.col("count") > turns_per_part)
    )
    if long_conversations.isEmpty():
        parts = _group_turns_by_part(turns.withColumn("part", F.lit(0)))
        parts = parts.withColumns(
            {"border": F.lit(None).cast(_BOUNDARY_SCHEMA), "count": F.lit(1)}
        )
    else:
        single_part_df, multi_part_df = (
            join_dimension(turns, long_conversations, ["conversation"], how)
            for how in ("left_anti", "left_semi")
        )
        multi_part_df = checkpoint_and_release_shuffle(
            _group_turns_by_part(_assign_parts(multi_part_df, turns_per_part))
        )
        multi_part_df = join_dimension(
            multi_part_df.join(
                _compute_boundary_states(multi_part_df, rules), ["conversation", "part"]
            ),
            long_conversations,
            ["conversation"],
        )
        parts = multi_part_df.unionByName(
            _group_turns_by_part(single_part_df.withColumn("part", F.lit(0))),
            allowMissingColumns=True,
        )

    def render(roles: list, texts: list, boundary: dict | None) -> dict:
        start_state, end_state = (
            (boundary["start"], boundary["end"]) if boundary else (START, None)
        )
        return _render_part(rules, template, roles, texts, start_state, end_state)

    rendered = parts.withColumn(
        "rendered",
        _apply_row_udf(render, _RENDERED_SCHEMA, "turns.role", "turns.text", "border"),
    )
    n_parts = F.expr(f"(coalesce(count, 1) - 1) div {turns_per_part} + 1 AS n_parts")
    return rendered.select(
        "conversation.conv_id", F.col("part").cast("long"), "rendered.*", n_parts
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    return turns.groupBy("conversation", "part").agg(sorted_turns.alias("turns"))


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each conversation's turns to fixed-size parts, regardless of gaps or duplicates in the turn numbers.

    A unique tiebreaker lets the global sort spread even identical rows across partitions. Rows are numbered within
    each partition, so the window only has to process per-partition counts.
    """
    with_tiebreaker = checkpoint_and_release_shuffle(
        turns.withColumn("serial", F.monotonically_increasing_id())
    )
    sorted_turns = with_tiebreaker.orderBy("conversation", *_TURN_ORDER, "serial")
    numbered = checkpoint_and_release_shuffle(
        sorted_turns.withColumns(
            {"task": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("conversation").orderBy("task")
    )
    partition_offsets = numbered.groupBy("conversation", "task").agg(
        (cumulative_count - 1 - F.max("serial")).alias("shift")
    )
    part = F.expr(f"(serial + shift) div {turns_per_part}")
    return join_dimension(
        numbered,
        checkpoint_and_release_shuffle(partition_offsets),
        ["conversation", "task"],
    ).withColumn("part", part)


def _compute_boundary_states(parts: DataFrame, rules: TurnRules) -> DataFrame:
    """Compute the start and end state of each part of a long conversation. The last part's end state is null."""

    def compute_transition_costs(roles: list) -> list[tuple]:
        steps = [rules.costs_of(role) for role in roles]
        return [
            (start, end, cost)
            for start in rules.successors
            for end, (cost, _) in find_min_cost_paths(steps, start).items()
        ]

    def resolve_boundaries(summaries: list[dict]) -> list[tuple]:
        steps = [
            {(edge["start"], edge["end"]): edge["cost"] for edge in summary["costs"]}
            for summary in summaries
        ]
        paths = find_min_cost_paths(steps, START)
        inner_states = paths[rules.best_end(paths)][1][:-1]
        return [
            (summary["part"], boundary)
            for summary, boundary in zip(
                summaries, zip([START, *inner_states], [*inner_states, None])
            )
        ]

    costs = _apply_row_udf(
        compute_transition_costs,
        "array<struct<start: string, end: string, cost: double>>",
        "turns.role",
    )
    boundaries = _apply_row_udf(
        resolve_boundaries,
        f"array<struct<part: long, border: {_BOUNDARY_SCHEMA}>>",
        "summaries",
    )
    return (
        parts.select(
            "conversation", F.struct("part", costs.alias("costs")).alias("summary")
        )
        .groupBy("conversation")
        .agg(F.sort_array(F.collect_list("summary")).alias("summaries"))
        .select("conversation", F.inline_outer(boundaries))
    )


def _apply_row_udf(func: Callable, return_type: str, *columns: str) -> Column:
    """Apply a row-wise Python function to the columns using an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return F.arrow_udf(process_batch, spark_type)(*columns)


def _render_part(
    rules: TurnRules,
    template: ChatTemplate,
    roles: list,
    texts: list,
    start_state: str,
    end_state: str | None,
) -> dict:
    """Repair and render one part. End markers are deferred, as the next part may merge a turn into the open message."""
    edits = rules.repair(roles, start_state, end_state)
    closing_roles = rules.closing(edits[-1].role) if end_state is None else ()
    segments, message_roles, current_role = [], [], start_state

    def end_message(inserted_roles: Sequence[str]) -> None:
        if current_role != START:
            segments.append((template.ending, current_role))
        segments.extend(
            (template.opening.format(role=role) + template.ending, None)
            for role in inserted_roles
        )
        message_roles.extend(inserted_roles)

    for edit, text in zip(edits, texts):
        if edit.merged:
            segments.append((template.joiner, current_role))
        else:
            end_message(edit.inserted)
            segments.append((template.opening.format(role=edit.role), None))
            message_roles.append(current_role := edit.role)
        segments.append((template.escape(text), current_role))
    if end_state is None:
        end_message(closing_roles)
    return {
        "text": "".join(segment for segment, _ in segments),
        "roles": message_roles,
        "loss_spans": _find_role_spans(segments, template.trained_role),
        "repair_cost": float(
            sum(edit.cost for edit in edits) + rules.insert * len(closing_roles)
        ),
        **_count_edits(roles, edits, closing_roles),
    }


def _count_edits(
    roles: list, edits: list[TurnEdit], closing_roles: Sequence[str]
) -> dict[str, int]:
    return {
        "n_turns": len(edits),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(edit.role != role for edit, role in zip(edits, roles)),
        "n_inserted": sum(len(edit.inserted) for edit in edits) + len(closing_roles),
    }


def _find_role_spans(
    segments: list[tuple[str, str | None]], role: str
) -> list[tuple[int, int]]:
    spans, position = [], 0
    for segment, segment_role in segments:
        if segment_role == role and segment:
            start = spans.pop()[0] if spans and spans[-1][1] == position else position
            spans.append((start, position + len(segment)))
        position += len(segment)
    return spans
