"""Compute the depth and digest of every conversation prefix, for conversations of any length.

A prefix's digest is the XOR of the 128-bit hashes of its turns, each hashed with its position. Unlike a chained
hash, XOR supports partial aggregation, so long conversations are split into parts of bounded length and only one
summary row per part is carried across part boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.llm.frames import checkpoint_and_release_shuffle
from tallybarn.operators.joins import join_dimension

DIGEST_COLUMNS = ("digest_high", "digest_low")
_PART_KEY = ("conv_id", "part")


def split_into_parts(
    turns: DataFrame, order_by: Sequence[str], max_part_turns: int
) -> DataFrame:
    """Split conversations, sorted by ``order_by``, into parts of at most ``max_part_turns`` turns, even with ties.

    Adds ``part``, which increases within a conversation, and the ``turns_before`` and ``turns_after`` that part.
    """
    long_conversations = checkpoint_and_release_shuffle(
        turns.groupBy("conv_id").count().filter(F.col("count") > max_part_turns)
    )
    single_part_columns = dict.fromkeys(
        ["part", "turns_before", "turns_after"], F.lit(0).cast("long")
    )
    if long_conversations.isEmpty():
        return turns.withColumns(single_part_columns)
    # Generated ids depend on row order, so they are only stable once checkpointed.
    numbered = checkpoint_and_release_shuffle(
        join_dimension(turns, long_conversations, ["conv_id"], "left_semi").withColumn(
            "part", F.monotonically_increasing_id()
        )
    )
    ordered = numbered.orderBy("conv_id", *order_by, "part")
    split_turns = checkpoint_and_release_shuffle(
        ordered.withColumn(
            "part", F.expr(f"monotonically_increasing_id() div {max_part_turns}")
        )
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    part_offsets = (
        split_turns.groupBy(*_PART_KEY)
        .count()
        .select(
            *_PART_KEY,
            (F.sum("count").over(conversation_window) - F.col("count")).alias(
                "turns_before"
            ),
            (
                F.sum("count").over(conversation_window.orderBy(F.desc("part")))
                - F.col("count")
            ).alias("turns_after"),
        )
    )
    return (
        join_dimension(turns, long_conversations, ["conv_id"], "left_anti")
        .withColumns(single_part_columns)
        .unionByName(join_dimension(split_turns, part_offsets, _PART_KEY))
    )


def hash_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``tokens`` and a SHA-256 of role and text as ``content``, dropping the raw text."""
    filled = turns.filter("conv_id IS NOT NULL").withColumns(
        {name: F.coalesce(name, F.lit("")) for name in ("role", "text")}
    )
    content = F.concat(
        F.octet_length("role").cast("string"), F.lit(":"), "role", "text"
    )
    return filled.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
        F.unhex(F.sha2(content, 256)).alias("content"),
    )


def compute_prefixes_by_block(
    hashed_turns: DataFrame,
    assign_block: Callable[[Column], Column],
    max_part_turns: int,
) -> DataFrame:
    """Return one row per turn, partitioned by ``block``, describing the prefix that ends at that turn.

    Each row has the prefix's ``depth``, digest and ``path_tokens``, and ``is_whole`` marks a complete conversation.
    All rows of a ``part`` are in the same block. Short conversations are only shuffled by the repartition on ``block``.
    """
    parts = split_into_parts(
        hashed_turns, ["turn", "content"], max_part_turns
    ).withColumn("block", assign_block(F.struct(*_PART_KEY)))
    aggregations = {"tokens": F.sum, **dict.fromkeys(DIGEST_COLUMNS, F.bit_xor)}
    grouped_parts = _add_depth_and_digest_terms(
        parts.filter("turns_before + turns_after > 0")
    ).groupBy(*_PART_KEY)
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = checkpoint_and_release_shuffle(
        grouped_parts.agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
        ).select(
            *_PART_KEY,
            *[
                agg_fn(name).over(preceding_window).alias(f"{name}_before")
                for name, agg_fn in aggregations.items()
            ],
        )
    )
    repartitioned = (
        join_dimension(parts, preceding_totals, _PART_KEY)
        .fillna(0, preceding_totals.columns[len(_PART_KEY) :])
        .repartition("block")
    )
    running_window = _part_window().rowsBetween(Window.unboundedPreceding, 0)
    return _add_depth_and_digest_terms(repartitioned).select(
        "block",
        *_PART_KEY,
        "depth",
        "turn",
        "tokens",
        (F.col("tokens_before") + F.sum("tokens").over(running_window)).alias(
            "path_tokens"
        ),
        *[
            F.col(f"{name}_before")
            .bitwiseXOR(F.bit_xor(name).over(running_window))
            .alias(name)
            for name in DIGEST_COLUMNS
        ],
        (
            (F.col("turns_after") == 0) & F.lead("depth").over(_part_window()).isNull()
        ).alias("is_whole"),
    )


def _part_window() -> Window:
    return Window.partitionBy("block", *_PART_KEY).orderBy("turn", "content")


def _add_depth_and_digest_terms(parts: DataFrame) -> DataFrame:
    """Add each turn's ``depth`` and its contribution to the prefix digest."""
    digest_terms = {
        name: F.xxhash64("depth", F.substring("content", 16 * half + 1, 16))
        for half, name in enumerate(DIGEST_COLUMNS)
    }
    return parts.withColumn(
        "depth", F.col("turns_before") + F.row_number().over(_part_window())
    ).withColumns(digest_terms)
