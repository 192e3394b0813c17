"""Build a prefix trie over conversation turns and measure the tokens saved by computing each shared prefix once.

Most prefixes belong to a single conversation. A count-min sketch of all prefix digests never underestimates, so an
estimate of one proves that a prefix is unique. A unique prefix and everything after it form a *tail*, whose nodes are
emitted without a shuffle. Only the remaining prefixes are shuffled, and grouped exactly by their full digests.

Subtree totals are computed without traversing the trie. A node's *owner* is its member with the lowest ``conv_id``,
and a conversation that owns a node also owns every later node on its path. A few values therefore describe where each
conversation branches off, and every total is a sum of those values over a node's members.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.llm.batches import find_run_starts
from tallybarn.llm.frames import checkpoint_and_release_shuffle
from tallybarn.llm.sketch import SKETCH_SCHEMA, SlicedSketch
from tallybarn.llm.turn_prefixes import (
    DIGEST_COLUMNS,
    hash_turns,
    compute_prefixes_by_block,
)
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import discard
from tallybarn.operators.merge import stack

_NODE_KEY = ("depth", *DIGEST_COLUMNS)
_TURNS_PER_BLOCK = 1 << 19
_TURNS_PER_SLICE = 1 << 20
# Number of salt values used to limit skew when joining a node to its members.
_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie. Each node is keyed by ``depth`` and ``conv_id``, the lowest id among its members.

    Attributes:
        nodes: The key columns, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, and ``n_ends``,
            the number of members that end at the node. ``n_leaves`` and ``saved_tokens`` are subtree totals that
            include the node; a node saves its ``tokens`` once for each member after the first. Use ``conv_id`` and
            ``turn`` to look up the node's text.
        members: For each ``conv_id``, the ``depth`` and ``end_conv_id`` of its final node, and the
            ``shared_turns`` and ``shared_tokens`` it has in common with a conversation that has a lower id.
    """

    nodes: DataFrame
    members: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    part_turns: int = 4096,
) -> PrefixTrie:
    """Build the trie of the conversations in ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken deterministically by content. A duplicate row counts
    as an extra turn. Null roles and texts are treated as empty, and rows with a null ``conv_id`` are dropped. Texts are
    compared in full, by 128-bit digest, and are never shuffled. With no conversations the trie has no nodes, not even
    the root. Other columns are ignored regardless of name, unless ``tokens`` references them.

    Args:
        conversations: Additional ``conv_id`` values. Those without turns are members of the root only.
        tokens: The cost of a turn. Defaults to the length of its text in code points.
        part_turns: Maximum number of turns of a conversation collected by one task. Does not affect the result.
    """
    hashed_turns = checkpoint_and_release_shuffle(
        hash_turns(turns, F.length("text") if tokens is None else tokens)
    )
    marked_prefixes = mark_unique_tails(hashed_turns, part_turns)
    discard(hashed_turns)
    shared_candidates = stack(
        [
            marked_prefixes.filter("tail_position = 0"),
            _root_prefixes(marked_prefixes, conversations),
        ]
    )
    branch_points = checkpoint_and_release_shuffle(
        _find_branch_points(shared_candidates)
    )
    nodes = stack(
        [
            _build_grouped_nodes(shared_candidates, branch_points),
            _build_tail_nodes(marked_prefixes, branch_points),
        ]
    )
    return PrefixTrie(
        nodes,
        branch_points.selectExpr(
            "conv_id",
            "n_turns AS depth",
            "end_conv_id",
            "shared_turns",
            "shared_tokens",
        ),
    )


def mark_unique_tails(hashed_turns: DataFrame, part_turns: int) -> DataFrame:
    """Return every prefix with its ``tail_position``: 1-based within a unique tail, or 0 if it may be shared."""
    num_turns = hashed_turns.count()
    parallelism = hashed_turns.sparkSession.sparkContext.defaultParallelism
    sketch = SlicedSketch(
        max(num_turns // _TURNS_PER_BLOCK, 4 * parallelism),
        num_turns // _TURNS_PER_SLICE + 1,
    )
    prefixes = compute_prefixes_by_block(hashed_turns, sketch.block_of, part_turns)

    def get_fingerprints(block: pa.Table) -> np.ndarray:
        return block[DIGEST_COLUMNS[0]].to_numpy().view(np.uint64)

    def sketch_block(block: pa.Table) -> pa.Table:
        return sketch.of_block(block["block"][0].as_py(), get_fingerprints(block))

    def add_tail_position(block: pa.Table, sketch_counts: pa.Table) -> pa.Table:
        block = block.sort_by([("conv_id", "ascending"), ("depth", "ascending")])
        part_starts = find_run_starts(
            block["conv_id"].to_numpy(), block["part"].to_numpy()
        )
        row_indices = np.arange(len(block))
        unique_indices = np.where(
            sketch.estimate(sketch_counts, get_fingerprints(block)) == 1,
            row_indices,
            len(block),
        )
        tail_starts = np.repeat(
            np.minimum.reduceat(unique_indices, part_starts),
            np.diff(part_starts, append=len(block)),
        )
        tail_position = np.maximum(row_indices - tail_starts + 1, 0)
        return block.drop_columns(["block", "part"]).append_column(
            "tail_position", pa.array(tail_position)
        )

    sketch_counts = sketch.merge(
        prefixes.groupBy("block").applyInArrow(sketch_block, SKETCH_SCHEMA)
    )
    schema = (
        prefixes.drop("block", "part").schema.toNullable().add("tail_position", "long")
    )
    return checkpoint_and_release_shuffle(
        prefixes.groupBy("block")
        .cogroup(sketch_counts.groupBy("block"))
        .applyInArrow(add_tail_position, schema)
    )


def _root_prefixes(
    marked_prefixes: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return the empty prefix of each conversation, with its ``n_turns``."""
    turn_counts = marked_prefixes.filter("is_whole").selectExpr(
        "conv_id", "depth AS n_turns"
    )
    if conversations is not None:
        extra_conversations = conversations.filter("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id) AS conv_id", "0L AS n_turns"
        )
        turn_counts = (
            turn_counts.union(extra_conversations)
            .groupBy("conv_id")
            .agg(F.max("n_turns").alias("n_turns"))
        )
    zero_columns = dict.fromkeys(
        [*_NODE_KEY, "tokens", "path_tokens"], F.lit(0).cast("long")
    )
    return turn_counts.withColumns({**zero_columns, "is_whole": F.col("n_turns") == 0})


def _find_branch_points(shared_candidates: DataFrame) -> DataFrame:
    """Return, for each conversation, the length of the prefix it shares with lower ids and the node where it ends.

    ``lender`` is the id of the conversation it branches off from.
    """
    salted = shared_candidates.withColumn(
        "salt", F.pmod(F.xxhash64("conv_id"), F.lit(_SALT_BUCKETS))
    )
    owners = checkpoint_and_release_shuffle(
        salted.groupBy(*_NODE_KEY)
        .agg(
            F.min("conv_id").alias("owner"),
            F.bool_and("is_whole").alias("is_leaf"),
            F.collect_set("salt").alias("salts"),
        )
        .select(*_NODE_KEY, "owner", "is_leaf", F.explode("salts").alias("salt"))
    )
    return (
        join_dimension(salted, owners, [*_NODE_KEY, "salt"])
        .groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.expr("max(if(owner < conv_id, depth, 0)) AS shared_turns"),
            F.expr("sum(if(owner < conv_id, tokens, 0)) AS shared_tokens"),
            F.expr("max(if(owner < conv_id, owner, NULL)) AS lender"),
            F.expr("min(if(is_whole, owner, conv_id)) AS end_conv_id"),
            F.expr(
                "bool_and(NOT is_whole OR (is_leaf AND owner = conv_id)) AS owns_leaf"
            ),
        )
    )


def _parent_conv_id() -> Column:
    """Return the owner of the parent node, for a node owned by the row's conversation."""
    return F.expr(
        "CASE WHEN depth = shared_turns + 1 THEN coalesce(lender, conv_id) WHEN depth > 0 THEN conv_id END"
    )


def _build_grouped_nodes(
    shared_candidates: DataFrame, branch_points: DataFrame
) -> DataFrame:
    saved_tokens = F.expr(
        "if(depth <= shared_turns, shared_tokens - path_tokens + tokens, 0)"
    )
    grouped = (
        join_dimension(shared_candidates.drop("n_turns"), branch_points, ["conv_id"])
        .groupBy(*_NODE_KEY)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min_by(_parent_conv_id(), "conv_id").alias("parent_conv_id"),
            F.count("*").alias("n_convs"),
            F.expr("count_if(NOT is_whole AND shared_turns <= depth) AS n_children"),
            F.count_if("is_whole").alias("n_ends"),
            F.count_if("owns_leaf").alias("n_leaves"),
            F.sum(saved_tokens).alias("saved_tokens"),
            F.min_by("turn", "conv_id").alias("turn"),
            F.min_by("tokens", "conv_id").alias("tokens"),
        )
    )
    return grouped.select("conv_id", *grouped.drop("conv_id", *DIGEST_COLUMNS).columns)


def _build_tail_nodes(
    marked_prefixes: DataFrame, branch_points: DataFrame
) -> DataFrame:
    """Build the nodes of the unique tails. Only the first node of each tail needs a join to find its parent."""
    first_nodes = join_dimension(
        marked_prefixes.filter("tail_position = 1"), branch_points, ["conv_id"]
    ).withColumn("parent_conv_id", _parent_conv_id())
    remaining_nodes = marked_prefixes.filter("tail_position > 1").withColumn(
        "parent_conv_id", F.col("conv_id")
    )
    return stack([first_nodes, remaining_nodes]).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "1L AS n_convs",
        "bigint(NOT is_whole) AS n_children",
        "bigint(is_whole) AS n_ends",
        "1L AS n_leaves",
        "0L AS saved_tokens",
        "turn",
        "tokens",
    )
