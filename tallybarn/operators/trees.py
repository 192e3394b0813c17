"""Resolve hierarchies of arbitrary depth using pointer jumping.

Each pass replaces a node's ancestor pointer with that ancestor's own pointer, so the distance covered at
least doubles and a tree of depth *d* takes about log2(*d*) passes. Each pass is materialized to shared
storage, which keeps query plans small and allows recovery from the last pass if an executor is lost.

The input must have a ``node`` column (unique, not null) and a ``parent`` column (null for roots).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import discard, materialize


def add_root_paths(
    nodes_df: DataFrame, segment_col: str, hops_per_pass: int = 8
) -> DataFrame:
    """Add a ``path`` array with the values of ``segment_col`` from the root down to each node.

    The hierarchy must be acyclic. Descendants of a missing parent are dropped. Increasing ``hops_per_pass``
    trades more joins per pass for fewer passes; the default resolves a typical manually maintained hierarchy in one.
    """
    input_cols = nodes_df.columns
    paths_df = nodes_df.selectExpr(
        "*", f"array({segment_col}) AS path", "parent AS _above"
    )
    while True:
        previous_df = paths_df
        ancestors_df = paths_df.selectExpr(
            "node AS _above", "path AS _upper_path", "_above AS _next"
        )
        for _ in range(hops_per_pass):
            paths_df = paths_df.join(ancestors_df, "_above", "left").selectExpr(
                *input_cols,
                "if(_above IS NULL, path, concat(_upper_path, path)) AS path",
                "_next AS _above",
            )
        paths_df = materialize(paths_df.filter("path IS NOT NULL"))
        discard(previous_df)
        if paths_df.filter("_above IS NOT NULL").isEmpty():
            return paths_df.drop("_above")


def subtree_totals(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``node``, ``root``, ``depth`` and each measure summed over the node and all its descendants.

    Nodes with an unknown parent and nodes on a cycle are treated as roots. Ancestor-descendant pairs are
    never enumerated, so a deep chain produces no more rows than a shallow tree of the same size.
    """
    parents_df = df.select(F.col("node").alias("parent"), F.lit(True).alias("_known"))
    df = join_dimension(df, parents_df, ["parent"]).withColumn(
        "parent", F.when(F.col("_known"), F.col("parent"))
    )
    totals_df = _run_pointer_jumping(df, measures)
    cycle_nodes_df = totals_df.filter("_above IS NOT NULL").select(
        F.col("_above").alias("node")
    )
    if not cycle_nodes_df.isEmpty():
        flagged_df = join_dimension(
            df, cycle_nodes_df.distinct().withColumn("_cut", F.lit(True)), ["node"]
        )
        totals_df = _run_pointer_jumping(
            flagged_df.withColumn("parent", F.when(F.isnull("_cut"), F.col("parent"))),
            measures,
        )
    return totals_df.drop("_above")


def _run_pointer_jumping(nodes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run pointer jumping until every pointer has moved past its root or is on a cycle.

    After pass *k*, ``_above`` is the ancestor 2^k levels up, and the measures include descendants
    fewer than 2^k levels down. The set of referenced ancestors shrinks with each pass until it is empty
    or contains exactly the nodes on cycles.
    """
    dtypes = dict(nodes_df.dtypes)
    state_df = materialize(
        nodes_df.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "int(parent IS NOT NULL) AS depth",
            "parent AS _above",
            *measures,
        )
    )
    ancestor_count = None
    while True:
        previous_df = state_df
        ancestors_df = state_df.selectExpr(
            "node AS _above", "root AS _root", "depth AS _depth", "_above AS _next"
        )
        subtotals_df = state_df.groupBy(F.col("_above").alias("node")).agg(
            *[F.sum(name).alias(f"_lower_{name}") for name in measures]
        )
        state_df = materialize(
            join_dimension(
                join_dimension(state_df, ancestors_df, ["_above"]),
                subtotals_df,
                ["node"],
            ).selectExpr(
                "node",
                "coalesce(_root, root) AS root",
                "depth + coalesce(_depth, 0) AS depth",
                "_next AS _above",
                *[
                    f"cast({name} + coalesce(_lower_{name}, 0) AS {dtypes[name]}) AS {name}"
                    for name in measures
                ],
            )
        )
        discard(previous_df)
        previous_count = ancestor_count
        ancestor_count = state_df.agg(F.count_distinct("_above")).first()[0]
        if ancestor_count in (0, previous_count):
            return state_df
