"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours.
On average this removes a constant fraction of the nodes regardless of graph shape, so even a long chain
takes a logarithmic number of iterations over a shrinking edge list. Partial aggregation handles
high-degree nodes, and no component has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import discard, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge (``a``, ``b``) to a different node.

    ``component`` is the ID of one of the component's nodes and is deterministic across runs.
    """
    edges_df = materialize(edges_df.select("a", "b").filter("a <> b"))
    mapping_dfs = []
    while not edges_df.isEmpty():
        mapping_dfs.append(materialize(_merge_targets(edges_df, seed=len(mapping_dfs))))
        previous_df = edges_df
        edges_df = materialize(_contract_edges(edges_df, mapping_dfs[-1]))
        discard(previous_df)

    labels_df = (
        mapping_dfs.pop()
        if mapping_dfs
        else edges_df.selectExpr("a AS node", "a AS component")
    )
    for mapping_df in reversed(mapping_dfs):
        later_labels_df = labels_df.selectExpr(
            "node AS component", "component AS _later"
        )
        labels_df = join_dimension(
            mapping_df, later_labels_df, ["component"]
        ).selectExpr("node", "coalesce(_later, component) AS component")
    return labels_df


def _merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    min_endpoint = F.least(
        *[
            F.struct(
                F.xxhash64(F.lit(seed), end).alias("order"), F.col(end).alias("id")
            )
            for end in "ab"
        ]
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("target")
    )
    return endpoints_df.groupBy("node").agg(F.min("target")["id"].alias("component"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel edge endpoints using ``mapping_df``, then drop self-loops and duplicate edges."""
    for end in "ab":
        edges_df = join_dimension(
            edges_df,
            mapping_df.selectExpr(f"node AS {end}", f"component AS new_{end}"),
            [end],
        )
    remaining_df = edges_df.filter("new_a <> new_b")
    return remaining_df.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
