"""Roll up sales through the product hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting.documents import (
    SALES_ENTITIES,
    get_latest_documents,
    filter_by_entity,
    filter_posting_lines,
)
from tallybarn.accounting.masters import get_latest_records
from tallybarn.functions.keys import prefix_with_tenant
from tallybarn.functions.money import MONEY_TOTAL_TYPE, negate_if, null_to_zero, total
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.trees import subtree_totals


def compute_item_sales(documents: DataFrame) -> DataFrame:
    """Sum ``own_sales`` per tenant and item over the latest version of each sales document, negating credit memos."""
    sales_lines = filter_posting_lines("sales_item.item_ref", "amount").alias("sold")
    return (
        get_latest_documents(filter_by_entity(documents, SALES_ENTITIES), sales_lines)
        .select("tenant", "entity", F.inline("sold"))
        .groupBy("tenant", prefix_with_tenant("item_ref").alias("item_id"))
        .agg(
            total(
                negate_if("amount", F.col("entity") == "CreditMemo"), MONEY_TOTAL_TYPE
            ).alias("own_sales")
        )
    )


def roll_up_sales(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each item's root, depth and subtree totals, using the ``parent_id`` from its latest record."""

    def build_node_key(id_column: str) -> Column:
        return F.when(
            F.isnotnull(id_column),
            F.struct("tenant", F.col(id_column).alias("item_id")),
        )

    items_with_sales = join_dimension(
        get_latest_records(items, "item_id", "parent_id"), sales, ["tenant", "item_id"]
    )
    nodes = materialize(
        items_with_sales.select(
            build_node_key("item_id").alias("node"),
            build_node_key("parent_id").alias("parent"),
            null_to_zero("own_sales").alias("own_sales"),
        )
    )
    measures = {"tree_items": F.lit(1).cast("long"), "tree_sales": F.col("own_sales")}
    rollups = subtree_totals(nodes.withColumns(measures), list(measures))
    return join_dimension(rollups, nodes, ["node"], "inner").selectExpr(
        "node.tenant",
        "node.item_id",
        "root.item_id AS root_id",
        "depth",
        "tree_items",
        "own_sales",
        "tree_sales",
    )
