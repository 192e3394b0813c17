"""Parse the manually maintained account hierarchy and derive each account's reporting levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.functions import ColumnOrName, column
from tallybarn.operators.dedupe import keep_last
from tallybarn.operators.trees import add_root_paths

ROOT_NAME = "Account"
# "Do not use": marks a retired branch.
RETIRED_MARKER = "DNU"
REPORTING_LEVELS = ("accounting_type", "profit_type", "category", "subcategory")


def tree_nodes(tree: DataFrame) -> DataFrame:
    """Resolve each named row's ``parent_row_no`` to the nearest preceding node matching its ``parent_name``.

    ``parent_row_no`` is null for children of the root and for rows with no match, which are flagged ``is_orphan``.
    """
    name_occurrences = tree.filter("child_name IS NOT NULL").selectExpr(
        "*", "stack(2, child_name, true, parent_name, false) AS (name, defines)"
    )
    name_window = (
        Window.partitionBy("name")
        .orderBy("row_no", "defines")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parent_row_no = F.max(F.when(F.col("defines"), F.col("row_no"))).over(name_window)
    is_top_level = F.col("parent_name").eqNullSafe(ROOT_NAME)
    return (
        name_occurrences.withColumn(
            "parent_row_no", F.when(~is_top_level, parent_row_no)
        )
        .filter("NOT defines")
        .withColumn("is_orphan", ~is_top_level & F.isnull("parent_row_no"))
        .drop("name", "defines")
    )


def unknown_parents(nodes: DataFrame) -> DataFrame:
    """Return orphan rows, whose parent is not defined earlier in the sheet."""
    return nodes.filter("is_orphan").select("row_no", "child_name", "parent_name")


def build_node_paths(nodes: DataFrame) -> DataFrame:
    """Return each node reachable from the root, with its path as names (``path``) and row numbers (``path_rows``)."""
    edges = nodes.filter("NOT is_orphan").selectExpr(
        "row_no AS node",
        "parent_row_no AS parent",
        "struct(row_no, child_name) AS step",
    )
    return add_root_paths(edges, "step").selectExpr(
        "node AS row_no",
        "step.child_name AS node_name",
        "parent AS parent_row_no",
        "size(path) AS depth",
        "path.child_name AS path",
        "path.row_no AS path_rows",
    )


def parse_label(label: ColumnOrName, tenants: Sequence[str]) -> Column:
    """Parse a label like ``ARV 562000 Diesel`` into ``tenant``, ``acc_num`` and ``acc_name``, or null if no match."""
    tenant_pattern = "|".join(rf"\Q{tenant}\E" for tenant in tenants) or "(?!)"
    pattern = rf"(?s)\A({tenant_pattern}) ([0-9]{{6}}) (.*)\z"
    tenant, digits, name = (
        F.regexp_extract(label, pattern, group) for group in (1, 2, 3)
    )
    parsed = F.struct(
        tenant.alias("tenant"),
        F.concat(tenant, digits).alias("acc_num"),
        name.alias("acc_name"),
    )
    return F.when(column(label).rlike(pattern), parsed)


def classify_accounts(paths: DataFrame, tenants: Sequence[str]) -> DataFrame:
    """Derive the four reporting levels of each account number, keeping the last row for duplicate accounts."""
    accounts = paths.withColumn("label", parse_label("node_name", tenants)).filter(
        F.isnotnull("label")
        & (F.col("depth") >= len(REPORTING_LEVELS))
        & ~F.exists("path", lambda name: name.contains(RETIRED_MARKER))
    )
    fourth_level = F.get("path", 3)
    is_subcategory = parse_label(
        fourth_level, tenants
    ).isNull() & ~fourth_level.contains(F.col("label.tenant"))
    classified = accounts.select(
        "label.acc_num",
        "row_no",
        "label.tenant",
        "label.acc_name",
        *[
            F.get("path", position).alias(level)
            for position, level in enumerate(REPORTING_LEVELS[:3])
        ],
        F.when(is_subcategory, fourth_level).alias("subcategory"),
    )
    return keep_last(classified, ["acc_num"], ["row_no"])
