"""Parse and analyze open payables (AP) and receivables (AR) from the daily aging reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.accounting import tenants
from tallybarn.functions.dates import iso_date
from tallybarn.functions.json import is_valid_json
from tallybarn.functions.keys import prefix_with_tenant
from tallybarn.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, rate, to_cad, total
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import stack
from tallybarn.operators.rules import Rules
from tallybarn.sources.reports import (
    read_with_depth_fallback,
    cell_id,
    cell_positions,
    cell_text,
    get_header_cell,
    with_named_cells,
    parse_top_nodes,
)
from tallybarn.sources.warehouse import collect_partition_values

AGING_REPORTS = ("AP", "AR")
SNAPSHOT_KEY = ("report", "tenant", "report_date")
# Cell order of an open item row, for reports with and without a location column.
LAYOUTS = {
    "full": (
        "txn_date",
        "txn_type",
        "doc_number",
        "party_name",
        "location_name",
        "due_date",
        "past_due",
        "amount",
        "open_balance",
    ),
    "no_location": (
        "txn_date",
        "txn_type",
        "doc_number",
        "party_name",
        "due_date",
        "past_due",
        "amount",
        "open_balance",
    ),
}


def parse_aging_items(files: DataFrame, rules: Rules, fx_rate: Decimal) -> DataFrame:
    """Parse aging reports into one row per open item and snapshot date.

    A file with invalid JSON yields one row with its raw body in ``unread``. Only ``amount`` is converted to
    CAD, not ``open_balance``.
    """
    return read_with_depth_fallback(
        files, lambda df: _parse_typed_items(df, rules, fx_rate)
    )


def open_items(rows: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_aging_items` to open items, dropping the rows for malformed files."""
    return rows.filter("unread IS NULL").drop("unread")


def get_latest_aging_items(
    files: DataFrame, rules: Rules, fx_rate: Decimal
) -> DataFrame:
    """Return open items from each tenant's latest snapshots, looking back until a non-empty one is included.

    Snapshot dates are listed without reading file bodies. The lookback doubles on each iteration, and older
    snapshots are parsed only for the tenants and reports whose newer snapshots were empty.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("report", "tenant").orderBy(F.desc("report_date"))
    )
    pending = materialize(
        files.select(*SNAPSHOT_KEY).distinct().withColumn("age", recency_rank)
    )
    item_batches, lookback = [], 1
    while True:
        snapshots = pending.filter(F.col("age") <= lookback)
        dates = collect_partition_values(snapshots, "report_date")
        if item_batches and not dates:
            return stack(item_batches)
        batch_files = join_dimension(
            files.filter(F.col("report_date").isin(dates)),
            snapshots,
            SNAPSHOT_KEY,
            "left_semi",
        )
        item_batches.append(open_items(parse_aging_items(batch_files, rules, fx_rate)))
        pending = join_dimension(
            pending.filter(F.col("age") > lookback),
            item_batches[-1],
            ["report", "tenant"],
            "left_anti",
        )
        lookback *= 2


def list_snapshot_dates(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return snapshots with at least one readable file, even if empty; ``complete`` means all files were readable."""
    file_rows = stack(
        [
            files.selectExpr(*SNAPSHOT_KEY),
            rows.filter("unread IS NOT NULL").select(*SNAPSHOT_KEY, "file_id"),
        ]
    )
    return (
        file_rows.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count_if(F.isnull("file_id")).alias("landed"),
            F.count("file_id").alias("unreadable"),
        )
        .filter("landed > unreadable")
        .selectExpr(*SNAPSHOT_KEY, "unreadable = 0 AS complete")
    )


def _parse_typed_items(files: DataFrame, rules: Rules, fx_rate: Decimal) -> DataFrame:
    layout = F.when(tenants.get_report_layout(rules) != "full", "no_location")
    items = (
        files.withColumns(
            {
                "country": tenants.country(rules),
                "positions": cell_positions(layout, LAYOUTS),
            }
        )
        .select(
            "*", F.posexplode(_extract_bucketed_items()).alias("item_index", "item")
        )
        .select("*", "item.*")
    )
    amount = _number("amount", MONEY_TYPE)
    return with_named_cells(items, LAYOUTS["full"]).select(
        "file_id",
        (F.col("item_index") + 1).alias("item_no"),
        "report",
        "report_date",
        "tenant",
        "country",
        "age_bucket",
        iso_date("txn_date_cell.value").alias("txn_date"),
        cell_text("txn_type").alias("txn_type"),
        prefix_with_tenant(cell_id("txn_type")).alias("txn_id"),
        F.concat("tenant", F.lit("-"), cell_text("doc_number")).alias("doc_number"),
        cell_text("party_name").alias("party_name"),
        prefix_with_tenant(cell_id("party_name")).alias("party_id"),
        cell_text("location_name").alias("location_name"),
        prefix_with_tenant(cell_id("location_name")).alias("farm_id"),
        iso_date("due_date_cell.value").alias("due_date"),
        _number("past_due", "int").alias("past_due"),
        amount.alias("amount"),
        _number("open_balance", MONEY_TYPE).alias("open_balance"),
        to_cad(amount, tenants.is_usd_tenant(), rate(fx_rate)).alias("amount_cad"),
        rate(fx_rate).alias("fx_rate"),
        "unread",
    )


def _extract_bucketed_items() -> Column:
    """Extract each report item's ``age_bucket`` and ``cells``, skipping the last top-level node (the total)."""

    def build_item(age_bucket: Column, cells: Column, malformed_body: Column) -> Column:
        return F.struct(
            age_bucket.alias("age_bucket"),
            cells.alias("cells"),
            malformed_body.alias("unread"),
        )

    def extract_items(bucket: Column) -> Column:
        rows = F.filter(bucket["Rows"]["Row"], lambda node: node["type"] == "Data")
        items = F.transform(
            rows,
            lambda node: build_item(
                get_header_cell(bucket)["value"], node["ColData"], null_string
            ),
        )
        return F.coalesce(items, F.array())

    null_string = F.lit(None).cast("string")
    buckets = F.reverse(
        F.filter(
            F.reverse(parse_top_nodes("body", levels=2)),
            lambda _, position: position > 0,
        )
    )
    malformed_fallback = F.when(
        ~is_valid_json("body"),
        F.array(build_item(null_string, F.lit(None), F.col("body"))),
    )
    return F.coalesce(
        F.flatten(F.transform(buckets, extract_items)), malformed_fallback
    )


def _number(name: str, data_type: str) -> Column:
    """Parse a numeric cell, returning 0 if it is empty and null if it is missing or malformed."""
    return F.when(
        F.isnotnull(f"{name}_cell"), F.coalesce(cell_text(name), F.lit("0"))
    ).try_cast(data_type)


def get_top_balances(items: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` parties by open balance in each tenant's latest snapshot of each report."""
    open_cad = to_cad("open_balance", tenants.is_usd_tenant(), "fx_rate")
    party_balances = items.groupBy("report", "tenant", "report_date", "party_id").agg(
        F.count("*").alias("open_items"),
        total(open_cad).alias("open_cad"),
        total(F.when(F.col("due_date") < F.col("report_date"), open_cad)).alias(
            "overdue_cad"
        ),
        F.min("due_date").alias("oldest_due"),
    )
    # Spark applies the rank limit in each task before the shuffle. Rows with a null party rank last and are
    # kept until the latest date is computed, because they also indicate that a snapshot exists for a date.
    rank_window = Window.partitionBy("report", "tenant", "report_date").orderBy(
        F.isnull("party_id"), F.desc("open_cad"), "party_id"
    )
    return (
        party_balances.withColumn("party_rank", F.row_number().over(rank_window))
        .filter(F.col("party_rank") <= top)
        .withColumn(
            "latest", F.max("report_date").over(Window.partitionBy("report", "tenant"))
        )
        .filter("report_date = latest AND party_id IS NOT NULL")
        .select(
            "report",
            "tenant",
            "party_id",
            "report_date",
            "party_rank",
            "open_items",
            "open_cad",
            "overdue_cad",
            "oldest_due",
        )
    )


def diff_snapshots(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the transactions that were opened, closed or changed between each tenant's consecutive snapshots.

    Each item is emitted twice: as the "after" balance for its own snapshot date and as the "before" balance
    for the next one. A single aggregation then compares all consecutive snapshots without a self-join. If
    ``complete`` is false, one of the two snapshots has an unreadable file, so the movement may be spurious.
    """
    date_window = Window.partitionBy("report", "tenant").orderBy("report_date")
    adjacent_dates = snapshots.withColumns(
        {
            "day_before": F.lag("report_date").over(date_window),
            "day_after": F.lead("report_date").over(date_window),
            "whole_before": F.col("complete") & F.lag("complete").over(date_window),
            "whole_after": F.col("complete") & F.lead("complete").over(date_window),
        }
    )
    unpivoted = join_dimension(
        items.filter("txn_id IS NOT NULL"),
        materialize(adjacent_dates),
        SNAPSHOT_KEY,
        "inner",
    ).selectExpr(
        "report",
        "tenant",
        "txn_id",
        "open_balance",
        """stack(2, day_before, report_date, true, whole_before, report_date, day_after, false, whole_after)
           AS (from_date, to_date, is_after, complete)""",
    )
    is_after = F.col("is_after")
    balance = F.col("open_balance")
    movement = (
        F.when(F.bool_and(is_after), "opened")
        .when(~F.bool_or(is_after), "closed")
        .otherwise("changed")
    )
    return (
        unpivoted.dropna(subset=["from_date", "to_date"])
        .groupBy("report", "tenant", "from_date", "to_date", "txn_id")
        .agg(
            movement.alias("movement"),
            total(F.when(~is_after, balance), MONEY_TOTAL_TYPE).alias("balance_before"),
            total(F.when(is_after, balance), MONEY_TOTAL_TYPE).alias("balance_after"),
            F.bool_and("complete").alias("complete"),
        )
        .filter("movement <> 'changed' OR balance_before <> balance_after")
    )
