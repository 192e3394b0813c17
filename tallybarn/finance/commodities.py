"""Infer commodities from account names, since the ledger does not record them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.accounting.accounts import deduplicate_by_account_id
from tallybarn.accounting.hierarchy import REPORTING_LEVELS
from tallybarn.functions.money import CONVERTED_TOTAL_TYPE, total
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.rules import Rules

DEFAULT_COMMODITY = "Others"
# Maps each gross margin component to its profit type.
MARGIN_COMPONENTS = {"revenue": "Sales Revenue", "goods_cost": "Cost of Goods Sold"}


def assign_account_commodities(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Build the dashboard account table, with reporting levels and the first commodity matching each name."""
    commodity = rules["commodity"].scoped("tenant").first("acc_name", DEFAULT_COMMODITY)
    return accounts.select(
        "record_no",
        "tenant",
        "acc_id",
        "acc_num",
        "acc_name",
        "active",
        *REPORTING_LEVELS,
        commodity.alias("commodity"),
    )


def assign_budget_commodities(budget_rows: DataFrame, rules: Rules) -> DataFrame:
    """Map each budget account label to the budget's name for its commodity. Tenant-specific rules do not apply."""
    return (
        budget_rows.filter("account_label IS NOT NULL")
        .groupBy("account_label")
        .agg(F.count("*").alias("line_count"))
        .withColumn(
            "commodity", rules["commodity"].first("account_label", DEFAULT_COMMODITY)
        )
        .select(
            "account_label",
            rules["budget_commodity"].map("commodity").alias("commodity"),
            "line_count",
        )
    )


def compute_gross_margins(
    ledger: DataFrame, accounts: DataFrame, units: DataFrame
) -> DataFrame:
    """Compute gross margin and margin per unit by fiscal year, location and commodity, ranked per year and location."""
    margin_accounts = accounts.filter(
        F.col("profit_type").isin(*MARGIN_COMPONENTS.values())
    )
    component_aggs = [
        total(
            F.when(F.col("profit_type") == profit_type, F.col("amount_display"))
        ).alias(name)
        for name, profit_type in MARGIN_COMPONENTS.items()
    ]
    totals = (
        join_dimension(
            ledger,
            deduplicate_by_account_id(margin_accounts, "profit_type", "commodity"),
            ["acc_id"],
            "inner",
        )
        .groupBy("fiscal_year", "location_name", "commodity")
        .agg(*component_aggs)
        .withColumn(
            "gross_margin", F.expr("revenue - goods_cost").cast(CONVERTED_TOTAL_TYPE)
        )
    )
    rank_window = Window.partitionBy("fiscal_year", "location_name").orderBy(
        F.desc("gross_margin")
    )
    return join_dimension(totals, units, ["location_name"]).select(
        *totals.columns,
        (F.col("gross_margin") / F.col("unit")).alias("margin_per_unit"),
        F.rank().over(rank_window).alias("margin_rank"),
    )
