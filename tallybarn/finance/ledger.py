"""Build the curated profit-and-loss ledger that feeds all finance reports, and its base aggregates."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting.accounts import deduplicate_by_account_id, flag_accounts
from tallybarn.accounting.ledgers import revalue
from tallybarn.accounting.tenants import is_usd_tenant
from tallybarn.finance.segments import MISSING, UNCLASSIFIED
from tallybarn.functions.dates import FIRST_FISCAL_MONTH, fiscal_year, month_name
from tallybarn.functions.money import MONEY_TOTAL_TYPE, negate_if, total
from tallybarn.functions.text import trim_white_space
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.rules import Rules

ORIGINAL = "ORIGINAL"
# Profit types that reports display as positive costs.
COST_PROFIT_TYPES = (
    "Cost of Goods Sold",
    "Direct Operating Expenses",
    "Operating Overheads",
    "Other Expense",
)
REPORTED_COLUMNS = (
    "row_id",
    "tenant",
    "txn_date",
    "fiscal_year",
    "month_name",
    "txn_id",
    "location_raw",
    "location_name",
    "pillar",
    "class_name",
    "memo",
    "acc_id",
    "acc_num",
    "amount",
    "amount_adj",
    "amount_cad",
    "amount_display",
    "record_type",
)
RULE_SETS = (
    "forced_location",
    "ledger_location",
    "known_location",
    "pillar",
    "ledger_override",
    "reroute_id",
)
ACTUALS_KEY = ("location_name", "acc_num", "acc_id", "fiscal_year", "month_name")


def resolve_posting_locations(postings: DataFrame, rules: Rules) -> DataFrame:
    """Return the profit-and-loss postings with fiscal calendar columns and renamed, untrimmed locations.

    ``location_raw`` holds the name before renaming. Tenants that record no locations are assigned one by the
    ``forced_location`` rules.
    """
    rules = rules.scoped("tenant", "fiscal_year")
    calendar_columns = {
        "fiscal_year": fiscal_year("txn_date"),
        "month_name": month_name("txn_date"),
    }
    pl_postings = postings.filter("ledger = 'PL'").withColumns(calendar_columns)
    with_raw_location = rules["forced_location"].assign(
        pl_postings, "location_raw", "tenant", F.col("location_name")
    )
    location = F.coalesce("location_raw", F.lit(MISSING))
    return rules["ledger_location"].assign(
        with_raw_location, "location_name", location, location
    )


def classify_postings(
    postings: DataFrame, chart: DataFrame, rules: Rules, fx_rate: Decimal
) -> DataFrame:
    """Assign each profit-and-loss posting its location, pillar and account, retaining all columns.

    The signs of ``amount_adj`` and ``amount_cad`` follow the type of the original account, before any
    reroute. There are no aggregations, so ``postings`` may be a streaming DataFrame.
    """
    return _apply_routing_rules(
        revalue(resolve_posting_locations(postings, rules), chart, fx_rate), rules
    )


def _apply_routing_rules(postings: DataFrame, rules: Rules) -> DataFrame:
    rules = rules.scoped("tenant", "fiscal_year")
    trimmed = postings.withColumn("location_name", trim_white_space("location_name"))
    with_pillar = rules["pillar"].assign(
        trimmed, "pillar", "location_name", UNCLASSIFIED
    )
    with_overrides = rules["ledger_override"].apply_in_order(
        with_pillar, "location_name"
    )
    return rules["reroute_id"].assign(
        with_overrides, "acc_id", "acc_id", F.col("acc_id")
    )


def add_display_amount(
    postings: DataFrame,
    accounts: DataFrame,
    amount_col: str = "amount_cad",
    output_col: str = "amount_display",
) -> DataFrame:
    """Add ``output_col``: ``amount_col`` with costs shown as positive, based on the rerouted account's profit type."""
    cost_accounts = accounts.filter(F.col("profit_type").isin(*COST_PROFIT_TYPES))
    display_columns = {
        output_col: negate_if(amount_col, F.col("is_cost")),
        "record_type": F.lit(ORIGINAL),
    }
    return (
        flag_accounts(postings, cost_accounts, "is_cost")
        .withColumns(display_columns)
        .drop("is_cost")
    )


def unknown_locations(postings: DataFrame, rules: Rules) -> DataFrame:
    """Return the ledger's location names that match no ``known_location`` rule after renaming."""
    is_known = (
        rules["known_location"].scoped("tenant", "fiscal_year").fits("location_name")
    )
    locations = resolve_posting_locations(postings, rules).select(
        "tenant", "fiscal_year", "location_name"
    )
    return (
        locations.groupBy("location_name")
        .agg(F.bool_and(is_known).alias("known"))
        .filter("NOT known")
        .drop("known")
    )


def compute_rule_usage(
    postings: DataFrame, rules: Rules, rule_table: DataFrame
) -> DataFrame:
    """Return the number of postings each ledger rule applies to and the date of the latest one.

    Runs the curated ledger's rule chain, with tracing enabled, over the distinct combinations of its inputs.
    """
    usage_aggs = [
        F.sum("postings").alias("postings"),
        F.max("txn_date").alias("txn_date"),
    ]
    distinct_inputs = (
        postings.withColumns({"postings": F.lit(1), "year": fiscal_year("txn_date")})
        .groupBy("ledger", "tenant", "year", "location_name", "acc_id")
        .agg(*usage_aggs, F.array().cast("array<bigint>").alias("rule_nos"))
    )
    traced_rules = rules.traced("rule_nos").scoped("tenant", "fiscal_year")
    with_locations = traced_rules["known_location"].assign(
        resolve_posting_locations(distinct_inputs, traced_rules),
        "known",
        "location_name",
    )
    rule_matches = _apply_routing_rules(with_locations, traced_rules).withColumn(
        "rule_no", F.explode_outer("rule_nos")
    )
    rule_usage = (
        rule_matches.groupBy("rule_no")
        .agg(*usage_aggs)
        .withColumnRenamed("txn_date", "last_used")
    )
    return join_dimension(
        rule_table.filter(F.col("rule_set").isin(*RULE_SETS)), rule_usage, ["rule_no"]
    ).selectExpr(
        "rule_no",
        "rule_set",
        "match_text",
        "outcome",
        "coalesce(postings, 0) AS postings",
        "last_used",
    )


def aggregate_monthly_totals(ledger: DataFrame, first_fiscal_year: int) -> DataFrame:
    """Aggregate postings by location, account and fiscal month, summing the display amount as ``amount_cad``."""
    return (
        ledger.filter(
            F.col("txn_date") >= date(first_fiscal_year - 1, FIRST_FISCAL_MONTH, 1)
        )
        .groupBy(*ACTUALS_KEY)
        .agg(
            total("amount_display").alias("amount_cad"),
            F.count("*").alias("postings"),
            F.max("txn_date").alias("last_txn_date"),
        )
    )


def actuals(ledger: DataFrame, first_fiscal_year: int) -> DataFrame:
    """Return monthly totals in the budget schema, excluding postings without an account."""
    totals = aggregate_monthly_totals(ledger, first_fiscal_year).dropna(
        subset=["acc_id", "acc_num"]
    )
    return totals.select(*ACTUALS_KEY, F.lit("Actual").alias("data_type"), "amount_cad")


def aggregate_totals_by_currency(ledger: DataFrame, amount_col: str) -> DataFrame:
    """Aggregate ``usd_total``, ``cad_total`` and ``postings`` per key, to derive :func:`actuals` at any FX rate."""
    is_usd = is_usd_tenant().eqNullSafe(True)
    return (
        ledger.dropna(subset=["acc_id", "acc_num"])
        .groupBy(*ACTUALS_KEY)
        .agg(
            total(F.when(is_usd, F.col(amount_col)), MONEY_TOTAL_TYPE).alias(
                "usd_total"
            ),
            total(F.when(~is_usd, F.col(amount_col)), MONEY_TOTAL_TYPE).alias(
                "cad_total"
            ),
            F.count("*").alias("postings"),
        )
    )


def roll_up_account_hierarchy(
    ledger: DataFrame, accounts: DataFrame, classes: DataFrame, paths: DataFrame
) -> DataFrame:
    """Roll up yearly totals to every node of the account hierarchy, with costs negative.

    The ledger is pre-aggregated by account, so only those totals are exploded to each account's ancestors.
    """
    account_totals = ledger.groupBy("fiscal_year", "acc_id").agg(
        F.count("*").alias("postings"), total("amount_cad").alias("amount")
    )
    with_acc_num = join_dimension(
        account_totals,
        deduplicate_by_account_id(accounts, "acc_num"),
        ["acc_id"],
        "inner",
    )
    with_node = join_dimension(
        with_acc_num, classes.select("acc_num", "row_no"), ["acc_num"], "inner"
    )
    node_totals = (
        join_dimension(
            with_node, paths.select("row_no", "path_rows"), ["row_no"], "inner"
        )
        .withColumnRenamed("row_no", "own_row_no")
        .withColumn("row_no", F.explode("path_rows"))
        .groupBy("fiscal_year", "row_no")
        .agg(
            F.sum("postings").alias("postings"),
            total(
                F.when(F.col("row_no") == F.col("own_row_no"), F.col("amount"))
            ).alias("own_amount"),
            total("amount").alias("total_amount"),
        )
    )
    return join_dimension(node_totals, paths, ["row_no"], "inner").select(
        "fiscal_year",
        "row_no",
        "node_name",
        "parent_row_no",
        "depth",
        "postings",
        "own_amount",
        "total_amount",
    )
