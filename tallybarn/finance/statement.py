"""Income statements: totals per profit type, and the margins derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.accounting.accounts import deduplicate_by_account_id
from tallybarn.finance.ledger import ORIGINAL
from tallybarn.functions.dates import fiscal_month
from tallybarn.functions.money import CONVERTED_TOTAL_TYPE, negate_if, total
from tallybarn.operators.joins import join_dimension

# Derived lines are cumulative: each adds these signed profit types to the previous line.
DERIVED_LINES = {
    "Gross Margin": {"Sales Revenue": +1, "Cost of Goods Sold": -1},
    "Contribution Margin": {
        "Direct Operating Expenses": -1,
        "Other Operating Revenue": +1,
    },
    "EBITDA": {"Operating Overheads": -1},
    "Net Income": {"Other Income": +1, "Other Expense": -1},
}
STATEMENT_KEY = ("fiscal_year", "month_name", "location_name", "data_type")


def join_profit_type(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter to rows on income-statement accounts and add each account's ``profit_type``."""
    statement_accounts = accounts.filter("accounting_type = 'Income Statement'")
    return join_dimension(
        df,
        deduplicate_by_account_id(statement_accounts, "profit_type"),
        ["acc_id"],
        "inner",
    )


def aggregate_statement_lines(
    df: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Sum ``amount_cols`` per key and ``profit_type``, and add the four derived lines for every key.

    Each profit type's total is exploded into its own line and every derived line, with a sign of +1, -1 or 0.
    The input is therefore scanned once, and a derived line appears even when all its components are missing.
    """
    contributions = [
        F.struct(
            "profit_type", F.lit(False).alias("is_derived"), F.lit(1).alias("sign")
        )
    ]
    sign = F.lit(0)
    for line_name, components in DERIVED_LINES.items():
        for profit_type, component_sign in components.items():
            sign = F.when(
                F.col("profit_type") == profit_type, component_sign
            ).otherwise(sign)
        contributions.append(
            F.struct(
                F.lit(line_name).alias("profit_type"),
                F.lit(True).alias("is_derived"),
                sign.alias("sign"),
            )
        )
    signed_amounts = {
        name: F.when(F.col("sign") != 0, negate_if(name, F.col("sign") < 0))
        for name in amount_cols
    }
    return (
        df.groupBy(*keys, "profit_type")
        .agg(*[total(name).alias(name) for name in amount_cols])
        .select(*keys, *amount_cols, F.inline(F.array(*contributions)))
        .groupBy(*keys, "profit_type", "is_derived")
        .agg(*[total(amount).alias(name) for name, amount in signed_amounts.items()])
    )


def build_monthly_statement(
    budget_and_actuals: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build the budget and actual income statements for each location and fiscal month."""
    with_profit_type = join_profit_type(budget_and_actuals, accounts).withColumnRenamed(
        "amount_cad", "amount_display"
    )
    statement_lines = aggregate_statement_lines(
        with_profit_type.dropna(subset=STATEMENT_KEY),
        [*STATEMENT_KEY, "pillar"],
        ["amount_display"],
    )
    return statement_lines.select(
        *STATEMENT_KEY, "profit_type", "is_derived", "pillar", "amount_display"
    )


def compute_allocation_effect(
    allocated: DataFrame, accounts: DataFrame, first_fiscal_year: int
) -> DataFrame:
    """Compute each segment's yearly income statement before and after the cattle allocation."""
    amounts = {
        "amount_before": F.when(
            F.col("record_type") == ORIGINAL, F.col("amount_display")
        ),
        "amount_after": F.col("amount_display"),
    }
    with_profit_type = join_profit_type(
        allocated.filter(F.col("fiscal_year") >= first_fiscal_year), accounts
    )
    return aggregate_statement_lines(
        with_profit_type.withColumns(amounts), ["fiscal_year", "pillar"], list(amounts)
    )


def compute_ytd_variance(statement: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date budget, actual and variance for all twelve months of each budgeted year."""
    keys = ["fiscal_year", "location_name", "profit_type"]
    with_month = statement.withColumn("month", fiscal_month("month_name")).filter(
        "month IS NOT NULL"
    )
    ytd_window = Window.partitionBy(*keys).orderBy("fiscal_month")
    is_same_month = F.col("month") == F.col("fiscal_month")
    monthly_aggs = [
        total(
            F.when(
                is_same_month & (F.col("data_type") == data_type),
                F.col("amount_display"),
            )
        ).alias(data_type.lower())
        for data_type in ("Budget", "Actual")
    ]
    return (
        join_dimension(
            with_month,
            with_month.filter("data_type = 'Budget'"),
            ["fiscal_year"],
            "left_semi",
        )
        .withColumn("fiscal_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .groupBy(*keys, "fiscal_month")
        .agg(*monthly_aggs)
        .withColumns(
            {
                "variance": F.expr("actual - budget").cast(CONVERTED_TOTAL_TYPE),
                "budget_ytd": F.sum("budget")
                .over(ytd_window)
                .cast(CONVERTED_TOTAL_TYPE),
                "actual_ytd": F.sum("actual")
                .over(ytd_window)
                .cast(CONVERTED_TOTAL_TYPE),
            }
        )
        .withColumn(
            "variance_ytd_ratio",
            F.expr(
                "try_divide(double(actual_ytd - budget_ytd), double(abs(budget_ytd)))"
            ),
        )
    )
