"""Normalize budgets to monthly lines mapped to ledger accounts, and union them with actuals."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.finance.segments import pillar
from tallybarn.functions.money import (
    CONVERTED_TYPE,
    CONVERTED_TOTAL_TYPE,
    rate,
    to_cad,
    total,
)
from tallybarn.functions.text import trim_white_space
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.merge import stack
from tallybarn.operators.rules import Rules
from tallybarn.settings import Settings
from tallybarn.sources.schemas import BUDGET_MONTHS

YEARLY_FILE_PATTERN = r"\Abudgets_([0-9]{4})\.csv\z"
LEGACY_FILE = "budget_long.csv"
# Placeholder account ID for budget lines whose account number matches no active account.
UNMAPPED_ACCOUNT = "Unsuccessful"


def _exclude_retired_locations(
    df: DataFrame, retired_locations: Sequence[str]
) -> DataFrame:
    return df.filter(
        F.isnull("location_name") | ~F.col("location_name").isin(*retired_locations)
    )


def unpivot_yearly_budget(
    budget_rows: DataFrame, rules: Rules, settings: Settings
) -> DataFrame:
    """Unpivot the wide yearly sheets to one row per non-zero monthly amount, converted to CAD."""
    label_tokens = F.split("account_label", " ", 3)
    yearly_rows = _exclude_retired_locations(
        budget_rows.filter(F.col("file_name").rlike(YEARLY_FILE_PATTERN)),
        settings.retired_budget_locations,
    )
    unpivoted = yearly_rows.select(
        "location_name",
        "currency",
        F.concat(F.get(label_tokens, 0), F.get(label_tokens, 1)).alias("acc_num"),
        F.regexp_extract("file_name", YEARLY_FILE_PATTERN, 1)
        .try_cast("int")
        .alias("fiscal_year"),
        *[F.col(month).alias(month.capitalize()) for month in BUDGET_MONTHS],
    ).unpivot(
        ["location_name", "currency", "acc_num", "fiscal_year"],
        None,
        "month_name",
        "amount",
    )
    return unpivoted.filter("amount <> 0").select(
        rules["budget_location"]
        .scoped(year="fiscal_year")
        .map("location_name")
        .alias("location_name"),
        "acc_num",
        "fiscal_year",
        "month_name",
        to_cad("amount", F.col("currency") == "USD", rate(settings.fx_rate)).alias(
            "amount_cad"
        ),
    )


def parse_legacy_budget(
    budget_rows: DataFrame, rules: Rules, settings: Settings
) -> DataFrame:
    """Parse the long-format budget of earlier years, applying subsequent location renames in order."""
    legacy_rows = _exclude_retired_locations(
        budget_rows.filter(F.col("file_name") == LEGACY_FILE),
        settings.retired_legacy_locations,
    )
    budget_lines = legacy_rows.select(
        "location_name",
        "acc_num",
        "fiscal_year",
        "month_name",
        F.col("amount_cad").cast(CONVERTED_TYPE),
    )
    return (
        rules["legacy_location"]
        .scoped(year="fiscal_year")
        .apply_in_order(budget_lines, "location_name")
    )


def build_monthly_budget(
    budget_rows: DataFrame, chart: DataFrame, rules: Rules, settings: Settings
) -> DataFrame:
    """Union all budget lines, apply account reroutes and join each to the first active account with its number."""
    budget_lines = stack(
        [
            unpivot_yearly_budget(budget_rows, rules, settings),
            parse_legacy_budget(budget_rows, rules, settings),
        ]
    )
    rerouted = budget_lines.withColumn(
        "acc_num", rules["reroute_num"].scoped(year="fiscal_year").map("acc_num")
    )
    account_ids = (
        chart.filter("active")
        .groupBy("acc_num")
        .agg(F.min_by("acc_id", "record_no").alias("acc_id"))
    )
    return join_dimension(rerouted, account_ids, ["acc_num"]).select(
        "location_name",
        "acc_num",
        F.coalesce("acc_id", F.lit(UNMAPPED_ACCOUNT)).alias("acc_id"),
        "fiscal_year",
        "month_name",
        "amount_cad",
    )


def union_with_actuals(
    budget_lines: DataFrame, actuals: DataFrame, rules: Rules, fx_rate: Decimal
) -> DataFrame:
    """Union budget lines and monthly actuals into one long table, deriving the pillar from the location only."""
    combined = stack([budget_lines.withColumn("data_type", F.lit("Budget")), actuals])
    return combined.withColumn(
        "location_name", trim_white_space("location_name")
    ).select(
        "data_type",
        "location_name",
        pillar(rules).alias("pillar"),
        "acc_num",
        "acc_id",
        "fiscal_year",
        "month_name",
        F.col("amount_cad").cast(CONVERTED_TOTAL_TYPE),
        rate(fx_rate).alias("fx_rate"),
    )


def find_unmapped_lines(budget_lines: DataFrame) -> DataFrame:
    """Sum the positive budget amounts that match no account and are therefore missing from the income statement."""
    group_keys = ["location_name", "fiscal_year", "acc_num"]
    unmapped = budget_lines.filter(
        (F.col("acc_id") == UNMAPPED_ACCOUNT) & (F.col("amount_cad") > 0)
    ).dropna(subset=group_keys)
    return unmapped.groupBy(*group_keys).agg(
        total("amount_cad").alias("amount_cad"), F.count("*").alias("line_count")
    )
