"""Month-end balance sheet, cash flow and aging reports built from the general ledger.

Each report aggregates postings by month before computing running totals, so a window partition holds one row
per month regardless of how many postings an account or party has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.accounting.accounts import BANK_TYPE, deduplicate_by_account_id
from tallybarn.accounting.tenants import is_usd_tenant
from tallybarn.functions.dates import FIRST_FISCAL_MONTH, fiscal_year
from tallybarn.functions.money import (
    CONVERTED_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    negate_if,
    null_to_zero,
    rate,
    to_cad,
    total,
)
from tallybarn.operators.joins import join_dimension

ASSET = "Asset"
LIABILITY = "Liability"
EQUITY = "Equity"
EARNINGS_TYPES = ("Revenue", "Expense")
# Aging report for each account type, and the lower bound in days of each age bucket.
AGING_ACCOUNT_TYPES = {"Accounts Payable": "AP", "Accounts Receivable": "AR"}
AGE_BUCKETS = {"days_0_30": 0, "days_31_60": 31, "days_61_90": 61, "days_over_90": 91}


def build_balance_sheet(
    postings: DataFrame, accounts: DataFrame, fx_rate: Decimal
) -> DataFrame:
    """Compute month-end balances per tenant, ``section`` and ``line_name``, with each month's ``imbalance``.

    Balance-sheet accounts are mapped by the account hierarchy; others fall back to their classification. Earnings
    are reported as equity and move from current year to prior years earnings when their fiscal year ends.
    """
    general_ledger = _filter_general_ledger(postings)
    monthly_totals = general_ledger.groupBy("tenant", "acc_id", "month").agg(
        total("amount", MONEY_TOTAL_TYPE).alias("amount"),
        total(to_cad("amount", is_usd_tenant(), rate(fx_rate))).alias("cad"),
    )
    account_lookup = deduplicate_by_account_id(
        accounts, "accounting_type", "profit_type", "category", "classification"
    )
    classification = F.col("classification")
    month = F.col("month")

    def build_entry(
        section: Column | str,
        line_name: Column | str,
        posting_month: Column = month,
        direction: int = 1,
    ) -> Column:
        fields = {
            "section": section,
            "line_name": line_name,
            "booked": posting_month,
            "direction": direction,
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    is_balance_sheet = F.col("accounting_type").eqNullSafe("Balance Sheet")
    next_fiscal_year_start = F.make_date(
        fiscal_year(month), F.lit(FIRST_FISCAL_MONTH), F.lit(1)
    )
    earnings_entries = F.array(
        build_entry(EQUITY, "Current year earnings"),
        build_entry(EQUITY, "Current year earnings", next_fiscal_year_start, -1),
        build_entry(EQUITY, "Prior years earnings", next_fiscal_year_start),
    )
    entries = (
        F.when(
            is_balance_sheet,
            F.array(build_entry(F.col("profit_type"), F.col("category"))),
        )
        .when(
            classification.isin(ASSET, LIABILITY, EQUITY),
            F.array(build_entry(classification, "Unclassified")),
        )
        .when(classification.isin(*EARNINGS_TYPES), earnings_entries)
        .otherwise(F.array(build_entry("Unplaced", "Unplaced")))
    )
    reduces_balance = (
        negate_if("direction", ~is_balance_sheet & (classification == "Expense")) < 0
    )
    entry_rows = (
        join_dimension(monthly_totals, account_lookup, ["acc_id"])
        .select("*", F.inline(entries))
        .withColumn("month", F.col("booked"))
    )
    amounts = {
        "held": F.col("direction"),
        "balance": negate_if("amount", reduces_balance),
        "cad": negate_if("cad", reduces_balance),
    }
    line_balances = _compute_monthly_running_totals(
        entry_rows, ["tenant", "section", "line_name"], amounts, general_ledger
    ).filter("held_to_date > 0")

    balance = F.col("balance_to_date")
    section = F.col("section")
    signed_balance = (
        F.when(section == ASSET, balance)
        .when(section.isin(LIABILITY, EQUITY), -balance)
        .otherwise(0)
    )
    return line_balances.select(
        "tenant",
        F.last_day("month").alias("month_end"),
        "section",
        "line_name",
        balance.cast(MONEY_TOTAL_TYPE).alias("balance"),
        F.col("cad_to_date").cast(CONVERTED_TOTAL_TYPE).alias("balance_cad"),
        F.sum(signed_balance)
        .over(Window.partitionBy("tenant", "month"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("imbalance"),
    )


def build_cash_flow_statement(postings: DataFrame, chart: DataFrame) -> DataFrame:
    """Reconcile each tenant's monthly change in cash to net income, working capital, investing and financing.

    ``unexplained`` is the change in cash minus those four components, and is 0 when the ledger balances.
    """
    general_ledger = _filter_general_ledger(postings)
    account_type = F.col("account_type")
    classification = F.col("classification")
    flow_category = (
        F.when(account_type == BANK_TYPE, "cash_change")
        .when(classification.isin(*EARNINGS_TYPES), "net_income")
        .when(account_type == "Fixed Asset", "investing")
        .when(
            (account_type == "Long Term Liability") | (classification == EQUITY),
            "financing",
        )
        .when(classification.isin(ASSET, LIABILITY), "working_capital")
    )
    uses_cash = ~account_type.eqNullSafe(BANK_TYPE) & classification.isin(
        ASSET, "Expense"
    )
    monthly_totals = general_ledger.groupBy("tenant", "acc_id", "month").agg(
        total("amount", MONEY_TOTAL_TYPE).alias("amount")
    )
    categorized = join_dimension(
        monthly_totals,
        deduplicate_by_account_id(
            chart, flow_category.alias("flow"), uses_cash.alias("uses_cash")
        ),
        ["acc_id"],
    )

    components = ("net_income", "working_capital", "investing", "financing")
    signed_amount = negate_if("amount", F.col("uses_cash"))
    amounts = {
        name: F.when(F.col("flow") == name, signed_amount)
        for name in (*components, "cash_change")
    }
    output_columns = {
        **{name: F.col(name) for name in components},
        "unexplained": F.col("cash_change") - sum(map(F.col, components)),
        "cash_change": F.col("cash_change"),
        "closing_cash": F.col("cash_change_to_date"),
    }
    return _compute_monthly_running_totals(
        categorized, ["tenant"], amounts, general_ledger
    ).select(
        "tenant", F.col("month").alias("month_start"), *_cast_to_money(output_columns)
    )


def compute_aged_balances(postings: DataFrame, chart: DataFrame) -> DataFrame:
    """Compute each party's month-end payables and receivables by age bucket, applying payments oldest first (FIFO).

    The unpaid balance of charges at or above a given age is their sum minus all payments, floored at zero. Each
    charge is therefore exploded into the month it enters each bucket, which avoids matching payments to charges.
    """
    general_ledger = _filter_general_ledger(postings)
    accounts = deduplicate_by_account_id(chart, F.col("account_type").alias("report"))
    aging_accounts = accounts.filter(
        F.col("report").isin(*AGING_ACCOUNT_TYPES)
    ).replace(AGING_ACCOUNT_TYPES, subset="report")
    amount, age = F.col("amount"), F.col("age")
    aging_entries = (
        join_dimension(general_ledger, aging_accounts, ["acc_id"], "inner")
        .withColumn(
            "age",
            F.explode(
                F.when(amount > 0, F.lit(list(AGE_BUCKETS.values()))).otherwise(
                    F.lit([0])
                )
            ),
        )
        .withColumn("month", F.trunc(F.date_add("txn_date", age), "month"))
    )
    amounts = {
        name: F.when((amount > 0) & (age == days), amount)
        for name, days in AGE_BUCKETS.items()
    }
    keys = ["tenant", "report", "party_id"]
    running_totals = _compute_monthly_running_totals(
        aging_entries,
        keys,
        amounts | {"paid": F.when(amount < 0, amount)},
        general_ledger,
    )

    net_balances = [
        F.col(f"{name}_to_date") + F.col("paid_to_date") for name in AGE_BUCKETS
    ]
    unpaid_balances = [
        *[F.greatest(balance, F.lit(0)) for balance in net_balances],
        F.lit(0),
    ]
    output_columns = {
        "balance": net_balances[0],
        **{
            name: unpaid - older_unpaid
            for name, (unpaid, older_unpaid) in zip(
                AGE_BUCKETS, pairwise(unpaid_balances)
            )
        },
        "unapplied": F.least(net_balances[0], F.lit(0)),
    }
    return running_totals.select(
        *keys, F.last_day("month").alias("month_end"), *_cast_to_money(output_columns)
    ).filter("balance <> 0")


def _filter_general_ledger(postings: DataFrame) -> DataFrame:
    return postings.filter("ledger = 'GL'").withColumn(
        "month", F.trunc("txn_date", "month")
    )


def _compute_monthly_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    general_ledger: DataFrame,
) -> DataFrame:
    """Sum each amount by key and ``month``, add ``<name>_to_date`` and fill gaps through the ledger's last month."""
    last_month = general_ledger.agg(F.max("month")).scalar()
    month_window = Window.partitionBy(*keys).orderBy("active")
    fill_until = F.coalesce(
        F.add_months(F.lead("active").over(month_window), -1), "last_month"
    )
    return (
        df.groupBy(*keys, F.col("month").alias("active"))
        .agg(
            *[
                null_to_zero(F.sum(amount)).alias(name)
                for name, amount in amounts.items()
            ]
        )
        .withColumn("last_month", last_month)
        .filter("active <= last_month")
        .withColumns(
            {
                "until": fill_until,
                **{
                    f"{name}_to_date": F.sum(name).over(month_window)
                    for name in amounts
                },
            }
        )
        .withColumn(
            "month",
            F.explode(F.sequence("active", "until", F.expr("INTERVAL 1 MONTH"))),
        )
        .withColumns(
            {
                name: F.when(F.expr("month = active"), F.col(name)).otherwise(0)
                for name in amounts
            }
        )
    )


def _cast_to_money(columns: Mapping[str, Column]) -> list[Column]:
    return [value.cast(MONEY_TOTAL_TYPE).alias(name) for name, value in columns.items()]
