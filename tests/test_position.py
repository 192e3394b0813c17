"""Tests for the balance sheet, cash flow statement and month-end aging against hand-calculated values."""

from itertools import pairwise

import pytest

from tallybarn.plans import finance
from tests.support import (
    make_account,
    landing,
    money,
    make_posting,
    collect_sorted_rows,
    rule,
    make_account_hierarchy,
)

CHART_OF_ACCOUNTS = {
    "bank": ("Bank", "Asset"),
    "barn": ("Fixed Asset", "Asset"),
    "owed": ("Accounts Payable", "Liability"),
    "loan": ("Long Term Liability", "Liability"),
    "sales": ("Income", "Revenue"),
    "feed": ("Expense", "Expense"),
}
PATH_TO_BANK = ("Account", "Balance Sheet", "Asset", "Cash", "T 100000 bank")


def books(landing_dir, *entries):
    accounts = [
        make_account(name, str(number), account_type, classification=classification)
        for number, (name, (account_type, classification)) in enumerate(
            CHART_OF_ACCOUNTS.items(), 100000
        )
    ]
    hierarchy = make_account_hierarchy(
        *[(child, parent) for parent, child in pairwise(PATH_TO_BANK)]
    )
    postings = [
        make_posting(
            txn_date,
            f"T{name}",
            amount,
            ledger="GL",
            country="USA",
            party_id=next(iter(party), None),
        )
        for txn_date, name, amount, *party in entries
    ]
    rules = [rule("country", "any", "", "USA", tenant="T")]
    return landing(
        landing_dir,
        setup_lists=accounts,
        account_tree=hierarchy,
        ledger_postings=postings,
        business_rules=rules,
    )


@pytest.fixture
def year_end(tmp_path):
    return books(
        tmp_path,
        *[("2025-10-05", name, 100) for name in ("bank", "sales")],
        *[("2025-10-06", name, 30) for name in ("feed", "owed")],
        *[
            ("2025-12-01", "bank", 20),
            ("2025-12-01", "barn", 60),
            ("2025-12-01", "loan", 80),
        ],
        *[
            ("2025-12-02", "bank", 7),
            ("2025-12-02", "unknown", 7),
            ("2025-12-03", "bank", None),
        ],
    )


def test_earnings_roll_over_to_prior_years_in_november(spark, year_end):
    balance_sheet_df = finance.balance_sheet(spark, year_end)
    assert collect_sorted_rows(
        balance_sheet_df.selectExpr(
            "month(month_end)", "section", "line_name", "balance", "imbalance"
        )
    ) == [
        (10, "Asset", "Cash", 100, 0),
        (10, "Equity", "Current year earnings", 70, 0),
        (10, "Liability", "Unclassified", 30, 0),
        (11, "Asset", "Cash", 100, 0),
        (11, "Equity", "Prior years earnings", 70, 0),
        (11, "Liability", "Unclassified", 30, 0),
        (12, "Asset", "Cash", 127, 7),
        (12, "Asset", "Unclassified", 60, 7),
        (12, "Equity", "Prior years earnings", 70, 7),
        (12, "Liability", "Unclassified", 110, 7),
        (12, "Unplaced", "Unplaced", 7, 7),
    ]
    assert balance_sheet_df.filter("balance = 100").first().balance_cad == money(
        "135.67"
    )


def test_cash_flows_reconcile_to_change_in_cash(spark, year_end):
    assert [
        row[2:]
        for row in collect_sorted_rows(finance.cash_flow_statement(spark, year_end))
    ] == [
        (70, 30, 0, 0, 0, 100, 100),
        (0, 0, 0, 0, 0, 0, 100),
        (0, 0, -60, 80, 7, 27, 127),
    ]


def test_month_end_aging_applies_payments_fifo_and_ages_remaining_balance(
    spark, tmp_path
):
    source = books(
        tmp_path,
        *[
            (txn_date, "owed", amount, "Mill")
            for txn_date, amount in [
                ("2025-01-01", 100),
                ("2025-01-29", 50),
                ("2025-03-01", -120),
            ]
        ],
        *[
            ("2025-02-01", "owed", -9),
            ("2025-03-31", "owed", 9),
            ("2025-04-02", "bank", 1),
        ],
    )
    aging_df = finance.month_end_aging(spark, source)
    assert [
        (party, month_end.month, *balances)
        for _, _, party, month_end, *balances in collect_sorted_rows(aging_df)
    ] == [
        (None, 2, -9, 0, 0, 0, 0, -9),
        ("Mill", 1, 150, 150, 0, 0, 0, 0),
        ("Mill", 2, 150, 50, 100, 0, 0, 0),
        ("Mill", 3, 30, 0, 0, 30, 0, 0),
        ("Mill", 4, 30, 0, 0, 0, 30, 0),
    ]
