"""Data quality checks that block a dashboard table and its downstream tables from being published."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallybarn.accounting.fx import get_ledger_rates
from tallybarn.finance.allocation import check_allocation_totals
from tallybarn.finance.statement import STATEMENT_KEY
from tallybarn.operators.grain import find_grain_violations
from tallybarn.plans.books import Books
from tallybarn.settings import Settings
from tallybarn.workforce.labour import SUMMARY_GRAINS
from tallybarn.workforce.periods import find_overlapping_days

# The table that each check validates.
TABLE_BY_CHECK = {
    "single_fx": "gold_ledger",
    "allocation": "allocated_ledger",
    "pay_periods": "pay_calendar",
    "statement": "income_statement",
    "payroll_period": "payroll_cost",
    "payroll_location": "payroll_cost",
    "hours_period": "labour_hours",
    "hours_location": "labour_hours",
}
# Direct upstream dependencies of each table, limited to those affected by a check.
TABLE_DEPENDENCIES = {
    "allocated_ledger": ["gold_ledger"],
    "monthly_actuals": ["gold_ledger"],
    "budget_vs_actual": ["monthly_actuals"],
    "income_statement": ["budget_vs_actual"],
    "payroll_cost": ["gold_ledger", "pay_calendar"],
    "pay_period_dimension": ["payroll_cost"],
    "payroll_period_summary": ["payroll_cost"],
    "labour_hours": ["pay_calendar"],
    "hours_period_summary": ["labour_hours"],
    "workforce_summary": ["payroll_period_summary", "hours_period_summary"],
}


def find_check_failures(books: Books) -> dict[str, DataFrame]:
    """Return the failing rows for each check. An empty DataFrame means the check passed."""
    summaries = {
        "payroll": books.payroll_period_summary,
        "hours": books.hours_period_summary,
    }
    base_lines_df = books.income_statement.filter("NOT is_derived")
    return {
        "single_fx": get_ledger_rates(
            books.stored_postings.filter("ledger = 'PL'")
        ).filter("NOT is_single"),
        "allocation": check_allocation_totals(
            books.allocated_ledger, books.mixed_sites
        ).filter("NOT passed"),
        "pay_periods": find_overlapping_days(books.pay_calendar),
        "statement": find_grain_violations(
            base_lines_df, [*STATEMENT_KEY, "profit_type"], ["pillar"]
        ),
        **{
            f"{name}_{level}": find_grain_violations(summary_df, *grain)
            for name, summary_df in summaries.items()
            for level, grain in SUMMARY_GRAINS.items()
        },
    }


def blocking(table: str, failed: Collection[str], settings: Settings) -> set[str]:
    """Return the failed checks that apply to the table or any of its transitive upstream dependencies."""
    uses_allocation = table == "monthly_actuals" and settings.allocate_cattle
    upstream_tables = (
        ["allocated_ledger"] if uses_allocation else TABLE_DEPENDENCIES.get(table, [])
    )
    direct_failures = {check for check in failed if TABLE_BY_CHECK[check] == table}
    return direct_failures.union(
        *[blocking(upstream, failed, settings) for upstream in upstream_tables]
    )
