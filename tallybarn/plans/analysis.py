"""Analytical reports on ledgers and transaction documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybarn.accounting import (
    aging,
    firms,
    masters,
    products,
    settlements,
    statistics,
    vendor_edits,
)
from tallybarn.plans.books import Books
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources.tables import read_table


def account_month_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the monthly trial balance: opening balance, movement and closing balance per account."""
    return statistics.build_trial_balance(
        read_table(spark, source_dir, "ledger_postings")
    )


def top_open_balances(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each tenant's ten largest creditors and debtors with the overdue portion of their balance."""
    books = Books(spark, source_dir, settings)
    return aging.get_top_balances(
        aging.get_latest_aging_items(books.aging_files, books.rules, settings.fx_rate)
    )


def aging_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the payables and receivables that were opened, closed or changed between consecutive snapshots."""
    books = Books(spark, source_dir)
    items_df = aging.parse_aging_items(
        books.aging_files, books.rules, books.settings.fx_rate
    )
    return aging.diff_snapshots(
        aging.open_items(items_df),
        aging.list_snapshot_dates(books.aging_files, items_df),
    )


def payment_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute days-to-pay metrics per vendor and customer."""
    books = Books(spark, source_dir)
    return settlements.compute_days_to_pay(
        books.landed("txn_documents"), books.stored_postings
    )


def item_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve the product hierarchy from parent links and roll up each item's sales, including its descendants."""
    books = Books(spark, source_dir)
    return products.roll_up_sales(
        books.dim_item, products.compute_item_sales(books.landed("txn_documents"))
    )


def settlement_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group bills and invoices connected by shared payments, so each group can be reconciled as a whole."""
    return settlements.group_by_payments(read_table(spark, source_dir, "txn_documents"))


def vendor_resolution(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run entity resolution on differently spelled vendor records across tenants and aggregate spend per firm.

    Returns one row per vendor record, with its resolved firm and that firm's totals across all tenants.
    """
    books = Books(spark, source_dir, settings)
    resolved_df = firms.resolve_firms(masters.vendors(books.landed("entity_pages")))
    return firms.compute_spend_by_firm(
        resolved_df,
        firms.compute_vendor_spend(books.landed("txn_documents"), settings.fx_rate),
    )


def vendor_edit_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinguish real vendor name, address and phone changes from typos, for callback verification before payment."""
    books = Books(spark, source_dir)
    return vendor_edits.review_edits(
        books.landed("vendor_edits"), masters.vendors(books.landed("entity_pages"))
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate quantiles of posting amounts per account and fiscal year, to set review thresholds."""
    return statistics.compute_amount_quantiles(
        read_table(spark, source_dir, "ledger_postings")
    )


def approx_active_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct counterparty and transaction counts per tenant and month, and over the trailing year."""
    return statistics.estimate_active_parties(
        read_table(spark, source_dir, "ledger_postings")
    )


def posting_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag outlier postings whose amounts are unusually large for their account."""
    return statistics.find_outlier_postings(
        read_table(spark, source_dir, "ledger_postings")
    )
