"""Jobs that transform raw accounting data into conformed ("silver") tables.

Each table can be refreshed individually, and :func:`accounting_ingest_run` refreshes all of them.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallybarn.plans.load import AccountingLoad
from tallybarn.plans.merges import merge_history
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources.warehouse import Warehouse


def accounting_ingest_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    light: bool = False,
    only: Literal["profit_loss", "payables"] | None = None,
) -> DataFrame:
    """Refresh all accounting tables and return their row counts and CAD totals per tenant.

    Selects and stores the exchange rate for the as-of date, then loads the dimensions, followed by the facts
    and ledgers. Missing tenant data is reported and skipped. All tables are committed atomically at the end,
    so the run can be safely interrupted and restarted.

    Args:
        light: Refresh incrementally, merging only the recent quarters' reports into the published ledgers.
        only: Restrict the refresh to the profit-and-loss ledger or the payables aging.
    """
    if only not in (None, "profit_loss", "payables"):
        raise ValueError(f"unknown part {only!r}")
    loader = AccountingLoad(spark, source_dir, output_dir, settings)
    with loader.warehouse.together():
        return _ingest(loader, light, only)


def _ingest(loader: AccountingLoad, light: bool, only: str | None) -> DataFrame:
    loader.adopt_spot_rate()
    if only == "profit_loss":
        return loader.log_rows({"silver_profit_loss": loader.ledger("PL", light)})
    if only == "payables":
        return loader.log_rows({"aging_snapshots": loader.aging(["AP"])})
    dimensions = loader.all_of(
        {
            "dim_account": lambda: loader.accounts(loader.account_classes()),
            "dim_class_farm_term": loader.classes_farms_terms,
            "dim_item": loader.items,
            "dim_customer": loader.customers,
            "dim_vendor": loader.vendors,
        }
    )
    facts = loader.all_of(
        {
            "silver_general_ledger": lambda: loader.ledger("GL", light),
            "silver_profit_loss": lambda: loader.ledger("PL", light),
            "fact_sales_lines": loader.sales_lines,
            "fact_payable_lines": loader.payable_lines,
            "fact_cash_lines": loader.cash_lines,
            "fact_journal_lines": loader.journal_lines,
            "linked_transactions": loader.links,
            "aging_snapshots": loader.aging,
        }
    )
    return loader.log_rows({**dimensions, **facts})


def fx_rate_selection(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Select each day's exchange rate by provider priority, falling back to the last valid rate.

    Also stores the last valid rate with its timestamp and source, and reports rejected quotes.
    """
    return AccountingLoad(spark, source_dir, output_dir, settings).fx_rates()


def account_classes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the manually maintained account hierarchy into four reporting levels per account number.

    Also publishes each node's path and reports orphan rows whose parent is unknown.
    """
    return AccountingLoad(spark, source_dir, output_dir).account_classes()


def dim_account(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish all tenants' accounts with their reporting levels as a monthly snapshot and a current table."""
    loader = AccountingLoad(spark, source_dir, output_dir, settings)
    return loader.accounts(loader.books.account_classes)


def dim_class_farm_term(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish classes, farms and payment terms to separate directories as monthly snapshots and current tables."""
    return AccountingLoad(spark, source_dir, output_dir, settings).classes_farms_terms()


def dim_item(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse product pages into monthly snapshots and a current table, quarantining unparseable pages."""
    return AccountingLoad(spark, source_dir, output_dir).items()


def dim_customer(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse customer pages into monthly snapshots and a current table, quarantining unparseable pages."""
    return AccountingLoad(spark, source_dir, output_dir).customers()


def dim_vendor(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse vendor pages into monthly snapshots and a current table, quarantining unparseable pages."""
    return AccountingLoad(spark, source_dir, output_dir).vendors()


def dimension_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge new customer, vendor and item extracts into their SCD Type 2 history.

    A late-arriving, extended or corrected extract is merged in chronological order without reparsing the others.
    """
    return merge_history(Warehouse(spark, output_dir), source_dir, settings)


def fact_sales_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish invoice, sales receipt and credit memo lines with each item's income account."""
    return AccountingLoad(spark, source_dir, output_dir).sales_lines()


def fact_payable_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the lines of bills and vendor credits; a bill's item lines take the item's expense account."""
    return AccountingLoad(spark, source_dir, output_dir).payable_lines()


def fact_cash_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish purchase and deposit lines with their bank account and the payee or payer by party type."""
    return AccountingLoad(spark, source_dir, output_dir).cash_lines()


def fact_journal_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the debit and credit lines of journal entries, with account, farm, class and party."""
    return AccountingLoad(spark, source_dir, output_dir).journal_lines()


def linked_transactions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mapping from payments and other transactions to accounts via linked invoices, receipts and bills."""
    return AccountingLoad(spark, source_dir, output_dir).links()


def silver_profit_loss(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the profit-and-loss ledger from all its reports, with amounts signed and converted to CAD.

    Quarantines unparseable files and malformed postings, and logs the posting count per file.
    """
    return AccountingLoad(spark, source_dir, output_dir, settings).ledger("PL")


def silver_general_ledger(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the general ledger from all its reports, with amounts signed and converted to CAD.

    Excludes opening balances, quarantines unparseable files and malformed postings, and logs the posting count per file.
    """
    return AccountingLoad(spark, source_dir, output_dir, settings).ledger("GL")


def ledger_light_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the recent quarters' reports into the stored ledgers, capturing late, updated and deleted postings.

    The first run starts from the source ledgers; subsequent runs start from the published output.
    """
    return (
        AccountingLoad(spark, source_dir, output_dir, settings)
        .merged_ledgers()
        .select(
            "origin",
            "source_id",
            "leaf_no",
            "ledger",
            "tenant",
            "txn_date",
            "txn_type",
            "txn_id",
            "acc_id",
            "location_name",
            "memo",
            "amount",
            "amount_adj",
            "amount_cad",
            "fx_rate",
        )
    )


def aging_snapshots(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish open payables and receivables as one snapshot per report and day, quarantining unparseable files."""
    return AccountingLoad(spark, source_dir, output_dir, settings).aging()
