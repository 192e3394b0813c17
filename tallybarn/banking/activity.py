"""Attribute bank postings to their offset accounts.

The general ledger only shows a bank payment against accounts payable; the expense account is on the bill
linked to that payment. A multi-line document is attributed entirely to the account on its first line.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.accounting.accounts import (
    filter_bank_accounts,
    deduplicate_by_account_id,
    flag_accounts,
)
from tallybarn.accounting.documents import (
    CASH_ENTITIES,
    explode_document_lines,
    is_real_line,
    project_line_fields,
    add_item_accounts,
)
from tallybarn.functions.dates import week_of
from tallybarn.functions.keys import prefix_with_tenant
from tallybarn.functions.money import MONEY_TOTAL_TYPE, total
from tallybarn.functions.text import contains_ignore_case
from tallybarn.operators.bloom import bloom_prefilter
from tallybarn.operators.dedupe import keep_first
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.merge import stack
from tallybarn.operators.rules import Rules

# Source document types for bank postings, in priority order, mapped to their ledger transaction types.
# Invoices and bills map to None because they are matched through their linked transactions.
ENTITY_TXN_TYPES = {
    "Invoice": None,
    "Bill": None,
    "Purchase": "Expense",
    "Deposit": "Deposit",
    "SalesReceipt": "Sales Receipt",
    "JournalEntry": "Journal Entry",
}
# Ledger transaction types for purchases paid by cheque.
CHEQUE_TYPES = ("Cheque Expense", "Check")
# Drill-through columns included in the published activity table in addition to the report columns.
DETAIL_COLUMNS = ("bank_acc_num", "bank_acc_name", "balance", "activity_currency")
TRANSFER = "Transfer"
BANK_TRANSFER = "Bank Transfer"
SALES_TAX = "Sales Tax Payment"
# Sales tax has no source document, so these columns are overridden with (received, paid) values.
SALES_TAX_VALUES = {
    "activity_acc_num": ("Manual Adjustment", "Manual Adjustment"),
    "activity_acc_name": ("Manual Adjustment", "Manual Adjustment"),
    "profit_type": ("Other Operating Revenue", "Operating Overheads"),
    "category": ("Miscellaneous income", "Office and miscellaneous"),
}


def explaining_accounts(
    documents: DataFrame,
    item_accounts: DataFrame,
    chart_of_accounts: DataFrame,
    rules: Rules,
    keys: Sequence[str] = ("txn_id",),
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return one offset account for each transaction that can post to a bank account.

    Only a document's first line can be selected, so the others are dropped before any join to avoid a fan-out of
    links by lines. Journal entries keep all lines until their bank legs are excluded. If ``keys`` includes
    ``txn_type``, a transaction that documents reference under several types gets one account per type.

    If ``wanted`` is given, a Bloom filter on its ``txn_id`` values drops nearly all other transactions before any
    shuffle. Documents are not filtered by date, since a payment can be years late.
    """
    is_journal = F.col("entity") == "JournalEntry"
    ranked = documents.withColumns(
        {
            "source_rank": _source_rank(),
            "first_line_pos": F.array_position(
                F.transform(project_line_fields(), is_real_line), True
            ),
        }
    )
    lines = explode_document_lines(ranked, ENTITY_TXN_TYPES).filter(
        is_journal | (F.col("line_pos") == F.col("first_line_pos"))
    )
    ledger_type = _ledger_txn_type()
    self_link = F.array(
        F.struct(F.col("doc_id").alias("txn_id"), ledger_type.alias("txn_type"))
    )
    txn_links = F.when(ledger_type.isNull(), F.col("linked_txn")).otherwise(self_link)
    order_cols = ["source_rank", "doc_seq", "line_pos", "link_pos"]
    candidates = (
        lines.select("*", F.posexplode(txn_links).alias("link_pos", "link"))
        .withColumn("txn_id", prefix_with_tenant("link.txn_id"))
        .select(
            "txn_id",
            "link.txn_type",
            "tenant",
            "entity",
            "item_id",
            "acc_id",
            *order_cols,
        )
        .filter("txn_id IS NOT NULL")
    )
    with_accounts = add_item_accounts(
        _exclude_bank_legs(
            _prefilter_candidates(candidates, wanted), chart_of_accounts, rules
        ),
        item_accounts,
    )
    return keep_first(
        with_accounts.select("txn_id", "txn_type", "acc_id", *order_cols),
        keys,
        order_cols,
    ).drop("link_pos")


def get_offset_accounts_from_facts(
    links: DataFrame,
    facts: Sequence[DataFrame],
    chart_of_accounts: DataFrame,
    rules: Rules,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`explaining_accounts`, but computed from the conformed links and the sales, cash and journal lines."""
    common_cols = ["entity", "doc_seq", "line_pos", "acc_id"]
    lines = stack(
        df.select(*common_cols, "txn_id", _ledger_txn_type().alias("txn_type"))
        for df in facts
    )
    candidates = stack(
        [
            links.selectExpr(
                *common_cols,
                "linked_id AS txn_id",
                "linked_type AS txn_type",
                "link_pos",
            ),
            _exclude_bank_legs(
                lines.filter("txn_type IS NOT NULL"), chart_of_accounts, rules
            ),
        ]
    )
    order_cols = ["source_rank", "doc_seq", "line_pos"]
    ranked = _prefilter_candidates(candidates, wanted).withColumn(
        "source_rank", _source_rank()
    )
    return keep_first(ranked, ["txn_id"], [*order_cols, "link_pos"]).select(
        "txn_id", "txn_type", "acc_id", *order_cols
    )


def _prefilter_candidates(candidates: DataFrame, wanted: DataFrame | None) -> DataFrame:
    return (
        candidates
        if wanted is None
        else bloom_prefilter(candidates, wanted, ["txn_id"])
    )


def _source_rank() -> Column:
    return F.array_position(F.lit(list(ENTITY_TXN_TYPES)), F.col("entity")).cast("int")


def _ledger_txn_type() -> Column:
    return F.get(F.lit(list(ENTITY_TXN_TYPES.values())), _source_rank() - 1)


def _exclude_bank_legs(
    lines: DataFrame, chart_of_accounts: DataFrame, rules: Rules
) -> DataFrame:
    bank_accounts = filter_bank_accounts(chart_of_accounts).filter(
        ~rules["journal_bank"].scoped("tenant").fits("acc_id")
    )
    return flag_accounts(lines, bank_accounts, "on_bank").filter(
        "NOT (entity = 'JournalEntry' AND on_bank)"
    )


def get_bank_postings(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return general ledger postings on bank accounts with the account details, treating cheques as expenses."""
    column_mapping = {
        "currency_id": "bank_currency",
        "acc_num": "bank_acc_num",
        "acc_name": "bank_acc_name",
    }
    bank_accounts = deduplicate_by_account_id(
        filter_bank_accounts(accounts), *column_mapping
    ).withColumnsRenamed(column_mapping)
    postings = join_dimension(
        ledger.filter("ledger = 'GL'"), bank_accounts, ["acc_id"], "inner"
    )
    return postings.replace(
        list(CHEQUE_TYPES), ENTITY_TXN_TYPES["Purchase"], "txn_type"
    )


def add_activity_account(postings: DataFrame, offset_accounts: DataFrame) -> DataFrame:
    """Add ``activity_acc_id``: the split account for transfers, otherwise the source document's account."""
    keys = ["txn_id", "txn_type"]
    matched = join_dimension(
        postings,
        offset_accounts.selectExpr(*keys, "acc_id AS activity_acc_id"),
        keys,
        spread="row_id",
    )
    activity_acc_id = F.when(
        F.col("txn_type") == TRANSFER, F.col("split_acc_id")
    ).otherwise(F.col("activity_acc_id"))
    return matched.withColumn("activity_acc_id", activity_acc_id)


def enrich_bank_postings(
    postings: DataFrame,
    offset_accounts: DataFrame,
    accounts: DataFrame,
    rules: Rules,
    start_date: date,
) -> DataFrame:
    """Return bank postings on or after ``start_date`` with their offset account, category and transfer type."""
    rules = rules.scoped("tenant")
    is_transfer = F.col("txn_type") == TRANSFER
    transfer_type = (
        F.when(contains_ignore_case("split_acc", "visa"), "Visa Payment")
        .when(contains_ignore_case("split_acc", "due"), BANK_TRANSFER)
        .otherwise("Other Transfer")
    )
    matched = add_activity_account(
        postings.filter(F.col("txn_date") >= start_date), offset_accounts
    ).select(
        "row_id",
        "tenant",
        "txn_date",
        "txn_type",
        "txn_id",
        F.col("acc_id").alias("bank_acc_id"),
        "bank_currency",
        "amount",
        F.when(F.col("amount") >= 0, "Positive")
        .otherwise("Negative")
        .alias("amount_sign"),
        "memo",
        F.when(is_transfer, transfer_type).alias("transfer_type"),
        "activity_acc_id",
        "bank_acc_num",
        "bank_acc_name",
        "balance",
    )
    currency = F.col("currency_id").alias("activity_currency")
    account_details = deduplicate_by_account_id(
        accounts, "acc_num", "acc_name", "profit_type", "category", currency
    ).withColumnsRenamed(
        {name: f"activity_{name}" for name in ("acc_id", "acc_num", "acc_name")}
    )

    is_internal = rules["transfer_account"].fits("activity_acc_id")
    category = (
        F.when(F.col("transfer_type") == BANK_TRANSFER, BANK_TRANSFER)
        .when(is_internal, TRANSFER)
        .otherwise(F.col("category"))
    )
    overrides = {
        "profit_type": F.when(is_internal, "Asset").otherwise(F.col("profit_type")),
        "category": rules["bank_category"].first("activity_acc_num", category),
    }
    enriched = join_dimension(
        matched, account_details, ["activity_acc_id"]
    ).withColumns(overrides)
    return enriched.select(
        *matched.columns,
        *map(_override_for_sales_tax, SALES_TAX_VALUES),
        "activity_currency",
    )


def _override_for_sales_tax(name: str) -> Column:
    received, paid = SALES_TAX_VALUES[name]
    override = F.when(F.col("amount_sign") == "Positive", received).otherwise(paid)
    return (
        F.when(F.col("txn_type") == SALES_TAX, override)
        .otherwise(F.col(name))
        .alias(name)
    )


def unexplained(activity: DataFrame) -> DataFrame:
    """Return the non-transfer bank postings that have no offset account."""
    return activity.filter(
        (F.col("txn_type") != TRANSFER) & F.isnull("activity_acc_id")
    )


def summarize_unexplained_by_type(activity: DataFrame) -> DataFrame:
    """Count and sum unexplained postings by transaction type, without currency conversion."""
    by_type = unexplained(activity).groupBy("txn_type")
    return by_type.agg(
        F.count("*").alias("postings"),
        total("amount", MONEY_TOTAL_TYPE).alias("amount"),
    )


def compute_weekly_cash_flow(activity: DataFrame) -> DataFrame:
    """Aggregate inflows and outflows by tenant, currency, week and category, with a running net total."""
    amount = F.col("amount")
    running_window = Window.partitionBy("tenant", "bank_currency", "category").orderBy(
        "week_of"
    )
    return (
        activity.fillna({"category": "Unexplained"})
        .groupBy(
            "tenant", "bank_currency", week_of("txn_date").alias("week_of"), "category"
        )
        .agg(
            F.count("*").alias("postings"),
            total(F.when(amount > 0, amount), MONEY_TOTAL_TYPE).alias("inflow"),
            total(F.when(amount < 0, -amount), MONEY_TOTAL_TYPE).alias("outflow"),
            total(amount, MONEY_TOTAL_TYPE).alias("net_flow"),
        )
        .withColumn(
            "net_to_date", F.sum("net_flow").over(running_window).cast(MONEY_TOTAL_TYPE)
        )
    )


def get_cash_postings(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the bank postings expected to match a purchase or deposit, with that document's ``entity``."""
    entity = F.coalesce(
        *[
            F.when(F.col("txn_type") == ENTITY_TXN_TYPES[entity], entity)
            for entity in CASH_ENTITIES
        ]
    )
    postings = (
        get_bank_postings(ledger, accounts)
        .withColumn("entity", entity)
        .filter("entity IS NOT NULL")
    )
    return postings.select("row_id", "txn_id", "txn_date", "acc_id", "amount", "entity")


def get_cash_candidates(documents: DataFrame) -> DataFrame:
    """Return purchase and deposit lines as match candidates for the postings from :func:`get_cash_postings`."""
    lines = explode_document_lines(documents, CASH_ENTITIES)
    return lines.selectExpr(
        "txn_id",
        "entity",
        "txn_date",
        "doc_seq",
        "line_pos",
        "acc_id AS activity_acc_id",
    )
