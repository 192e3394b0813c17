"""Deduplicate accounting documents, explode their lines and build line-level fact tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.functions.dates import audit_dates, parse_iso_timestamp
from tallybarn.functions.keys import (
    document_number,
    line_key,
    split_party_id,
    prefix_with_tenant,
)
from tallybarn.functions.money import MONEY_TOTAL_TYPE, null_to_zero
from tallybarn.operators.dedupe import keep_last
from tallybarn.operators.joins import join_dimension

SALES_ENTITIES = ("Invoice", "SalesReceipt", "CreditMemo")
PAYABLE_ENTITIES = ("Bill", "VendorCredit")
CASH_ENTITIES = ("Purchase", "Deposit")
JOURNAL_ENTITIES = ("JournalEntry",)
DOCUMENT_ENTITIES = (
    *SALES_ENTITIES,
    *PAYABLE_ENTITIES,
    *CASH_ENTITIES,
    *JOURNAL_ENTITIES,
)
LINKED_ENTITIES = ("Invoice", "SalesReceipt", "Bill")

DOCUMENT_KEY = ("tenant", "entity", "doc_id")
# Sort order for the versions of a document; the latest version sorts last.
VERSION_ORDER = ("updated_at", "doc_seq")
# Line types that only affect the layout of the printed document.
NON_POSTING_LINE_TYPES = ("DescriptionOnly", "SubTotalLineDetail")
# Per entity, the line detail struct that holds the account reference, or the item that determines the account.
ACCOUNT_DETAIL_FIELDS = {
    "Bill": "account_expense",
    "VendorCredit": "account_expense",
    "Purchase": "account_expense",
    "Deposit": "deposit",
    "JournalEntry": "journal",
}
ITEM_DETAIL_FIELDS = {
    "Invoice": "sales_item",
    "SalesReceipt": "sales_item",
    "Bill": "item_expense",
}


def filter_by_entity(documents: DataFrame, entities: Collection[str]) -> DataFrame:
    """Return the documents of the given entity types."""
    return documents.filter(F.col("entity").isin(*entities))


def is_real_line(line: Column) -> Column:
    """Return whether a line is a posting line (has an id and is not a description or subtotal); never null."""
    return line["id"].isNotNull() & ~F.coalesce(
        line["detail_type"].isin(*NON_POSTING_LINE_TYPES), F.lit(False)
    )


def project_line_fields(*fields: str, **extra_arrays: Column) -> Column:
    """Project a document's lines to ``id``, ``detail_type`` and ``fields``, zipped with any extra arrays.

    Applying a function or generator to the full line structs would prevent nested column pruning.
    """
    field_arrays = {
        field.split(".")[-1]: F.col(f"doc_lines.{field}")
        for field in ("id", "detail_type", *fields)
    }
    return F.arrays_zip(
        *[values.alias(name) for name, values in (field_arrays | extra_arrays).items()]
    )


def filter_posting_lines(*fields: str, **extra_arrays: Column) -> Column:
    """Return the posting lines from :func:`project_line_fields`, or an empty array if ``doc_lines`` is null."""
    return F.coalesce(
        F.filter(project_line_fields(*fields, **extra_arrays), is_real_line), F.array()
    )


def count_posting_lines() -> Column:
    """Count a document's posting lines."""
    return F.array_size(filter_posting_lines())


def sum_posting_lines(posting_type: str | None = None) -> Column:
    """Sum a document's posting lines, or only a journal's debits or credits; nulls and empty arrays count as 0."""
    lines = filter_posting_lines("amount")
    if posting_type:
        lines_with_type = filter_posting_lines("amount", "journal.posting_type")
        lines = F.filter(
            lines_with_type, lambda line: line["posting_type"] == posting_type
        )
    zero = F.lit(0).cast(MONEY_TOTAL_TYPE)
    return F.aggregate(
        lines["amount"],
        zero,
        lambda acc, amount: (acc + null_to_zero(amount)).cast(MONEY_TOTAL_TYPE),
    )


def get_latest_documents(documents: DataFrame, *attributes: Column | str) -> DataFrame:
    """Return the key, ``doc_seq``, ``updated_at`` and given attributes of each document's latest version.

    The attributes are projected before deduplication to avoid shuffling full documents.
    """
    updated_at = parse_iso_timestamp("meta_data.last_updated_time").alias("updated_at")
    versions = documents.select(*DOCUMENT_KEY, "doc_seq", updated_at, *attributes)
    return keep_last(versions, DOCUMENT_KEY, VERSION_ORDER)


def explode_document_lines(
    documents: DataFrame, entities: Collection[str], *fields: str
) -> DataFrame:
    """Return one row per posting line of the given entities, with the header, ``txn_id``, ``line_pos`` and ``line``.

    ``acc_id`` is the account that the line references directly. For item-based lines, ``item_id`` determines
    the account instead; see :func:`add_item_accounts`.
    """

    def extract_refs(detail_fields: Mapping[str, str], field: str) -> Column:
        mapped_entities = [entity for entity in entities if entity in detail_fields]
        entity_refs = [
            F.when(
                F.col("entity") == entity,
                F.col(f"doc_lines.{detail_fields[entity]}.{field}"),
            )
            for entity in mapped_entities
        ]
        return F.coalesce(*entity_refs, F.array().cast("array<string>"))

    lines = project_line_fields(
        *fields,
        account_ref=extract_refs(ACCOUNT_DETAIL_FIELDS, "account_ref"),
        item_ref=extract_refs(ITEM_DETAIL_FIELDS, "item_ref"),
    )
    key_refs = {
        "txn_id": "doc_id",
        "acc_id": "line.account_ref",
        "item_id": "line.item_ref",
    }
    return (
        filter_by_entity(documents, entities)
        .select("*", F.posexplode(lines).alias("line_pos", "line"))
        .filter(is_real_line(F.col("line")))
        .withColumns(
            {
                "line_pos": F.col("line_pos") + 1,
                **{name: prefix_with_tenant(ref) for name, ref in key_refs.items()},
            }
        )
        .drop("doc_lines")
    )


def add_item_accounts(lines: DataFrame, item_accounts: DataFrame) -> DataFrame:
    """Set ``acc_id`` on item lines: the item's income account for invoices and receipts, its expense account for bills.

    ``item_accounts`` must have one row per tenant and item. Lines with an unknown item get a null account.
    """
    acc_id = (
        F.when(F.isnull("item_id"), F.col("acc_id"))
        .when(F.col("entity").isin(*SALES_ENTITIES), F.col("income_acc_id"))
        .otherwise(F.col("expense_acc_id"))
    )
    joined = join_dimension(
        lines, item_accounts, ["tenant", "item_id"], spread="doc_seq"
    )
    return joined.withColumn("acc_id", acc_id).drop("income_acc_id", "expense_acc_id")


def _select_line_fact_columns(lines: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the columns common to all line fact tables, plus the table-specific ``extra_cols``."""
    return lines.select(
        "doc_seq",
        "line_pos",
        "tenant",
        "entity",
        line_key("entity", "txn_id", "line.id").alias("line_key"),
        "txn_id",
        document_number("doc_number").alias("doc_number"),
        "txn_date",
        "currency_ref",
        *extra_cols,
        "private_note",
        *audit_dates("meta_data.create_time", "meta_data.last_updated_time"),
    )


def sales_lines(documents: DataFrame, item_accounts: DataFrame) -> DataFrame:
    """Build line facts for invoices, sales receipts and credit memos; credit memo lines have a null account."""
    return _select_line_fact_columns(
        add_item_accounts(
            explode_document_lines(
                documents, SALES_ENTITIES, "description", "amount", "sales_item"
            ),
            item_accounts,
        ),
        prefix_with_tenant("department_ref").alias("farm_id"),
        prefix_with_tenant("customer_ref").alias("customer_id"),
        prefix_with_tenant("class_ref").alias("class_id"),
        prefix_with_tenant("line.sales_item.class_ref").alias("line_class_id"),
        prefix_with_tenant("line.sales_item.item_ref").alias("item_id"),
        "acc_id",
        "line.description",
        "line.sales_item.qty",
        "line.sales_item.unit_price",
        "line.amount",
        "total_amt",
        "balance",
        "customer_memo",
    )


def payable_lines(documents: DataFrame, item_accounts: DataFrame) -> DataFrame:
    """Build line facts for bills and vendor credits; item lines on vendor credits have a null account."""
    lines = explode_document_lines(
        documents,
        PAYABLE_ENTITIES,
        "description",
        "amount",
        "account_expense",
        "item_expense",
    )
    return _select_line_fact_columns(
        add_item_accounts(lines, item_accounts),
        prefix_with_tenant("department_ref").alias("farm_id"),
        prefix_with_tenant("vendor_ref").alias("vendor_id"),
        prefix_with_tenant("sales_term_ref").alias("term_id"),
        prefix_with_tenant("ap_account_ref").alias("ap_acc_id"),
        "due_date",
        "acc_id",
        prefix_with_tenant("line.account_expense.class_ref").alias("class_id"),
        prefix_with_tenant("line.account_expense.customer_ref").alias("customer_id"),
        prefix_with_tenant("line.item_expense.item_ref").alias("item_id"),
        "line.description",
        "line.item_expense.qty",
        "line.item_expense.unit_price",
        "line.amount",
        "total_amt",
        "balance",
    )


def cash_lines(documents: DataFrame) -> DataFrame:
    """Build line facts for purchases and deposits. Purchases have a header-level payee; deposits have a payer per line."""
    is_purchase = F.col("entity") == "Purchase"
    party_ref, party_type = (
        F.when(is_purchase, F.col(field)).otherwise(F.col(f"line.deposit.{field}"))
        for field in ("party_ref", "party_type")
    )
    return _select_line_fact_columns(
        explode_document_lines(
            documents,
            CASH_ENTITIES,
            "description",
            "amount",
            "account_expense",
            "deposit",
        ),
        prefix_with_tenant("department_ref").alias("farm_id"),
        prefix_with_tenant("bank_account_ref").alias("bank_acc_id"),
        "acc_id",
        prefix_with_tenant("line.account_expense.class_ref").alias("class_id"),
        prefix_with_tenant("line.deposit.payment_method_ref").alias("payment_id"),
        *split_party_id(prefix_with_tenant(party_ref), party_type),
        "payment_type",
        "credit",
        "line.description",
        "line.amount",
        "total_amt",
    )


def journal_lines(documents: DataFrame) -> DataFrame:
    """Build line facts for journal entry debits and credits; ``posting_type`` does not affect the amount's sign."""
    return _select_line_fact_columns(
        explode_document_lines(
            documents, JOURNAL_ENTITIES, "description", "amount", "journal"
        ),
        prefix_with_tenant("line.journal.department_ref").alias("farm_id"),
        "line.journal.posting_type",
        "acc_id",
        prefix_with_tenant("line.journal.class_ref").alias("class_id"),
        *split_party_id(
            prefix_with_tenant("line.journal.party_ref"), "line.journal.party_type"
        ),
        "adjustment",
        "line.description",
        "line.amount",
    )


def line_links(documents: DataFrame, item_accounts: DataFrame) -> DataFrame:
    """Map payments and other linked transactions to accounts, with one row per line and linked transaction."""
    linked_documents = documents.filter(F.array_size("linked_txn") > 0)
    return (
        add_item_accounts(
            explode_document_lines(linked_documents, LINKED_ENTITIES), item_accounts
        )
        .select("*", F.posexplode("linked_txn").alias("link_index", "link"))
        .filter("link.txn_id IS NOT NULL")
        .select(
            "doc_seq",
            "line_pos",
            (F.col("link_index") + 1).alias("link_pos"),
            "tenant",
            "entity",
            "txn_id",
            prefix_with_tenant("link.txn_id").alias("linked_id"),
            F.col("link.txn_type").alias("linked_type"),
            "acc_id",
        )
    )
