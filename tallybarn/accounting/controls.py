"""Bookkeeping controls: document validation, duplicate detection and ledger reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting.documents import (
    CASH_ENTITIES,
    PAYABLE_ENTITIES,
    get_latest_documents,
    filter_by_entity,
    count_posting_lines,
    sum_posting_lines,
)
from tallybarn.functions.keys import NUMBER_PLACEHOLDERS, prefix_with_tenant
from tallybarn.functions.money import (
    MONEY_TOTAL_TYPE,
    amounts_match,
    null_to_zero,
    total,
)
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import stack
from tallybarn.operators.ordered import with_previous_value

# Size of the ``doc_seq`` buckets used to order duplicate bills with the same date.
_SEQUENCE_BLOCK = 4096


def find_invalid_documents(documents: DataFrame) -> DataFrame:
    """Return the raw document versions that have no lines, do not match their total or are unbalanced journals.

    Keeps all input columns and adds ``finding``, ``expected`` (the total, or a journal's debits) and ``found``
    (the sum of the lines, or a journal's credits). A document without a total passes the total check.
    """
    is_journal = F.col("entity") == "JournalEntry"
    amount_cols = {
        "expected": F.when(is_journal, sum_posting_lines("Debit")).otherwise(
            F.col("total_amt")
        ),
        "found": F.when(is_journal, sum_posting_lines("Credit")).otherwise(
            sum_posting_lines()
        ),
    }
    mismatch_type = F.when(is_journal, "unbalanced").otherwise("total_differs")
    finding = F.when(count_posting_lines() == 0, "no_lines").when(
        ~amounts_match("expected", "found"), mismatch_type
    )
    return (
        documents.withColumns(amount_cols)
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )


def find_duplicate_bills(documents: DataFrame, max_days_apart: int = 30) -> DataFrame:
    """Return bills within ``max_days_apart`` days of an earlier one with the same vendor, total and normalized number."""
    number_key = F.upper(F.regexp_replace("doc_number", "[^A-Za-z0-9]", "")).alias(
        "number_key"
    )
    keys = ["tenant", "vendor_ref", "number_key", "total_amt"]
    bills = (
        get_latest_documents(
            filter_by_entity(documents, ["Bill"]),
            "vendor_ref",
            number_key,
            "txn_date",
            "total_amt",
        )
        .filter(
            ~F.col("number_key").isin(
                *[placeholder.upper() for placeholder in NUMBER_PLACEHOLDERS]
            )
        )
        .filter("vendor_ref IS NOT NULL AND total_amt IS NOT NULL")
        .withColumns(
            {
                "block": F.expr(f"doc_seq div {_SEQUENCE_BLOCK}"),
                "bill": F.struct("doc_id", "txn_date"),
            }
        )
    )
    bills = materialize(bills)
    candidates = materialize(
        join_dimension(
            bills, bills.groupBy(*keys).count().filter("count > 1"), keys, "inner"
        )
    )
    return (
        with_previous_value(
            candidates, keys, ["txn_date", "block", "doc_seq"], "bill", "earlier"
        )
        .selectExpr(
            "tenant",
            "doc_id",
            "earlier.doc_id AS earlier_doc_id",
            "vendor_ref",
            "number_key",
            "txn_date",
            "total_amt",
            "datediff(txn_date, earlier.txn_date) AS days_apart",
        )
        .filter(F.col("days_apart") <= max_days_apart)
    )


def reconcile_documents(documents: DataFrame, stored_ledger: DataFrame) -> DataFrame:
    """Reconcile each bill, credit, purchase and deposit with its payables or bank postings in the general ledger."""
    control_ref = F.when(
        F.col("entity").isin(*PAYABLE_ENTITIES), F.col("ap_account_ref")
    ).otherwise(F.col("bank_account_ref"))
    latest_documents = get_latest_documents(
        filter_by_entity(documents, (*PAYABLE_ENTITIES, *CASH_ENTITIES)),
        prefix_with_tenant(control_ref).alias("control_acc_id"),
        sum_posting_lines().alias("line_total"),
    ).withColumn("txn_id", prefix_with_tenant("doc_id"))
    ledger_totals = (
        stored_ledger.filter("ledger = 'GL'")
        .groupBy("txn_id", F.col("acc_id").alias("control_acc_id"))
        .agg(
            F.count("*").alias("postings"),
            total("amount", MONEY_TOTAL_TYPE).alias("ledger_total"),
        )
    )
    status = (
        F.when(F.isnull("postings"), "not_posted")
        .when(amounts_match(F.abs("line_total"), F.abs("ledger_total")), "matched")
        .otherwise("differs")
    )
    return join_dimension(
        latest_documents, ledger_totals, ["txn_id", "control_acc_id"]
    ).select(
        "tenant",
        "entity",
        "txn_id",
        "control_acc_id",
        "line_total",
        null_to_zero("postings").alias("postings"),
        null_to_zero("ledger_total").alias("ledger_total"),
        status.alias("status"),
    )


def find_restatements(
    stored_ledger: DataFrame, incoming_ledger: DataFrame
) -> DataFrame:
    """Return additions, removals and changes between the stored and incoming ledgers, per transaction and account.

    Only the quarters that the incoming ledger covers for a tenant are compared.
    """
    quarter = F.trunc("txn_date", "quarter").alias("quarter")
    covered_quarters = incoming_ledger.select("tenant", quarter)
    stored_in_scope = join_dimension(
        stored_ledger.select("*", quarter),
        covered_quarters,
        ["tenant", "quarter"],
        "left_semi",
    )
    keys = ["tenant", "txn_id", "acc_id"]
    combined = stack(
        df.select(*keys, "amount", F.lit(is_fresh).alias("is_fresh"))
        for df, is_fresh in ((stored_in_scope, False), (incoming_ledger, True))
    )
    is_fresh = F.col("is_fresh")
    comparison = (
        combined.filter("txn_id IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count_if(~is_fresh).alias("stored_rows"),
            F.count_if(is_fresh).alias("fresh_rows"),
            total(F.when(~is_fresh, F.col("amount")), MONEY_TOTAL_TYPE).alias(
                "stored_amount"
            ),
            total(F.when(is_fresh, F.col("amount")), MONEY_TOTAL_TYPE).alias(
                "fresh_amount"
            ),
        )
    )
    change_kind = (
        F.when(F.col("stored_rows") == 0, "added")
        .when(F.col("fresh_rows") == 0, "removed")
        .otherwise("changed")
    )
    return comparison.filter(
        "stored_rows <> fresh_rows OR stored_amount <> fresh_amount"
    ).select(
        *keys,
        change_kind.alias("change_kind"),
        "stored_rows",
        "fresh_rows",
        "stored_amount",
        "fresh_amount",
        F.expr("fresh_amount - stored_amount")
        .cast(MONEY_TOTAL_TYPE)
        .alias("difference"),
    )
