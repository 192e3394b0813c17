"""Settlement analysis for bills and invoices: grouping by shared payments and days-to-pay metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting.documents import (
    DOCUMENT_KEY,
    get_latest_documents,
    filter_by_entity,
)
from tallybarn.functions.keys import prefix_with_tenant
from tallybarn.functions.money import MONEY_TOTAL_TYPE, null_to_zero, total
from tallybarn.operators.components import connected_components
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize

SETTLED_ENTITIES = ("Bill", "Invoice")
PAYMENT_TYPES = ("Payment", "BillPaymentCheck")


def extract_payment_ids() -> Column:
    """Return the distinct ids of the payments linked to a document, without the tenant prefix."""
    payment_links = F.filter(
        "linked_txn", lambda link: link["txn_type"].isin(*PAYMENT_TYPES)
    )
    return F.array_distinct(F.array_compact(payment_links["txn_id"]))


def group_by_payments(documents: DataFrame) -> DataFrame:
    """Group bills and invoices into connected components of documents linked by shared payments.

    Each payment links its documents to the first one rather than pairwise, so the number of edges
    grows linearly with the number of documents it settles.
    """
    latest_documents = materialize(
        get_latest_documents(
            filter_by_entity(documents, SETTLED_ENTITIES),
            "total_amt",
            extract_payment_ids().alias("payments"),
        )
    )
    payment_links = latest_documents.select(
        "tenant", "doc_seq", F.explode("payments").alias("payment")
    )
    payments = payment_links.groupBy("tenant", "payment").agg(
        F.min("doc_seq").alias("first_seq")
    )
    edges = join_dimension(
        payment_links, payments, ["tenant", "payment"], "inner"
    ).selectExpr("doc_seq AS a", "first_seq AS b")
    components = connected_components(edges).withColumnRenamed("node", "doc_seq")
    # Attribute each payment to its first document so that it is counted only once in its group.
    payment_counts = payments.groupBy(F.col("first_seq").alias("doc_seq")).agg(
        F.count("*").alias("opened")
    )
    members = materialize(
        join_dimension(
            join_dimension(latest_documents, components, ["doc_seq"]),
            payment_counts,
            ["doc_seq"],
        ).select(
            *DOCUMENT_KEY,
            "doc_seq",
            "total_amt",
            "opened",
            F.coalesce("component", "doc_seq").alias("component"),
        )
    )
    group_totals = members.groupBy("component").agg(
        F.min("doc_seq").alias("group_seq"),
        F.count("*").alias("group_docs"),
        null_to_zero(F.sum("opened")).alias("group_payments"),
        total("total_amt", MONEY_TOTAL_TYPE).alias("group_total"),
    )
    return join_dimension(
        members.select(*DOCUMENT_KEY, "component"), group_totals, ["component"], "inner"
    ).drop("component")


def compute_days_to_pay(documents: DataFrame, stored_postings: DataFrame) -> DataFrame:
    """Aggregate the days from each bill or invoice to its last posted payment, per vendor and customer.

    ``weighted_days`` weights each document by its absolute total. ``late_documents`` counts those paid after
    their due date. Documents with no payment in the general ledger are excluded.
    """
    party_ref = F.when(F.col("entity") == "Bill", F.col("vendor_ref")).otherwise(
        F.col("customer_ref")
    )
    document_columns = ["txn_date", "due_date", "total_amt"]
    latest_documents = get_latest_documents(
        filter_by_entity(documents, SETTLED_ENTITIES),
        *document_columns,
        prefix_with_tenant(party_ref).alias("party_id"),
        extract_payment_ids().alias("paid"),
    )
    payment_links = latest_documents.withColumn("txn_id", F.explode("paid")).withColumn(
        "txn_id", prefix_with_tenant("txn_id")
    )
    payments = (
        stored_postings.filter(
            (F.col("ledger") == "GL") & F.col("txn_type").isin(*PAYMENT_TYPES)
        )
        .groupBy("txn_id")
        .agg(F.max("txn_date").alias("paid_on"))
    )
    days_to_pay = F.datediff("paid_on", "txn_date")
    weight = F.abs("total_amt")
    return (
        join_dimension(payment_links, payments, ["txn_id"], "inner")
        .groupBy("doc_seq", "tenant", "entity", "party_id", *document_columns)
        .agg(F.max("paid_on").alias("paid_on"))
        .groupBy("tenant", "entity", "party_id")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("paid_on") > F.col("due_date")).alias("late_documents"),
            total("total_amt", MONEY_TOTAL_TYPE).alias("amount"),
            F.avg(days_to_pay).alias("mean_days"),
            F.try_divide(
                F.sum(days_to_pay * weight).cast("double"), F.sum(weight).cast("double")
            ).alias("weighted_days"),
            F.max(days_to_pay).alias("longest_days"),
        )
    )
