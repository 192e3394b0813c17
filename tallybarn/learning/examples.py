"""Build classifier examples from bookkeeping data and format the predictions as suggestions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting.documents import (
    is_real_line,
    project_line_fields,
    get_latest_documents,
    filter_by_entity,
)
from tallybarn.finance.allocation import COW_CALF, FEEDLOT, parse_class_label
from tallybarn.functions.keys import prefix_with_tenant
from tallybarn.learning.bayes import features, bucketize_amount
from tallybarn.operators.joins import join_dimension


def build_expense_examples(documents: DataFrame) -> DataFrame:
    """Build examples from account-based lines of the latest bills and purchases, labelled by account, scoped by tenant."""
    party = F.coalesce("vendor_ref", "party_ref").alias("party")
    lines = project_line_fields(
        "description", "amount", "account_expense.account_ref"
    ).alias("lines")
    return (
        get_latest_documents(
            filter_by_entity(documents, ["Bill", "Purchase"]), "txn_date", party, lines
        )
        .select("*", F.posexplode("lines").alias("line_index", "line"))
        .filter(is_real_line(F.col("line")) & F.isnotnull("line.account_ref"))
        .select(
            "doc_seq",
            (F.col("line_index") + 1).alias("line_pos"),
            "txn_date",
            F.col("tenant").alias("scope"),
            prefix_with_tenant("line.account_ref").alias("label"),
            features(
                "line.description", party="party", size=bucketize_amount("line.amount")
            ).alias("features"),
        )
    )


def format_account_suggestions(predictions: DataFrame) -> DataFrame:
    """Return scored expense lines with their booked and suggested accounts."""
    return predictions.selectExpr(
        "doc_seq",
        "line_pos",
        "scope AS tenant",
        "label AS acc_id",
        "predicted AS predicted_acc_id",
        "coalesce(confidence, 0) AS confidence",
    )


def build_cattle_examples(
    ledger: DataFrame, sites: DataFrame, cutoff: date
) -> DataFrame:
    """Build examples from postings at mixed cattle sites, labelled with the business their class names, if any.

    ``data_split`` is ``train`` before the cutoff, ``test`` on or after it, and ``unlabelled`` for a null label.
    The class is not used as a feature because it is missing on the postings that need a prediction.
    """
    data_split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.col("txn_date") < cutoff, "train")
        .otherwise("test")
    )
    return (
        join_dimension(
            ledger,
            sites.selectExpr("site AS location_name"),
            ["location_name"],
            "left_semi",
        )
        .withColumn("label", parse_class_label())
        .select(
            "row_id",
            "location_name",
            "label",
            data_split.alias("data_split"),
            F.lit("cattle").alias("scope"),
            features("memo", site="location_name").alias("features"),
        )
    )


def format_business_suggestions(predictions: DataFrame) -> DataFrame:
    """Return scored cattle postings with their feedlot probability, which is 0.5 without training data."""
    confidence = F.coalesce("confidence", F.lit(0.5))
    probability = F.when(F.col("predicted") == FEEDLOT, confidence).otherwise(
        1 - confidence
    )
    return predictions.select(
        "row_id",
        "location_name",
        "label",
        "data_split",
        probability.alias("feedlot_probability"),
        F.when(probability >= 0.5, FEEDLOT).otherwise(COW_CALF).alias("predicted"),
    )
