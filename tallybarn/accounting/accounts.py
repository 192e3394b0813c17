"""Build group-wide account, class, farm and payment term dimensions from each tenant's setup lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting.hierarchy import REPORTING_LEVELS
from tallybarn.functions.dates import audit_dates
from tallybarn.functions.keys import account_number, prefix_with_tenant
from tallybarn.operators.dedupe import keep_first
from tallybarn.operators.joins import join_dimension

BANK_TYPE = "Bank"
# Account types for which an increase reduces profit.
EXPENSE_TYPES = ("Expense", "Cost of Goods Sold", "Other Expense")
# Maps each non-account setup list entity to its dimension name.
LIST_DIMENSIONS = {"Class": "Class", "Department": "Farm", "Term": "Term"}


def build_chart_of_accounts(setup_lists: DataFrame) -> DataFrame:
    """Return all tenants' accounts with tenant-prefixed keys, including inactive and unnumbered accounts."""
    acc_num = account_number("acct_num")
    return setup_lists.filter("entity = 'Account'").select(
        "record_no",
        "tenant",
        prefix_with_tenant("list_id").alias("acc_id"),
        acc_num.alias("acc_num"),
        F.col("short_name").alias("acc_name"),
        "full_name",
        F.concat(acc_num, F.lit(" "), "short_name").alias("display_name"),
        "classification",
        "account_type",
        F.col("account_sub_type").alias("detail_type"),
        "is_sub",
        "active",
        F.col("currency_ref").alias("currency_id"),
        prefix_with_tenant("parent_ref").alias("parent_acc_id"),
        *audit_dates("create_time", "last_updated_time"),
    )


def add_reporting_levels(chart: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Left join the hierarchy's reporting levels on account number; unmatched accounts get null levels."""
    *attribute_cols, created_col, updated_col = chart.columns
    return join_dimension(
        chart, hierarchy.select("acc_num", *REPORTING_LEVELS), ["acc_num"]
    ).select(*attribute_cols, *REPORTING_LEVELS, created_col, updated_col)


def classes_farms_terms(setup_lists: DataFrame) -> DataFrame:
    """Return all tenants' classes, farms and terms in a common schema, with ``dimension`` as the discriminator."""
    members = setup_lists.filter(F.col("entity").isin(*LIST_DIMENSIONS)).select(
        "record_no",
        F.col("entity").alias("dimension"),
        "tenant",
        prefix_with_tenant("list_id").alias("member_id"),
        F.col("short_name").alias("member_name"),
        "full_name",
        F.when(F.col("entity") == "Class", prefix_with_tenant("parent_ref")).alias(
            "parent_id"
        ),
        "is_sub",
        "active",
        "due_days",
        *audit_dates("create_time", "last_updated_time"),
    )
    return members.replace(LIST_DIMENSIONS, subset="dimension")


def deduplicate_by_account_id(
    accounts: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Return each ``acc_id`` with the attributes of its first record, so that joins cannot fan out postings."""
    projected = accounts.select("acc_id", "record_no", *attributes)
    return keep_first(projected, ["acc_id"], ["record_no"]).drop("record_no")


def flag_accounts(df: DataFrame, accounts: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column named ``flag_col`` indicating whether the row's ``acc_id`` is in ``accounts``."""
    flagged_ids = accounts.select("acc_id").distinct().withColumn(flag_col, F.lit(True))
    input_cols = [f"`{name}`" for name in df.columns]
    return join_dimension(df, flagged_ids, ["acc_id"]).selectExpr(
        *input_cols, f"{flag_col} IS NOT NULL AS {flag_col}"
    )


def filter_bank_accounts(accounts: DataFrame) -> DataFrame:
    """Return only the bank accounts."""
    return accounts.filter(F.col("account_type") == BANK_TYPE)


def expense_accounts(accounts: DataFrame) -> DataFrame:
    """Return only the expense accounts, including cost of goods sold."""
    return accounts.filter(F.col("account_type").isin(*EXPENSE_TYPES))
