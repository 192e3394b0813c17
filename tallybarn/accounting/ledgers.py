"""Build the profit-and-loss (PL) and general (GL) ledgers from reports, with signed and CAD amounts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting import tenants
from tallybarn.accounting.accounts import expense_accounts, flag_accounts
from tallybarn.functions import ColumnOrName, column
from tallybarn.functions.dates import iso_date
from tallybarn.functions.keys import prefix_with_tenant
from tallybarn.functions.money import (
    CONVERTED_TYPE,
    MONEY_TYPE,
    negate_if,
    null_to_zero,
    rate,
    rate_to_sql,
    to_cad,
)
from tallybarn.functions.text import blank_to_null
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.merge import stack
from tallybarn.operators.rules import Rules
from tallybarn.sources.reports import (
    FILE_COLUMNS,
    read_with_depth_fallback,
    cell_id,
    cell_positions,
    cell_text,
    with_named_cells,
    extract_report_leaves,
)

# Cell order of a posting for each report and layout. The first layout is the default.
LAYOUTS = {
    "PL": {
        "full": (
            "txn_date",
            "txn_type",
            "doc_number",
            "party_name",
            "location_name",
            "class_name",
            "memo",
            "split_acc",
            "amount",
            "balance",
        ),
        "no_location": (
            "txn_date",
            "txn_type",
            "doc_number",
            "party_name",
            "class_name",
            "memo",
            "split_acc",
            "amount",
            "balance",
        ),
        "no_location_class": (
            "txn_date",
            "txn_type",
            "doc_number",
            "party_name",
            "memo",
            "split_acc",
            "amount",
            "balance",
        ),
    },
    "GL": {
        "full": (
            "txn_date",
            "txn_type",
            "doc_number",
            "is_adjust",
            "party_name",
            "memo",
            "split_acc",
            "amount",
            "balance",
        ),
    },
}
LEDGERS = tuple(LAYOUTS)
# Maps a cell name to the output column for that cell's id.
CELL_IDS = {
    "txn_type": "txn_id",
    "party_name": "party_id",
    "location_name": "farm_id",
    "class_name": "class_id",
    "split_acc": "split_acc_id",
}
# General ledger spellings of the transaction type that documents call BillPaymentCheck.
BILL_PAYMENT_ALIASES = ("Bill Payment (Cheque)", "Bill Payment (Check)")
OPENING_BALANCE = "Beginning Balance"
ACCOUNT_NUMBER_LENGTH = 6
_FILE_METADATA_COLUMNS = ("report", "report_date", "unread")


def report_rows(files: DataFrame, ledger: str, rules: Rules) -> DataFrame:
    """Parse the ledger's reports into one typed row per ``Data`` node, with any validation error in ``problem``.

    Opening balances are not postings and are excluded. A file with invalid JSON yields one row with its
    body in ``unread``. The rows are computed once, so postings and findings come from the same parse.
    """
    return read_with_depth_fallback(
        files, lambda df: parse_leaf_rows(df, ledger, rules)
    )


def parse_leaf_rows(files: DataFrame, ledger: str, rules: Rules) -> DataFrame:
    """Build the query plan for :func:`report_rows`, subject to the nesting limit of Spark's JSON parser."""
    positions = cell_positions(tenants.get_report_layout(rules), LAYOUTS[ledger])
    leaves = (
        files.filter(F.col("report") == ledger)
        .withColumns({"country": tenants.country(rules), "positions": positions})
        .select(
            "*", F.posexplode(extract_report_leaves("body")).alias("leaf_index", "leaf")
        )
        .selectExpr(
            *FILE_COLUMNS, "leaf_index + 1 AS leaf_no", "country", "positions", "leaf.*"
        )
    )
    cell_names = LAYOUTS[ledger]["full"]
    fields = {}
    for name in cell_names[: cell_names.index("amount")]:
        fields[name] = cell_text(name)
        if name in CELL_IDS:
            fields[CELL_IDS[name]] = prefix_with_tenant(cell_id(name))
    fields |= {
        "txn_date": iso_date("txn_date_cell.value"),
        "doc_number": F.concat("tenant", F.lit("-"), fields["doc_number"]),
        "acc_id": prefix_with_tenant("header_id"),
        "acc_num": prefix_with_tenant(
            blank_to_null(F.substring("label", 1, ACCOUNT_NUMBER_LENGTH))
        ),
        "acc_name": blank_to_null(F.substr("label", F.lit(ACCOUNT_NUMBER_LENGTH + 1))),
        "amount": cell_text("amount").try_cast(MONEY_TYPE),
        "balance": cell_text("balance").try_cast(MONEY_TYPE),
    }
    validation_error = F.when(
        fields["txn_date"].isNull(),
        F.concat_ws(": ", F.lit("invalid date"), cell_text("txn_date")),
    ).when(
        fields["amount"].isNull(),
        F.concat(F.lit("invalid amount: "), cell_text("amount")),
    )
    parsed_rows = (
        with_named_cells(leaves, cell_names)
        .filter(~F.col("txn_date_cell.value").eqNullSafe(OPENING_BALANCE))
        .select(
            "file_id",
            "leaf_no",
            "tenant",
            "country",
            *[value.alias(name) for name, value in fields.items()],
            validation_error.alias("problem"),
            *_FILE_METADATA_COLUMNS,
        )
    )
    if ledger == "GL":
        return parsed_rows.replace(
            list(BILL_PAYMENT_ALIASES), "BillPaymentCheck", "txn_type"
        )
    return parsed_rows


def postings(parsed_rows: DataFrame, chart: DataFrame, fx_rate: Decimal) -> DataFrame:
    """Return the valid report rows as a ledger with signed amounts in Canadian dollars."""
    return revalue(
        parsed_rows.filter("problem IS NULL").drop("problem", *_FILE_METADATA_COLUMNS),
        chart,
        fx_rate,
    )


def find_malformed_postings(parsed_rows: DataFrame) -> DataFrame:
    """Return the report rows that :func:`postings` rejects, excluding unreadable files."""
    return parsed_rows.filter("problem IS NOT NULL AND unread IS NULL").drop(
        *_FILE_METADATA_COLUMNS
    )


def count_postings_per_file(
    files: DataFrame, ledger: str, parsed_rows: DataFrame
) -> DataFrame:
    """Count the valid postings and malformed rows in each of the ledger's files."""
    counts = (
        parsed_rows.filter("unread IS NULL")
        .groupBy("file_id")
        .agg(
            F.count_if(F.isnull("problem")).alias("postings"),
            F.count("problem").alias("malformed"),
        )
    )
    ledger_files = files.filter(F.col("report") == ledger).select(
        "file_id", "tenant", "report_date"
    )
    return join_dimension(ledger_files, counts, ["file_id"]).fillna(0)


def add_signed_amount(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Add ``amount_adj``: the amount, negated for expense accounts."""
    flagged = flag_accounts(ledger, expense_accounts(chart), "is_expense")
    return flagged.withColumn(
        "amount_adj", negate_if(null_to_zero("amount"), F.col("is_expense"))
    ).drop("is_expense")


def revalue(ledger: DataFrame, chart: DataFrame, fx_rate: Decimal) -> DataFrame:
    """Add ``amount_adj`` (see :func:`add_signed_amount`), ``amount_cad`` and the ``fx_rate`` used.

    A single spot rate applies to all dates, so exchange rate movements do not distort year-over-year comparisons.
    """
    fx_columns = {
        "amount_cad": to_cad("amount_adj", tenants.is_usd_tenant(), rate(fx_rate)),
        "fx_rate": rate(fx_rate),
    }
    return add_signed_amount(ledger, chart).withColumns(fx_columns)


def build_conversion_sql(amount_expr: str, fx_rate: Decimal) -> str:
    """Return the currency conversion of :func:`revalue` as SQL, for views over tables stored unconverted."""
    return f"CAST(IF(country = '{tenants.USD_COUNTRY}', {amount_expr} * {rate_to_sql(fx_rate)}, {amount_expr}) AS {CONVERTED_TYPE})"


def compute_revaluation(
    stored_postings: DataFrame, chart: DataFrame, fx_rate: Decimal
) -> DataFrame:
    """Revalue stored postings at a new rate, with ``fx_change`` as the difference from their value at load time."""
    revalued = revalue(
        stored_postings.withColumnRenamed("fx_rate", "loaded_rate"), chart, fx_rate
    )
    fx_change = F.col("amount_cad") - to_cad(
        "amount_adj", tenants.is_usd_tenant(), "loaded_rate"
    )
    return revalued.select(
        "row_id",
        "ledger",
        "tenant",
        "country",
        "txn_date",
        "acc_id",
        "amount",
        "amount_adj",
        "amount_cad",
        "fx_rate",
        fx_change.cast(CONVERTED_TYPE).alias("fx_change"),
    )


def in_light_load(quarter_start: ColumnOrName, as_of: date) -> Column:
    """Return whether a daily load covers the quarter: any in the ``as_of`` calendar year, or the previous Q4."""
    quarter_start = column(quarter_start)
    is_current_year = quarter_start.between(
        date(as_of.year, 1, 1), date(as_of.year, 12, 31)
    )
    return is_current_year | (quarter_start == date(as_of.year - 1, 10, 1))


def stored_to_merged_schema(stored_postings: DataFrame) -> DataFrame:
    """Rekey landed postings to the merged ledger's key: ``origin``, ``source_id`` and ``leaf_no``."""
    non_key_columns = [
        f"`{name}`" for name in stored_postings.columns if name != "row_id"
    ]
    return stored_postings.selectExpr(
        "'stored' AS origin", "row_id AS source_id", "0 AS leaf_no", *non_key_columns
    )


def batch_to_merged_schema(batch_postings: DataFrame, ledger: str) -> DataFrame:
    """Rekey postings parsed from reports to the merged ledger's key."""
    rekeyed = batch_postings.withColumnRenamed("file_id", "source_id")
    return rekeyed.withColumns({"origin": F.lit("batch"), "ledger": F.lit(ledger)})


def merged_to_landed_schema(merged: DataFrame) -> DataFrame:
    """Convert the merged ledger to the landed ledger's schema.

    ``row_id`` becomes a string: the original id for stored postings, or the file id and leaf number, like ``1712:3``.
    """
    row_id = F.concat_ws(
        ":", "source_id", F.when(F.col("origin") == "batch", F.col("leaf_no"))
    )
    return merged.select(row_id.alias("row_id"), "*").drop(
        "origin", "source_id", "leaf_no", "amount_adj", "amount_cad"
    )


def union_ledgers(postings_by_ledger: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ledgers built from reports, rekeyed to the merged ledger's key."""
    return stack(
        batch_to_merged_schema(df, name) for name, df in postings_by_ledger.items()
    )
