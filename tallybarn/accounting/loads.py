"""Load audits: landed row counts, missing data, and late edits that a light load does not pick up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting.accounts import LIST_DIMENSIONS
from tallybarn.accounting.aging import AGING_REPORTS
from tallybarn.accounting.documents import (
    CASH_ENTITIES,
    DOCUMENT_ENTITIES,
    PAYABLE_ENTITIES,
    SALES_ENTITIES,
    get_latest_documents,
    filter_posting_lines,
)
from tallybarn.accounting.ledgers import LEDGERS, in_light_load
from tallybarn.functions.dates import utc_date
from tallybarn.functions.json import is_valid_json
from tallybarn.functions.keys import PARTY_TYPES
from tallybarn.functions.money import CONVERTED_TOTAL_TYPE, null_to_zero, rate
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.merge import stack
from tallybarn.settings import Settings
from tallybarn.sources.pages import LISTED_ENTITIES, parse_page_records
from tallybarn.sources.reports import (
    FILE_COLUMNS,
    read_with_depth_fallback,
    extract_report_leaves,
)

EXPECTED_SOURCES = (
    *DOCUMENT_ENTITIES,
    "Account",
    *LIST_DIMENSIONS,
    *LISTED_ENTITIES,
    *LEDGERS,
    *AGING_REPORTS,
)
# Discriminator column and its expected values, for tables that hold several source types.
TABLE_SOURCE_TYPES = {
    "dim_class_farm_term": ("dimension", tuple(LIST_DIMENSIONS.values())),
    "fact_sales_lines": ("entity", SALES_ENTITIES),
    "fact_payable_lines": ("entity", PAYABLE_ENTITIES),
    "fact_cash_lines": ("entity", CASH_ENTITIES),
    "aging_snapshots": ("report", AGING_REPORTS),
}
# Foreign key fields in document headers and lines, by the master entity they reference.
HEADER_REFERENCES = {
    "Account": ("ap_account_ref", "bank_account_ref"),
    "Class": ("class_ref",),
    "Customer": ("customer_ref",),
    "Department": ("department_ref",),
    "Term": ("sales_term_ref",),
    "Vendor": ("vendor_ref",),
}
LINE_REFERENCES = {
    "Account": (
        "account_expense.account_ref",
        "journal.account_ref",
        "deposit.account_ref",
    ),
    "Class": ("sales_item.class_ref", "account_expense.class_ref", "journal.class_ref"),
    "Customer": ("account_expense.customer_ref",),
    "Department": ("journal.department_ref",),
    "Item": ("sales_item.item_ref", "item_expense.item_ref"),
}
# Line details with a polymorphic ``party_ref`` whose entity is given by ``party_type``, as in a purchase header.
PARTY_DETAIL_FIELDS = ("journal", "deposit")


def audit_landing(
    tenants: DataFrame,
    documents: DataFrame,
    setup_lists: DataFrame,
    pages: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    """Count landed rows, unreadable bodies and records for every expected tenant and source."""

    def to_audit_rows(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "tenant", "entity AS source_name", "true AS readable", "1 AS records"
        )

    def count_leaves(files: DataFrame) -> DataFrame:
        def summarize_leaves(leaves: Column) -> Column:
            return F.struct(
                F.array_size(leaves).alias("leaves"),
                F.get(leaves, 0)["unread"].alias("unread"),
            )

        return files.select(
            *FILE_COLUMNS,
            F.inline(
                F.transform(F.array(extract_report_leaves("body")), summarize_leaves)
            ),
        )

    entity_pages = pages.filter(F.col("entity").isin(*LISTED_ENTITIES)).withColumn(
        "readable", is_valid_json("body")
    )
    leaf_counts = read_with_depth_fallback(
        reports.filter(F.col("report").isin(*LEDGERS, *AGING_REPORTS)), count_leaves
    )
    landed = stack(
        [
            to_audit_rows(documents.filter(F.col("entity").isin(*DOCUMENT_ENTITIES))),
            to_audit_rows(
                setup_lists.filter(F.col("entity").isin("Account", *LIST_DIMENSIONS))
            ),
            entity_pages.selectExpr(
                "tenant",
                "entity AS source_name",
                "readable",
                "if(readable, json_array_length(body), 0) AS records",
            ),
            leaf_counts.withColumn("readable", F.isnull("unread")).selectExpr(
                "tenant",
                "report AS source_name",
                "readable",
                "if(readable, leaves, 0) AS records",
            ),
        ]
    )
    counts = landed.groupBy("tenant", "source_name").agg(
        F.count("*").alias("landed"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.sum("records").alias("records"),
    )
    expected_sources = tenants.withColumn(
        "source_name", F.explode(F.lit(list(EXPECTED_SOURCES)))
    )
    audit = join_dimension(expected_sources, counts, ["tenant", "source_name"]).fillna(
        0
    )
    return audit.withColumn("is_missing", F.col("records") == 0)


def _get_source_types(table: str) -> tuple[str, Sequence[str]]:
    return TABLE_SOURCE_TYPES.get(table, ("table_name", (table,)))


def summarize_written_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and sum ``amount_cad``, where that column exists, per table, source type and tenant."""

    def select_summary_columns(name: str, df: DataFrame) -> DataFrame:
        type_column, _ = _get_source_types(name)
        amount_expr = (
            "amount_cad"
            if "amount_cad" in df.columns
            else f"cast(NULL AS {CONVERTED_TOTAL_TYPE}) AS amount_cad"
        )
        return df.withColumn("table_name", F.lit(name)).selectExpr(
            "table_name", f"{type_column} AS kind", "tenant", amount_expr
        )

    return (
        stack(select_summary_columns(name, df) for name, df in tables.items())
        .groupBy("table_name", "kind", "tenant")
        .agg(F.count("*").alias("row_count"), F.sum("amount_cad").alias("amount_cad"))
    )


def missing_entities(
    tenants: DataFrame, write_summary: DataFrame, tables: Sequence[str]
) -> DataFrame:
    """Return the source types for which a tenant has no rows in the given tables."""
    table_sources = [
        F.struct(F.lit(table).alias("table_name"), F.lit(source_type).alias("kind"))
        for table in tables
        for source_type in _get_source_types(table)[1]
    ]
    expected_sources = tenants.select("tenant", F.inline(F.array(*table_sources)))
    return join_dimension(
        expected_sources, write_summary, ["table_name", "kind", "tenant"], "left_anti"
    )


def aggregate_tenant_totals(write_summary: DataFrame, fx_rate: Decimal) -> DataFrame:
    """Aggregate :func:`summarize_written_rows` output per table and tenant, adding the load's exchange rate."""
    return write_summary.groupBy("table_name", "tenant").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("amount_cad").cast(CONVERTED_TOTAL_TYPE).alias("amount_cad"),
        rate(fx_rate).alias("fx_rate"),
    )


def _extract_record_ids(pages: DataFrame, entities: Sequence[str]) -> DataFrame:
    return stack(
        parse_page_records(pages, entity).selectExpr(
            "entity",
            "tenant",
            "pulled_on",
            f"record.{'Id' if entity in LISTED_ENTITIES else 'id'} AS record_id",
        )
        for entity in entities
    )


def _extract_timesheet_references(
    timesheets: DataFrame, *extra_columns: str
) -> DataFrame:
    unpivot_expr = (
        "stack(2, 'users', user_id, 'jobcodes', jobcode_id) AS (entity, record_id)"
    )
    return timesheets.selectExpr("tenant", *extra_columns, unpivot_expr)


def find_orphan_references(
    documents: DataFrame,
    timesheet_entries: DataFrame,
    pages: DataFrame,
    setup_lists: DataFrame,
) -> DataFrame:
    """Return ids referenced by current documents and timesheet entries that match no landed master record.

    A party that is not a vendor, customer or employee cannot be resolved and is reported as untyped.
    """

    def build_reference(entity: Column | str, record_id: Column) -> Column:
        return F.struct(F.lit(entity).alias("entity"), record_id.alias("record_id"))

    def build_party_reference(party_type: Column, record_id: Column) -> Column:
        normalized_type = F.lower(party_type)
        return build_reference(
            F.when(
                normalized_type.isin(*PARTY_TYPES), F.initcap(normalized_type)
            ).otherwise("Untyped party"),
            record_id,
        )

    def extract_line_references(entity: str, field: str) -> Column:
        ids = F.array_compact(
            filter_posting_lines(reference=F.col(f"doc_lines.{field}"))["reference"]
        )
        return F.transform(ids, lambda record_id: build_reference(entity, record_id))

    def extract_line_parties(detail: str) -> Column:
        lines = filter_posting_lines(f"{detail}.party_type", f"{detail}.party_ref")
        return F.transform(
            lines,
            lambda line: build_party_reference(line["party_type"], line["party_ref"]),
        )

    references = F.concat(
        F.array(
            *[
                build_reference(entity, F.col(field))
                for entity, fields in HEADER_REFERENCES.items()
                for field in fields
            ]
        ),
        F.array(build_party_reference(F.col("party_type"), F.col("party_ref"))),
        *[
            extract_line_references(entity, field)
            for entity, fields in LINE_REFERENCES.items()
            for field in fields
        ],
        *map(extract_line_parties, PARTY_DETAIL_FIELDS),
    )
    non_null_references = F.filter(references, lambda ref: ref["record_id"].isNotNull())
    latest_documents = get_latest_documents(
        documents, "txn_date", non_null_references.alias("references")
    )
    fact_references = stack(
        [
            latest_documents.selectExpr(
                "tenant", "txn_date AS used_on", "inline(references)"
            ),
            _extract_timesheet_references(timesheet_entries, "work_date AS used_on"),
        ]
    )
    join_keys = ["tenant", "entity", "record_id"]
    referenced_ids = (
        fact_references.filter("record_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("uses"),
            F.min("used_on").alias("first_used"),
            F.max("used_on").alias("last_used"),
        )
    )
    setup_list_ids = setup_lists.selectExpr("tenant", "entity", "list_id AS record_id")
    master_ids = stack(
        [
            setup_list_ids,
            _extract_record_ids(pages, [*LISTED_ENTITIES, "users", "jobcodes"]),
        ]
    )
    return join_dimension(referenced_ids, master_ids, join_keys, "left_anti")


def measure_lookup_fanout(
    pages: DataFrame, documents: DataFrame, timesheet_pulls: DataFrame
) -> DataFrame:
    """Find master records duplicated within a pull and count the extra rows a join without deduplication would add."""
    duplicates = (
        _extract_record_ids(pages, ["Item", "users", "jobcodes"])
        .groupBy("entity", "tenant", "pulled_on", "record_id")
        .agg(F.count("*").alias("records"))
        .filter("records > 1")
    )
    item_refs = F.arrays_zip(
        F.col("doc_lines.sales_item.item_ref").alias("sold"),
        F.col("doc_lines.item_expense.item_ref").alias("bought"),
    )
    fact_references = stack(
        [
            documents.select("tenant", F.inline(item_refs)).selectExpr(
                "tenant",
                "'Item' AS entity",
                "explode(array(sold, nullif(bought, sold))) AS record_id",
            ),
            _extract_timesheet_references(timesheet_pulls),
        ]
    )
    reference_counts = fact_references.groupBy("entity", "tenant", "record_id").agg(
        F.count("*").alias("fact_rows")
    )
    return join_dimension(
        duplicates, reference_counts, ["entity", "tenant", "record_id"], "inner"
    ).selectExpr(
        "entity",
        "tenant",
        "pulled_on",
        "record_id",
        "records",
        "fact_rows",
        "fact_rows * (records - 1) AS extra_rows",
    )


def build_quarter_slices(
    tenants: DataFrame, documents: DataFrame, settings: Settings
) -> DataFrame:
    """Build each tenant's quarterly report slices, with a count of edits made too late for a light load.

    A light load stops reading Q1 to Q3 at the end of their calendar year, and Q4 one year later.
    """
    slice_start = F.trunc("txn_date", "quarter")
    cutoff_year = F.year("txn_date") + (F.quarter("txn_date") == 4).cast("int")
    counts = (
        get_latest_documents(documents, "txn_date")
        .groupBy("tenant", slice_start.alias("slice_start"))
        .agg(
            F.count("*").alias("doc_count"),
            F.count_if(F.year(utc_date("updated_at")) > cutoff_year).alias(
                "missed_edits"
            ),
        )
    )
    first_quarter, last_quarter = (
        F.trunc(F.lit(day), "quarter")
        for day in (settings.history_start, settings.as_of)
    )
    slices = tenants.withColumn(
        "slice_start",
        F.explode(F.sequence(first_quarter, last_quarter, F.expr("INTERVAL 3 MONTHS"))),
    )
    return join_dimension(slices, counts, ["tenant", "slice_start"]).select(
        "tenant",
        "slice_start",
        F.last_day(F.add_months("slice_start", 2)).alias("slice_end"),
        (F.col("slice_start") >= settings.light_pull_start).alias("in_light_pull"),
        in_light_load("slice_start", settings.as_of).alias("in_light_load"),
        null_to_zero("doc_count").alias("doc_count"),
        null_to_zero("missed_edits").alias("missed_edits"),
    )
