"""Parse landed master data pages: JSON arrays from accounting, id-keyed objects from time tracking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.functions.json import parse_json
from tallybarn.operators.pushdown import block_filter_pushdown

_REF_TYPE = "struct<value: string>"
_MASTER_FIELDS = "Id: string, Active: boolean, MetaData: struct<CreateTime: string, LastUpdatedTime: string>"
_PARTY_FIELDS = f"""{_MASTER_FIELDS}, DisplayName: string, Balance: decimal(18,2), CurrencyRef: {_REF_TYPE},
    BillAddr: struct<Id: string, Line1: string, City: string, CountrySubDivisionCode: string,
                     PostalCode: string>,
    PrimaryEmailAddr: struct<Address: string>, PrimaryPhone: struct<FreeFormNumber: string>"""

# Record schemas for entities whose pages are JSON arrays.
LISTED_ENTITIES = {
    "Customer": f"""{_PARTY_FIELDS}, FullyQualifiedName: string, SalesTermRef: {_REF_TYPE},
        Mobile: struct<FreeFormNumber: string>""",
    "Vendor": f"{_PARTY_FIELDS}, Vendor1099: boolean",
    "Item": f"""{_MASTER_FIELDS}, Name: string, Description: string, FullyQualifiedName: string, Taxable: boolean,
        Type: string, SubItem: boolean, ParentRef: {_REF_TYPE}, Level: int, IncomeAccountRef: {_REF_TYPE},
        ExpenseAccountRef: {_REF_TYPE}""",
    "Employee": f"{_MASTER_FIELDS}, DisplayName: string",
}

# Record schemas for entities whose pages are JSON objects keyed by id.
KEYED_ENTITIES = {
    "users": """id: string, first_name: string, last_name: string, group_id: string, active: boolean,
        employee_number: bigint, username: string, created: string, last_active: string,
        last_modified: string""",
    "jobcodes": "id: string, name: string, active: boolean, type: string",
    "groups": "id: string, name: string, active: boolean, manager_ids: array<string>",
}

PAGE_COLUMNS = ("page_id", "tenant", "entity", "pulled_on")
# Sorts records with the same id from oldest to latest.
RECORD_ORDER = ("pulled_on", "page_id", "record_pos")


def parsed_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Parse the entity's pages into ``records``, keeping ``body`` only where parsing fails.

    The functions below also accept parsed pages, so a job can persist the result to parse each body only once.
    """
    if "records" in pages.columns:
        return pages
    parsed = pages.filter(F.col("entity") == entity).withColumn(
        "records", _parse_records(entity)
    )
    return parsed.withColumn("body", F.when(F.isnull("records"), F.col("body")))


def parse_page_records(pages: DataFrame, entity: str) -> DataFrame:
    """Explode the entity's pages into one row per record: page columns, 1-based ``record_pos`` and ``record``.

    Id-keyed entities also get a ``record_key``. A body that is invalid JSON or does not match the entity's
    schema produces no rows.
    """
    records = F.col("records") if "records" in pages.columns else _parse_records(entity)
    aliases = (
        ("record_pos", "record_key", "record")
        if entity in KEYED_ENTITIES
        else ("record_pos", "record")
    )
    exploded = pages.filter(F.col("entity") == entity).select(
        *PAGE_COLUMNS, F.posexplode(records).alias(*aliases)
    )
    return exploded.withColumn("record_pos", F.col("record_pos") + 1)


def find_unreadable_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Return the entity's pages that :func:`parse_page_records` cannot parse, with their raw ``body``."""
    parsed = parsed_pages(pages, entity).select(*PAGE_COLUMNS, "body")
    return block_filter_pushdown(parsed, ["body"]).filter("body IS NOT NULL")


def get_latest_pull(pages: DataFrame, entity: str) -> DataFrame:
    """Return the entity's latest ``pulled_on`` for each ``tenant``."""
    return (
        pages.filter(F.col("entity") == entity)
        .groupBy("tenant")
        .agg(F.max("pulled_on").alias("pulled_on"))
    )


def _parse_records(entity: str) -> Column:
    if entity in KEYED_ENTITIES:
        return parse_json("body", f"map<string, struct<{KEYED_ENTITIES[entity]}>>")
    return parse_json("body", f"array<struct<{LISTED_ENTITIES[entity]}>>")
