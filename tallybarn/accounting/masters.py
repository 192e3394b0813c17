"""Build the item, customer and vendor dimensions from monthly master data pulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.functions.dates import audit_dates
from tallybarn.functions.keys import prefix_with_tenant
from tallybarn.functions.text import blank_to_null
from tallybarn.operators.dedupe import keep_last
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import keep_latest_version, stack
from tallybarn.sources.pages import RECORD_ORDER, parse_page_records

# Source field holding the member name, for each entity with SCD Type 2 history.
HISTORY_NAME_FIELDS = {
    "Customer": "DisplayName",
    "Vendor": "DisplayName",
    "Item": "Name",
}
_SOURCE_KEY = ("tenant", "entity")
HISTORY_PULL_KEY = (*_SOURCE_KEY, "pulled_on")
_MEMBER_KEY = (*_SOURCE_KEY, "member_id")
_TRACKED_COLUMNS = ("member_name", "active", "income_acc_id")


def _text_field(field: str) -> Column:
    return blank_to_null(f"record.{field}")


def _raw_field(field: str) -> Column:
    return F.col(f"record.{field}")


def _reference_field(field: str) -> Column:
    return prefix_with_tenant(_text_field(f"{field}.value"))


def _contact_fields() -> dict[str, Column]:
    return {
        "address_id": _text_field("BillAddr.Id"),
        "address_line": _text_field("BillAddr.Line1"),
        "city": _text_field("BillAddr.City"),
        "province": _text_field("BillAddr.CountrySubDivisionCode"),
        "postal_code": _text_field("BillAddr.PostalCode"),
        "email": _text_field("PrimaryEmailAddr.Address"),
        "phone": _text_field("PrimaryPhone.FreeFormNumber"),
    }


def _conform_records(
    pages: DataFrame, entity: str, fields: dict[str, Column]
) -> DataFrame:
    return parse_page_records(pages, entity).select(
        "page_id",
        "record_pos",
        "tenant",
        "pulled_on",
        *[value.alias(name) for name, value in fields.items()],
        *audit_dates("record.MetaData.CreateTime", "record.MetaData.LastUpdatedTime"),
    )


def items(pages: DataFrame) -> DataFrame:
    """Flatten the item records from all pulls, converting empty strings to null."""
    fields = {
        "item_id": prefix_with_tenant(_text_field("Id")),
        "item_name": _text_field("Name"),
        "description": _text_field("Description"),
        "full_name": _text_field("FullyQualifiedName"),
        "active": _raw_field("Active"),
        "taxable": _raw_field("Taxable"),
        "item_type": _text_field("Type"),
        "income_acc_id": _reference_field("IncomeAccountRef"),
        "expense_acc_id": _reference_field("ExpenseAccountRef"),
        "is_sub": _raw_field("SubItem"),
        "parent_id": _reference_field("ParentRef"),
        "item_level": _raw_field("Level"),
    }
    return _conform_records(pages, "Item", fields)


def customers(pages: DataFrame) -> DataFrame:
    """Flatten the customer records from all pulls, converting empty strings to null."""
    fields = {
        "customer_id": prefix_with_tenant(_text_field("Id")),
        "customer_name": _text_field("FullyQualifiedName"),
        "active": _raw_field("Active"),
        "balance": _raw_field("Balance"),
        "currency_id": _text_field("CurrencyRef.value"),
        "term_id": _reference_field("SalesTermRef"),
        **_contact_fields(),
        "mobile_phone": _text_field("Mobile.FreeFormNumber"),
    }
    return _conform_records(pages, "Customer", fields)


def vendors(pages: DataFrame) -> DataFrame:
    """Flatten the vendor records from all pulls, converting empty strings to null."""
    fields = {
        "vendor_id": prefix_with_tenant(_text_field("Id")),
        "vendor_name": _text_field("DisplayName"),
        "active": _raw_field("Active"),
        "is_1099": _raw_field("Vendor1099"),
        "balance": _raw_field("Balance"),
        "currency_id": _text_field("CurrencyRef.value"),
        **_contact_fields(),
    }
    return _conform_records(pages, "Vendor", fields)


def get_latest_records(
    records: DataFrame, id_column: str, *attributes: str
) -> DataFrame:
    """Return ``tenant``, the id and the given attributes from each member's latest record."""
    keys = ["tenant", id_column]
    records_with_id = records.filter(F.isnotnull(id_column)).select(
        *keys, *attributes, *RECORD_ORDER
    )
    return keep_last(records_with_id, keys, RECORD_ORDER).drop(*RECORD_ORDER)


def get_current_members(records: DataFrame, id_column: str) -> DataFrame:
    """Return the deduplicated members of each tenant's latest readable pull."""
    latest_pull = keep_latest_version(records, ["tenant"], "pulled_on").filter(
        F.isnotnull(id_column)
    )
    return keep_last(latest_pull, ["tenant", id_column], RECORD_ORDER)


def spans_of_pulls(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return each member's tracked values per pull in ``pages``, valid from that pull until the next in ``pulls``."""
    records = stack(
        parse_page_records(pages, entity).select(
            *_SOURCE_KEY,
            *RECORD_ORDER,
            prefix_with_tenant("record.Id").alias("member_id"),
            _raw_field(name_field).alias("member_name"),
            _raw_field("Active").alias("active"),
            *(
                [
                    prefix_with_tenant("record.IncomeAccountRef.value").alias(
                        "income_acc_id"
                    )
                ]
                if entity == "Item"
                else []
            ),
        )
        for entity, name_field in HISTORY_NAME_FIELDS.items()
    )
    deduplicated = keep_last(
        records.filter("member_id IS NOT NULL"),
        [*_MEMBER_KEY, "pulled_on"],
        RECORD_ORDER[1:],
    )
    pull_intervals = pulls.withColumn(
        "valid_to",
        F.lead("pulled_on").over(Window.partitionBy(*_SOURCE_KEY).orderBy("pulled_on")),
    )
    return join_dimension(deduplicated, pull_intervals, HISTORY_PULL_KEY).selectExpr(
        *_MEMBER_KEY, "pulled_on AS valid_from", "valid_to", *_TRACKED_COLUMNS
    )


def get_unchanged_spans(
    history: DataFrame, pulls: DataFrame, changed_pulls: DataFrame
) -> DataFrame:
    """Derive spans from stored versions for the ``pulls`` not in ``changed_pulls``, which may include deleted pulls.

    A version applies to every pull in its validity interval, so those pulls' pages need not be read again. Each
    version is just clipped to the ranges of consecutive unchanged pulls.
    """
    flagged_pulls = stack(
        [
            pulls.withColumn("in_force", F.lit(True)),
            changed_pulls.withColumn("is_changed", F.lit(True)),
        ]
    )
    timeline = flagged_pulls.groupBy(*HISTORY_PULL_KEY).agg(
        *[F.max(flag).alias(flag) for flag in ("in_force", "is_changed")]
    )
    later_pulls_window = (
        Window.partitionBy(*_SOURCE_KEY)
        .orderBy(F.desc("pulled_on"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_pull = F.min(F.when(F.col("in_force"), F.col("pulled_on"))).over(
        later_pulls_window
    )
    unchanged_ranges = (
        timeline.withColumns(
            {
                "stretch": F.count("is_changed").over(later_pulls_window),
                "next_pull": next_pull,
            }
        )
        .filter("is_changed IS NULL")
        .groupBy(*_SOURCE_KEY, "stretch")
        .agg(
            F.min("pulled_on").alias("first_pull"),
            F.max("pulled_on").alias("last_pull"),
            F.max_by("next_pull", "pulled_on").alias("next_pull"),
        )
    )
    return (
        join_dimension(history, materialize(unchanged_ranges), _SOURCE_KEY, "inner")
        .filter(
            "valid_from <= last_pull AND (valid_to IS NULL OR valid_to > first_pull)"
        )
        .selectExpr(
            *_MEMBER_KEY,
            "greatest(valid_from, first_pull) AS valid_from",
            "IF(valid_to <= last_pull, valid_to, next_pull) AS valid_to",
            *_TRACKED_COLUMNS,
        )
    )


def build_scd2_versions(spans: DataFrame) -> DataFrame:
    """Merge each member's adjacent spans with equal tracked values into numbered SCD Type 2 versions.

    A version is valid from its first pull (inclusive) to ``valid_to`` (exclusive). Each window partition holds one
    member's spans, so it has at most one row per day.
    """
    member_window = Window.partitionBy(*_MEMBER_KEY).orderBy("valid_from")
    end_state, start_state = (
        F.struct(F.col(bound).alias("pull"), *_TRACKED_COLUMNS)
        for bound in ("valid_to", "valid_from")
    )
    return (
        spans.withColumn(
            "starts", ~F.lag(end_state).over(member_window).eqNullSafe(start_state)
        )
        .withColumn("version_no", F.count_if("starts").over(member_window).cast("int"))
        .groupBy(*_MEMBER_KEY, "version_no", *_TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .select(*_MEMBER_KEY, "version_no", "valid_from", "valid_to", *_TRACKED_COLUMNS)
    )
