"""Distinguish substantive changes to vendor details from data-entry typos.

Changing an address or phone number is a common way to divert payments, so those edits should be verified by
calling the vendor. Most edits are only spelling or formatting differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting.firms import STREET_ABBREVIATIONS, name_key
from tallybarn.accounting.masters import get_latest_records
from tallybarn.functions.keys import prefix_with_tenant
from tallybarn.functions.text import blank_to_null
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize

COMPARED_FIELDS = ("vendor_name", "address_line", "city", "phone")
# Accented letters and their ASCII equivalents.
ACCENTED = "àáâäçèéêëìíîïñòóôöùúûü"
PLAIN = "aaaaceeeeiiiinoooouuuu"
# A transposition has a Levenshtein distance of 2.
MAX_EDIT_DISTANCE = 2
# Matches a unit suffix after the street, as in "68 Oat Road, unit 4b".
_UNIT_PATTERN = r"(?<=[\p{L}\p{N}])[\s,.]+unit\s*(\d+\p{L}?)[\s.]*\z"


def review_edits(
    edits: DataFrame, vendors: DataFrame, placeholder_threshold: int = 5
) -> DataFrame:
    """Return one row per edit, comparing each field with the vendor's latest ingested record.

    Each field is classified as ``blank``, ``same``, ``slip`` (a typo), ``added`` or ``changed``. A phone number is a
    ``placeholder`` if it was entered as a new number for at least ``placeholder_threshold`` distinct vendor names.
    ``needs_review`` is true if the vendor is unknown or any field is ``changed``.

    ``house_change`` covers the whole address line: numbers, street and unit.
    """
    normalized_cols = _normalize_vendor_fields()
    latest_vendors = get_latest_records(vendors, "vendor_id", *COMPARED_FIELDS).select(
        "tenant", "vendor_id", F.struct(*normalized_cols).alias("old")
    )
    normalized_edits = edits.select(
        "edit_id",
        "tenant",
        prefix_with_tenant("vendor_ref").alias("vendor_id"),
        "edited_at",
        *normalized_cols,
    )
    joined = materialize(
        join_dimension(normalized_edits, latest_vendors, ["tenant", "vendor_id"])
    )
    placeholders = materialize(
        joined.filter("phone IS NOT NULL AND NOT phone <=> old.phone")
        .groupBy("phone")
        .agg(
            (F.count_distinct("old.name") >= placeholder_threshold).alias(
                "is_placeholder"
            )
        )
        .filter("is_placeholder")
    )
    change_types = {
        "name_change": _classify_field_change("name", MAX_EDIT_DISTANCE),
        "house_change": _classify_address_change(),
        "city_change": _classify_field_change("city", MAX_EDIT_DISTANCE),
        "phone_change": F.when(F.col("is_placeholder"), "placeholder").otherwise(
            _classify_field_change("phone")
        ),
    }
    return join_dimension(joined, placeholders, ["phone"], spread="edit_id").select(
        "edit_id",
        "tenant",
        "vendor_id",
        "edited_at",
        F.isnotnull("old").alias("is_known"),
        *[change_type.alias(name) for name, change_type in change_types.items()],
        (
            F.isnull("old")
            | F.array_contains(F.array(*change_types.values()), "changed")
        ).alias("needs_review"),
    )


def _normalize_vendor_fields() -> list[Column]:
    """Normalize case, accents, punctuation and legal suffixes, and extract the address numbers and unit."""
    address = F.translate(F.lower("address_line"), ACCENTED, PLAIN)
    street = F.regexp_replace(address, _UNIT_PATTERN, "")
    for word, abbreviation in STREET_ABBREVIATIONS.items():
        street = F.regexp_replace(street, rf"\b{word}\b", abbreviation)
    normalized = {
        "name": F.translate(name_key("vendor_name"), ACCENTED, PLAIN),
        "street": F.regexp_replace(street, r"[^\p{L}\p{N}]+", ""),
        "numbers": F.array_join(
            F.regexp_extract_all(street, F.lit(r"\d+(?:\p{L}(?!\p{L}))?"), 0), " "
        ),
        "unit": F.regexp_extract(address, _UNIT_PATTERN, 1),
        "city": F.translate(
            F.regexp_replace(F.lower("city"), r"[^\p{L}\p{N}]+", ""), ACCENTED, PLAIN
        ),
        "phone": F.right(F.regexp_replace("phone", r"\D+", ""), F.lit(10)),
    }
    return [blank_to_null(value).alias(name) for name, value in normalized.items()]


def _classify_address_change() -> Column:
    """Classify an address edit, tolerating typos in the street name and an omitted unit.

    Numbers must match exactly, since a different number means a different house, box or unit.
    """
    street_change = _classify_field_change("street", MAX_EDIT_DISTANCE)
    unit_change = _classify_field_change("unit")
    return (
        F.when(~street_change.isin("same", "slip"), street_change)
        .when(F.expr("NOT numbers <=> old.numbers"), "changed")
        .when(unit_change.isin("added", "changed"), unit_change)
        .otherwise(street_change)
    )


def _classify_field_change(field: str, max_distance: int = 0) -> Column:
    new, old = F.col(field), F.col(f"old.{field}")
    return (
        F.when(new.isNull(), "blank")
        .when(old.isNull(), "added")
        .when(new == old, "same")
        .when(F.levenshtein(new, old, max_distance) >= 0, "slip")
        .otherwise("changed")
    )
