"""Entity resolution: match vendor records across tenants to the firms they represent.

Two records resolve to the same firm when

* their normalized names (ignoring case, punctuation, legal form and parenthesized text) are equal, and the
  records with that name have no conflicting street, phone or postal code; or
* they share a street or a phone number, and their names are equal or differ by a one-character typo; or
* they share a postal code and a name.

Firms with the same name in different locations therefore stay separate, as do different firms at one address.
Each record is linked to the first record with the same match key instead of being compared pairwise, so very
common names do not cause a quadratic number of comparisons.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting.documents import (
    PAYABLE_ENTITIES,
    get_latest_documents,
    filter_by_entity,
    sum_posting_lines,
)
from tallybarn.accounting.masters import get_latest_records
from tallybarn.functions.keys import prefix_with_tenant
from tallybarn.functions.money import negate_if, null_to_zero, rate, to_cad, total
from tallybarn.functions.text import blank_to_null
from tallybarn.operators.components import connected_components
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize

LEGAL_FORMS = (
    "inc",
    "incorporated",
    "ltd",
    "ltée",
    "limited",
    "llc",
    "llp",
    "corp",
    "corporation",
    "co",
    "company",
)
STREET_ABBREVIATIONS = {
    "road": "rd",
    "street": "st",
    "avenue": "ave",
    "drive": "dr",
    "highway": "hwy",
}
CONTACT_FIELDS = ("street", "phone", "postal_code")


def _shuffle_join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Call :func:`join_dimension` with a sort-merge hint, since both sides scale with the number of vendors.

    Spark estimates a materialized table's size from its compressed size before any ``explode``. Without the hint,
    it would treat the exploded name variants as a small table and broadcast them through the driver.
    """
    return join_dimension(rows, lookup.hint("merge"), keys, how)


def _strip_non_alphanumeric(text: Column) -> Column:
    return blank_to_null(F.regexp_replace(text, r"[^\p{L}\p{N}]+", ""))


def name_key(name: str) -> Column:
    """Normalize a firm name to a lowercase alphanumeric key, without stop words, parenthesized text or legal form."""
    cleaned_name = F.regexp_replace(F.lower(name), r"\([^)]*\)|\band\b|\A\s*the\b", " ")
    return _strip_non_alphanumeric(
        F.regexp_replace(
            cleaned_name, rf"([\s,.&]++({'|'.join(LEGAL_FORMS)})\b)++[\s.]*\z", ""
        )
    )


def _build_contact_keys() -> dict[str, Column]:
    street = F.lower("address_line")
    for word, abbreviation in STREET_ABBREVIATIONS.items():
        street = F.regexp_replace(street, rf"\b{word}\b", abbreviation)
    # Keep the last ten digits: a North American number without its country code.
    phone = F.right(F.regexp_replace("phone", r"\D+", ""), F.lit(10))
    return {
        "street": _strip_non_alphanumeric(street),
        "phone": _strip_non_alphanumeric(phone),
        "postal_code": _strip_non_alphanumeric(F.lower("postal_code")),
    }


def _build_contact_edges(nodes: DataFrame) -> DataFrame:
    """Build edges between nodes that share a contact value and a name; street and phone allow a fuzzy name match.

    Fuzzy matching uses symmetric deletion: names match if they are equal after deleting at most one character
    from each. Deletion variants are generated only for the few contact values shared by multiple nodes.
    """
    contact_map = F.create_map(
        *[part for field in CONTACT_FIELDS for part in (F.lit(field), field)]
    )
    contacts = nodes.select(
        "node", "name_key", F.explode(contact_map).alias("field", "detail")
    ).dropna()
    blocking_keys = ["field", "detail"]
    candidates = _shuffle_join_lookup(
        contacts,
        _get_first_node_per_shared_key(contacts, blocking_keys).select(*blocking_keys),
        blocking_keys,
        "inner",
    )
    no_deletion_pos = F.length("name_key") + 1
    deletion_positions = F.sequence(
        F.when(F.col("field") == "postal_code", no_deletion_pos).otherwise(1),
        no_deletion_pos,
    )
    name_variants = (
        materialize(candidates)
        .withColumn("at", F.explode(deletion_positions))
        .withColumn("spelling", F.xxhash64(F.overlay("name_key", F.lit(""), "at", 1)))
    )
    keys = ["spelling", "field", "detail"]
    matches = _shuffle_join_lookup(
        name_variants,
        _get_first_node_per_shared_key(name_variants, keys),
        keys,
        "inner",
    )
    return matches.selectExpr("node AS a", "first AS b")


def _get_first_node_per_shared_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the minimum node id as ``first`` for each key shared by multiple nodes."""
    return (
        rows.groupBy(*keys)
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter("first <> last")
    )


def resolve_firms(vendors: DataFrame) -> DataFrame:
    """Assign each vendor's latest record to a ``firm``; ``has_namesakes`` flags names with conflicting contacts."""
    latest_vendors = get_latest_records(
        vendors, "vendor_id", "vendor_name", "address_line", "phone", "postal_code"
    )
    # Numeric node ids are cheaper than strings. Materializing keeps them stable, and final reports never expose them.
    key_cols = {
        "record_no": F.monotonically_increasing_id(),
        "name_key": name_key("vendor_name"),
        **_build_contact_keys(),
    }
    records = materialize(latest_vendors.withColumns(key_cols))
    has_conflict = F.greatest(
        *[F.min(field) != F.max(field) for field in CONTACT_FIELDS], F.lit(False)
    )
    name_groups = records.groupBy("name_key").agg(
        F.min("record_no").alias("first_no"), has_conflict.alias("has_namesakes")
    )
    node = F.when(~F.col("has_namesakes"), F.col("first_no")).otherwise(
        F.col("record_no")
    )
    nodes = materialize(
        _shuffle_join_lookup(records, name_groups, ["name_key"]).withColumn(
            "node", node
        )
    )
    components = connected_components(_build_contact_edges(nodes))
    return _shuffle_join_lookup(nodes, components, ["node"]).selectExpr(
        "tenant",
        "vendor_id",
        "vendor_name",
        "coalesce(has_namesakes, false) AS has_namesakes",
        "coalesce(component, node) AS firm",
    )


def compute_vendor_spend(documents: DataFrame, fx_rate: Decimal) -> DataFrame:
    """Compute ``spend_cad`` per vendor from the latest document versions: bills and purchases less credits and card refunds."""
    is_purchase = F.col("entity") == "Purchase"
    vendor_ref = F.when(~is_purchase, F.col("vendor_ref")).when(
        F.lower("party_type") == "vendor", F.col("party_ref")
    )
    amount = F.coalesce("total_amt", sum_posting_lines().try_cast("decimal(18,2)"))
    signed_amount = negate_if(
        amount, (F.col("entity") == "VendorCredit") | (is_purchase & F.col("credit"))
    )
    document_spend = get_latest_documents(
        filter_by_entity(documents, (*PAYABLE_ENTITIES, "Purchase")),
        prefix_with_tenant(vendor_ref).alias("vendor_id"),
        to_cad(signed_amount, F.col("currency_ref") == "USD", rate(fx_rate)).alias(
            "spend_cad"
        ),
    )
    return document_spend.groupBy("tenant", "vendor_id").agg(
        total("spend_cad").alias("spend_cad")
    )


def compute_spend_by_firm(
    resolved_vendors: DataFrame, vendor_spend: DataFrame
) -> DataFrame:
    """Return each vendor record with its own spend, its firm and the group-wide spend for that firm.

    A firm's id is its lowest vendor id, and its name is its shortest vendor name.
    """
    vendors = materialize(
        _shuffle_join_lookup(resolved_vendors, vendor_spend, ["tenant", "vendor_id"])
    )
    name_sort_key = F.struct(
        F.isnull("vendor_name"),
        F.length("vendor_name"),
        F.upper("vendor_name") == F.col("vendor_name"),
        "vendor_name",
    )
    firms = vendors.groupBy("firm").agg(
        F.min("vendor_id").alias("firm_id"),
        F.min_by("vendor_name", name_sort_key).alias("firm_name"),
        F.count("*").alias("firm_records"),
        F.count_distinct("tenant").alias("firm_tenants"),
        total("spend_cad").alias("firm_spend_cad"),
    )
    return _shuffle_join_lookup(vendors, firms, ["firm"], "inner").select(
        "tenant",
        "vendor_id",
        "vendor_name",
        "has_namesakes",
        null_to_zero("spend_cad").alias("spend_cad"),
        *firms.columns[1:],
    )
