"""Keys that are unique across tenants. Source ids collide between companies, so each gets a tenant prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybarn.functions import ColumnOrName, column

# Placeholder values that exports use for a missing account or document number.
NUMBER_PLACEHOLDERS = ("", "None", "nan")
PARTY_TYPES = ("vendor", "customer", "employee")


def prefix_with_tenant(
    source_id: ColumnOrName, tenant: ColumnOrName = "tenant"
) -> Column:
    """Prefix the id with its tenant, preserving nulls."""
    return F.concat(tenant, source_id)


def account_number(number: ColumnOrName, tenant: ColumnOrName = "tenant") -> Column:
    """Return the tenant-prefixed account number, or null if the number is missing."""
    return F.when(
        ~column(number).isin(*NUMBER_PLACEHOLDERS), prefix_with_tenant(number, tenant)
    )


def document_number(number: ColumnOrName, tenant: ColumnOrName = "tenant") -> Column:
    """Return the document number as ``<tenant>-<number>``, or null if the number is missing."""
    return F.when(
        ~column(number).isin(*NUMBER_PLACEHOLDERS), F.concat(tenant, F.lit("-"), number)
    )


def line_key(
    entity: ColumnOrName, txn_id: ColumnOrName, line_id: ColumnOrName
) -> Column:
    """Build a readable key for a document line, such as ``B-ARV91-2`` for line 2 of bill ARV91."""
    return F.concat_ws("-", F.substring(entity, 1, 1), txn_id, line_id)


def tenant_initials(tenant: ColumnOrName = "tenant") -> Column:
    """Extract the uppercase letters of a time-tracking tenant's name, used as its id prefix."""
    return F.regexp_replace(tenant, "[^A-Z]", "")


def split_party_id(party_id: Column, party_type: ColumnOrName) -> list[Column]:
    """Return ``vendor_id``, ``customer_id`` and ``employee_id``, populating only the one matching the party type."""
    normalized_type = F.lower(party_type)
    return [
        F.when(normalized_type == name, party_id).alias(f"{name}_id")
        for name in PARTY_TYPES
    ]
