"""Look up tenants (the group's companies) and their attributes in the rule table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.operators.rules import Rules

HOME_COUNTRY = "Canada"
USD_COUNTRY = "USA"


def get_tenant_names(rules: Rules) -> list[str]:
    """Return the sorted names of the accounting tenants, which are those with a ``country`` rule."""
    return sorted(
        {rule.tenant for rule in rules["country"].lines if rule.tenant is not None}
    )


def build_tenant_table(rule_table: DataFrame) -> DataFrame:
    """Return the same tenants as :func:`get_tenant_names`, as a DataFrame with a ``tenant`` column."""
    return (
        rule_table.filter("rule_set = 'country' AND tenant IS NOT NULL")
        .select("tenant")
        .distinct()
    )


def country(rules: Rules) -> Column:
    """Return the country of the row's ``tenant``."""
    return rules["country"].scoped("tenant").first("tenant", HOME_COUNTRY)


def get_report_layout(rules: Rules) -> Column:
    """Return the name of the report layout (cell order) for the row's ``tenant``, or null for the default."""
    return rules["layout"].scoped("tenant").first("tenant")


def is_usd_tenant() -> Column:
    """Return whether the row's tenant reports in US dollars, based on its ``country``."""
    return F.col("country") == USD_COUNTRY
