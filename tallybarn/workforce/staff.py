"""User, job code and work group dimensions from the time tracking system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.functions.keys import prefix_with_tenant, tenant_initials
from tallybarn.functions.money import total
from tallybarn.operators.dedupe import keep_last
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.rules import Rules
from tallybarn.sources.pages import RECORD_ORDER, get_latest_pull, parse_page_records

USER_KEY = ("tenant", "user_id")
JOBCODE_KEY = ("tenant", "jobcode_id")
GROUP_KEY = ("tenant", "group_id")
NO_MANAGERS = "NA"


def _get_latest_records(
    pages: DataFrame, entity: str, id_column: str, *attributes: Column | str
) -> DataFrame:
    """Return the latest record per tenant and ID, keeping the ordering columns so later pulls can be merged in."""
    records = (
        parse_page_records(pages, entity)
        .filter("record.id IS NOT NULL")
        .withColumn("tenant_short", tenant_initials())
        .select(
            "tenant",
            prefix_with_tenant("record.id", "tenant_short").alias(id_column),
            "tenant_short",
            *attributes,
            *RECORD_ORDER,
        )
    )
    return keep_last(records, ["tenant", id_column], RECORD_ORDER)


def users(pages: DataFrame) -> DataFrame:
    """Return the latest record for each user across all pulls, since a pull contains only recently active users."""
    return _get_latest_records(
        pages,
        "users",
        "user_id",
        prefix_with_tenant("record.group_id", "tenant_short").alias("group_id"),
        "record.first_name",
        "record.last_name",
        F.concat("record.first_name", F.lit(" "), "record.last_name").alias(
            "full_name"
        ),
        "record.username",
        "record.employee_number",
        "record.active",
        "record.created",
        "record.last_active",
        "record.last_modified",
    )


def jobcodes(pages: DataFrame) -> DataFrame:
    """Return the latest record for each job code across all pulls."""
    job_name = F.col("record.name").alias("job_name")
    job_type = F.col("record.type").alias("job_type")
    return _get_latest_records(
        pages, "jobcodes", "jobcode_id", job_name, job_type, "record.active"
    )


def get_active_groups(pages: DataFrame) -> DataFrame:
    """Return the active groups from each tenant's latest pull, which is always a full snapshot."""
    latest_pages = join_dimension(
        pages, get_latest_pull(pages, "groups"), ["tenant", "pulled_on"], "left_semi"
    )
    manager_ids = F.transform(
        "record.manager_ids",
        lambda manager_id: prefix_with_tenant(manager_id, "tenant_short"),
    )
    managers = F.when(
        F.array_size("record.manager_ids") > 0, F.array_join(manager_ids, ",")
    ).otherwise(NO_MANAGERS)
    name = F.col("record.name").alias("group_name")
    groups = _get_latest_records(
        latest_pages,
        "groups",
        "group_id",
        name,
        managers.alias("managers"),
        "record.active",
    )
    return groups.filter("active").drop("active", *RECORD_ORDER)


def assign_group_locations(groups: DataFrame, rules: Rules) -> DataFrame:
    """Assign each group a location from the last rule matching its name, and roll ranches up to their parent."""
    rules = rules.scoped("tenant")
    location_detail = (
        rules["group_location"].last("group_name").alias("location_detail")
    )
    group_locations = groups.select(*GROUP_KEY, "group_name", location_detail)
    parent_location = F.when(
        F.isnotnull("location_detail"), rules["ranch_parent"].map("location_detail")
    )
    return group_locations.withColumn("location_name", parent_location)


def find_unlocated_groups(group_locations: DataFrame, hours: DataFrame) -> DataFrame:
    """Return group names that match no location rule, with the hours excluded from the summaries as a result."""
    hours_by_group = hours.groupBy(*GROUP_KEY).agg(F.sum("hours").alias("hours"))
    return (
        join_dimension(
            group_locations.filter("location_detail IS NULL"), hours_by_group, GROUP_KEY
        )
        .groupBy("tenant", "group_name")
        .agg(F.count("*").alias("group_count"), total("hours", "double").alias("hours"))
    )
