"""Parse paginated source system responses, landed as ``page_id``, ``tenant``, ``pulled_on``, ``body``.

Timesheet entries are not deduplicated here. An entry that moved to a later page during a pull appears twice,
and downstream jobs keep the version from the later page.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.functions.json import parse_json
from tallybarn.operators.dedupe import keep_last
from tallybarn.sources.pages import LISTED_ENTITIES, PAGE_COLUMNS, parse_page_records

_TIMESHEET_TYPE = """struct<
    id: string, user_id: string, jobcode_id: string, date: date, start: string, end: string, duration: bigint,
    tz: string, state: string, type: string, on_the_clock: boolean, notes: string, last_modified: string,
    created_by_user_id: string>"""
# Entities that the time tracker returns alongside the timesheets that reference them.
SUPPLEMENTAL_ENTITIES = ("users", "jobcodes")
# The response section that holds each entity's records, and each entity's name field.
ENTITY_SECTIONS = {
    **dict.fromkeys(LISTED_ENTITIES, "QueryResponse"),
    **dict.fromkeys(SUPPLEMENTAL_ENTITIES, "supplemental_data"),
    "groups": "results",
}
NAME_FIELDS = dict.fromkeys(LISTED_ENTITIES, "DisplayName") | {
    "Item": "Name",
    "users": "username",
    "jobcodes": "name",
    "groups": "name",
}


def parse_timesheet_rows(responses: DataFrame) -> DataFrame:
    """Parse time-tracking responses into ``timesheet_pulls`` rows, one per entry."""
    results = parse_json(
        "body", f"struct<results: struct<timesheets: map<string, {_TIMESHEET_TYPE}>>>"
    )["results"]
    return responses.withColumn(
        "entry", F.explode(F.map_values(results["timesheets"]))
    ).selectExpr(
        "entry.id AS timesheet_id",
        "tenant",
        "pulled_on",
        "page_id",
        "entry.user_id",
        "entry.jobcode_id",
        "entry.date AS work_date",
        "entry.start AS start_time",
        "entry.end AS end_time",
        "entry.duration",
        "entry.tz",
        "entry.state AS entry_state",
        "entry.type AS entry_type",
        "entry.on_the_clock",
        "entry.notes",
        "entry.last_modified",
        "entry.created_by_user_id",
    )


def damaged_time_responses(responses: DataFrame) -> DataFrame:
    """Return responses that are invalid JSON or lack ``timesheets``. An empty timesheet list is valid."""
    response = parse_json("body", "struct<results: struct<timesheets: string>>")
    return responses.filter(response["results"]["timesheets"].isNull())


def extract_supplemental_pages(responses: DataFrame) -> DataFrame:
    """Extract the users and job codes included in timesheet responses as ``entity_pages`` rows."""
    pages = [
        F.struct(F.lit(entity).alias("entity"), _get_section(entity).alias("body"))
        for entity in SUPPLEMENTAL_ENTITIES
    ]
    return (
        _with_sections(responses)
        .select("page_id", "tenant", "pulled_on", F.inline(F.array(*pages)))
        .filter("body IS NOT NULL")
        .select(*PAGE_COLUMNS, "body")
    )


def extract_master_pages(responses: DataFrame) -> DataFrame:
    """Convert single-entity responses into ``entity_pages`` rows.

    A response missing its entity's section becomes an unparseable page, so downstream loads quarantine it.
    """
    entity_section = F.coalesce(
        *[
            F.when(F.col("entity") == entity, _get_section(entity))
            for entity in ENTITY_SECTIONS
        ]
    )
    body = F.coalesce(entity_section, F.concat(F.lit("unreadable response: "), "body"))
    return _with_sections(
        responses.filter(F.col("entity").isin(*ENTITY_SECTIONS))
    ).select(*PAGE_COLUMNS, body.alias("body"))


def get_records_per_pull(pages: DataFrame, entity: str) -> DataFrame:
    """Return an entity's records per pull, deduplicating time-tracking records to the last one in each pull."""
    records = parse_page_records(pages, entity)
    if entity in LISTED_ENTITIES:
        return records
    return keep_last(
        records, ["tenant", "pulled_on", "record_key"], ["page_id", "record_pos"]
    )


def summarize_records(records: DataFrame, entity: str) -> DataFrame:
    """Select the source position, id, name and active flag of each record from :func:`get_records_per_pull`."""
    id_field, active_field = (
        ("record.Id", "Active")
        if entity in LISTED_ENTITIES
        else ("record_key", "active")
    )
    return records.selectExpr(
        "page_id",
        "record_pos",
        "tenant",
        "entity",
        "pulled_on",
        f"{id_field} AS record_id",
        f"record.{NAME_FIELDS[entity]} AS record_name",
        f"record.{active_field} AS active",
    )


def _with_sections(responses: DataFrame) -> DataFrame:
    fields = ", ".join(
        f"{section}: struct<{', '.join(f'{entity}: string' for entity in entities)}>"
        for section, entities in groupby(ENTITY_SECTIONS, ENTITY_SECTIONS.get)
    )
    return responses.withColumn("response", parse_json("body", f"struct<{fields}>"))


def _get_section(entity: str) -> Column:
    return F.col(f"response.{ENTITY_SECTIONS[entity]}.{entity}")
