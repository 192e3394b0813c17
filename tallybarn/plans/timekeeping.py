"""Jobs and reports for data pulled from the time-tracking system."""

from __future__ import annotations

import calendar
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybarn.operators.concurrency import run_concurrently
from tallybarn.operators.schema import empty_table
from tallybarn.plans.books import Books
from tallybarn.plans.merges import WEEK_MONTH, merge_timesheets, upsert_pages
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources.pages import RECORD_ORDER
from tallybarn.sources.schemas import TABLE_SCHEMAS
from tallybarn.sources.tables import read_table
from tallybarn.sources.warehouse import Warehouse
from tallybarn.workforce import timesheets

log = logging.getLogger(__name__)

RUN_DAYS = (calendar.SUNDAY, calendar.MONDAY, calendar.WEDNESDAY)


def time_ingest_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    force: bool = True,
) -> DataFrame:
    """Merge new and corrected timesheet pulls into history by week, and refresh users, job codes and groups.

    Returns the timesheet table. A daily schedule passes ``force=False``, in which case the job runs
    only when the as-of date is a Sunday, Monday or Wednesday. A pull with a corrupt raw response is reported,
    and does not overwrite any week until it has landed intact.
    """
    books = Books(spark, source_dir, settings)
    warehouse = Warehouse(spark, output_dir)
    if not force and settings.as_of.weekday() not in RUN_DAYS:
        log.info("time tracking is not due on %s", settings.as_of)
        if warehouse.exists("timesheets"):
            return warehouse.read("timesheets").drop(WEEK_MONTH)
        return timesheets.entries(empty_table(spark, TABLE_SCHEMAS["timesheet_pulls"]))

    refresh_steps = {
        "timesheets": lambda: merge_timesheets(warehouse, source_dir, settings).drop(
            WEEK_MONTH
        ),
        "time_users": lambda: upsert_pages(
            warehouse, "time_users", source_dir, settings
        ),
        "jobcodes": lambda: upsert_pages(warehouse, "jobcodes", source_dir, settings),
        "time_groups": lambda: warehouse.replace("time_groups", books.time_groups),
    }

    def refresh_table(table: str) -> DataFrame:
        df = refresh_steps[table]()
        log.info("%s holds %d rows", table, df.count())
        return df

    with warehouse.together():
        return run_concurrently(
            spark, *[partial(refresh_table, table) for table in refresh_steps]
        )[0]


def time_users_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the latest record for each time-tracking user. Users missing from later pulls are retained."""
    return upsert_pages(
        Warehouse(spark, output_dir), "time_users", source_dir, settings
    ).drop(*RECORD_ORDER)


def jobcodes_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the latest record for each job code. Codes missing from later pulls are retained."""
    return upsert_pages(
        Warehouse(spark, output_dir), "jobcodes", source_dir, settings
    ).drop(*RECORD_ORDER)


def time_groups_replace(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the work groups table with the active groups from each tenant's latest pull."""
    return Warehouse(spark, output_dir).replace(
        "time_groups", Books(spark, source_dir).time_groups
    )


def group_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each work group to a location by exact, substring or tenant-wide rules; the last match takes precedence."""
    return Books(spark, source_dir).group_locations


def timesheet_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the entries edited or deleted between pulls, showing how hours changed after they were first reported."""
    return timesheets.find_revised_entries(
        read_table(spark, source_dir, "timesheet_pulls")
    )


def timesheet_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of overlapping timesheet entries for the same worker."""
    return timesheets.find_overlapping_entries(Books(spark, source_dir).timesheets)
