"""Build the timesheet table from overlapping pulls.

Each pull covers the three full weeks up to the latest Sunday, so an entry appears in about three pulls
and may be edited or deleted between them. The latest pull covering a week is the source of truth for that week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.functions.dates import latest_sunday, wall_clock, week_of
from tallybarn.functions.keys import prefix_with_tenant, tenant_initials
from tallybarn.functions.money import null_to_zero
from tallybarn.operators.dedupe import keep_last
from tallybarn.operators.intervals import find_overlapping_pairs
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import keep_latest_version

PULL_WINDOW_DAYS = 21
SECONDS_PER_HOUR = 3600
PULL_KEY = ("tenant", "pulled_on")
PULL_ENTRY_KEY = (*PULL_KEY, "timesheet_id")
WEEK_KEY = ("tenant", "week_of")


def in_pull_window() -> Column:
    """Return whether a row's ``work_date`` falls within its pull window."""
    return F.datediff(latest_sunday("pulled_on"), "work_date").between(
        0, PULL_WINDOW_DAYS - 1
    )


def explode_covered_weeks(pulls: DataFrame) -> DataFrame:
    """Explode each row into one row per ``week_of`` in its pull window, including weeks with no entries."""
    window_end = latest_sunday("pulled_on")
    week_starts = F.sequence(
        F.date_sub(window_end, PULL_WINDOW_DAYS - 1),
        window_end,
        F.expr("INTERVAL 7 DAYS"),
    )
    return pulls.withColumn("week_of", F.explode(week_starts))


def find_out_of_window_rows(pulls: DataFrame) -> DataFrame:
    """Return rows outside their pull window. Merging one would overwrite a whole week with that single entry."""
    return pulls.filter(~in_pull_window())


def sightings(pulls: DataFrame) -> DataFrame:
    """Deduplicate in-window entries per pull, keeping the highest ``page_id``, and add ``week_of`` (Monday)."""
    deduplicated = keep_last(
        pulls.filter(in_pull_window()), PULL_ENTRY_KEY, ["page_id"]
    )
    return deduplicated.withColumn("week_of", week_of("work_date"))


def surviving(seen: DataFrame) -> DataFrame:
    """Keep the rows of the latest pull with entries for each tenant and week. Only key columns are read twice."""
    return keep_latest_version(seen, WEEK_KEY, "pulled_on")


def entries(pulls: DataFrame) -> DataFrame:
    """Build the timesheet table that results from applying all pulls in date order."""

    def qualify_id(column_name: str) -> Column:
        return prefix_with_tenant(column_name, "tenant_short").alias(column_name)

    return (
        surviving(sightings(pulls))
        .withColumn("tenant_short", tenant_initials())
        .select(
            *WEEK_KEY,
            qualify_id("timesheet_id"),
            "tenant_short",
            "pulled_on",
            qualify_id("user_id"),
            qualify_id("jobcode_id"),
            "work_date",
            wall_clock("start_time").alias("start_at"),
            wall_clock("end_time").alias("end_at"),
            "duration",
            (F.col("duration") / SECONDS_PER_HOUR).alias("hours"),
            "tz",
            "entry_state",
            "entry_type",
            "on_the_clock",
            "notes",
            "last_modified",
            qualify_id("created_by_user_id"),
        )
    )


def aggregate_weekly_hours(seen: DataFrame) -> DataFrame:
    """Aggregate entry counts and hours per worker and week, using the latest pull with entries in that week."""
    totals_per_pull = seen.groupBy(*WEEK_KEY, "user_id", "pulled_on").agg(
        F.count("*").alias("entries"),
        (null_to_zero(F.sum("duration")) / SECONDS_PER_HOUR).alias("hours"),
    )
    return surviving(materialize(totals_per_pull))


def find_revised_entries(pulls: DataFrame) -> DataFrame:
    """Return entries whose duration changed between pulls or that are missing from a later pull."""
    seconds = null_to_zero("duration").alias("seconds")
    versions = materialize(
        sightings(pulls.select(*PULL_ENTRY_KEY, "page_id", "work_date", seconds))
    )
    latest_pulls = materialize(
        versions.groupBy(*WEEK_KEY).agg(F.max("pulled_on").alias("deciding_pull"))
    )
    # An entry has at most one version per pull date, so the window partitions stay small.
    prev_seconds = F.lag("seconds").over(
        Window.partitionBy("tenant", "timesheet_id").orderBy("pulled_on")
    )
    return (
        join_dimension(versions, latest_pulls, WEEK_KEY, "inner")
        .withColumn("edited", F.col("seconds") != prev_seconds)
        .groupBy("tenant", "timesheet_id")
        .agg(
            F.min("pulled_on").alias("first_pull"),
            F.max("pulled_on").alias("last_pull"),
            F.min_by("seconds", "pulled_on").alias("first_seconds"),
            F.max_by("seconds", "pulled_on").alias("last_seconds"),
            F.count_if("edited").alias("edits"),
            F.bool_and(F.col("pulled_on") < F.col("deciding_pull")).alias("is_deleted"),
        )
        .filter("edits > 0 OR is_deleted")
        .withColumn(
            "timesheet_id", prefix_with_tenant("timesheet_id", tenant_initials())
        )
    )


def find_overlapping_entries(timesheets: DataFrame) -> DataFrame:
    """Return pairs of a worker's entries whose wall-clock intervals overlap by at least one second."""

    def to_seconds(column_name: str) -> Column:
        return F.expr(
            f"timestampdiff(SECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', {column_name})"
        )

    shifts = timesheets.select(
        "tenant",
        "user_id",
        F.struct("timesheet_id", "week_of").alias("entry"),
        "start_at",
        to_seconds("start_at").alias("low"),
        to_seconds("end_at").alias("high"),
    )
    return (
        find_overlapping_pairs(
            shifts, ["tenant", "user_id"], finest_cell=4 * SECONDS_PER_HOUR
        )
        .filter("earlier.entry.timesheet_id <> later.entry.timesheet_id")
        .withColumns(
            {
                "first": F.least("earlier.entry", "later.entry"),
                "second": F.greatest("earlier.entry", "later.entry"),
            }
        )
        .selectExpr(
            "tenant",
            "user_id",
            "first.timesheet_id AS first_id",
            "first.week_of AS first_week",
            "second.timesheet_id AS second_id",
            "second.week_of AS second_week",
            "later.start_at AS overlap_start",
            "least(earlier.high, later.high) - later.low AS overlap_seconds",
        )
    )
