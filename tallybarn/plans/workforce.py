"""Payroll and hours jobs and reports. A job called with ``write=False`` runs its checks but publishes nothing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybarn.finance.coverage import find_unit_gaps
from tallybarn.operators.grain import split_keys
from tallybarn.plans.books import Books
from tallybarn.plans.run import DashboardRun
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.workforce import labour, periods, staff
from tallybarn.workforce.labour import HOURS, PAYROLL, SUMMARY_GRAINS, Measure


def payroll_cost(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    write: bool = True,
) -> DataFrame:
    """Publish the payroll postings, enriched with pay period and consolidated location.

    Also publishes the pay period dimension and the summaries by period, location and pillar. Reports
    overlapping pay periods and grain violations in the summaries.
    """
    with DashboardRun(spark, source_dir, output_dir, settings, write) as run:
        detail_df, _ = run.side_by_side(
            lambda: run.publish("payroll_cost"),
            lambda: run.report(
                "overlapping_pay_periods",
                periods.find_overlapping_days(run.books.pay_calendar),
            ),
        )
        run.side_by_side(
            lambda: _publish_summaries(run, PAYROLL),
            lambda: run.publish("pay_period_dimension"),
        )
        return detail_df


def labour_hours(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    write: bool = True,
) -> DataFrame:
    """Publish the timesheets, enriched with worker, job, location, business segment and pay period.

    Also publishes the summaries by period, location and pillar. Reports entries duplicated by join fan-out,
    groups without a location, and grain violations in the summaries.
    """
    with DashboardRun(spark, source_dir, output_dir, settings, write) as run:
        detail_df = run.publish("labour_hours")
        run.side_by_side(
            lambda: _publish_summaries(run, HOURS),
            lambda: run.report(
                "multiplied_timesheets", labour.find_duplicate_entries(detail_df)
            ),
            lambda: run.report(
                "unmapped_groups",
                staff.find_unlocated_groups(run.books.group_locations, detail_df),
            ),
        )
        return detail_df


def _publish_summaries(run: DashboardRun, measure: Measure) -> None:
    """Publish a measure at its three summary levels, and check the grain that consumers of each level rely on."""
    summary = run.publish(f"{measure.name}_period_summary")
    run.side_by_side(
        lambda: run.save(
            f"{measure.name}_summary",
            labour.roll_up_summaries({measure: summary}),
            ["summary_level"],
        ),
        *[
            partial(_report_grain, run, measure, summary, level)
            for level in SUMMARY_GRAINS
        ],
    )


def _report_grain(
    run: DashboardRun, measure: Measure, summary: DataFrame, level: str
) -> None:
    run.report(
        f"{measure.name}_{level}_splits", split_keys(summary, *SUMMARY_GRAINS[level])
    )


def _publish_period_summary(run: DashboardRun, measure: Measure) -> DataFrame:
    summary = run.publish(f"{measure.name}_period_summary")
    gaps_df = find_unit_gaps(
        {measure.name: summary}, run.books.unit_rollup, run.books.rules
    )
    run.side_by_side(
        lambda: _report_grain(run, measure, summary, "period"),
        lambda: run.report(f"{measure.name}_unit_gaps", gaps_df),
    )
    return summary


def pay_period_dimension(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the pay periods that have payroll postings, each assigned to a single fiscal year."""
    return DashboardRun(spark, source_dir, output_dir, settings).publish(
        "pay_period_dimension"
    )


def payroll_period_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish payroll cost per location and pay period, annualised per unit of location size.

    Reports duplicate (location, period) keys, locations without units, and units without payroll.
    """
    return _publish_period_summary(
        DashboardRun(spark, source_dir, output_dir, settings), PAYROLL
    )


def hours_period_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish hours worked per location and pay period, annualised per unit of location size.

    Reports duplicate (location, period) keys, locations without units, and units without hours.
    """
    return _publish_period_summary(
        DashboardRun(spark, source_dir, output_dir, settings), HOURS
    )


def workforce_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish combined payroll and hours by period, location and business segment, partitioned by summary level."""
    with DashboardRun(spark, source_dir, output_dir, settings) as run:
        run.side_by_side(
            lambda: run.publish("payroll_period_summary"),
            lambda: run.publish("hours_period_summary"),
        )
        return run.publish("workforce_summary")


def labour_cost_per_hour(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute payroll cost per hour by location and pay period, including periods with only payroll or only hours."""
    books = Books(spark, source_dir, settings)
    return labour.cost_per_hour(
        *books.tables("payroll_period_summary", "hours_period_summary")
    )
