"""Payroll cost and hours worked: detail tables and summaries normalised by location size."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.finance.segments import MISSING, UNCLASSIFIED, pillar
from tallybarn.functions.dates import fiscal_year
from tallybarn.functions.money import CONVERTED_TOTAL_TYPE, total
from tallybarn.functions.text import contains_ignore_case
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.merge import stack
from tallybarn.operators.rules import Rules
from tallybarn.workforce.periods import PERIOD_COLUMNS, unify_fiscal_years
from tallybarn.workforce.staff import GROUP_KEY, JOBCODE_KEY, USER_KEY

WAGE_CATEGORIES = ("Wages and benefits - direct", "Wages and benefits - overhead")
PERIODS_PER_YEAR = 26
SUMMARY_KEY = ("location_name", "pp_name", "pillar", "fiscal_year")
# Per grain: the unique key that consumers expect, and the attributes that must have one value per key.
SUMMARY_GRAINS = {
    "period": (("location_name", "pp_name"), ("pillar", "fiscal_year")),
    "location": (("location_name", "fiscal_year"), ("pillar",)),
}


class Measure(NamedTuple):
    """A measure to aggregate: its source column in the detail table, and its output column names and type."""

    name: str
    detail: str
    total: str
    total_type: str
    per_unit: str


PAYROLL = Measure(
    "payroll", "amount_display", "total_cost", CONVERTED_TOTAL_TYPE, "cost_per_unit"
)
HOURS = Measure("hours", "hours", "total_hours", "double", "hours_per_unit")


def filter_wage_postings(
    ledger: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Return postings on wage accounts or accounts matching a ``payroll_account`` rule, excluding accruals."""
    matches_payroll_rule = rules["payroll_account"].scoped("tenant").fits("acc_num")
    wage_accounts = accounts.filter(
        F.col("category").isin(*WAGE_CATEGORIES) | matches_payroll_rule
    )
    return (
        join_dimension(ledger, wage_accounts, ["acc_id"], "left_semi")
        .filter(~contains_ignore_case("memo", "accrual"))
        .select(
            "row_id",
            "tenant",
            "txn_date",
            "acc_id",
            "location_name",
            "pillar",
            "fiscal_year",
            "amount_display",
        )
    )


def build_payroll_detail(postings: DataFrame, rules: Rules) -> DataFrame:
    """Build payroll detail from wage postings with assigned pay periods, applying payroll location overrides."""
    overrides = rules["payroll_override"].scoped("tenant", "fiscal_year")
    return overrides.apply_in_order(
        unify_fiscal_years(postings), "location_name"
    ).select(
        "row_id",
        "tenant",
        "txn_date",
        "acc_id",
        "location_name",
        "pillar",
        *PERIOD_COLUMNS,
        "amount_display",
    )


def enrich_timesheet_entries(
    timesheets: DataFrame, users: DataFrame, jobcodes: DataFrame, groups: DataFrame
) -> DataFrame:
    """Add worker, group, location and job attributes to timesheet entries. Unmatched lookups yield nulls."""
    workers = join_dimension(
        users.select(*USER_KEY, "full_name", "group_id"), groups, GROUP_KEY
    )
    entries = timesheets.select(
        "tenant",
        "week_of",
        "timesheet_id",
        "work_date",
        "user_id",
        "jobcode_id",
        "hours",
        fiscal_year("work_date").alias("fiscal_year"),
    )
    jobs = jobcodes.select(*JOBCODE_KEY, "job_name", "job_type")
    return join_dimension(
        join_dimension(entries, workers, USER_KEY), jobs, JOBCODE_KEY
    ).drop("jobcode_id")


def build_hours_detail(entries: DataFrame, rules: Rules) -> DataFrame:
    """Build hours detail from enriched entries with pay periods, applying per-user location overrides and pillars."""
    rules = rules.scoped("tenant", "fiscal_year")
    return (
        unify_fiscal_years(entries)
        .withColumn(
            "location_name",
            rules["user_location"].first("user_id", F.col("location_name")),
        )
        .withColumn("pillar", pillar(rules))
        .replace(MISSING, UNCLASSIFIED, "pillar")
        .select(
            "tenant",
            "week_of",
            "timesheet_id",
            "work_date",
            "user_id",
            "full_name",
            "group_id",
            "group_name",
            "job_name",
            "job_type",
            "location_detail",
            "location_name",
            "pillar",
            *PERIOD_COLUMNS,
            "hours",
        )
    )


def find_duplicate_entries(detail: DataFrame) -> DataFrame:
    """Return duplicated entries. Left joins drop no rows, so an empty result means the row count was preserved."""
    return (
        detail.groupBy("tenant", "week_of", "timesheet_id")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def summarize_by_period(
    detail: DataFrame, units: DataFrame, measure: Measure
) -> DataFrame:
    """Aggregate the measure by location and pay period, and add an annualised rate per unit of location size."""
    totals = (
        detail.filter("location_name IS NOT NULL AND pp_name IS NOT NULL")
        .groupBy(*SUMMARY_KEY)
        .agg(total(measure.detail, measure.total_type).alias(measure.total))
    )
    annual_rate = F.col(measure.total) / F.col("unit") * PERIODS_PER_YEAR
    return join_dimension(totals, units, ["location_name"]).select(
        *SUMMARY_KEY, measure.total, "unit", annual_rate.alias(measure.per_unit)
    )


def roll_up_summaries(summaries: Mapping[Measure, DataFrame]) -> DataFrame:
    """Union period summaries (level 1), tagged by ``measure_mode``, with location (2) and pillar (3) rollups.

    A pillar's rate is the unweighted mean of its location means, so each location has equal weight regardless
    of its period count; a ``ROLLUP`` would weight by period count.
    """
    periods = stack(
        summary.select(
            F.lit(measure.name.capitalize()).alias("measure_mode"),
            *SUMMARY_KEY,
            F.col(measure.total).cast("double").alias("total_amount"),
            F.col(measure.per_unit).alias("amount_per_unit"),
            F.lit(1).cast("long").alias("period_count"),
        )
        for measure, summary in summaries.items()
    )
    agg_exprs = [
        F.avg("amount_per_unit").alias("amount_per_unit"),
        F.sum("period_count").alias("period_count"),
    ]
    locations = periods.groupBy(
        "measure_mode", "fiscal_year", "pillar", "location_name"
    ).agg(*agg_exprs)
    pillars = locations.groupBy("measure_mode", "fiscal_year", "pillar").agg(*agg_exprs)
    levels = enumerate([periods, locations, pillars], start=1)
    return stack(
        df.withColumn("summary_level", F.lit(level)) for level, df in levels
    ).select(
        "measure_mode",
        "summary_level",
        "fiscal_year",
        "pillar",
        "location_name",
        "pp_name",
        "total_amount",
        "amount_per_unit",
        "period_count",
    )


def cost_per_hour(payroll_periods: DataFrame, hours_periods: DataFrame) -> DataFrame:
    """Compute cost per hour by location and pay period. ``coverage`` flags rows missing payroll or hours."""
    coverage = (
        F.when(F.isnull("total_hours"), "payroll_only")
        .when(F.isnull("total_cost"), "hours_only")
        .otherwise("both")
    )
    return (
        stack([payroll_periods, hours_periods])
        .groupBy("location_name", "pp_name")
        .agg(
            F.sum("total_cost").cast(CONVERTED_TOTAL_TYPE).alias("total_cost"),
            F.sum("total_hours").alias("total_hours"),
        )
        .withColumns(
            {
                "cost_per_hour": F.try_divide("total_cost", "total_hours"),
                "coverage": coverage,
            }
        )
    )
