"""Biweekly pay calendar and pay period assignment for payroll and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.functions.dates import iso_date
from tallybarn.operators.intervals import explode_days, build_day_index
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.rules import Rules
from tallybarn.settings import Settings
from tallybarn.sources.sheets import get_cell_by_header

PERIOD_COLUMNS = ("shift_days", "pp_name", "pp_num", "cycle_year", "fiscal_year")


def pay_calendar(sheet: DataFrame) -> DataFrame:
    """Parse the sheet into pay periods with names like ``24-PP03``. Start and end dates are inclusive."""
    periods = sheet.select(
        "line_no",
        get_cell_by_header("PP").try_cast("int").alias("pp_num"),
        get_cell_by_header("Cycle").try_cast("int").alias("cycle_year"),
        iso_date(get_cell_by_header("START")).alias("first_day"),
        iso_date(get_cell_by_header("END")).alias("last_day"),
    )
    period_name = F.format_string("%02d-PP%02d", F.col("cycle_year") % 100, "pp_num")
    return periods.withColumn(
        "pp_name",
        F.when(F.isnotnull("cycle_year") & F.isnotnull("pp_num"), period_name),
    )


def find_overlapping_days(calendar: DataFrame) -> DataFrame:
    """Return days covered by multiple periods. The first sheet line takes precedence, which is rarely intended."""
    by_day = explode_days(calendar, "first_day", "last_day").groupBy("day")
    return by_day.agg(
        F.count("*").alias("periods"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    ).filter("periods > 1")


def assign_pay_periods(
    df: DataFrame, date_col: str, calendar: DataFrame, rules: Rules, settings: Settings
) -> DataFrame:
    """Add ``shift_days`` and the pay period containing ``date_col`` minus that offset, or nulls if none matches.

    Payroll is posted several days after its period ends, and the lag varies by location. Rows whose shifted
    date is before ``settings.payroll_start`` are dropped.
    """
    lag_days = (
        rules["pay_shift"]
        .scoped("tenant", "fiscal_year")
        .first("location_name")
        .try_cast("int")
    )
    shifted = (
        df.withColumn(
            "shift_days", F.coalesce(lag_days, F.lit(settings.default_pay_shift))
        )
        .withColumn("day", F.date_sub(date_col, "shift_days"))
        .filter(F.col("day") >= settings.payroll_start)
    )
    days = build_day_index(calendar, "first_day", "last_day", "line_no").select(
        "day", "pp_name", "pp_num", "cycle_year"
    )
    return join_dimension(shifted, days, ["day"]).drop("day")


def unify_fiscal_years(placed: DataFrame) -> DataFrame:
    """Set ``fiscal_year`` to its maximum per pay period and ``shift_days``, so no period is split across years.

    The per-period aggregate is small, so it is materialized and joined back to avoid shuffling the detail rows.
    """
    keys = ["shift_days", "pp_name"]
    years = materialize(
        placed.groupBy(*keys).agg(F.max("fiscal_year").alias("period_year"))
    )
    unified = join_dimension(placed, years, keys).withColumn(
        "fiscal_year", F.coalesce("period_year", "fiscal_year")
    )
    return unified.drop("period_year")


def get_payroll_periods(payroll: DataFrame) -> DataFrame:
    """Return the pay periods that have payroll postings, with the latest and earliest fiscal year of each."""
    return (
        payroll.filter("pp_name IS NOT NULL")
        .groupBy("pp_name")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("pp_num", "cycle_year", "fiscal_year")
            ],
            F.min("fiscal_year").alias("earliest_fiscal_year"),
        )
    )
