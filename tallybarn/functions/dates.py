"""Fiscal calendar and null-safe date parsing functions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybarn.functions import ColumnOrName, column

# Months in fiscal order. A fiscal year is named after the calendar year it ends in.
FISCAL_MONTHS = (
    "November",
    "December",
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
)
FIRST_FISCAL_MONTH = 11
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def fiscal_year(day: ColumnOrName) -> Column:
    """Return the fiscal year: the calendar year, plus one in November and December."""
    return F.year(day) + (F.month(day) >= FIRST_FISCAL_MONTH).cast("int")


def fiscal_year_of(day: date) -> int:
    """Return the :func:`fiscal_year` of a Python date."""
    return day.year + (day.month >= FIRST_FISCAL_MONTH)


def month_name(day: ColumnOrName) -> Column:
    """Return the English month name of a date."""
    return F.get(
        F.lit(list(FISCAL_MONTHS)), F.pmod(F.month(day) - FIRST_FISCAL_MONTH, 12)
    )


def fiscal_month(name: ColumnOrName) -> Column:
    """Map a month name to its fiscal month, from 1 (``November``) to 12 (``October``), or null if unrecognized."""
    return F.nullifzero(
        F.array_position(F.lit(list(FISCAL_MONTHS)), column(name))
    ).cast("int")


def week_of(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def latest_sunday(day: ColumnOrName) -> Column:
    """Return the Sunday on or before the date."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, or return null. A plain cast would also accept values like ``2025``."""
    text = column(text)
    return F.when(text.rlike(rf"{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, or return null if invalid. Values without an offset are treated as UTC."""
    text = column(text)
    with_offset = (
        F.when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"), text)
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def audit_dates(created_at: ColumnOrName, updated_at: ColumnOrName) -> list[Column]:
    """Return UTC ``create_date`` and ``last_update_date`` columns from a record's audit timestamps."""
    return [
        utc_date(parse_iso_timestamp(created_at)).alias("create_date"),
        utc_date(parse_iso_timestamp(updated_at)).alias("last_update_date"),
    ]


def wall_clock(text: ColumnOrName) -> Column:
    """Parse the local time of an ISO 8601 string, ignoring its offset. Return null if invalid."""
    local_time = F.substring(text, 1, 19)
    return F.when(
        local_time.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"),
        local_time.try_cast("timestamp_ntz"),
    )
