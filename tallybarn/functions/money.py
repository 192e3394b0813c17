"""Exact decimal arithmetic for money. A scale-2 amount times a scale-6 rate has scale 8, so conversion never rounds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybarn.functions import ColumnOrName, column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
CONVERTED_TYPE = "decimal(24,8)"
CONVERTED_TOTAL_TYPE = "decimal(28,8)"
RATE_TYPE = "decimal(12,6)"
SHARE_TYPE = "decimal(13,12)"

# Maximum difference at which two totals are considered equal.
TOLERANCE = Decimal("0.01")


def rate(value: Decimal) -> Column:
    """Return an exchange rate as a literal column."""
    return F.lit(value).cast(RATE_TYPE)


def rate_to_sql(value: Decimal) -> str:
    """Format an exchange rate as a SQL literal."""
    return f"CAST('{Decimal(value)}' AS {RATE_TYPE})"


def to_cad(amount: ColumnOrName, is_usd: Column, fx_rate: ColumnOrName) -> Column:
    """Convert USD amounts to CAD at the given rate, leaving other amounts unchanged."""
    amount = column(amount)
    return (
        F.when(is_usd, amount * column(fx_rate)).otherwise(amount).cast(CONVERTED_TYPE)
    )


def negate_if(amount: ColumnOrName, condition: Column) -> Column:
    """Negate the amount where the condition is true."""
    amount = column(amount)
    return F.when(condition, -amount).otherwise(amount)


def null_to_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: ColumnOrName, result_type: str = CONVERTED_TOTAL_TYPE) -> Column:
    """Sum the amounts, ignoring nulls and returning 0 for a group with no values."""
    return null_to_zero(F.sum(amount)).cast(result_type)


def amounts_match(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether two amounts are within a cent of each other."""
    return F.abs(column(left) - column(right)) <= F.lit(TOLERANCE)
