"""Find locations present in one source but missing from another, usually because no rule covers a rename.

Every function returns a DataFrame with ``gap`` and ``location_name`` columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.operators.merge import stack
from tallybarn.operators.rules import Rules


def find_ledger_gaps(unknown_locations: DataFrame) -> DataFrame:
    """Report the ledger locations that match no ``known_location`` rule."""
    return unknown_locations.select(
        F.lit("ledger_not_known").alias("gap"), "location_name"
    )


def find_budget_gaps(budget_lines: DataFrame, actuals: DataFrame) -> DataFrame:
    """Find budgeted locations without actuals, and locations with actuals that are missing from the latest budget."""
    latest_budget = budget_lines.filter(
        F.col("fiscal_year") == budget_lines.agg(F.max("fiscal_year")).scalar()
    )
    gap_conditions = {
        "budget_not_actual": F.expr("budget AND NOT actual"),
        "actual_not_budget": F.expr("actual AND NOT latest"),
    }
    return _find_coverage_gaps(
        {"budget": budget_lines, "latest": latest_budget, "actual": actuals},
        gap_conditions,
    )


def find_unit_gaps(
    summaries: Mapping[str, DataFrame], units: DataFrame, rules: Rules
) -> DataFrame:
    """For each summary, find its locations missing from ``units`` and the ``units`` locations missing from it.

    Member ranches are expected to be absent from summaries, since they are reported under their parent.
    """
    is_standalone = F.col("units") & ~rules["ranch_parent"].fits("location_name")
    gap_conditions = {}
    for name in summaries:
        gap_conditions[f"{name}_not_units"] = F.col(name) & ~F.col("units")
        gap_conditions[f"units_not_{name}"] = is_standalone & ~F.col(name)
    return _find_coverage_gaps({**summaries, "units": units}, gap_conditions)


def _find_coverage_gaps(
    sources: Mapping[str, DataFrame], gap_conditions: Mapping[str, Column]
) -> DataFrame:
    """Scan each source once to flag the locations it contains, then return a row per location and matching gap."""
    source_locations = stack(
        df.select("location_name", F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    matched_gaps = F.array(
        *[F.when(condition, gap) for gap, condition in gap_conditions.items()]
    )
    return (
        source_locations.groupBy("location_name")
        .agg(*[F.bool_or(F.col("source") == name).alias(name) for name in sources])
        .select(F.explode(matched_gaps).alias("gap"), "location_name")
        .dropna()
    )
