"""Business segments ("pillars") and the segment families used to group extracts for their managers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.functions.money import total
from tallybarn.operators.rules import Rules

MISSING = "Missing"
UNCLASSIFIED = "Unclassified"
FAMILIES = ("Grain", "Cattle", "Seed", "Produce")


def pillar(rules: Rules, location_col: str = "location_name") -> Column:
    """Return a location's segment from the first matching ``pillar`` rule."""
    return F.when(F.isnull(location_col), MISSING).otherwise(
        rules["pillar"].first(location_col, UNCLASSIFIED)
    )


def explode_by_family(df: DataFrame) -> DataFrame:
    """Emit each row once per ``family`` whose name appears in its pillar. Both cattle pillars share a family."""
    return df.withColumn("family", F.explode(F.lit(list(FAMILIES)))).filter(
        "contains(pillar, family)"
    )


def aggregate_family_totals(extracts: DataFrame, amount_col: str) -> DataFrame:
    """Return ``row_count`` and ``total`` for every family, with zeros for an empty extract."""
    family_aggs = [
        F.struct(
            F.lit(family).alias("family"),
            F.count_if(F.col("family") == family).alias("row_count"),
            total(F.when(F.col("family") == family, F.col(amount_col))).alias("total"),
        )
        for family in FAMILIES
    ]
    return extracts.agg(F.array(*family_aggs).alias("families")).select(
        F.inline("families")
    )
