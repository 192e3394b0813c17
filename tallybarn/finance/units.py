"""Location sizes ("units": acres or head), used as divisors to normalize metrics across locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.finance.segments import pillar
from tallybarn.functions.money import null_to_zero
from tallybarn.functions.text import blank_to_null, to_number, trim_white_space
from tallybarn.operators.dedupe import keep_first
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.pushdown import block_filter_pushdown
from tallybarn.operators.rules import Rules
from tallybarn.sources.sheets import get_cell_by_header


def parse_unit_lines(sheet: DataFrame, rules: Rules) -> DataFrame:
    """Parse each line of the units sheet into its current location name, size and pillar."""
    parsed = sheet.select(
        "line_no",
        blank_to_null(trim_white_space(get_cell_by_header("Location"))).alias(
            "location_name"
        ),
        to_number(get_cell_by_header("Unit")).alias("unit"),
    )
    mapped_location = F.when(
        F.isnotnull("location_name"), rules["unit_location"].map("location_name")
    )
    with_location = block_filter_pushdown(
        parsed.withColumn("location_name", mapped_location), ["location_name"]
    )
    return with_location.withColumn("pillar", pillar(rules))


def compute_unit_divisors(unit_lines: DataFrame, rules: Rules) -> DataFrame:
    """Return one ``unit`` per location, replacing 0 with 1. Parent ranches use the sum of their distinct members."""
    valid_lines = unit_lines.filter("location_name IS NOT NULL").select(
        "location_name", "unit", "line_no"
    )
    locations = keep_first(valid_lines, ["location_name"], ["line_no"])
    parent_totals = (
        locations.withColumn("parent", rules["ranch_parent"].first("location_name"))
        .filter("parent <> location_name")
        .groupBy(F.col("parent").alias("location_name"))
        .agg(
            F.sum("unit").alias("members_unit"),
            F.count("*").cast("int").alias("members"),
        )
    )
    is_parent = F.col("location_name").isin(
        *{rule.outcome for rule in rules["ranch_parent"].lines}
    )
    unit = F.when(is_parent, null_to_zero("members_unit")).otherwise(F.col("unit"))
    return join_dimension(locations, parent_totals, ["location_name"]).select(
        "location_name",
        F.when(unit == 0, 1.0).otherwise(unit).alias("unit"),
        null_to_zero("members").alias("members"),
    )
