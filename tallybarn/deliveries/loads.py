"""Parse grain-load exports into a typed table and aggregate totals over deduplicated loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.functions.dates import utc_date
from tallybarn.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, total
from tallybarn.functions.text import blank_to_null
from tallybarn.operators.dedupe import keep_last
from tallybarn.operators.joins import join_dimension
from tallybarn.sources.sheets import get_cell_by_header

# Sort order for deduplication: the last row per load is its latest version.
EXPORT_ORDER = ("landed_at", "file_name", "line_no")
# Matches timestamps such as 3/7/2025 4:05 pm; leading zeros are optional.
_LOAD_TIME_PATTERN = (
    r"(?i)\A\d{1,2}/\d{1,2}/(?!0000)\d{4} (0?[1-9]|1[0-2]):[0-5]?\d [ap]m\z"
)
_LOAD_TIME_FORMAT = "M/d/yyyy h:m a"


def parse_loads(export_lines: DataFrame) -> DataFrame:
    """Parse each export line into a typed row with its file's ``landed_at``. Unparseable cells become null.

    This is a stateless projection, so it supports both batch and streaming input.
    """

    def get_cell(header: str) -> Column:
        return blank_to_null(get_cell_by_header(header))

    return export_lines.select(
        "file_name",
        "line_no",
        get_cell("load_id").try_cast("bigint").alias("load_id"),
        _parse_load_time(get_cell_by_header("date")).alias("load_time"),
        get_cell("crop_year").try_cast("bigint").alias("crop_year"),
        get_cell("entity_share").alias("entity_share"),
        get_cell("crop").alias("crop"),
        get_cell("field").alias("field_name"),
        get_cell("destination").alias("destination"),
        get_cell("amount").try_cast(MONEY_TYPE).alias("amount"),
        get_cell("unit").alias("unit"),
        get_cell("moisture").try_cast(MONEY_TYPE).alias("moisture"),
        get_cell("notes").alias("notes"),
        "landed_at",
    )


def _parse_load_time(text: Column) -> Column:
    """Parse a 12-hour timestamp string to ``TIMESTAMP_NTZ``, using UTC to avoid daylight saving gaps."""
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{_LOAD_TIME_FORMAT} X")
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.when(
        text.rlike(_LOAD_TIME_PATTERN),
        F.timestamp_add("SECOND", F.unix_seconds(utc_timestamp), epoch),
    )


def add_snapshot_month(df: DataFrame) -> DataFrame:
    """Replace ``landed_at`` in loads or exports with ``snapshot_month``, the UTC month the file landed in."""
    return df.withColumn(
        "snapshot_month", F.trunc(utc_date("landed_at"), "month")
    ).drop("landed_at")


def count_rows_per_file(exports: DataFrame, loads: DataFrame) -> DataFrame:
    """Count how many times each export file landed and how many load rows it produced."""
    landing_counts = exports.groupBy("file_name").agg(F.count("*").alias("landings"))
    return join_dimension(
        landing_counts,
        loads.groupBy("file_name").agg(F.count("*").alias("loads")),
        ["file_name"],
    ).fillna(0)


def compute_crop_totals(loads: DataFrame) -> DataFrame:
    """Compute load count, total amount and amount-weighted moisture per crop year, owner, crop and unit.

    Re-exported loads are deduplicated by ``load_id``, keeping the latest export.
    """
    group_keys = ["crop_year", "entity_share", "crop", "unit"]
    loads_with_id = loads.filter("load_id IS NOT NULL").select(
        "load_id", *group_keys, "amount", "moisture", *EXPORT_ORDER
    )
    weight = F.when(F.isnotnull("moisture") & (F.col("amount") > 0), F.col("amount"))
    mean_moisture = F.sum(weight * F.col("moisture")).cast("double") / F.sum(
        weight
    ).cast("double")
    return (
        keep_last(loads_with_id, ["load_id"], EXPORT_ORDER)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("loads"),
            total("amount", MONEY_TOTAL_TYPE).alias("amount"),
            mean_moisture.alias("mean_moisture"),
        )
    )
