"""Streaming aggregation of weekly hours from paginated timesheet pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import upsert
from tallybarn.sources.tables import stream_table
from tallybarn.sources.warehouse import Warehouse, collect_partition_values
from tallybarn.streaming.runner import apply_batches
from tallybarn.workforce.timesheets import (
    PULL_ENTRY_KEY,
    explode_covered_weeks,
    sightings,
    aggregate_weekly_hours,
)

_MONTH = "week_month"


def stream_timesheet_weeks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each worker's weekly hours as pages of overlapping pulls arrive out of order.

    A later page can replace an entry or move it to another week, so totals cannot simply be accumulated.
    Each pull's entry versions are persisted, and the months covered by a micro-batch are recomputed from them.
    """
    warehouse = Warehouse(spark, output_dir)

    def process_batch(batch: DataFrame, _: int) -> None:
        entries = materialize(_with_week_month(sightings(batch)), spark)
        months = collect_partition_values(
            _with_week_month(explode_covered_weeks(entries.select("pulled_on"))), _MONTH
        )
        month_filter = F.col(_MONTH).isin(months)

        def overwrite_months(table: str, df: DataFrame) -> DataFrame:
            return warehouse.replace_partitions(table, df, [_MONTH], cleared=months)

        if warehouse.exists("timesheet_sightings"):
            entries = upsert(
                warehouse.read("timesheet_sightings").filter(month_filter),
                entries,
                PULL_ENTRY_KEY,
                ["page_id"],
            )
        all_entries = overwrite_months("timesheet_sightings", entries)
        overwrite_months(
            "timesheet_weeks",
            _with_week_month(aggregate_weekly_hours(all_entries.filter(month_filter))),
        )

    pulls = stream_table(spark, source_dir, "timesheet_pulls", files_per_batch)
    projected = pulls.select(
        *PULL_ENTRY_KEY, "page_id", "user_id", "work_date", "duration"
    )
    return apply_batches(projected, process_batch, warehouse, "timesheet_weeks").drop(
        _MONTH
    )


def _with_week_month(df: DataFrame) -> DataFrame:
    return df.withColumn(_MONTH, F.trunc("week_of", "month"))
