"""Jobs and reports for grain delivery loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybarn.deliveries import loads
from tallybarn.sources.tables import read_landed_exports
from tallybarn.sources.warehouse import Warehouse


def delivery_loads_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union grain-load exports with differing headers into one typed table, with one snapshot per landing month.

    A rerun overwrites only the months that have source files. Logs the row count per file.
    """
    warehouse = Warehouse(spark, output_dir)
    files_df, lines_df = read_landed_exports(spark, source_dir)
    snapshots_df = loads.add_snapshot_month(loads.parse_loads(lines_df))
    source_months_df = loads.add_snapshot_month(files_df).select("snapshot_month")
    with warehouse.together():
        published_df = warehouse.replace_snapshots(
            "delivery_loads", snapshots_df, source_months_df
        )
        warehouse.replace(
            "log/delivery_files", loads.count_rows_per_file(files_df, published_df)
        )
    return published_df


def delivery_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum delivered grain by crop year, owner, crop and unit, deduplicating re-exported loads to the latest version."""
    return loads.compute_crop_totals(
        loads.parse_loads(read_landed_exports(spark, source_dir).lines)
    )
