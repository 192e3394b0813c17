"""Streaming ingestion of grain load exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.deliveries.loads import EXPORT_ORDER, parse_loads
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.sources.exports import number_lines
from tallybarn.sources.files import stream_export_lines
from tallybarn.sources.keyed import KeyedTable
from tallybarn.sources.sheets import parse_csv_lines
from tallybarn.sources.tables import stream_table
from tallybarn.sources.warehouse import Warehouse
from tallybarn.streaming.runner import (
    apply_batches,
    run_available_now,
    many_small_files,
)


def stream_delivery_loads(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the loads of each grain load export exactly once, no matter how late a duplicate arrives.

    The deduplication state holds only export file names. Spark's file sink commits each micro-batch.
    """
    warehouse = Warehouse(spark, output_dir)
    exports = stream_table(
        spark, source_dir, "load_exports", files_per_batch
    ).dropDuplicates(["file_name"])
    loads = parse_loads(parse_csv_lines(exports)).drop("landed_at")
    table_path = f"{warehouse.root}/streamed_loads"
    run_available_now(
        loads.writeStream.format("parquet").option("path", table_path),
        warehouse,
        "streamed_loads",
    )
    return spark.read.schema(loads.schema).parquet(table_path)


def watch_load_exports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the CSV files in ``load_exports`` and maintain the latest version of each grain load.

    Exports are deduplicated by file name, and an older export never overwrites a newer one. Lines without a load
    ID are quarantined. Writes are append-only, so their cost scales with the micro-batch size, and replays of
    committed batches are skipped. Files of any size are read in parallel, with one task per split.
    """
    warehouse = Warehouse(spark, output_dir)
    current_loads = KeyedTable(
        warehouse, "current_loads", ["load_id"], EXPORT_ORDER, summed=["sightings"]
    )
    file_log = KeyedTable(
        warehouse,
        "log/watched_exports",
        ["file_name"],
        ["landed_at"],
        True,
        found_by=["file_name"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if current_loads.holds(batch_id):
            return
        batch_files, lines = number_lines(batch, spark)
        if warehouse.exists(file_log.name):
            lines = join_dimension(
                lines,
                materialize(file_log.read_keys(batch_files)),
                ["file_name"],
                "left_anti",
            )
        loads = materialize(parse_loads(lines))
        quarantined = loads.filter("load_id IS NULL").withColumn(
            "batch", F.lit(batch_id)
        )
        id_cols = ("load_id", "file_name", "line_no", "landed_at")
        valid = loads.filter("load_id IS NOT NULL").selectExpr(
            *id_cols, *loads.drop(*id_cols).columns, "1L AS sightings"
        )
        file_log.append(batch_files, batch_id)
        warehouse.replace_partitions(
            "findings/lines_without_load_id", quarantined, ["batch"]
        )
        current_loads.append(valid, batch_id)

    with many_small_files(spark):
        raw_lines = stream_export_lines(
            spark, f"{source_dir}/load_exports", files_per_batch
        )
        return apply_batches(raw_lines, process_batch, warehouse, current_loads.name)
