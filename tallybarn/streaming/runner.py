"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallybarn.operators.schema import empty_table
from tallybarn.sources.crowded import file_packing_options
from tallybarn.sources.warehouse import Warehouse


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Configure streams started inside the block to list and read many files per task.

    By default, file listing uses one task per path, up to 10,000, and a scan packs at most 32 files into a task.
    Spark exposes these options only at session level. Options already set on the session are not overridden.
    """
    options = file_packing_options(spark)
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    writer: DataStreamWriter, warehouse: Warehouse, checkpoint_name: str
) -> None:
    """Resume from the named checkpoint and block until all available files are processed."""
    checkpoint_dir = f"{warehouse.root}/progress/{checkpoint_name}"
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    table: str,
) -> DataFrame:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its ID, then return ``table``.

    The callback is responsible for writing ``table``. All writes of a micro-batch are committed atomically.
    """

    def process_atomically(batch: DataFrame, batch_id: int) -> None:
        with warehouse.together():
            process_batch(batch, batch_id)

    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_atomically),
        warehouse,
        table,
    )
    if not warehouse.exists(table):
        # No input files yet. Process an empty batch so that the table exists for readers.
        process_atomically(empty_table(warehouse.spark, stream.schema), -1)
    return warehouse.read(table)
