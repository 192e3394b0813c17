"""Table maintenance job that expires old snapshots and compacts small files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.operators.concurrency import run_concurrently
from tallybarn.operators.merge import stack
from tallybarn.plans.load import AccountingLoad
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources.upkeep import (
    SNAPSHOT_DATE_COLUMNS,
    TARGET_FILE_BYTES,
    RetentionPolicy,
    compact,
    expire_snapshots,
)
from tallybarn.sources.warehouse import in_partitions

log = logging.getLogger(__name__)


def snapshot_upkeep_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    retention: RetentionPolicy = RetentionPolicy(),
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Expire old snapshots and compact the small files of every published table.

    Missing item, customer, vendor and aging snapshot tables are loaded first. Returns each snapshot's
    ``row_count`` and ``is_kept`` flag. Run ``tallybarn superseded`` to list the directories no longer referenced.
    Like any writer, this job must not run concurrently with another that publishes the same tables.
    """
    load = AccountingLoad(spark, source_dir, output_dir, settings)
    warehouse = load.warehouse
    load_steps = {
        "dim_item": load.items,
        "dim_customer": load.customers,
        "dim_vendor": load.vendors,
        "aging": load.aging,
    }

    def apply_retention(table: str) -> DataFrame:
        before_df = warehouse.read(table)
        expired_partitions = expire_snapshots(
            warehouse, table, retention, settings.as_of
        )
        return _summarise_snapshots(
            table, before_df.filter(in_partitions(expired_partitions)), is_kept=False
        )

    with warehouse.together():
        load.all_of(
            {
                name: step
                for name, step in load_steps.items()
                if not warehouse.exists(f"{name}_snapshots")
            }
        )
        tables = warehouse.tables()
        snapshot_tables = [table for table in tables if table.endswith("_snapshots")]
        expired_summaries = run_concurrently(
            spark, *[partial(apply_retention, table) for table in snapshot_tables]
        )
        compacted_partitions = run_concurrently(
            spark,
            *[partial(compact, warehouse, table, target_bytes) for table in tables],
        )
    log.info(
        "merged the files of %s",
        {
            table: partitions
            for table, partitions in zip(tables, compacted_partitions)
            if partitions
        },
    )
    return stack(
        [
            *expired_summaries,
            *[
                _summarise_snapshots(table, warehouse.read(table), is_kept=True)
                for table in snapshot_tables
            ],
        ]
    )


def _summarise_snapshots(table: str, df: DataFrame, is_kept: bool) -> DataFrame:
    date_column = next(name for name in SNAPSHOT_DATE_COLUMNS if name in df.columns)
    series = next(
        (F.col(name) for name in ("report", "dimension") if name in df.columns),
        F.lit(None).cast("string"),
    )
    grouped = df.groupBy(
        F.lit(table).alias("table_name"),
        series.alias("series"),
        F.col(date_column).alias("snapshot"),
    )
    return grouped.agg(F.count("*").alias("row_count"), F.lit(is_kept).alias("is_kept"))
