"""Maintenance for published tables: small-file compaction and snapshot retention."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import functions as F

from tallybarn.sources.warehouse import Warehouse, partition_columns

TARGET_FILE_BYTES = 128 << 20
# Partition columns that hold a snapshot date.
SNAPSHOT_DATE_COLUMNS = ("snapshot_month", "report_date")


@dataclass(frozen=True)
class RetentionPolicy:
    """Tiered retention: keep all snapshots for ``days``, the latest per month for ``months``, then the latest per year.

    Yearly snapshots expire after ``years``, if set. The most recent snapshot is always retained.
    """

    days: int = 35
    months: int = 13
    years: int | None = None

    def kept(self, snapshot_dates: Collection[date], as_of: date) -> set[date]:
        """Return the snapshot dates to retain for a single series."""
        sorted_dates = sorted(snapshot_dates)
        latest_by_month = {
            12 * (as_of.year - day.year) + as_of.month - day.month: day
            for day in sorted_dates
        }
        latest_by_year = {as_of.year - day.year: day for day in sorted_dates}
        return {
            *sorted_dates[-1:],
            *[day for day in sorted_dates if (as_of - day).days < self.days],
            *[day for age, day in latest_by_month.items() if age < self.months],
            *[
                day
                for age, day in latest_by_year.items()
                if self.years is None or age < self.years
            ],
        }


def expire_snapshots(
    warehouse: Warehouse, table: str, retention: RetentionPolicy, as_of: date
) -> list[str]:
    """Expire a table's snapshots according to ``retention`` and return the expired partitions.

    Partitions that differ in another column, such as payables and receivables, are treated as separate series.
    No rows are rewritten and no files are deleted; the directories are listed by :meth:`Warehouse.superseded`.
    """
    partitions_by_series = defaultdict(dict)
    for partition in warehouse.lineage(table):
        partition_values = partition_columns(partition)
        if not (
            snapshot_dates := [
                partition_values.pop(name)
                for name in SNAPSHOT_DATE_COLUMNS
                if name in partition_values
            ]
        ):
            raise ValueError(f"{table} is not partitioned into snapshots")
        partitions_by_series[tuple(partition_values.values())][
            date.fromisoformat(snapshot_dates[0])
        ] = partition
    expired = sorted(
        series[day]
        for series in partitions_by_series.values()
        for day in series.keys() - retention.kept(series, as_of)
    )
    if expired:
        warehouse.rewrite(table, warehouse.read_stored(table, ()), without=expired)
    return expired


def compact(
    warehouse: Warehouse, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact partitions with more than twice the file count their size requires, and return their names.

    Row order is preserved, including any sorting or clustering. Rows are range-partitioned into chunks of about
    ``target_bytes``, which spreads a large partition over many tasks. Downstream tables do not become stale.
    """
    partition_stats = warehouse.sizes(table).items()
    fragmented_sizes = {
        partition: size
        for partition, (num_files, size) in partition_stats
        if num_files > 2 * math.ceil(size / target_bytes)
    }
    if fragmented_sizes:
        sort_keys = {
            "_file": F.col("_metadata.file_path"),
            "_row": F.col("_metadata.row_index"),
        }
        num_ranges = math.ceil(sum(fragmented_sizes.values()) / target_bytes)
        rows = (
            warehouse.read_stored(table, fragmented_sizes)
            .withColumns(sort_keys)
            .repartitionByRange(num_ranges, *sort_keys)
        )
        partition_keys = partition_columns(next(iter(fragmented_sizes)))
        warehouse.rewrite(
            table,
            rows.sortWithinPartitions(*partition_keys, *sort_keys).drop(*sort_keys),
        )
    return sorted(fragmented_sizes)
