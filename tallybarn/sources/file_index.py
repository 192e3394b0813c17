"""File index for a landed table, so that a rerun reads only new files and those of the years being rebuilt.

The index has one row per file and calendar period, with a digest of the file's rows in that period. Digests are
additive, so a period's digest can be computed without scanning data and is unchanged when rows only move between
files. Files are identified by path, size and modification time. A file that lands again is reread, and only counts
as a change if its content differs.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn import __version__
from tallybarn.operators.changes import compute_group_digests, stable_fingerprint
from tallybarn.operators.joins import join_dimension
from tallybarn.sources.warehouse import Warehouse

_FILE_KEY_COLUMN = "file_key"
# Spark applies filters on these metadata fields during file listing, so pruned files are never opened.
_FILE_KEY_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


@dataclass(frozen=True)
class FileIndex:
    """A file index stored in the warehouse as ``log/files_<table>``, grouped by the calendar column ``period``."""

    warehouse: Warehouse
    table: str
    period: str

    @property
    def name(self) -> str:
        return f"log/files_{self.table}"

    def update(self, files: DataFrame, rows: DataFrame) -> dict[object, str]:
        """Index new ``files``, drop entries for deleted ones, and return the digest of each non-empty period.

        Both arguments are file scans. ``files`` must be listed first, or a file landing between the two would be
        indexed as empty. Rows with a null period are excluded. A schema change in ``rows`` triggers a full rebuild.
        """
        fingerprint = stable_fingerprint(__version__, rows.dtypes)
        current_files = files.select(F.expr(_FILE_KEY_EXPR).alias(_FILE_KEY_COLUMN))
        if self.warehouse.stamp(self.name) != fingerprint:
            index = self.warehouse.replace(
                self.name, self._entries(current_files, rows), stamp=fingerprint
            )
        else:
            index = self.warehouse.read(self.name)
            new_files = join_dimension(
                current_files, index, [_FILE_KEY_COLUMN], "left_anti"
            )
            stale_entries = join_dimension(
                index, current_files, [_FILE_KEY_COLUMN], "left_anti"
            )
            if not (new_files.isEmpty() and stale_entries.isEmpty()):
                retained_entries = join_dimension(
                    index, current_files, [_FILE_KEY_COLUMN], "left_semi"
                )
                new_entries = self._entries(
                    new_files, rows.filter(_build_file_filter(new_files))
                )
                index = self.warehouse.replace(
                    self.name,
                    retained_entries.unionByName(new_entries),
                    stamp=fingerprint,
                )
        period_digests = (
            index.dropna(subset=[self.period]).groupBy(self.period).agg(F.sum("digest"))
        )
        return {period: str(digest) for period, digest in period_digests.collect()}

    def holding(self, periods: Collection[object]) -> Column:
        """Return a scan filter that prunes files with no rows in the given ``periods``."""
        return _build_file_filter(
            self.warehouse.read(self.name).filter(
                F.col(self.period).isin(list(periods))
            )
        )

    def _entries(self, files: DataFrame, rows: DataFrame) -> DataFrame:
        """Build index entries for ``files``, including empty files so that they are not read again."""
        return join_dimension(
            files,
            compute_group_digests(
                rows.withColumn(_FILE_KEY_COLUMN, F.expr(_FILE_KEY_EXPR)),
                [_FILE_KEY_COLUMN, self.period],
            ),
            [_FILE_KEY_COLUMN],
        )


def _build_file_filter(files: DataFrame) -> Column:
    """Build a filter matching ``files``. Collects one key per file, which is smaller than a scan's own listing."""
    keys = ", ".join(
        f"{key}L" for (key,) in files.select(_FILE_KEY_COLUMN).distinct().collect()
    )
    return F.expr(f"{_FILE_KEY_EXPR} IN ({keys})") if keys else F.lit(False)
