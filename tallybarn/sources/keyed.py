"""Merge-on-read tables whose upsert cost depends on the batch size rather than the table size.

Each batch is appended as a *segment*, and a view deduplicates by key at read time. Rows in the oldest segment
whose key appears in no later segment pass through that view without a shuffle. The newest segments are compacted
whenever their combined size reaches that of the preceding segment. As a result, both the number of rewrites per
row and the number of segments are logarithmic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.operators.changes import join_snapshots
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import discard, materialize
from tallybarn.operators.schema import require_same_columns
from tallybarn.sources.warehouse import Warehouse, partition_columns

# Compaction is not worthwhile for fewer segments than this.
MIN_SEGMENTS_TO_MERGE = 4
# Up to this many keys are pushed down to the scan, so it can skip files and pages that do not contain them.
MAX_LISTED_KEYS = 1000
_SEGMENT, _HASH = "segment", "key_hash"
_PATCH, _REMOVED = "patch_no", "is_removed"


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table with one row per combination of ``keys``; null keys compare equal.

    Attributes:
        order: Ordering columns for deduplication. The highest row per key is kept; nulls sort lowest.
        lowest_wins: Keep the lowest row instead.
        summed: ``bigint`` columns that are summed across all rows of a key.
        found_by: The subset of keys used for lookups in :meth:`read_keys`. If set, segments are sorted by their hash.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    order: Sequence[str]
    lowest_wins: bool = False
    summed: Sequence[str] = ()
    found_by: Sequence[str] = ()

    def holds(self, batch_no: int) -> bool:
        """Return whether the given batch or a later one has been appended."""
        last_batch_no = self.warehouse.stamp(self.name)
        return last_batch_no is not None and int(last_batch_no) >= batch_no

    def append(self, batch: DataFrame, batch_no: int) -> None:
        """Upsert a batch. Batch numbers must increase; a batch replayed after a restart is skipped."""
        if self.holds(batch_no):
            return
        deduplicated = self._winners(batch)
        if self.warehouse.exists(self.name):
            require_same_columns(self._stored().drop(_SEGMENT, _HASH), deduplicated)
        self._write(deduplicated, batch_no)
        sizes = self._segment_sizes()
        if segments_to_compact := list(sizes)[
            find_compaction_start(list(sizes.values())) :
        ]:
            self._write(
                self._winners(
                    self._stored().filter(F.col(_SEGMENT) >= segments_to_compact[0])
                ),
                batch_no,
                segments_to_compact,
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.warehouse.read(self.name)

    def read_keys(self, wanted: DataFrame) -> DataFrame:
        """Return the current rows that match ``wanted`` on the ``found_by`` columns. Nulls never match."""
        stored = self._stored()
        hashes = (
            wanted.select(F.xxhash64(*self.found_by))
            .distinct()
            .limit(MAX_LISTED_KEYS + 1)
            .collect()
        )
        if len(hashes) <= MAX_LISTED_KEYS:
            stored = stored.filter(
                f"{_HASH} IN ({', '.join(f'{key_hash}L' for (key_hash,) in hashes) or 'NULL'})"
            )
        return self._winners(join_dimension(stored, wanted, self.found_by, "left_semi"))

    def _stored(self) -> DataFrame:
        return self.warehouse.read_stored(self.name)

    def _segment_sizes(self) -> dict[int, int]:
        """Return each segment's size in bytes, oldest first. A segment is identified by its last batch number."""
        sizes = self.warehouse.sizes(self.name).items()
        return dict(
            sorted(
                (int(partition_columns(partition)[_SEGMENT]), size)
                for partition, (_, size) in sizes
            )
        )

    def _write(
        self, rows: DataFrame, segment: int, replaced_segments: Sequence[int] = ()
    ) -> None:
        retained_segments = [
            segment_no
            for segment_no in self._segment_sizes()
            if segment_no not in replaced_segments
        ]
        view_sql = self._view(
            rows.columns, retained_segments[0] if retained_segments else None
        )
        hashed = rows.withColumn(_HASH, F.xxhash64(*self.found_by or self.keys))
        if self.found_by:
            hashed = hashed.repartitionByRange(_HASH, *self.keys).sortWithinPartitions(
                _HASH
            )
        segment_rows = hashed.withColumn(_SEGMENT, F.lit(segment).cast("long"))
        self.warehouse.replace_partitions(
            self.name,
            segment_rows,
            [_SEGMENT],
            replaced_segments,
            str(segment),
            view_sql,
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return rows.sparkSession.sql(
            self._winners_sql(rows.drop(_SEGMENT, _HASH).columns, "{rows}"), rows=rows
        )

    def _winners_sql(self, columns: Sequence[str], source: str) -> str:
        keys = ", ".join(self.keys)
        value_columns = [
            name for name in columns if name not in (*self.keys, *self.summed)
        ]
        agg_function = "min_by" if self.lowest_wins else "max_by"
        dedup_expr = f"{agg_function}(struct({', '.join(value_columns)}), struct({', '.join(self.order)}))"
        sum_exprs = "".join(f", sum({name}) AS {name}" for name in self.summed)
        select_list = ", ".join(
            f"winner.{name}" if name in value_columns else name for name in columns
        )
        return f"SELECT {select_list} FROM (SELECT {keys}, {dedup_expr} AS winner{sum_exprs} FROM {source} GROUP BY {keys})"

    def _view(self, columns: Sequence[str], oldest_segment: int | None) -> str:
        base_query = f"SELECT {', '.join(columns)} FROM {{stored}}"
        if oldest_segment is None:
            return base_query
        return (
            f"WITH updated AS (SELECT DISTINCT {_HASH} FROM {{stored}} WHERE {_SEGMENT} > {oldest_segment}) "
            f"{base_query} LEFT ANTI JOIN updated USING ({_HASH}) WHERE {_SEGMENT} = {oldest_segment} "
            f"UNION ALL {self._winners_sql(columns, f'{{stored}} LEFT SEMI JOIN updated USING ({_HASH})')}"
        )


@dataclass(frozen=True)
class PatchedTable(KeyedTable):
    """A keyed table with last-write-wins semantics, so rows can also be deleted or reverted to older values.

    Deletes are stored as tombstones, which are hidden from readers and purged once there are no older rows to mask.
    """

    order: Sequence[str] = (_PATCH,)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which must have unique keys, and return the result."""
        patch_no = self.last_patch() + 1
        versioned_rows = rows.withColumns(
            {_REMOVED: F.lit(False), _PATCH: F.lit(patch_no)}
        )
        self._write(versioned_rows, patch_no, list(self._segment_sizes()))
        return self.read()

    def patch(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Replace the current rows in ``before`` with ``after`` and return the table. Only changes are written.

        ``before`` must include the current row for every key in ``after``.
        """
        patch_no = self.last_patch() + 1
        columns = self.read().columns
        diff = join_snapshots(before, after, self.keys).filter("NOT old <=> new")
        changes = materialize(
            diff.select("key.*", "new.*", F.isnull("new").alias(_REMOVED))
        )
        if not changes.isEmpty():
            self.append(
                changes.select(*columns, _REMOVED, F.lit(patch_no).alias(_PATCH)),
                patch_no,
            )
        discard(changes)
        return self.read()

    def last_patch(self) -> int:
        """Return the latest patch number, or 0 if nothing has been written."""
        return int(self.warehouse.stamp(self.name) or 0)

    def last_patched_keys(self) -> DataFrame:
        """Return the keys inserted, updated or deleted by the latest write."""
        patch_no = self.last_patch()
        return (
            self._stored()
            .filter(f"{_SEGMENT} = {patch_no} AND {_PATCH} = {patch_no}")
            .select(*self.keys)
        )

    def _write(
        self, rows: DataFrame, segment: int, replaced_segments: Sequence[int] = ()
    ) -> None:
        if set(self._segment_sizes()) <= set(replaced_segments):
            rows = rows.filter(f"NOT {_REMOVED} OR {_PATCH} = {segment}")
        super()._write(rows, segment, replaced_segments)

    def _view(self, columns: Sequence[str], oldest_segment: int | None) -> str:
        return f"SELECT * EXCEPT ({_REMOVED}, {_PATCH}) FROM ({super()._view(columns, oldest_segment)}) WHERE NOT {_REMOVED}"


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first segment to compact with all later ones, or ``len(sizes)`` if there is none."""
    candidates = (
        start
        for start in range(len(sizes) - MIN_SEGMENTS_TO_MERGE + 1)
        if sizes[start] <= sum(sizes[start + 1 :])
    )
    return next(candidates, len(sizes))
