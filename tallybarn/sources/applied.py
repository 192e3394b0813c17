"""Change detection for incremental loads, based on a log of the landed content already applied to each table.

File names, sizes, timestamps and row counts are unreliable: a retried download reuses its name, and an edit can leave
the rest unchanged. Each *unit* (a page or a pull) is therefore tracked by a content digest. Hashing scans all landed
data but needs no parsing or shuffling of it. Archive old pulls out of the landing zone to keep that scan small.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallybarn.operators.changes import compute_group_digests
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import stack
from tallybarn.sources.warehouse import Warehouse


class ChangeSet(NamedTuple):
    """Keys of active units (``in_force``) and of new, modified or deleted ones (``changed``; ``None`` on first run)."""

    in_force: DataFrame
    changed: DataFrame | None


def detect_and_log_changes(
    warehouse: Warehouse,
    table: str,
    landed_df: DataFrame,
    keys: Sequence[str],
    delete_scope: DataFrame | bool,
) -> ChangeSet:
    """Compare ``landed_df`` with the content already applied to ``table``, and record it in ``log/applied_<table>``.

    Call this first, within the transaction that updates the table. ``delete_scope`` controls how a unit missing from
    the landing zone is handled. The unit is deleted if ``delete_scope`` is true, or is a DataFrame with a subset of
    the key columns and a row matching the unit. Otherwise it is treated as archived and remains active.
    """
    log_table = f"log/applied_{table}"
    digests_df = compute_group_digests(landed_df, keys)
    if not (warehouse.exists(log_table) and warehouse.exists(table)):
        return ChangeSet(warehouse.replace(log_table, digests_df).select(*keys), None)

    digests_df = materialize(digests_df)
    applied_df = warehouse.read(log_table)
    missing_df = join_dimension(applied_df, digests_df, keys, "left_anti")
    if isinstance(delete_scope, DataFrame):
        deleted_df = join_dimension(
            missing_df, delete_scope, delete_scope.columns, "left_semi"
        )
    else:
        deleted_df = missing_df if delete_scope else missing_df.limit(0)
    changed_df = materialize(
        stack(
            [
                join_dimension(digests_df, applied_df, digests_df.columns, "left_anti"),
                deleted_df,
            ]
        ).select(*keys)
    )
    if not changed_df.isEmpty():
        applied_df = warehouse.replace(
            log_table,
            stack(
                [digests_df, join_dimension(missing_df, changed_df, keys, "left_anti")]
            ),
        )
    return ChangeSet(applied_df.select(*keys), changed_df)
