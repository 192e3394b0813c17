"""Idempotent strategies for merging a batch into a stored table.

The small aggregates that drive a merge are materialized before being joined back. Otherwise Spark would estimate
their size from the underlying fact table and shuffle it; with their actual size known, they can be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.operators.dedupe import keep_last
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.schema import require_same_columns


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def upsert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``batch`` into ``stored``, keeping the highest row by ``order`` for each key. Ties go to the batch."""
    return keep_last(
        _union_with_source_flag(stored, batch), keys, [*order, "_from_batch"]
    ).drop("_from_batch")


def replace_from_date(
    stored: DataFrame,
    batch: DataFrame,
    date_col: str,
    scope_cols: Sequence[str] = (),
    since: date | None = None,
) -> DataFrame:
    """Within each scope, replace the stored rows dated on or after the batch's earliest date with the batch.

    This handles late-arriving, updated and deleted rows in a table with no primary key. Scopes absent from
    the batch are unchanged, so a tenant whose extract failed loses no data. If the batch is known to be complete
    from an earlier date, pass that date as ``since`` to also capture deletions before the batch's first row.
    """
    require_same_columns(stored, batch)
    cutoff_date = (
        F.min(date_col) if since is None else F.min(F.least(date_col, F.lit(since)))
    )
    cutoffs = materialize(batch.groupBy(*scope_cols).agg(cutoff_date.alias("_cutoff")))
    df = (
        join_dimension(stored, cutoffs, scope_cols)
        if scope_cols
        else stored.withColumn("_cutoff", cutoffs.scalar())
    )
    retained_df = df.filter(F.isnull("_cutoff") | (F.col(date_col) < F.col("_cutoff")))
    return retained_df.select(*stored.columns).unionByName(batch)


def keep_latest_version(
    df: DataFrame, group_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Keep all rows with the highest ``version_col`` in their group. ``df`` is read twice."""
    max_versions_df = materialize(
        df.groupBy(*group_cols).agg(F.max(version_col).alias(version_col))
    )
    return join_dimension(
        df, max_versions_df, [*group_cols, version_col], "inner"
    ).select(*df.columns)


def replace_groups(
    stored: DataFrame, batch: DataFrame, group_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Replace each stored group with the batch's rows for it, unless the stored ``version_col`` is higher."""
    ranked_df = _union_with_source_flag(stored, batch).withColumn(
        "_rank", F.struct(version_col, "_from_batch")
    )
    return keep_latest_version(ranked_df, group_cols, "_rank").drop(
        "_rank", "_from_batch"
    )


def _union_with_source_flag(stored: DataFrame, batch: DataFrame) -> DataFrame:
    require_same_columns(stored, batch)
    return stored.withColumn("_from_batch", F.lit(False)).unionByName(
        batch.withColumn("_from_batch", F.lit(True))
    )
