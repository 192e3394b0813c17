"""Prevent predicate pushdown on columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame


def block_filter_pushdown(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the same rows with an optimizer barrier that stops filters on ``columns`` from being pushed down.

    Spark pushes a filter below a projection by inlining the column's expression, which evaluates it twice, and
    the copies multiply across chained projections. Filters cannot be pushed through a generator that produces
    their columns, so ``columns`` are routed through a single-row ``explode``. Other filters are still pushed down.
    """
    if not columns:
        return df
    barrier_df = df.selectExpr(
        "*", f"explode(array(struct({', '.join(columns)}))) AS _settled"
    )
    return barrier_df.selectExpr(
        *[f"_settled.{name}" if name in columns else f"`{name}`" for name in df.columns]
    )
