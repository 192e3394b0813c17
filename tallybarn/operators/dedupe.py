"""Deduplicate to one row per key using an explicit ordering in which nulls sort lowest.

Spark runs a ``row_number() = 1`` filter as a two-phase top-1 (``WindowGroupLimit`` in the plan): each task
keeps only its top row per key before the shuffle, so a key with millions of duplicates shuffles one row
per task. This is as skew-tolerant as ``max_by`` over a struct, is faster in benchmarks, and unlike the
struct allows unused columns to be pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.functions import ColumnOrName


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by``."""
    return keep_first(df, keys, [F.desc(col) for col in order_by])
