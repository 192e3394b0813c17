"""Skew-tolerant join used by all jobs to attach a dimension or per-key aggregate to a fact table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread: str | None = None,
) -> DataFrame:
    """Join ``dim_df`` to ``fact_df`` on the shared ``keys`` columns. Null keys never match.

    No broadcast hint is used: Spark broadcasts the dimension when it is smaller than
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise. Adaptive query execution
    (AQE) then splits skewed partitions, but only if the join shares neither shuffle with another operator.
    An aggregation on the same keys, either on the dimension or after the join, would share one. Adding a
    hash of the keys to the join keys gives the join its own shuffles, so AQE skew handling still applies.

    If many fact rows have a null key, pass a high-cardinality column as ``spread``. It is used to salt those
    rows across partitions, so they are not all sent to a single task.
    """
    if how in ("left_semi", "left_anti"):
        # AQE can only split the left side of a semi or anti join, so deduplicate hot keys on the right.
        dim_df = dim_df.select(*keys).distinct()
    key_hash = F.xxhash64(*keys)
    fact_hash = key_hash
    if spread:
        has_null_key = reduce(or_, map(F.isnull, keys))
        fact_hash = F.when(has_null_key, F.xxhash64(spread)).otherwise(key_hash)
    joined_df = fact_df.withColumn(_KEY_HASH, fact_hash).join(
        dim_df.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined_df.drop(_KEY_HASH)
