"""Checks that an aggregated table has the grain its consumers expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.functions.money import null_to_zero


def split_keys(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the keys that have multiple distinct combinations of ``attributes``, with the count in ``variants``."""
    return _count_variants(df, keys, attributes).filter("variants > 1")


def find_grain_violations(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return every distinct attribute combination for the keys reported by :func:`split_keys`."""
    variant_count = F.count("*").over(Window.partitionBy(*keys))
    return (
        df.select(*keys, *attributes)
        .distinct()
        .withColumn("variants", variant_count)
        .filter("variants > 1")
    )


def grain_summary(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return a single-row summary of whether ``keys`` uniquely determine ``attributes``."""
    violation_count = F.count_if(F.col("variants") > 1)
    return _count_variants(df, keys, attributes).agg(
        F.count("*").alias("key_groups"),
        null_to_zero(F.sum("variants")).alias("full_groups"),
        violation_count.alias("split_keys"),
        (violation_count == 0).alias("passed"),
    )


def _count_variants(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_distinct(F.struct(*attributes)).alias("variants")
    )
