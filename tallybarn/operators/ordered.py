"""Order-dependent operators for skewed keys that may be too large for a single window partition.

Each operator splits a key's rows into ordered *blocks*, runs its window function within each block, and
uses one summary row per block to carry state across block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize

# Each block of the median histogram spans a factor of e^(1/16), about 6% of the value.
_BLOCKS_PER_LOG_UNIT = 16


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the lag of ``value_col`` per key, ordered by ``order_by``; null for a key's first row.

    The ``order_by`` columns go from coarse to fine, and all but the last define the blocks. A block's first row
    takes the last value of the previous block, which is computed recursively. No window partition therefore holds
    more rows than the cardinality of one ordering column. Key, ordering and value columns must not be null.
    """
    *block_cols, finest_col = order_by
    lag_in_block = F.lag(value_col).over(
        Window.partitionBy(*keys, *block_cols).orderBy(finest_col)
    )
    if not block_cols:
        return df.withColumn(output_col, lag_in_block)
    last_values_df = df.groupBy(*keys, *block_cols).agg(
        F.max_by(value_col, finest_col).alias(value_col)
    )
    block_lag_df = with_previous_value(
        last_values_df, keys, block_cols, value_col, output_col
    ).drop(value_col)
    return df.join(block_lag_df, [*keys, *block_cols]).withColumn(
        output_col, F.coalesce(lag_in_block, output_col)
    )


def match_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """As-of join ``left`` to ``right``, reusing a right row only when its key has no unmatched right rows.

    Both orderings must start with a date column; keys and dates must not be null. Each left row matches the latest
    right row on or before its date that later left rows do not need. If earlier right rows run out, it matches a later
    one, and if all run out, it reuses the last. Left rows whose key is missing from ``right`` are dropped.
    Each window partition holds either a single day of a key or one row per day of a key.
    """

    def add_daily_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        day_window = Window.partitionBy(*keys, order_by[0]).orderBy(*order_by[1:])
        return materialize(
            df.withColumns(
                {"_day": F.col(order_by[0]), "_place": F.row_number().over(day_window)}
            )
        )

    left, right = add_daily_row_number(left, left_order), add_daily_row_number(
        right, right_order
    )
    tagged_dfs = [
        df.select(*keys, "_day", F.lit(df is left).alias("asks"))
        for df in (left, right)
    ]
    asc_window = Window.partitionBy(*keys).orderBy("_day")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("_day"))
    right_surplus = F.when(
        F.col("asked") > 0, F.col("offered_through") - F.col("asked_through")
    )
    skipped_count = F.greatest(F.min(right_surplus).over(desc_window), F.lit(0))
    offsets = materialize(
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .groupBy(*keys, "_day")
        .agg(
            F.count_if("asks").alias("asked"),
            F.count_if(~F.col("asks")).alias("offered"),
        )
        .withColumns(
            {
                f"{name}_through": F.sum(name).over(asc_window)
                for name in ("asked", "offered")
            }
        )
        .select(
            *keys,
            "_day",
            (F.col("offered_through") - F.col("offered")).alias("_offered_before"),
            (F.col("asked_through") - F.col("asked") + skipped_count).alias("_skip"),
            F.max("offered_through").over(desc_window).alias("_offers"),
        )
    )
    lhs = join_dimension(left, offsets, [*keys, "_day"]).withColumn(
        "_number", F.expr("least(_skip + _place, _offers)")
    )
    rhs = join_dimension(right, offsets, [*keys, "_day"]).withColumn(
        "_number", F.expr("_offered_before + _place")
    )
    temp_cols = ("_day", "_place", "_offered_before", "_skip", "_offers")
    return join_dimension(
        lhs.drop(*temp_cols), rhs.drop(*temp_cols), [*keys, "_number"], "inner"
    ).drop("_number")


def exact_median(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return ``keys``, ``median`` and ``observations`` for non-negative decimals with frequencies in ``weight_col``.

    Spark's built-in exact percentile holds all of a key's values in one task's memory. Instead, this uses a
    log-scale histogram to find the one or two blocks that contain the median, then sorts only their distinct
    values, of which there is at most one per cent in the block's range. For an even count, the median is the
    mean of the two middle values.
    """
    counts_df = counts_df.withColumn(
        "_block", F.floor(F.log1p(value_col) * _BLOCKS_PER_LOG_UNIT)
    )
    key_window = Window.partitionBy(*keys)
    median_blocks_df = (
        counts_df.groupBy(*keys, "_block")
        .agg(F.sum(weight_col).alias("_count"))
        .withColumns(
            {
                "observations": F.sum("_count").over(key_window),
                "_before": F.sum("_count").over(key_window.orderBy("_block"))
                - F.col("_count"),
            }
        )
        .filter(_contains_median())
        .drop("_count")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    middle_values_df = (
        join_dimension(counts_df, median_blocks_df, [*keys, "_block"], "inner")
        .groupBy(*keys, "_block", "observations", "_before", value_col)
        .agg(F.sum(weight_col).alias("_count"))
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_count").over(block_window) - F.col("_count"),
        )
        .filter(_contains_median())
    )
    median = (F.min(value_col) + F.max(value_col)) * F.expr("0.5")
    return middle_values_df.groupBy(*keys).agg(
        median.alias("median"), F.max("observations").alias("observations")
    )


def _contains_median() -> Column:
    """Return whether the ``_count`` positions following ``_before`` include a median position."""
    return F.expr(
        "2 * _before <= observations AND 2 * (_before + _count) >= observations"
    )
