"""Range joins rewritten as equi-joins so that Spark does not plan them as nested loop joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.operators.dedupe import keep_first
from tallybarn.operators.lineage import materialize

# Ratio between the cell widths of successive grid levels, and roughly the maximum number of cells per range.
_GRID_FACTOR = 32


def explode_days(periods_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each period into one row per ``day``, including the start and end dates."""
    valid_df = periods_df.filter(F.col(start_col) <= F.col(end_col))
    return valid_df.withColumn("day", F.explode(F.sequence(start_col, end_col)))


def build_day_index(
    periods_df: DataFrame, start_col: str, end_col: str, order_by: str
) -> DataFrame:
    """Build a lookup table with one row per covered ``day``. On overlaps, keep the first period by ``order_by``."""
    return keep_first(explode_days(periods_df, start_col, end_col), ["day"], [order_by])


def find_overlapping_pairs(
    ranges_df: DataFrame, keys: Sequence[str], finest_cell: int
) -> DataFrame:
    """Find pairs of rows with equal ``keys`` whose half-open ranges ``[low, high)`` overlap.

    Returns ``keys`` and the two rows as structs ``earlier`` and ``later``. Input rows must be distinct.

    Two ranges overlap when one starts inside the other. Each range is binned into the cells it covers,
    with longer ranges using coarser grids, and each start point is joined to the cell that contains it
    on every grid in use. As a result, each pair is found once, only nearby ranges are compared, and a
    range of any length produces a bounded number of rows.
    """
    payload = F.struct(
        "low",
        "high",
        *[name for name in ranges_df.columns if name not in {*keys, "low", "high"}],
    )
    level = F.greatest(
        F.floor(F.log(float(_GRID_FACTOR), F.expr("high - low") / finest_cell)),
        F.lit(0),
    )
    width = F.pow(F.lit(_GRID_FACTOR), level).cast("long") * finest_cell
    ranges_df = materialize(
        ranges_df.filter("low < high").select(
            *keys, payload.alias("span"), width.alias("width")
        )
    )
    # Safe to collect: at most 13 powers of the grid factor fit in a long.
    widths = [row.width for row in ranges_df.select("width").distinct().collect()]

    covered_cells_df = ranges_df.select(
        *keys,
        "width",
        F.explode(
            F.expr("sequence(span.low div width, (span.high - 1) div width)")
        ).alias("cell"),
        F.col("span").alias("earlier"),
    )
    start_cells_df = ranges_df.select(
        *keys,
        F.col("span").alias("later"),
        F.explode(F.lit(widths).cast("array<long>")).alias("width"),
    ).withColumn("cell", F.expr("later.low div width"))
    return (
        covered_cells_df.join(start_cells_df, [*keys, "width", "cell"])
        .filter("earlier < later AND later.low < earlier.high")
        .select(*keys, "earlier", "later")
    )
