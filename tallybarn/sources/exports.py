"""Parse grain-load exports into numbered lines with their file's header, from whole bodies or files of any size."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybarn.operators.dedupe import keep_first
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.sources.sheets import parse_csv_lines, parse_header_cells, with_cells

_LANDING_KEY = ("file_name", "landed_at")
_SPLIT_KEY = ("file_path", "split_start")


class Exports(NamedTuple):
    """The ``file_name`` and ``landed_at`` of all ``landings``, and the ``lines`` of the earliest one per file name.

    Each line also has a ``header``, ``cells`` and a ``line_no``, which numbers the non-empty lines after the header.
    """

    landings: DataFrame
    lines: DataFrame


def deduplicate_exports(exports: DataFrame, *tie_breakers: str) -> DataFrame:
    """Deduplicate exports by file name, keeping the earliest landing."""
    return keep_first(exports, ["file_name"], ["landed_at", *tie_breakers])


def split_export_bodies(exports: DataFrame) -> Exports:
    """Parse exports from a table that stores each file's full content in ``body``."""
    return Exports(
        exports.select(*_LANDING_KEY), parse_csv_lines(deduplicate_exports(exports))
    )


def number_lines(raw_lines: DataFrame, spark: SparkSession) -> Exports:
    """Number the lines from :func:`tallybarn.sources.files.read_export_lines`, regardless of how files are split.

    Each task assigns consecutive IDs to the lines of its splits, and materializing makes those IDs stable. A split's
    line offset within its file is derived from per-split counts, so the lines themselves are never sorted.
    The files are read only once.
    """
    # The ID only increments when evaluated, so ``number`` skips empty lines while ``position`` counts them.
    non_empty_line_id = F.when(F.col("text") != "", F.monotonically_increasing_id())
    numbered = materialize(
        raw_lines.withColumns(
            {"position": F.monotonically_increasing_id(), "number": non_empty_line_id}
        ),
        spark,
    )
    first_splits = numbered.filter("split_start = 0").groupBy(
        "file_path", *_LANDING_KEY
    )
    landings = materialize(
        first_splits.agg(F.min_by("text", "position").alias("first_line"))
    )
    lines = numbered.filter("number IS NOT NULL").select(*_SPLIT_KEY, "text", "number")

    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.min("number").alias("first"), F.count("*").alias("lines")
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - F.col("lines")
    # The header is line 0. An empty header is missing from the line counts, so add one to compensate.
    line_offset = (
        F.col("before") - F.col("first") + (F.col("first_line") == "").cast("long")
    )
    split_offsets = splits.withColumn("before", preceding_line_count).join(
        deduplicate_exports(landings, "file_path"), "file_path"
    )
    split_offsets = split_offsets.select(
        *_SPLIT_KEY,
        *_LANDING_KEY,
        parse_header_cells("first_line").alias("header"),
        line_offset.alias("shift"),
    )
    lines_with_offsets = join_dimension(
        lines, materialize(split_offsets), _SPLIT_KEY, "inner"
    )
    data_lines = lines_with_offsets.selectExpr(
        *_LANDING_KEY, "header", "int(number + shift) AS line_no", "text"
    ).filter("line_no > 0")
    return Exports(landings.select(*_LANDING_KEY), with_cells(data_lines))
