"""Parse tabular text with a header row: manually maintained sheets and raw CSV files stored in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.operators.pushdown import block_filter_pushdown

# Matches a comma followed by one cell: either quoted (inner quotes doubled) or unquoted up to the next comma.
_CSV_CELL_PATTERN = r',(?: ++(?="))?("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
_QUOTED_CELL_PATTERN = r'(?s)\A"(.*)"'


def get_sheet_lines(sheets: DataFrame, sheet_name: str) -> DataFrame:
    """Return a sheet's data rows as ``line_no``, ``cells`` and the sheet's ``header``."""
    lines = sheets.filter(F.col("sheet") == sheet_name)
    header = lines.filter("line_no = 0").agg(F.max("cells")).scalar()
    return lines.filter("line_no <> 0").select(
        "line_no", "cells", header.alias("header")
    )


def get_cell_by_header(name: Column | str) -> Column:
    """Return the cell under header ``name``, or null if that header is missing or the row is too short."""
    return F.get("cells", (F.array_position("header", name) - 1).cast("int"))


def parse_csv_lines(files: DataFrame, keep_spaces: bool = False) -> DataFrame:
    """Explode ``body`` into one row per non-empty data line, with ``line_no``, ``header`` and ``cells``.

    Spark's CSV reader binds columns by position and expects the same header in every file, but these files
    each have their own. Cells are unquoted, and leading spaces are trimmed unless ``keep_spaces`` is set.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    lines = F.split(F.substr("body", F.instr("body", "\n")), r"\r?\n")
    exploded = (
        files.filter(F.col("body").contains("\n"))
        .withColumn("header", parse_header_cells("body", keep_spaces))
        .select(
            *passthrough_columns,
            "header",
            F.posexplode(F.array_remove(lines, "")).alias("line_no", "text"),
        )
    )
    return with_cells(exploded.withColumn("line_no", F.col("line_no") + 1), keep_spaces)


def parse_header_cells(text_column: str, keep_spaces: bool = False) -> Column:
    """Parse the first line of ``text_column`` into an array of cells."""
    return _parse_csv_cells(
        F.regexp_extract(text_column, r"\A\ufeff?([^\r\n]*)", 1), keep_spaces
    )


def with_cells(lines: DataFrame, keep_spaces: bool = False) -> DataFrame:
    """Replace each line's ``text`` with its parsed ``cells``."""
    return block_filter_pushdown(
        lines.withColumn("cells", _parse_csv_cells(F.col("text"), keep_spaces)).drop(
            "text"
        ),
        ["cells"],
    )


def _parse_csv_cells(line: Column, keep_spaces: bool) -> Column:
    def clean_cell(cell: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(cell, _QUOTED_CELL_PATTERN, "$1"), F.lit('""'), F.lit('"')
        )
        text = F.when(cell.startswith('"'), unquoted).otherwise(cell)
        return text if keep_spaces else F.ltrim(text)

    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_CELL_PATTERN), 1
    )
    return F.transform(
        F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ",")),
        clean_cell,
    )
