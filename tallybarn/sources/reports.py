"""Parse landed reports: JSON trees of sections whose leaves are rows of positional cells.

Spark does not support recursive schemas, so each pass parses a few levels and leaves deeper subtrees in place
in the leaf array as JSON strings. ``aggregate`` repeats passes on the same row until everything is parsed.
This flattens the tree in document order in a single map stage, without a shuffle or a Python worker.

Spark's parser is limited to about 330 nested sections. :func:`read_with_depth_fallback` handles deeper files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.functions import ColumnOrName, evaluate_once, column
from tallybarn.functions.json import is_valid_json, parse_json
from tallybarn.functions.text import blank_to_null
from tallybarn.operators.lineage import materialize
from tallybarn.sources import deep_reports

cloudpickle.register_pickle_by_value(deep_reports)

FILE_COLUMNS = ("file_id", "tenant", "report", "report_date")
# JSON with fewer objects and arrays than this cannot exceed the depth limit of Spark's parser.
_MAX_PARSER_DEPTH = 990
_FIRST_PASS_LEVELS = 4
# Each ``aggregate`` step copies all leaves even if nothing is left to parse, so extra single-level passes run in
# growing batches that can be skipped entirely. Their combined depth exceeds the limit of Spark's JSON parser.
_EXTRA_PASS_LEVELS = (1, 4, 16, 64, 256)
_CELLS_TYPE = "array<struct<value: string, id: string>>"


def _build_rows_type(levels: int) -> str:
    """Build the DDL type of a ``Rows`` object nested ``levels`` deep, with deeper ``Rows`` typed as strings."""
    if levels == 0:
        return "string"
    node_fields = f"type: string, ColData: {_CELLS_TYPE}, Header: struct<ColData: {_CELLS_TYPE}>, Rows: {_build_rows_type(levels - 1)}"
    return f"struct<Row: array<struct<{node_fields}>>>"


def parse_top_nodes(body: ColumnOrName, levels: int) -> Column:
    """Parse a report's top-level nodes ``levels`` deep. Return null if the body is invalid or has no nodes."""
    return parse_json(body, f"struct<Rows: {_build_rows_type(levels)}>")["Rows"]["Row"]


def get_header_cell(node: Column) -> Column:
    """Return a section's first header cell, or null if it has none."""
    return F.get(node["Header"]["ColData"], 0)


def extract_report_leaves(body: ColumnOrName) -> Column:
    """Return a report's ``Data`` nodes in document order, or null if it has no nodes.

    Each entry is a struct of the node's ``cells``, the ``label`` of its nearest ancestor header, and
    ``header_id``, the nearest non-empty ancestor header id. If parsing fails, the result is a single entry with
    the raw body in ``unread``.
    """
    null_string = F.lit(None).cast("string")
    first_pass = _flatten_nodes(
        parse_top_nodes(body, _FIRST_PASS_LEVELS),
        null_string,
        null_string,
        _FIRST_PASS_LEVELS,
    )

    def expand_entry(entry: Column) -> Column:
        nodes = F.from_json(entry["unread"], _build_rows_type(1))["Row"]
        child_entries = _flatten_nodes(nodes, entry["label"], entry["header_id"], 1)
        return F.when(entry["unread"].isNull(), F.array(entry)).otherwise(
            F.coalesce(child_entries, F.array())
        )

    def has_unparsed(entries: Column) -> Column:
        return F.exists(entries, lambda entry: entry["unread"].isNotNull())

    def run_passes(entries: Column, num_passes: Column) -> Column:
        steps = F.array_repeat(
            F.lit(True), F.when(has_unparsed(entries), num_passes).otherwise(0)
        )
        return F.aggregate(
            steps, entries, lambda acc, _: F.flatten(F.transform(acc, expand_entry))
        )

    def parse_remaining_levels(entries: Column) -> Column:
        expanded = F.aggregate(F.lit(list(_EXTRA_PASS_LEVELS)), entries, run_passes)
        return F.when(has_unparsed(entries), expanded).otherwise(entries)

    invalid_entry = F.when(
        ~is_valid_json(body),
        _build_entry(F.lit(None), null_string, null_string, column(body)),
    )
    return F.coalesce(evaluate_once(first_pass, parse_remaining_levels), invalid_entry)


def read_with_depth_fallback(
    files: DataFrame, read: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``read(files)``, then retry files that exceed the parser's depth limit with reduced nesting.

    ``read`` must preserve ``FILE_COLUMNS`` and, for each file Spark cannot parse, return one row with the body in
    ``unread``. Any such rows left in the result represent files that are not valid JSON.
    """
    rows = materialize(read(files))
    without_strings = F.regexp_replace("unread", r'"(?:[^"\\]++|\\.)*+"', "")
    open_count, close_count = (
        F.regexp_count(without_strings, F.lit(pattern))
        for pattern in (r"[\[{]", r"[\]}]")
    )
    may_exceed_depth = (
        F.col("unread").isNotNull()
        & (open_count == close_count)
        & (open_count >= _MAX_PARSER_DEPTH)
    )
    if rows.filter(may_exceed_depth).isEmpty():
        return rows
    shallow_body = F.udf(deep_reports.shallow_report, "string", useArrow=True)("unread")
    shallow_files = materialize(
        rows.filter(may_exceed_depth).select(*FILE_COLUMNS, shallow_body.alias("body"))
    )
    return rows.filter(~may_exceed_depth).unionByName(materialize(read(shallow_files)))


def _build_entry(
    cells: Column, label: Column, header_id: Column, unparsed_json: Column
) -> Column:
    fields = {
        "cells": cells,
        "label": label,
        "header_id": header_id,
        "unread": unparsed_json,
    }
    return F.array(F.struct(*[value.alias(name) for name, value in fields.items()]))


def _flatten_nodes(
    nodes: Column, label: Column, header_id: Column, levels: int
) -> Column:
    """Flatten ``nodes`` into leaves up to ``levels`` deep, plus one ``unread`` JSON entry per deeper section."""

    def flatten_node(node: Column) -> Column:
        header = get_header_cell(node)
        child_label = F.when(header.isNull(), label).otherwise(header["value"])
        child_header_id = F.when(header["id"] != "", header["id"]).otherwise(header_id)
        if levels > 1:
            child_entries = _flatten_nodes(
                node["Rows"]["Row"], child_label, child_header_id, levels - 1
            )
        else:
            child_entries = F.when(
                node["Rows"].isNotNull(),
                _build_entry(F.lit(None), child_label, child_header_id, node["Rows"]),
            )
        leaf = _build_entry(node["ColData"], label, header_id, F.lit(None))
        return F.when(node["type"] == "Data", leaf).otherwise(
            F.coalesce(child_entries, F.array())
        )

    return F.flatten(F.transform(nodes, flatten_node))


def cell_positions(layout: Column, layouts: Mapping[str, Sequence[str]]) -> Column:
    """Return the index in ``layout`` of each cell of the default (first) layout, with null for missing cells."""
    default_layout = next(iter(layouts.values()))
    positions = {
        name: [order.index(cell) if cell in order else None for cell in default_layout]
        for name, order in layouts.items()
    }
    position_map = F.from_json(F.lit(json.dumps(positions)), "map<string, array<int>>")
    return F.coalesce(position_map[layout], position_map[next(iter(layouts))])


def with_named_cells(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand ``cells`` into ``<name>_cell`` structs of ``value`` and ``id``, using each row's ``positions``."""
    cell_exprs = [
        f"get(cells, positions[{index}]) AS {name}_cell"
        for index, name in enumerate(names)
    ]
    return rows.selectExpr("*", *cell_exprs).drop("cells", "positions")


def cell_text(name: str) -> Column:
    """Return the value of a named cell, or null if it is empty."""
    return blank_to_null(f"{name}_cell.value")


def cell_id(name: str) -> Column:
    """Return the id of a named cell, or null if it is empty."""
    return blank_to_null(f"{name}_cell.id")


def unreadable_files(rows: DataFrame) -> DataFrame:
    """Return the invalid JSON files in the output of :func:`read_with_depth_fallback`, with their raw ``body``."""
    return rows.filter("unread IS NOT NULL").selectExpr(*FILE_COLUMNS, "unread AS body")
