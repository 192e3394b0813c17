"""Profile the fields in landed JSON and identify those that the declared schemas drop.

Spark has no built-in function for schemaless traversal, so tasks collect each body's values by path in Python.
Spark then classifies the fields as declared or undeclared and aggregates across bodies.
"""

from __future__ import annotations

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from tallybarn.sources.pages import KEYED_ENTITIES, LISTED_ENTITIES

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPORT_PATH_PATTERN = (
    r"\A(?:Rows\.Row\[\]\.)++(?:type|(?:Header\.)?ColData\[\]\.(?:value|id))\z"
)
_BODY_KEY = ("tenant", "source_name", "source_id", "landed_on")
_FIELD_STATS_TYPE = pa.list_(
    pa.struct(
        {
            "field_path": pa.string(),
            "json_type": pa.string(),
            "record_count": pa.int64(),
            "values": pa.list_(pa.string()),
        }
    )
)
_BATCH_BYTES = 4 << 20


def get_declared_paths(entity: str) -> list[str]:
    """Return the paths read by an entity's conformed table. Employees have none; customers use their full name."""

    def iter_leaf_paths(data_type: DataType, path: str) -> Iterator[str]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaf_paths(field.dataType, f"{path}.{field.name}")
        elif isinstance(data_type, ArrayType):
            yield from iter_leaf_paths(data_type.elementType, f"{path}[]")
        else:
            yield path[1:]

    paths = iter_leaf_paths(
        StructType.fromDDL((LISTED_ENTITIES | KEYED_ENTITIES)[entity]), ""
    )
    return [
        path
        for path in paths
        if entity != "Employee" and (entity, path) != ("Customer", "DisplayName")
    ]


def profile_body_fields(pages: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per page or report, ``field_path`` and ``json_type``, with ``values`` for undeclared fields.

    Paths are dot-separated keys, with ``[]`` appended for each array. Nulls and empty containers are skipped, and a
    duplicate key keeps its last value. A body that is not valid JSON of the expected shape, or that exceeds Python's
    nesting limit (thousands of levels), produces a single row with the body in ``unread``.
    """
    entity = F.col("entity")
    shape = F.when(entity.isin(*LISTED_ENTITIES), "listed").when(
        entity.isin(*KEYED_ENTITIES), "keyed"
    )
    bodies = (
        pages.where(shape.isNotNull())
        .select("tenant", entity, "page_id", "pulled_on", shape, "body")
        .union(
            reports.select(
                "tenant", "report", "file_id", "report_date", F.lit("report"), "body"
            )
        )
        .toDF(*_BODY_KEY, "shape", "body")
        .withColumn("body", F.make_valid_utf8(F.coalesce("body", F.lit(""))))
    )
    profiled = bodies.mapInArrow(
        _profile_batches,
        bodies.schema.toNullable().add("fields", from_arrow_type(_FIELD_STATS_TYPE)),
    )
    return profiled.select(
        *_BODY_KEY, "shape", "body", F.inline_outer("fields")
    ).select(
        *_BODY_KEY,
        "field_path",
        "json_type",
        F.array_size("values").alias("value_count"),
        "record_count",
        _is_declared().alias("is_declared"),
        F.expr("IF(is_declared, NULL, values) AS values"),
        F.col("body").alias("unread"),
    )


def build_field_report(fields: DataFrame) -> DataFrame:
    """Aggregate value counts, record counts and first and last seen dates by tenant, source, path and type."""
    return (
        fields.where("field_path IS NOT NULL")
        .groupBy("tenant", "source_name", "field_path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("record_count").alias("record_count"),
            F.min("landed_on").alias("first_seen"),
            F.max("landed_on").alias("last_seen"),
            F.bool_or("is_declared").alias("is_declared"),
        )
    )


def undeclared_values(fields: DataFrame) -> DataFrame:
    """Return every value that no conformed table reads, as written in the JSON, with its path and page or file."""
    return fields.select(
        *_BODY_KEY, "field_path", "json_type", F.explode("values").alias("value")
    )


def unreadable_bodies(fields: DataFrame) -> DataFrame:
    """Return the full bodies of the pages and files that could not be parsed."""
    return fields.where("unread IS NOT NULL").selectExpr(*_BODY_KEY, "unread AS body")


def _is_declared() -> Column:
    path = F.col("field_path")
    declared = F.when(F.col("shape") == "report", path.rlike(REPORT_PATH_PATTERN))
    for entity in LISTED_ENTITIES | KEYED_ENTITIES:
        declared = declared.when(
            F.col("source_name") == entity, path.isin(get_declared_paths(entity))
        )
    return declared


class _RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append each body's ``fields`` statistics, and set ``body`` to null unless it failed to parse."""
    for batch in batches:
        field_stats, buffered_size = [], 0
        for end, (body, shape) in enumerate(
            zip(batch["body"], batch["shape"].to_pylist()), 1
        ):
            text = body.as_py()
            records = _parse_records(text, shape)
            field_stats.append(
                None if records is None else _collect_field_stats(records)
            )
            buffered_size += len(text)
            if buffered_size >= _BATCH_BYTES or end == len(batch):
                chunk = batch[end - len(field_stats) : end]
                unparsed_indices = pa.array(
                    [
                        index if stats is None else None
                        for index, stats in enumerate(field_stats)
                    ],
                    pa.int32(),
                )
                output_batch = chunk.drop_columns("body").append_column(
                    "body", chunk["body"].take(unparsed_indices)
                )
                yield output_batch.append_column(
                    "fields", pa.array(field_stats, _FIELD_STATS_TYPE)
                )
                field_stats, buffered_size = [], 0


def _parse_records(body: str, shape: str) -> list[dict] | None:
    try:
        # Python accepts NaN and Infinity, which are not valid JSON; parsing them as integers raises an error.
        parsed = json.loads(
            body,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=int,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(parsed, list if shape == "listed" else dict):
        return None
    members = (
        [parsed]
        if shape == "report"
        else parsed.values() if shape == "keyed" else parsed
    )
    return [member for member in members if isinstance(member, dict)]


def _collect_field_stats(records: list[dict]) -> list[tuple]:
    values_by_field = defaultdict(list)
    record_counts = Counter()
    for record in records:
        stack, seen_fields = list(record.items()), set()
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", member) for member in value]
            elif value is not None:
                json_type = (
                    "boolean"
                    if isinstance(value, bool)
                    else "number" if isinstance(value, _RawJsonNumber) else "string"
                )
                values_by_field[path, json_type].append(
                    _encode_utf8(json.dumps(value) if json_type == "boolean" else value)
                )
                seen_fields.add((path, json_type))
        record_counts.update(seen_fields)
    return [
        (_encode_utf8(path), json_type, record_counts[path, json_type], values)
        for (path, json_type), values in values_by_field.items()
    ]


def _encode_utf8(text: str) -> bytes:
    """Encode text as UTF-8, replacing lone surrogates, which JSON escapes can represent but UTF-8 cannot."""
    return text.encode(errors="replace")
