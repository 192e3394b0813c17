"""Read landed tables from a source directory.

A table is read from the Parquet file or directory ``<name>.parquet``, falling back to the raw files in
directory ``<name>``; see :mod:`tallybarn.sources.files`. If neither exists, ``entity_pages`` is extracted from
the raw responses in ``master_responses`` and ``timesheet_pulls``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybarn.operators.concurrency import run_concurrently
from tallybarn.operators.merge import stack
from tallybarn.operators.schema import require_columns
from tallybarn.sources.exports import Exports, number_lines, split_export_bodies
from tallybarn.sources.files import (
    read_export_lines,
    read_files,
    read_pages,
    read_time_responses,
    sound_pulls,
)
from tallybarn.sources.responses import (
    SUPPLEMENTAL_ENTITIES,
    extract_master_pages,
    extract_supplemental_pages,
)
from tallybarn.sources.schemas import TABLE_SCHEMAS
from tallybarn.storage import Storage

# Tables whose read cost is dominated by parsing ``body``, mapped to their unique keys.
_PARSED_TABLES = {"entity_pages": "page_id", "report_files": "file_id"}
_BYTES_PER_PARSE_TASK = 1 << 20
_BYTES_PER_SPLIT = 64 << 20


class LandedData(NamedTuple):
    """Raw landed rows, and a function that converts any subset of their pages or pulls into landed table rows.

    Jobs can filter ``raw`` before calling ``unpack`` to avoid parsing responses they do not need.
    """

    raw: DataFrame
    unpack: Callable[[DataFrame], DataFrame] = lambda rows: rows


def _resolve_table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    storage = Storage(spark, source_dir)
    raw_path = f"{source_dir}/{name}"
    return (
        raw_path
        if storage.exists(raw_path) and not storage.exists(f"{raw_path}.parquet")
        else f"{raw_path}.parquet"
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    path = _resolve_table_path(spark, source_dir, name)
    if not path.endswith(".parquet"):
        return read_files(spark, path, name)
    if _list_input_paths(spark, source_dir, name) != [path]:
        return _extract_response_pages(_read_responses(spark, source_dir))
    rows = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return (
        _repartition_if_small(rows, path, _PARSED_TABLES[name])
        if name in _PARSED_TABLES
        else rows
    )


def _list_input_paths(spark: SparkSession, source_dir: str, name: str) -> list[str]:
    """List the files and directories that a landed table is read from."""
    path = _resolve_table_path(spark, source_dir, name)
    if name == "entity_pages" and not Storage(spark, path).exists(path):
        return list(_find_response_folders(spark, source_dir).values()) or [path]
    return [path]


def _find_response_folders(spark: SparkSession, source_dir: str) -> dict[str, str]:
    folders = {
        name: f"{source_dir}/{name}" for name in ("master_responses", "timesheet_pulls")
    }
    return {
        name: folder
        for name, folder in folders.items()
        if Storage(spark, folder).exists(folder)
    }


def _read_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw responses that contain master records. ``entity`` is null for timesheet responses."""
    return stack(
        (
            read_pages(spark, folder)
            if name == "master_responses"
            else read_time_responses(spark, folder).withColumn(
                "entity", F.lit(None).cast("string")
            )
        )
        for name, folder in _find_response_folders(spark, source_dir).items()
    )


def _extract_response_pages(responses: DataFrame) -> DataFrame:
    return stack(
        [
            extract_master_pages(responses),
            extract_supplemental_pages(responses.filter("entity IS NULL")),
        ]
    )


def read_landed_pages(
    spark: SparkSession, source_dir: str, entities: Collection[str]
) -> LandedData:
    """Read the landed ``entity_pages`` data for the given entities."""
    is_requested = F.col("entity").isin(*entities)
    if _list_input_paths(spark, source_dir, "entity_pages") == [
        _resolve_table_path(spark, source_dir, "entity_pages")
    ]:
        return LandedData(
            read_table(spark, source_dir, "entity_pages").filter(is_requested)
        )
    may_contain_entities = F.coalesce(
        is_requested, F.lit(any(entity in SUPPLEMENTAL_ENTITIES for entity in entities))
    )
    responses = _read_responses(spark, source_dir).filter(may_contain_entities)
    return LandedData(
        responses, lambda raw: _extract_response_pages(raw).filter(is_requested)
    )


def read_landed_pulls(spark: SparkSession, source_dir: str) -> LandedData:
    """Read the landed ``timesheet_pulls`` data."""
    path = _resolve_table_path(spark, source_dir, "timesheet_pulls")
    if path.endswith(".parquet"):
        return LandedData(read_table(spark, source_dir, "timesheet_pulls"))
    return LandedData(read_time_responses(spark, path), sound_pulls)


def read_landed_exports(spark: SparkSession, source_dir: str) -> Exports:
    """Read the grain-load exports as lines. Raw files are read in input splits, so they can be any size."""
    path = _resolve_table_path(spark, source_dir, "load_exports")
    if path.endswith(".parquet"):
        return split_export_bodies(read_table(spark, source_dir, "load_exports"))
    return number_lines(read_export_lines(spark, path), spark)


def _repartition_if_small(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition a table by ``key`` if it is too small for its scan to use all cores.

    JSON compresses so well that a single row group can take minutes to parse. Large tables already have
    enough input splits and are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = Storage(rows.sparkSession, path).size(path)
    num_partitions = min(parallelism, size_bytes // _BYTES_PER_PARSE_TASK)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < parallelism * _BYTES_PER_SPLIT
        else rows
    )


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landed Parquet table as a stream, with at most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob; using a glob also supports single-file tables.
    return reader.parquet(f"{source_dir}/{{{name}.parquet}}")


def read_table_with_extra_columns(
    spark: SparkSession, source_dir: str, name: str
) -> DataFrame:
    """Read a landed table with its declared columns plus any extra columns in its files.

    Raises if a declared column is missing, whereas :func:`read_table` would silently read it as null.
    """
    path = _resolve_table_path(spark, source_dir, name)
    declared_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    if not path.endswith(".parquet"):
        return read_files(spark, path, name, keep_others=True)
    stored = require_columns(
        spark.read.option("mergeSchema", True).parquet(path),
        declared_schema.names,
        name,
    )
    extra_fields = [
        field for field in stored.schema if field.name not in declared_schema.names
    ]
    return spark.read.schema(StructType([*declared_schema, *extra_fields])).parquet(
        path
    )


def list_parquet_files(
    spark: SparkSession, source_dir: str, name: str
) -> DataFrame | None:
    """Return one row per Parquet file of a landed table, or ``None`` if it is read from raw files."""
    path = _resolve_table_path(spark, source_dir, name)
    return _list_files(spark, [path]) if path.endswith(".parquet") else None


def _list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def fingerprint(spark: SparkSession, source_dir: str, names: Iterable[str]) -> str:
    """Hash the tables' file paths, sizes and modification times for change detection."""
    listing = _list_files(
        spark,
        [path for name in names for path in _list_input_paths(spark, source_dir, name)],
    )
    return str(
        listing.agg(
            F.sum(
                F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
            )
        ).first()[0]
    )


def compute_fingerprints(
    spark: SparkSession, source_dir: str, names: Sequence[str]
) -> dict[str, str]:
    """Compute a separate :func:`fingerprint` for each table."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark,
                *[partial(fingerprint, spark, source_dir, [name]) for name in names],
            ),
        )
    )
