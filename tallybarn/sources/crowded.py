"""Distributed listing and reading of directories with too many files for Spark's file source.

Spark's file source holds every file status on the driver and assigns only a few dozen files to a task, however
small they are. Here the listing is a DataFrame, and the number of read tasks depends on the total file size. The
output matches Spark's text source: a ``value`` column and the file's ``_metadata``.

Python can only open files on a file system mounted on every node. Other stores and compressed files fall back
to Spark's file source, which :func:`read_with_file_packing` tunes for many small files.
"""

from __future__ import annotations

import codecs
import os
import sys
from collections.abc import Callable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import stack
from tallybarn.operators.schema import empty_table
from tallybarn.storage import Storage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's built-in listing is faster for up to this many files and directories.
MAX_DRIVER_LISTING = 2_000
SPLIT_BYTES = 8 << 20
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 32 << 20
# Estimated cost of opening a file, expressed in bytes read.
_OPEN_COST_BYTES = 2 << 10
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def list_files(
    spark: SparkSession, folder: str, patterns: Sequence[str]
) -> DataFrame | None:
    """List the ``path``, ``size`` and ``modified`` time of files under ``folder`` matching any glob in ``patterns``.

    Hidden and empty files are skipped, as in Spark. Returns None if Spark's file source should be used instead.
    """
    root = Storage(spark, folder).mounted_path(folder)
    if not (
        root
        and os.path.isdir(root)
        and any(islice(_walk(root), MAX_DRIVER_LISTING, None))
    ):
        return None
    folders = spark.range(1).select(F.lit(root).alias("path"))
    level_listings = []
    list_entries = partial(_list_folders, patterns=patterns)
    while not folders.isEmpty():
        repartitioned = folders.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        level_listings.append(
            materialize(
                repartitioned.mapInArrow(
                    list_entries, "path string, size bigint, modified bigint"
                )
            )
        )
        folders = level_listings[-1].filter("size IS NULL").select("path")
    files = stack(level_listings).filter("size > 0")
    return (
        files
        if files.filter(F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)).isEmpty()
        else None
    )


def read_whole_texts(files: DataFrame) -> DataFrame:
    """Read each file from :func:`list_files` into one row. Files excluded by a path filter are never opened."""
    content = F.udf(_read_file, "binary", useArrow=True)("path")
    return _repartition_by_size(files, "path").select(
        content.cast("string").alias("value"), _metadata(F.lit(0))
    )


def read_text_lines(files: DataFrame) -> DataFrame:
    """Read the files from :func:`list_files` in splits, one row per line, preserving order within each split."""
    split_starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(SPLIT_BYTES))
    split_size = F.least(F.col("size") - F.col("start"), F.lit(SPLIT_BYTES))
    splits = _repartition_by_size(
        files.withColumn("start", F.explode(split_starts)).withColumn(
            "size", split_size
        ),
        "path",
        "start",
    )
    content = F.udf(_read_split, "binary", useArrow=True)("path", "start", "size")
    texts = splits.select(
        content.cast("string").alias("text"), _metadata(F.col("start"))
    )
    return texts.select(F.explode(F.split("text", "\n")).alias("value"), "_metadata")


def file_packing_options(spark: SparkSession) -> dict[str, str]:
    """Return the session options that make Spark's file source list and read many files per task."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(64 << 10),
    }


def read_with_file_packing(
    spark: SparkSession, read: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Run ``read`` with many files listed and read per task, on any store. Partition pruning still applies.

    A scan resolves its options at execution time, from the session that created it. It is therefore created in a
    copy of ``spark``; the original session's options are left unchanged and take precedence. The copy skips block
    location lookups, since a task that reads thousands of files gains little from data locality.
    """
    scan_session = spark.newSession()
    options = (
        file_packing_options(spark)
        | {"spark.sql.sources.ignoreDataLocality": "true"}
        | spark.conf.getAll
    )
    for name, value in options.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    df = read(scan_session.read)
    # A union uses the session of its first input, and limit(0) lets the optimizer prune that input from the plan.
    return empty_table(spark, df.schema).limit(0).unionByName(df)


def _repartition_by_size(pieces: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the total ``size``."""
    total_cost = pieces.agg(F.sum(F.col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    return pieces.repartition(
        max(
            pieces.sparkSession.sparkContext.defaultParallelism,
            total_cost // _BYTES_PER_TASK,
        ),
        *keys,
    )


def _metadata(start: Column) -> Column:
    uri = F.concat(F.lit("file:"), F.replace("path", F.lit("%"), F.lit("%25")))
    return F.struct(
        uri.alias("file_path"),
        F.substring_index(uri, "/", -1).alias("file_name"),
        start.cast("bigint").alias("file_block_start"),
        F.timestamp_millis("modified").alias("file_modification_time"),
    ).alias("_metadata")


def _scan_visible_entries(folder: str) -> Iterator[os.DirEntry]:
    with os.scandir(folder) as entries:
        for entry in entries:
            name = entry.name
            if not (
                name[0] == "."
                or (name[0] == "_" and "=" not in name)
                or name.endswith("._COPYING_")
            ):
                yield entry


def _walk(folder: str) -> Iterator[os.DirEntry]:
    for entry in _scan_visible_entries(folder):
        yield entry
        if entry.is_dir():
            yield from _walk(entry.path)


def _list_folders(
    batches: Iterator[pa.RecordBatch], patterns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """List each directory's immediate subdirectories and matching files. Subdirectories have a null size."""

    def list_entries(folder: str) -> Iterator[dict]:
        for entry in _scan_visible_entries(folder):
            if entry.is_dir():
                yield {"path": entry.path}
            elif entry.is_file() and any(
                fnmatchcase(entry.name, pattern) for pattern in patterns
            ):
                status = entry.stat()
                yield {
                    "path": entry.path,
                    "size": status.st_size,
                    "modified": status.st_mtime_ns // 1_000_000,
                }

    schema = pa.schema(
        {"path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
    )
    entry_iter = (
        entry
        for batch in batches
        for folder in batch["path"].to_pylist()
        for entry in list_entries(folder)
    )
    while entries := list(islice(entry_iter, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(entries, schema)


def _read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _read_split(path: str, start: int, size: int) -> bytes | None:
    """Return the complete lines that start in the split, without the trailing newline, or None if there are none."""
    with open(path, "rb") as file:
        if start:
            file.seek(start - 1)
            file.readline(size + 1)
        text = file.read(start + size - file.tell())
        if text and not text.endswith(b"\n"):
            text += file.readline()
    if not start:
        text = text.removeprefix(codecs.BOM_UTF8)
    return text.removesuffix(b"\n") if text else None
