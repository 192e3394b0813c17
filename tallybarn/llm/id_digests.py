"""Compute a digest of each group's sorted ids, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_ROWS_PER_BATCH = 10_000


def digest_ids(
    df: DataFrame, keys: Sequence[str], id_column: str, span: int = 1024
) -> DataFrame:
    """Return ``keys`` and ``sha256``, the hex digest of each group's integer ids, sorted ascending and comma-joined.

    Ids are sorted and serialized in parallel, in ranges of width ``span``. SHA-256 is sequential, so a single task
    then streams each group's ranges through the hash in constant memory. Null ids are skipped, duplicate ids are
    preserved, and null keys form their own group.
    """
    serialized_ids = F.array_join(
        F.sort_array(F.collect_list(id_column)).cast("array<string>"), ","
    ).cast("binary")
    ranges = (
        df.where(F.isnotnull(id_column))
        .groupBy(
            F.struct(*keys).alias("key"),
            F.call_function("div", F.col(id_column), F.lit(span)).alias("range"),
        )
        .agg(serialized_ids.alias("ids"))
    )
    schema = ranges.select("key").schema.toNullable().add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("key")
        )
        digests = (
            {"key": key, "sha256": _hash_ranges(map(itemgetter("ids"), group))}
            for key, group in groups
        )
        while output_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    sorted_ranges = ranges.repartition("key").sortWithinPartitions("key", "range")
    return sorted_ranges.mapInArrow(digest_batches, schema).select("key.*", "sha256")


def _hash_ranges(ranges: Iterator[bytes]) -> str:
    digest = hashlib.sha256(next(ranges))
    for serialized_ids in ranges:
        digest.update(b"," + serialized_ids)
    return digest.hexdigest()
