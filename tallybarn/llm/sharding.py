"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Spark sums each group's size and builds a histogram of those sizes. Only the histogram is packed
(:mod:`tallybarn.llm.packing`). Its sizes are distinct, so it has at most ``sqrt(2 * total size)`` entries: 14 million
for 100 TB. The resulting plan maps ranges of equal-sized groups to shards, and Spark numbers the groups and joins
them to it. No size, group or shard has to fit in a single task.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.llm.frames import checkpoint_and_release_shuffle
from tallybarn.llm.packing import BinAssignment, best_fit_decreasing, pack_balanced_bins
from tallybarn.operators.joins import join_dimension

_GROUPS_PER_PAGE = 4096


def pack_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    capacity: int | None = None,
    shards: int | None = None,
    size_bits: int | None = None,
) -> DataFrame:
    """Return each input row as the struct ``row``, with its ``shard`` and a consecutive, zero-based ``slot``.

    Rows with the same ``group_key`` go to the same shard. Pass either ``capacity``, to pack into as few shards of
    that size as the heuristic can, or ``shards``, to balance a fixed number of shards. A group larger than the
    capacity gets its own shard, and trailing shards stay empty if there are fewer groups than shards. Sizes are
    exact unless ``size_bits`` is set, which shrinks the histogram by rounding them up to that many significant bits.

    Null keys form one group, null or negative sizes count as 0, and the minimum group size is 1. Duplicate rows
    each get a slot. Ties are broken by hash, so the result is deterministic under any partitioning. Empty input
    returns an empty DataFrame. The rows are shuffled, so pass ids and sizes rather than long texts.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    keyed_rows = checkpoint_and_release_shuffle(
        df.select(
            F.struct(group_key.alias("value")).alias("group"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.struct("*").alias("row"),
        )
    )
    n_buckets = math.isqrt(keyed_rows.count()) + 1
    group_size = F.greatest(F.sum("size"), F.lit(1))
    groups = keyed_rows.groupBy("group").agg(
        (_round_up_size(group_size, size_bits) if size_bits else group_size).alias(
            "size"
        )
    )
    groups = checkpoint_and_release_shuffle(
        _add_row_numbers(groups, "size", "group", n_buckets)
    )

    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    bin_assignments = list(
        best_fit_decreasing(histogram, capacity)
        if capacity
        else pack_balanced_bins(histogram, shards)
    )
    plan = pa.table(
        {
            name: pa.array(
                [getattr(assignment, name) for assignment in bin_assignments],
                pa.int64(),
            )
            for name in BinAssignment._fields
        }
    )

    sharded_rows = checkpoint_and_release_shuffle(
        join_dimension(
            keyed_rows,
            _assign_group_shards(groups, df.sparkSession.createDataFrame(plan)),
            ["group"],
        )
    )
    sharded_rows = sharded_rows.withColumn("content", F.to_json("row"))
    return _add_row_numbers(sharded_rows, "shard", "content", n_buckets).select(
        "row", "shard", F.col("number").alias("slot")
    )


def write_shards(documents: DataFrame, shard_assignments: DataFrame, path: str) -> None:
    """Write the documents as Parquet, partitioned by shard and sorted by slot.

    ``shard_assignments`` is the output of :func:`pack_shards` for rows with a ``doc_id``. Existing ``shard`` and
    ``slot`` columns are replaced, rows with a duplicate id are each written once, and the write fails if ``path``
    exists. Rows with a null id cannot be joined to an assignment and are dropped. Empty input produces a directory
    with no shards.
    """
    doc_assignments = shard_assignments.groupBy("row.doc_id").agg(
        F.min_by("shard", "slot").alias("shard"), F.min("slot").alias("slot")
    )
    sharded_documents = documents.drop("shard", "slot").join(doc_assignments, "doc_id")
    sharded_documents.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _round_up_size(size: Column, bits: int) -> Column:
    excess_bits = F.greatest(F.length(F.bin(size)) - bits, F.lit(0))
    return size + F.pmod(-size, F.pow(2, excess_bits).cast("long"))


def _add_row_numbers(
    df: DataFrame, partition_col: str, order_col: str, n_buckets: int
) -> DataFrame:
    """Add a zero-based ``number`` per partition key: the position within a hash bucket plus that bucket's offset."""
    df = df.withColumn("bucket", F.pmod(F.xxhash64(order_col), F.lit(n_buckets)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy(partition_col).orderBy("bucket")
    ) - F.col("count")
    offsets = (
        df.groupBy(partition_col, "bucket")
        .count()
        .select(partition_col, "bucket", bucket_offset.alias("offset"))
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy(partition_col, "bucket").orderBy(order_col)
        )
        - 1
    )
    return (
        df.join(offsets, [partition_col, "bucket"])
        .withColumn("number", F.col("offset") + index_in_bucket)
        .drop("bucket", "offset")
    )


def _assign_group_shards(groups: DataFrame, plan: DataFrame) -> DataFrame:
    """Look up each group's shard with a range join on its number, run as an equi-join by binning numbers into pages."""

    def page_index(number: Column) -> Column:
        return F.floor(number / _GROUPS_PER_PAGE)

    range_end = F.col("first") + F.col("items") - 1
    paged_plan = plan.withColumn(
        "page", F.explode(F.sequence(page_index(F.col("first")), page_index(range_end)))
    )
    joined = groups.withColumn("page", page_index(F.col("number"))).join(
        paged_plan, ["size", "page"]
    )
    in_range = F.col("number").between(F.col("first"), range_end)
    return joined.filter(in_range).select(
        "group", F.col("bin").cast("int").alias("shard")
    )
