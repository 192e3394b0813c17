"""Exact deduplication using skew-safe salted aggregation and only built-in Spark functions.

Duplicates are aggregated in three stages. Each stage groups by the full content, so hash collisions cannot merge
different texts:

1. within each input partition, by the partial (map-side) step of the first aggregation;
2. per digest and salt, where a salt covers a run of ``run_rows`` rows in each of ``fan_in`` adjacent partitions;
3. globally, across the best candidate from each salt.

A text with a billion duplicates is therefore shuffled once per run and once more per salt. The duplicate ids stay in
their salted group, which holds at most ``fan_in * run_rows`` of them, and only the global result is joined back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.llm.frames import (
    WHITESPACE,
    select_texts_with_id,
    filter_documents_by_id,
    checkpoint_and_release_shuffle,
)


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def group_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    digest: Callable[[Column], Column] = sha256,
    fan_in: int = 8,
    run_rows: int = 16_384,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    Texts are duplicates if they are identical after ``normalise``. The row whose original text has the most code
    points is kept, with ties broken by smallest id. Null text is treated as empty. A repeated row counts as
    another duplicate, and at most one of the repeats is marked ``kept``. Rows with a null id are dropped. Empty
    input produces empty output, and texts are compared in full regardless of length.

    Salts are derived from row positions, so a retried task must read its rows in the same order, as file scans do.
    Materialize shuffled input before calling this function.
    """
    # The low 33 bits of monotonically_increasing_id() are the row number within the partition.
    run_index = F.expr(
        f"(monotonically_increasing_id() & {2**33 - 1}) div {run_rows}"
    ).alias("run")
    normalised = select_texts_with_id(documents).select(
        "doc_id",
        normalise(F.col("text")).alias("content"),
        F.struct((-F.length("text")).alias("shortness"), "doc_id").alias("merit"),
        F.struct(
            F.floor(F.spark_partition_id() / fan_in).alias("partitions"), run_index
        ).alias("salt"),
    )
    salted_groups = normalised.groupBy(
        digest(F.col("content")).alias("digest"), "salt", "content"
    ).agg(F.min("merit").alias("merit"), F.collect_list("doc_id").alias("members"))
    # Both sides of the join below reuse this shuffle, provided Spark cannot prune or filter them differently.
    # Hence ``entrant`` references every aggregate, and the join key is a struct, for which no null filter is inferred.
    salted_groups = salted_groups.withColumn(
        "entrant", F.struct("merit", "salt", F.size("members").alias("copies"))
    )
    global_winners = (
        salted_groups.groupBy("digest", "content")
        .agg(
            F.collect_list("entrant").alias("entrants"),
            F.sum("entrant.copies").alias("group_size"),
        )
        .select(
            "digest", "group_size", "entrants", F.array_min("entrants").alias("winner")
        )
        .select(
            "digest", "group_size", "winner", F.explode("entrants").alias("entrant")
        )
    )
    keep_id = F.col("winner.merit.doc_id")
    kept_position = F.when(
        F.col("entrant") == F.col("winner"), F.array_position("members", keep_id) - 1
    )
    join_key = F.struct("digest", "entrant").alias("key")
    return (
        salted_groups.select(join_key, "digest", "entrant", "members")
        .join(global_winners.select(join_key, "winner", "group_size"), "key")
        .select(
            "digest",
            "group_size",
            "members",
            keep_id.alias("keep_id"),
            kept_position.alias("kept_position"),
        )
        .select("*", F.posexplode_outer("members").alias("position", "doc_id"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.expr("position <=> kept_position").alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, normalise: Callable[[Column], Column] = without_whitespace
) -> DataFrame:
    """Return each row that :func:`group_exact_duplicates` keeps exactly once, with all its columns."""
    return filter_documents_by_id(
        documents,
        checkpoint_and_release_shuffle(
            group_exact_duplicates(documents, normalise).filter("kept").select("doc_id")
        ),
    )
