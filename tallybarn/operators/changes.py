"""Change detection using content digests and diffs between table snapshots."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.operators.schema import require_same_columns

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
SAME = "same"


def compute_group_digests(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``keys``, ``row_count`` and a ``digest`` of the non-key columns for each group.

    The digest is a sum of row hashes, so it is independent of row order, column order and file layout, and can be
    partially aggregated before the shuffle. Unlike XOR, a sum detects a change to a pair of duplicate rows.
    """
    # Spark's hash skips nulls, so without the null flags it would miss a value moving to an adjacent null column.
    hash_args = "".join(
        f", isnull(`{name}`), `{name}`"
        for name in sorted(df.columns)
        if name not in keys
    )
    digest = F.sum(F.expr(f"CAST(xxhash64(0{hash_args}) AS DECIMAL(28, 0))"))
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), digest.alias("digest")
    )


def table_digest(df: DataFrame) -> str:
    """Return the content digest of an entire table."""
    return str(compute_group_digests(df).first().digest)


def stable_fingerprint(*values: object) -> str:
    """Return a short hex digest of the values. Their ``repr`` must be stable across runs."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]


def compare_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two snapshots, returning one row per key with its ``change_kind`` and, if changed, ``changed_columns``.

    Keys must be unique. Values are compared exactly, using null-safe equality. ``changed_columns`` is a sorted,
    comma-separated list of column names.
    """
    joined_df = join_snapshots(old_df, new_df, keys)
    old = F.col("old")
    new = F.col("new")
    value_cols = joined_df.schema["old"].dataType.names
    diff = F.concat_ws(
        ",", *[F.when(~old[name].eqNullSafe(new[name]), name) for name in value_cols]
    )
    kind = (
        F.when(old.isNull(), ADDED)
        .when(new.isNull(), REMOVED)
        .when(diff != "", CHANGED)
        .otherwise(SAME)
    )
    return joined_df.select(
        "key.*",
        kind.alias("change_kind"),
        F.when(kind == CHANGED, diff).alias("changed_columns"),
    )


def join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots into ``key``, ``old`` and ``new`` structs.

    ``old`` and ``new`` hold the non-key columns and are null when the key is missing from that snapshot.
    """
    require_same_columns(old_df, new_df)
    value_cols = sorted(set(old_df.columns) - set(keys))
    old_structs_df, new_structs_df = (
        df.select(F.struct(*keys).alias("key"), F.struct(*value_cols).alias(name))
        for df, name in ((old_df, "old"), (new_df, "new"))
    )
    return old_structs_df.join(new_structs_df, "key", "full")
