"""Bloom filter that prunes a large table to the keys of another table before a shuffle.

A Bloom filter stays small enough to broadcast long after the key set itself has become too large. This one is built
and probed with built-in functions: each key sets four bits of one 64-bit word, and the words are broadcast as a small
table of arrays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.operators.joins import join_dimension

MAX_FILTER_BYTES = 256 << 20
# The false positive rate is about 1 in 200 at BITS_PER_KEY, and exceeds 1 in 6 below LEAST_BITS_PER_KEY.
BITS_PER_KEY, LEAST_BITS_PER_KEY = 16, 4
_WORDS_PER_ROW = 64
_BITS_PER_ROW = 64 * _WORDS_PER_ROW


def bloom_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``keys_df``, plus a few false positives.

    Null keys are not guaranteed to match. ``keys_df`` is read twice, and its key types must match those of ``df``.
    Falls back to an exact semi-join if there are too many keys for a filter of ``max_bytes`` or if broadcast joins
    are disabled in the session.
    """
    key_count = keys_df.count()
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if not broadcast_enabled or key_count * LEAST_BITS_PER_KEY > 8 * max_bytes:
        return join_dimension(df, keys_df, keys, "left_semi").select(
            *[f"`{name}`" for name in df.columns]
        )

    num_filter_rows = max(
        math.ceil(min(key_count * BITS_PER_KEY, 8 * max_bytes) / _BITS_PER_ROW), 1
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    position_cols = {
        "_row": F.expr(f"pmod({key_hash} >> 30, {num_filter_rows})"),
        "_word": F.expr(f"int({key_hash} >> 24 & {_WORDS_PER_ROW - 1})"),
        "_bits": F.expr(
            " | ".join(
                f"shiftleft(1L, int({key_hash} >> {shift} & 63))"
                for shift in (0, 6, 12, 18)
            )
        ),
    }
    words_df = (
        keys_df.withColumns(position_cols)
        .groupBy("_row", "_word")
        .agg(F.bit_or("_bits").alias("_bits"))
    )
    bits_by_word = F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
        "by_word"
    )
    dense_array_expr = f"transform(sequence(0, {_WORDS_PER_ROW - 1}), word -> coalesce(by_word[word], 0)) AS _words"
    bloom_df = (
        words_df.groupBy("_row").agg(bits_by_word).selectExpr("_row", dense_array_expr)
    )
    probed_df = df.withColumns(position_cols).join(F.broadcast(bloom_df), "_row")
    return probed_df.filter("(_words[_word] & _bits) = _bits").drop(
        "_words", *position_cols
    )
