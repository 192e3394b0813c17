"""Collocation mining: find phrases whose parts rarely occur without each other.

The corpus is shuffled once to count its frequent phrases; see :mod:`tallybarn.llm.phrase_counts`. Every subphrase of
a frequent phrase is also frequent, so scoring only requires self-joins on those counts.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.llm.frames import checkpoint_and_release_shuffle
from tallybarn.llm.phrase_counts import MAX_WORDS, PhrasePartitioner, count_phrases
from tallybarn.operators.joins import join_dimension

UNDETERMINED_LANG = "und"
# Score of a phrase whose parts only ever occur within that phrase.
MAX_SCORE = 1_000_000
# Number of partial top-k lists merged into one in each ranking round.
_FAN_IN = 16


def find_frequent_phrases(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    bucket_bytes: int = 2 << 20,
) -> DataFrame:
    """Return the phrases that occur at least ``min_count`` times in a language.

    The output columns are ``lang``, ``phrase``, ``n_words`` and ``count``. A-Z are lowercased, words are split on
    spaces and tabs, and phrases never span punctuation or line breaks. Overlapping occurrences are all counted. The
    row for the empty phrase holds the language's total word count, regardless of ``min_count``.

    Only ``text`` and ``lang`` are read. A null text has no words and a null language becomes ``und``. Duplicate rows
    are counted separately, texts are never truncated, and empty input produces empty output. ``bucket_bytes`` is the
    amount of text whose suffixes a task sorts at a time; it does not affect the results.
    """
    return _materialize_phrase_counts(documents, min_count, max_words, bucket_bytes)[0]


def mine_collocations(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_at: float = 0.8,
    top: int = 2000,
    bucket_bytes: int = 2 << 20,
) -> DataFrame:
    """Return the ``top`` collocations per language among the multi-word phrases of :func:`find_frequent_phrases`.

    The output has ``lang``, a 1-based ``rank``, ``phrase``, its ``count``, the ``left_count`` and ``right_count`` of
    its parts, the language's ``total_words``, and ``score``: the Dice coefficient of the parts in millionths, rounded
    down. Each phrase is split at its lowest-scoring position, the first one on a tie. A phrase is dropped if a single
    longer phrase accounts for at least the fraction ``absorbed_at`` of its occurrences. Score ties are broken by
    descending count, then by byte order. Nulls, duplicates and empty input are handled as in
    :func:`find_frequent_phrases`.
    """
    counts, partitioner = _materialize_phrase_counts(
        documents, min_count, max_words, bucket_bytes
    )
    phrases = counts.filter("n_words > 1").withColumn("words", F.split("phrase", " "))
    scored = _score_weakest_split(
        _drop_subsumed_phrases(phrases, max_words, Fraction(str(absorbed_at))), counts
    )
    totals = counts.filter("n_words = 0").selectExpr("lang", "count AS total_words")
    return join_dimension(
        _top_k_per_language(scored, top, partitioner.buckets), totals, ["lang"]
    ).select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "total_words",
        "score",
    )


def _materialize_phrase_counts(
    documents: DataFrame, min_count: int, max_words: int, bucket_bytes: int
) -> tuple[DataFrame, PhrasePartitioner]:
    if min(min_count, max_words, bucket_bytes) < 1 or max_words > MAX_WORDS:
        raise ValueError(
            f"min_count, max_words and bucket_bytes must be positive, and max_words at most {MAX_WORDS}"
        )
    texts = documents.select(
        F.coalesce("lang", F.lit(UNDETERMINED_LANG)).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    partitioner = PhrasePartitioner.sized_for(texts, max_words, bucket_bytes)
    return (
        checkpoint_and_release_shuffle(
            count_phrases(texts, min_count, max_words, partitioner)
        ),
        partitioner,
    )


def _widen_count(column_name: str) -> Column:
    """Cast a count column to decimal so that multiplying it does not overflow."""
    return F.col(column_name).cast("decimal(19,0)")


def _slice_phrase(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _drop_subsumed_phrases(
    phrases: DataFrame, max_words: int, threshold: Fraction
) -> DataFrame:
    subphrase_exprs = [
        F.when(
            (F.col("n_words") > length) & (F.col("n_words") >= offset + length),
            _slice_phrase(offset + 1, length),
        )
        for length in range(2, max_words)
        for offset in range(max_words - length + 1)
    ]
    if not subphrase_exprs:
        return phrases
    subphrases = phrases.select(
        "lang",
        F.explode(F.array_compact(F.array(*subphrase_exprs))).alias("phrase"),
        "count",
    )
    longer_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer_count")
    )
    below_threshold = (
        _widen_count("longer_count") * threshold.denominator
        < _widen_count("count") * threshold.numerator
    )
    return phrases.join(longer_counts, ["lang", "phrase"], "left").filter(
        F.isnull("longer_count") | below_threshold
    )


def _score_weakest_split(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score every two-way split of each phrase and keep the lowest-scoring one.

    Common words appear in many phrases and skew the join keys, so this uses joins whose partitions Spark can split.
    """
    split_position = F.col("cut")
    splits = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    ).select(
        "lang",
        "phrase",
        "count",
        "cut",
        _slice_phrase(1, split_position).alias("left"),
        _slice_phrase(split_position + 1, F.col("n_words") - split_position).alias(
            "right"
        ),
    )
    for side in ("left", "right"):
        part_counts = counts.select(
            "lang", F.col("phrase").alias(side), F.col("count").alias(f"{side}_count")
        )
        splits = join_dimension(splits, part_counts, ["lang", side]).drop(side)
    score = F.call_function(
        "div",
        _widen_count("count") * (2 * MAX_SCORE),
        _widen_count("left_count") + _widen_count("right_count"),
    )
    weakest_split = F.min(
        F.struct(score.alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    return (
        splits.groupBy("lang", "phrase", "count")
        .agg(weakest_split)
        .select("lang", "phrase", "count", "weakest.*")
    )


def _top_k_per_language(scored: DataFrame, top: int, n_buckets: int) -> DataFrame:
    """Select each language's top phrases in multiple rounds, so that no task sorts all phrases of a language."""
    while True:
        n_buckets = math.ceil(n_buckets / _FAN_IN)
        bucket_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        rank = F.row_number().over(
            bucket_window.orderBy(F.desc("score"), F.desc("count"), "phrase")
        )
        scored = scored.withColumn("rank", rank).filter(F.col("rank") <= top)
        if n_buckets == 1:
            return scored.withColumn("rank", F.col("rank").cast("long"))
