"""Mixing sources to target weights by hash-threshold histograms, in built-in functions only.

A source is repeated as many whole times as fit into its target. The rest of the target is filled with the
documents whose hash lies below a threshold. To find it, sizes are summed by source and by the leading bits of
the hash; only the bucket in which the budget runs out is split by the next bits, until it holds one document.
Documents are then compared with the threshold and never sorted, and as the histograms are combined before
they are shuffled, a source may hold any share of the rows.

The hash does not depend on the budget, so mixes nest: a smaller one is part of every larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.llm.frames import (
    quoted_columns,
    checkpoint_and_release_shuffle,
    unique_column_name,
    word_count,
)
from tallybarn.operators.joins import join_dimension

Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS = 60
_BITS_PER_LEVEL = 12


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each row appears in the mix of each budget.

    ``weights`` maps a ``source`` to its weight, 0 if absent, or is a cycle of weights that is dealt to the
    sources in code point order. A budget is a share of the summed ``size``, which by default counts words. No
    target exceeds ``max_epochs`` times its source's size; the excess goes to the other sources by weight.

    Returns ``doc_id``, ``source``, ``budget``, ``size``, ``source_size``, ``target`` and ``copies``. A source
    misses its target by at most half of one document, whatever the partitioning.

    A null source is a source of its own and comes last. Null and empty texts have size 0 and follow their hash
    like any other. Repeated rows all count and are taken together. Rows without an id take no part and are not
    returned. An empty table gives an empty one. Only the table of one row per source meets in one task.
    """
    if (
        not len(weights)
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("weights must be given and must not be negative")
    if not budgets or min(budgets) < 0 or max_epochs <= 0:
        raise ValueError(
            "budgets must be given and must not be negative, and max_epochs must be positive"
        )
    sized = checkpoint_and_release_shuffle(
        documents.filter(F.col("doc_id").isNotNull()).select(
            "doc_id",
            "source",
            # Never null, and in the sources' order with the null source last.
            F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-")).alias("source_key"),
            F.greatest(word_count("text") if size is None else size, F.lit(0))
            .cast("long")
            .alias("size"),
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "doc_id"), 64 - _HASH_BITS
            ).alias("hash"),
        )
    )
    sources = sized.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _capped_targets(
        sources.withColumn("weight", _source_weight(weights)), budgets, max_epochs
    )
    copies = F.col("epochs") + (F.col("hash") < F.col("threshold")).cast("int")
    return join_dimension(
        sized, _add_sampling_thresholds(sized, targets), ["source_key"]
    ).select(
        "doc_id",
        "source",
        "budget",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: every row, with all its columns, as many times as :func:`plan_mix` takes it."""
    copies = unique_column_name(documents, "copies")
    plan = plan_mix(documents, weights, [budget], max_epochs, seed=seed).filter(
        "copies > 0"
    )
    taken = documents.join(
        plan.select("doc_id", F.col("copies").alias(copies)).distinct(), "doc_id"
    )
    return taken.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(
        *quoted_columns(documents)
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        named = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*named, F.lit(0.0))
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    return F.get(F.lit([float(weight) for weight in weights]), place % len(weights))


def _capped_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Share each budget by weight, so that ``target = min(cap, level * weight)`` at one common level.

    Sources reach their caps in the order of cap per weight. Supposing that exactly those before some source
    are capped never overstates the level, and one such guess is right, so the level is the highest guess.
    """
    by_cap = Window.partitionBy("budget").orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source_key"
    )
    everything = by_cap.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)

    def sum_before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(before), F.lit(0.0))

    left_over = F.col("budget") * F.sum("source_size").over(everything) - sum_before(
        "cap"
    )
    guess = F.try_divide(
        left_over, F.sum("weight").over(everything) - sum_before("weight")
    )
    level = F.coalesce(F.max("guess").over(everything), F.lit(0.0))
    return (
        sources.withColumn("budget", F.explode(F.lit(sorted(set(map(float, budgets))))))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("guess", F.when(F.col("weight") > 0, guess))
        .select(
            "source_key",
            "budget",
            "source_size",
            F.least("cap", level * F.col("weight")).alias("target"),
        )
    )


def _add_sampling_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each target its whole ``epochs`` and the hash ``threshold`` below which a row is taken once more."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = checkpoint_and_release_shuffle(targets.withColumn("epochs", epochs))
    boundaries = targets.select(
        "source_key",
        "budget",
        F.lit(0).cast("long").alias("bucket"),
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("missing"),
    ).filter("missing > 0")
    found = []
    for shift in range(_HASH_BITS, 0, -_BITS_PER_LEVEL):
        refined = checkpoint_and_release_shuffle(
            _refine_boundaries(sized, boundaries, shift)
        )
        # The document on the boundary is taken if that ends nearer to the target.
        threshold = F.col("lowest") + (2 * F.col("missing") >= F.col("size")).cast(
            "long"
        )
        found.append(
            refined.filter("lowest = highest").select(
                "source_key", "budget", threshold.alias("threshold")
            )
        )
        boundaries = refined.filter("lowest < highest").select(*boundaries.columns)
        if boundaries.isEmpty():
            break
    thresholds = reduce(DataFrame.unionByName, found)
    return checkpoint_and_release_shuffle(
        targets.join(thresholds, ["source_key", "budget"], "left").fillna(
            {"threshold": 0}
        )
    )


def _refine_boundaries(
    sized: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket, and keep the part in which what is ``missing`` from the target runs out."""
    inside = join_dimension(
        sized.select(
            "source_key", "size", "hash", F.shiftright("hash", shift).alias("bucket")
        ),
        boundaries,
        ["source_key", "bucket"],
        "inner",
    )
    histogram = inside.groupBy(
        "source_key",
        "budget",
        "missing",
        F.shiftright("hash", shift - _BITS_PER_LEVEL).alias("bucket"),
    ).agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    earlier = F.sum("size").over(
        Window.partitionBy("source_key", "budget").orderBy("bucket")
    ) - F.col("size")
    return histogram.withColumn("missing", F.col("missing") - earlier).filter(
        "missing > 0 AND missing <= size"
    )
