"""A naive Bayes classifier with one model per ``scope``, stored as a sparse table of weights.

Every tenant has its own accounts and vendors. A dense label-by-feature matrix, which MLlib keeps on a
single machine, would be mostly empty and grow in both dimensions. With Jelinek-Mercer smoothing, a
feature has the same weight for every label it was never seen with, so only observed pairs are stored.

Examples have the columns ``scope``, ``label`` and ``features``; see :func:`features`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.functions import ColumnOrName, column
from tallybarn.functions.text import words
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize

# Bias feature present in every example. Its weight is the label's log prior.
_PRIOR_FEATURE = "*"


def features(text: ColumnOrName, **categories: ColumnOrName) -> Column:
    """Build a feature array of the prior feature, ``name=value`` per non-null category, and the distinct words."""
    categorical_features = [
        F.concat(F.lit(f"{name}="), column(value).cast("string"))
        for name, value in categories.items()
    ]
    return F.array_compact(
        F.array_union(
            F.array(F.lit(_PRIOR_FEATURE), *categorical_features), words(text)
        )
    )


def bucketize_amount(amount: ColumnOrName) -> Column:
    """Bucket the absolute amount on a log scale, with two buckets per power of ten."""
    return F.floor(F.log10(F.abs(amount)) * 2)


def train(
    examples: DataFrame, smoothing: float = 0.3, pseudocount: float = 2.0
) -> DataFrame:
    """Train a model with one log ``weight`` per observed combination of ``scope``, ``feature`` and ``label``.

    Args:
        smoothing: Interpolation weight of the scope-wide frequency in a feature's likelihood.
        pseudocount: Added to each label's example count, so a label seen once does not dominate its features.
    """
    counts = materialize(
        examples.select("scope", "label", F.explode("features").alias("feature"))
        .groupBy("scope", "feature", "label")
        .agg(F.count("*").alias("together"))
    )
    label_counts = counts.filter(F.col("feature") == _PRIOR_FEATURE).selectExpr(
        "scope", "label", "together AS with_label"
    )
    scope_counts = label_counts.groupBy("scope").agg(
        F.sum("with_label").alias("in_scope")
    )
    feature_counts = counts.groupBy("scope", "feature").agg(
        F.sum("together").alias("with_feature")
    )
    lift = (F.col("together") / (F.col("with_label") + pseudocount)) / F.expr(
        "with_feature / in_scope"
    )
    weight = F.when(
        F.col("feature") == _PRIOR_FEATURE, F.expr("ln(with_label / in_scope)")
    ).otherwise(F.log1p(lift * (1 - smoothing) / smoothing))
    joined = join_dimension(
        counts,
        join_dimension(label_counts, scope_counts, ["scope"], "inner"),
        ["scope", "label"],
        "inner",
    )
    weights = join_dimension(joined, feature_counts, ["scope", "feature"], "inner")
    return materialize(
        weights.select("scope", "feature", "label", weight.alias("weight"))
    )


def predict(model: DataFrame, examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``features`` with the most likely label (``predicted``) and its probability (``confidence``).

    ``keys`` uniquely identify an example. Both new columns are null for scopes with no training examples.
    """
    # Scoring fans out the rows heavily. Repartition by example key first, with an explicit partition count that
    # AQE won't coalesce for the small input, so the aggregations and final join need no further shuffles.
    examples = examples.repartition(
        int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    exploded_features = examples.select(
        *keys, "scope", F.explode("features").alias("feature")
    )
    # There is one score per label in the scope, so the list is bounded by the size of a chart of accounts.
    ranked = F.sort_array(
        F.collect_list(F.struct(F.round("score", 9).alias("score"), "label")), asc=False
    )
    best = F.col("ranked")[0]
    softmax_denominator = F.aggregate(
        "ranked", F.lit(0.0), lambda acc, x: acc + F.exp(x["score"] - best["score"])
    )
    predictions = (
        join_dimension(exploded_features, model, ["scope", "feature"], "inner")
        .groupBy(*keys, "label")
        .agg(F.sum("weight").alias("score"))
        .groupBy(*keys)
        .agg(ranked.alias("ranked"))
        .select(
            *keys,
            best["label"].alias("predicted"),
            (1 / softmax_denominator).alias("confidence"),
        )
    )
    return examples.drop("features").join(predictions, list(keys), "left")


def accuracy(model: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the ``scored`` count, the ``accuracy`` and the majority-class ``baseline_accuracy``."""
    priors = model.filter(F.col("feature") == _PRIOR_FEATURE)
    majority_labels = priors.groupBy("scope").agg(
        F.max(F.struct("weight", "label"))["label"].alias("commonest")
    )
    return join_dimension(predictions, majority_labels, ["scope"]).selectExpr(
        "count(*) AS scored",
        "avg(int(label <=> predicted)) AS accuracy",
        "avg(int(label <=> commonest)) AS baseline_accuracy",
    )
