"""Tests for toxicity classification with class-conditional Kneser-Ney models. All toxic terms are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallybarn.llm import toxicity
from tallybarn.llm.queries import held_out, read_corpus, toxicity_scores
from tallybarn.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import documents, random_words
from tests.support import get_data_dir, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def fit_model(spark, texts, labels, config=TrainingConfig()):
    return fit_toxicity(
        documents(spark, enumerate(texts)),
        documents(spark, enumerate(labels), LABEL_SCHEMA),
        config,
    )


def reference_kneser_ney_score(corpora, label, text, discount=0.75):
    """Return the mean log-probability under unpruned interpolated Kneser-Ney with a shared base distribution."""
    bigram_counts = [
        Counter(bigram for doc in corpus for bigram in pairwise(["", *doc.split(), ""]))
        for corpus in corpora
    ]
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    shared_counts = Counter(word for counts in continuation_counts for word in counts)

    def interpolate(counts, word, lower_order_prob):
        if not counts:
            return lower_order_prob
        return (
            max(counts[word] - discount, 0) + discount * len(counts) * lower_order_prob
        ) / counts.total()

    def compute_probability(prev_word, word):
        base_prob = (shared_counts[word] + 1) / (
            shared_counts.total() + len(shared_counts) + 1
        )
        next_word_counts = Counter(
            {
                second: count
                for (first, second), count in bigram_counts[label].items()
                if first == prev_word
            }
        )
        return interpolate(
            next_word_counts,
            word,
            interpolate(continuation_counts[label], word, base_prob),
        )

    return np.mean(
        [
            math.log(compute_probability(*bigram))
            for bigram in pairwise(["", *text.split(), ""])
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    injected_phrases = (
        [f"zorblat{suffix}" for suffix in range(60)] + ["w1 w2"] * 60 + [""] * 500
    )
    texts = [
        " ".join([*random_words(rng, 30, 60), phrase, *random_words(rng, 30, 60)])
        for phrase in injected_phrases
    ]
    return fit_model(spark, texts, [int(bool(phrase)) for phrase in injected_phrases])


def test_unpruned_model_matches_reference_kneser_ney(spark):
    rng = random.Random(1)
    texts = sorted(
        {" ".join(random_words(rng, i % 9, 7 + i % 2 * 5)) for i in range(40)}
    )
    unpruned_model = fit_model(
        spark,
        texts,
        [n % 2 for n in range(len(texts))],
        TrainingConfig(strictness=0, min_ratio=1),
    )
    eval_texts = [*texts[:5], "w3 unseen w1 w1"]
    for text, row in zip(
        eval_texts,
        score_toxicity(
            documents(spark, enumerate(eval_texts)), unpruned_model
        ).collect(),
        strict=True,
    ):
        expected = [
            reference_kneser_ney_score([texts[0::2], texts[1::2]], label, text)
            for label in (0, 1)
        ]
        assert [row.ordinary_log_likelihood, row.toxic_log_likelihood] == pytest.approx(
            expected
        )


def test_pruned_probabilities_sum_to_one_for_each_context(model):
    word_ids = np.arange(len(model.language.unigram))
    for prev_word_id in word_ids:
        probabilities = np.exp(
            model.language.log_probabilities(
                np.full_like(word_ids, prev_word_id), word_ids
            )
        )
        assert probabilities.sum(axis=0) == pytest.approx([1, 1])


def test_classifies_unseen_word_forms_phrases_and_edge_case_rows(spark, model):
    clean_text = "w5 w2 w9 w8 w7 " * 8 + "w1 w7 "
    rows = [
        (1, clean_text),
        (2, f"{clean_text} «ZORBLATISH»!"),
        (3, f"{clean_text} w1 w2"),
        (4, None),
        (5, ""),
        (6, "?! never seen"),
    ]
    rows += [
        (7, "zorblat"),
        (7, "zorblat"),
        (None, clean_text),
        (8, clean_text * 10_000 + "zorblat " * 10_000),
    ]
    df = documents(spark, rows)
    scores = [row.score for row in score_toxicity(df, model).collect()]
    assert [round(score) for score in scores] == [0, 1, 1, 0, 0, 0, 1, 1, 0, 1]
    assert scores[3] == scores[4] == pytest.approx(121 / 622)
    non_toxic_df = drop_toxic(df, model)
    assert non_toxic_df.columns == df.columns and collect_sorted_rows(
        non_toxic_df, "doc_id"
    ) == [(None,), (1,), (4,), (5,), (6,)]
    assert drop_toxic(documents(spark, []), model).count() == 0


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    rng = random.Random(2)
    texts = [
        " ".join([*random_words(rng, 60, 50), "zorblat" * (i < 30)]) for i in range(300)
    ]
    near_duplicates = [f"{texts[0]} marmalade edit{i}" for i in range(30)]
    fitted_model = fit_model(
        spark,
        texts + near_duplicates,
        [int("zorblat" in text) for text in texts + near_duplicates],
    )
    assert collect_sorted_rows(
        drop_toxic(documents(spark, [(1, "marmalade"), (2, "zorblat")]), fitted_model),
        "doc_id",
    ) == [(1,)]


def test_examples_with_shared_footer_are_not_deduplicated(spark):
    rng = random.Random(3)
    footer = random_words(rng, 100)
    texts = [" ".join(random_words(rng, 40) + footer) for _ in range(400)]
    examples_df = spark.createDataFrame(
        [(text, 0) for text in texts], "text string, label int"
    )
    assert toxicity._drop_near_duplicates(examples_df).count() == 400


def test_vocabulary_cap_changes_likelihoods_but_preserves_likelihood_ratios(spark):
    rng = random.Random(4)
    texts = [
        " ".join([*random_words(rng, 40, 900), "zorblat" * (i < 50)])
        for i in range(300)
    ]
    models = [
        fit_model(spark, texts, [int(i < 50) for i in range(300)], config)
        for config in (
            TrainingConfig(max_vocabulary=50),
            TrainingConfig(max_vocabulary=None, max_expressions=None),
        )
    ]
    capped, uncapped = (model.log_likelihoods(pa.array(texts)) for model in models)
    assert len(models[1].language.words) > 850 and (capped > uncapped).all()
    assert np.diff(capped) == pytest.approx(np.diff(uncapped), abs=0.01)


@pytest.mark.parametrize("labels", [[], [1, 1, None, 7]])
def test_predicts_non_toxic_when_training_class_is_missing(spark, labels):
    texts = ["a b", None, "c", "d"][: len(labels)]
    assert (
        score_toxicity(documents(spark, [(1, "a b")]), fit_model(spark, texts, labels))
        .first()
        .score
        < 0.5
    )


def test_held_out_precision_and_recall_exceed_90_percent(spark):
    scores_df = toxicity_scores(spark, get_data_dir("sf0.1")).join(
        read_corpus(spark, get_data_dir("sf0.1"), "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(scores_df.filter("held_out"), "toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    source_dir = get_data_dir("sf0.001")
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_corpus(spark, source_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, source_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(toxicity_scores(spark, source_dir))
