"""Toxicity scoring with a pair of toxic and ordinary language models (:mod:`tallybarn.llm.kneser_ney`).

Training makes two counting passes over the labelled texts. The first finds *stems*: word prefixes that indicate a
class, so that inflected forms of an insult share their statistics. The second counts unigrams and bigrams. An
expression is distinctive when its document frequency differs between the classes both significantly (by a G-test)
and by a minimum ratio. Scoring is a map-only operation with a model of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    split_text_batches,
)
from tallybarn.llm.frames import checkpoint_and_release_shuffle, unique_column_name
from tallybarn.llm.kneser_ney import ClassModels
from tallybarn.llm.words import (
    hash_words,
    split_words,
    window_hashes,
    flatten_non_empty,
)

_CLASSES = ("ordinary", "toxic")
_COUNTS_SCHEMA = "ordinary long, toxic long, ordinary_texts long, toxic_texts long"
_STEM_LENGTHS = range(3, 9)
_SHINGLE_WORDS = 5
_NEAR_DUPLICATE_THRESHOLD = 0.75


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The three ``max_*`` limits bound the run time and all collected or broadcast data.

    Up to ``max_examples`` labelled documents per class are sampled, by lowest id hash. The model stores
    ``max_vocabulary`` words, plus ``max_expressions`` stems and as many bigrams. A distinctive word needs a
    G statistic of at least ``strictness`` times the log of the smaller class size; a bigram needs twice that, because
    many more are tested. Both also need a ratio of at least ``min_ratio`` between the class rates. The score adds the
    text's per-word log-likelihood ratio, relative to neutral words and scaled by ``nominal_words``, to the prior log-odds.

    Out-of-vocabulary words map to a single unknown token. Distinctive words are selected first, so this shifts both
    log-likelihoods equally. Set ``max_vocabulary`` and ``max_expressions`` to ``None`` to disable those limits.
    """

    max_examples: int = 20_000
    max_vocabulary: int | None = 100_000
    max_expressions: int | None = 20_000
    strictness: float = 2.2
    min_ratio: float = 4.0
    discount: float = 0.75
    nominal_words: int = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: stems by descending G statistic, both language models, and the score calibration parameters."""

    stems: pa.Array
    language: ClassModels
    prior_log_odds: float
    nominal_words: int

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean bigram log-probability, end token included, under the ordinary and toxic models."""
        bigrams = _extract_bigrams(texts, self.stems)
        entries = self.language.entries(_word_ids(bigrams.words))
        log_probs = self.language.log_probabilities(
            entries[bigrams.previous], entries[bigrams.current]
        )
        return (
            np.add.reduceat(log_probs, bigrams.offsets[:-1])
            / np.diff(bigrams.offsets)[:, None]
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit both language models on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null and other labels are ignored. Duplicate texts and rows count once, as toxic if any of their labels is toxic,
    and near-duplicates almost always count once. Null text is treated as empty, and long texts are never truncated.
    If either class has no examples, as with empty input, nothing is distinctive and all texts get the same score, below 0.5.
    """
    examples, class_sizes, prior_log_odds = _select_training_examples(
        documents, labels, config.max_examples
    )
    g_statistic = _g_statistic(class_sizes, config.min_ratio)

    def aggregate_counts(count_batches: Callable, keys: dict[str, str]) -> DataFrame:
        partial_counts = examples.mapInArrow(
            count_batches, ", ".join([*map(" ".join, keys.items()), _COUNTS_SCHEMA])
        )
        sums = [
            F.sum(name).alias(name)
            for name in partial_counts.columns
            if name not in keys
        ]
        return (
            partial_counts.groupBy(*keys).agg(*sums).withColumn("evidence", g_statistic)
        )

    def collect_top_expressions(df: DataFrame, *keys: str) -> pa.Table:
        return _collect_top_rows(
            df.orderBy(F.desc("evidence"), *map(F.desc, keys)), config.max_expressions
        )

    g_threshold = config.strictness * math.log(min(class_sizes) + 2)
    is_distinctive = F.col("evidence") >= g_threshold
    stems = collect_top_expressions(
        aggregate_counts(_count_stems, {"stem": "string"}).filter(is_distinctive),
        "stem",
    )
    stems = stems["stem"].combine_chunks()
    counts = aggregate_counts(
        partial(_count_bigrams, stems), {"previous": "long", "word": "long"}
    )
    counts = checkpoint_and_release_shuffle(
        counts.filter(
            F.col("previous").isNull() | (F.col("evidence") >= 2 * g_threshold)
        )
    )
    bigrams = collect_top_expressions(
        counts.filter("previous IS NOT NULL"), "previous", "word"
    )
    unigrams = counts.filter("previous IS NULL").withColumn(
        "distinctive", is_distinctive
    )
    vocabulary = _build_vocabulary(unigrams, bigrams, config.max_vocabulary)
    language_models = ClassModels.from_counts(
        vocabulary["word"].to_numpy(),
        _to_matrix(vocabulary, *_CLASSES),
        vocabulary["distinctive"].to_numpy(),
        _to_matrix(bigrams, "previous", "word"),
        _to_matrix(bigrams, *_CLASSES),
        np.array([total or 0 for total in unigrams.agg(*map(F.sum, _CLASSES)).first()]),
        config.discount,
    )
    return ToxicityModel(stems, language_models, prior_log_odds, config.nominal_words)


def toxicity_struct(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of the ``score``, from 0 to 1, and the length-normalised log-likelihood under each model."""

    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = split_text_batches([pa.record_batch({"text": texts})], 2 << 20)
        ordinary, toxic = np.concatenate(
            [np.empty((0, 2)), *(model.log_likelihoods(c["text"]) for c in chunks)]
        ).T
        log_odds = model.prior_log_odds + model.nominal_words * (
            toxic - ordinary - model.language.neutral_log_ratio
        )
        columns = [np.exp(-np.logaddexp(0, -log_odds)), toxic, ordinary]
        return pa.StructArray.from_arrays(
            columns, ["score", "toxic_log_likelihood", "ordinary_log_likelihood"]
        )

    return_type = "struct<score: double, toxic_log_likelihood: double, ordinary_log_likelihood: double>"
    # Mark the UDF as nondeterministic so that filtering on the score does not evaluate it twice.
    return F.arrow_udf(score_texts, return_type).asNondeterministic()(
        _sanitise_text(text)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`toxicity_struct` for every row.

    Each score depends only on the row's text, which is never truncated. Null text is treated as empty, and empty
    text scores close to the prior. Duplicate rows and rows with null ids are scored normally. Empty input produces
    empty output.
    """
    return documents.select(
        "doc_id", toxicity_struct("text", model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all input columns."""
    score_col = unique_column_name(documents, "score")
    return (
        documents.withColumn(score_col, toxicity_struct("text", model)["score"])
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _sanitise_text(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, list[int], float]:
    """Return the deduplicated training texts, their count per class, and the prior log-odds of a toxic label."""
    labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    labels = checkpoint_and_release_shuffle(
        labels.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("label"))
    )
    ordinary, toxic = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", _sanitise_text("text").alias("text"))
    texts = texts.join(F.broadcast(ordinary.unionByName(toxic)), "doc_id")
    examples = _drop_near_duplicates(
        texts.groupBy("text").agg(F.max("label").alias("label"))
    )
    count_exprs = [F.count_if(F.col("label") == label) for label in (0, 1)]
    class_sizes, label_counts = (
        list(df.agg(*count_exprs).first()) for df in (examples, labels)
    )
    # Cap the prior so that text with no toxic evidence scores as non-toxic, regardless of class balance.
    return (
        examples,
        class_sizes,
        min(math.log((label_counts[1] + 1) / (label_counts[0] + 1)), -1.0),
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop each example that is a near-duplicate of the first example in its class with a matching MinHash.

    Otherwise, many edited copies of one toxic text would each count as evidence that its harmless words are toxic.
    Shared boilerplate such as a footer can also make hashes match, so every candidate pair is verified. Each example
    is paired with at most four earlier ones, which bounds the broadcast size.
    """
    signatures = F.arrow_udf(_min_hashes, "array<long>")("text")
    examples = checkpoint_and_release_shuffle(
        examples.withColumns({"order": F.xxhash64("text"), "signatures": signatures})
    )
    exploded = examples.select(
        "label", "order", F.explode("signatures").alias("signature")
    )
    buckets = exploded.groupBy("label", "signature").agg(
        F.min("order").alias("earliest"), F.count("*").alias("sharing")
    )
    pairs = exploded.join(
        F.broadcast(buckets.filter("sharing > 1")), ["label", "signature"]
    ).filter("earliest < order")
    pairs = F.broadcast(
        checkpoint_and_release_shuffle(pairs.select("order", "earliest").distinct())
    )
    originals = examples.selectExpr("order AS earliest", "text AS original").join(
        pairs, "earliest"
    )
    text_pairs = examples.join(pairs, "order").join(
        originals.hint("merge"), ["order", "earliest"]
    )
    duplicates = text_pairs.filter(
        F.arrow_udf(_jaccard_similarities, "double")("text", "original")
        >= _NEAR_DUPLICATE_THRESHOLD
    )
    return examples.join(
        F.broadcast(checkpoint_and_release_shuffle(duplicates.select("order"))),
        "order",
        "left_anti",
    ).select("text", "label")


def _hash_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's shingle hashes under two hash functions."""
    for chunk in split_text_batches([pa.record_batch({"text": texts})]):
        words, offsets = split_words(chunk["text"])
        shingles = window_hashes(hash_words(words), _SHINGLE_WORDS).view(np.int64)
        for start, end in zip(offsets, offsets[1:] - _SHINGLE_WORDS + 1):
            yield shingles[:, start : max(start, end)]


def _jaccard_similarities(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Compute the Jaccard similarity of each pair of texts. The texts must be long enough to have shingles."""
    pairs = zip(_hash_shingles(texts), _hash_shingles(others))
    return pa.array(
        [
            len(np.intersect1d(a[0], b[0])) / len(np.union1d(a[0], b[0]))
            for a, b in pairs
        ],
        pa.float64(),
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's minimum and maximum shingle hash under two hash functions, or an empty list if it has none."""
    signatures = [
        [*hashes.min(axis=1), *hashes.max(axis=1)] if hashes.size else []
        for hashes in _hash_shingles(texts)
    ]
    return pa.array(signatures, pa.list_(pa.int64()))


def _g_statistic(class_sizes: list[int], min_ratio: float) -> Column:
    """Compute the G statistic of an expression's per-class document counts, or 0 if the rate ratio is below ``min_ratio``."""
    if not all(class_sizes):
        return F.lit(0.0)
    doc_counts = [F.col(f"{name}_texts") for name in _CLASSES]
    pooled_rate = (doc_counts[0] + doc_counts[1]) / sum(class_sizes)
    terms = [
        F.when(
            observed > 0, observed * F.log(F.try_divide(observed, size * expected_rate))
        ).otherwise(0.0)
        for count, size in zip(doc_counts, class_sizes)
        for observed, expected_rate in (
            (count, pooled_rate),
            (size - count, 1 - pooled_rate),
        )
    ]
    rates = [count / size for count, size in zip(doc_counts, class_sizes)]
    statistic = F.greatest(2 * sum(terms), F.lit(0.0))
    return F.when(
        F.greatest(*rates) >= min_ratio * F.least(*rates), statistic
    ).otherwise(0.0)


def _build_vocabulary(
    unigrams: DataFrame, bigrams: pa.Table, max_words: int | None
) -> pa.Table:
    """Select all words in ``bigrams`` plus up to ``max_words`` others: distinctive words first, then by frequency."""
    bigram_words = pa.table(
        {"word": np.unique(_to_matrix(bigrams, "previous", "word"))}
    )
    required_words = unigrams.sparkSession.createDataFrame(bigram_words).withColumn(
        "paired", F.lit(True)
    )
    order = [
        F.desc("paired"),
        F.desc("distinctive"),
        F.desc(F.col("ordinary") + F.col("toxic")),
        "word",
    ]
    ranked = unigrams.join(F.broadcast(required_words), "word", "left").orderBy(*order)
    return _collect_top_rows(
        ranked, None if max_words is None else len(bigram_words) + max_words
    )


def _collect_top_rows(df: DataFrame, limit: int | None) -> pa.Table:
    return (df if limit is None else df.limit(limit)).toArrow()


def _to_matrix(table: pa.Table, *names: str) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in names])


class _Bigrams(NamedTuple):
    """Bigrams dictionary-encoded against ``words``. The empty string marks the start and end of each text."""

    words: pa.Array
    previous: np.ndarray
    current: np.ndarray
    offsets: np.ndarray


def _extract_bigrams(texts: pa.Array, stems: pa.Array | None = None) -> _Bigrams:
    """Extract bigrams of lower-cased alphanumeric words, normalising each distinct raw token only once."""
    tokens, offsets = split_words(texts)
    tokens = tokens.dictionary_encode()
    words, token_offsets = flatten_non_empty(
        pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+")
    )
    words = pa.concat_arrays([pa.array([""], words.type), words]).dictionary_encode()
    stemmed = (
        _apply_stems(words.dictionary, stems) if stems else words.dictionary
    ).dictionary_encode()
    codes = to_list_array(token_offsets, stemmed.indices.take(words.indices[1:])).take(
        tokens.indices
    )
    offsets = codes.offsets.to_numpy()[offsets]
    current = np.insert(codes.flatten().to_numpy(), offsets[1:], 0)
    return _Bigrams(
        stemmed.dictionary,
        np.roll(current, 1),
        current,
        offsets + np.arange(len(offsets)),
    )


def _apply_stems(words: pa.Array, stems: pa.Array) -> pa.Array:
    """Replace each word with the highest-ranked stem that is a prefix of it, if any."""
    stem_indices = [
        pc.index_in(pc.utf8_slice_codeunits(words, 0, length), value_set=stems)
        for length in _STEM_LENGTHS
    ]
    return pc.coalesce(stems.take(pc.min_element_wise(*stem_indices)), words)


def _word_ids(words: pa.Array) -> np.ndarray:
    return hash_words(words)[0].view(np.int64)


def _count_by_class(
    keys: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the distinct keys with their per-class term and document frequencies. ``offsets`` delimits the texts."""
    encoded = pa.array(keys).dictionary_encode()
    row_indices = np.repeat(np.arange(len(labels)), np.diff(offsets))
    occurrences = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32 | row_indices
    )
    bins = 2 * (occurrences >> 32) + labels[occurrences & 0xFFFFFFFF]
    columns = {}
    for suffix, selected_bins in (
        ("", bins),
        ("_texts", bins[find_run_starts(occurrences)]),
    ):
        counts = np.bincount(selected_bins, minlength=2 * len(encoded.dictionary))
        columns |= {
            name + suffix: counts[label::2] for label, name in enumerate(_CLASSES)
        }
    return encoded.dictionary.to_numpy(), columns


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches, 4 << 20):
        bigrams = _extract_bigrams(chunk["text"])
        lengths = pc.utf8_length(bigrams.words).to_numpy()[bigrams.current]
        for length in _STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(
                bigrams.words, 0, length
            ).dictionary_encode()
            long_enough = lengths >= length
            keys = prefixes.indices.to_numpy()[bigrams.current[long_enough]]
            distinct_keys, counts = _count_by_class(
                keys,
                lengths_to_offsets(long_enough)[bigrams.offsets],
                chunk["label"].to_numpy(),
            )
            yield pa.record_batch(
                {"stem": prefixes.dictionary.take(distinct_keys), **counts}
            )


def _count_bigrams(
    stems: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches, 4 << 20):
        bigrams = _extract_bigrams(chunk["text"], stems)
        labels = chunk["label"].to_numpy()
        ids = _word_ids(bigrams.words)
        unigram_keys, counts = _count_by_class(bigrams.current, bigrams.offsets, labels)
        yield pa.record_batch(
            {
                "previous": pa.nulls(len(unigram_keys), pa.int64()),
                "word": ids[unigram_keys],
                **counts,
            }
        )
        bigram_keys, counts = _count_by_class(
            bigrams.previous.astype(np.int64) * len(ids) + bigrams.current,
            bigrams.offsets,
            labels,
        )
        yield pa.record_batch(
            {
                "previous": ids[bigram_keys // len(ids)],
                "word": ids[bigram_keys % len(ids)],
                **counts,
            }
        )
