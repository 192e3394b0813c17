"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the
last preserve the input schema. Null texts are treated as empty, rows without a ``doc_id`` are dropped during exact
deduplication, and empty input produces empty output. Texts are never truncated. Ties between duplicates go to the
smallest ``doc_id``, and identical rows are kept once. See the individual operators for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybarn.llm.copies import drop_exact_duplicates
from tallybarn.llm.frames import checkpoint_and_release_shuffle
from tallybarn.llm.jaccard import drop_near_duplicates
from tallybarn.llm.mixing import mix_sources
from tallybarn.llm.pieces import encode
from tallybarn.llm.queries import (
    SOURCE_WEIGHTS,
    fit_on_training_labels,
    load_codec,
    read_corpus,
)
from tallybarn.llm.toxicity import drop_toxic
from tallybarn.operators.lineage import discard


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus ``labels`` table."""
    return drop_toxic(docs, fit_on_training_labels(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near duplicates by Jaccard similarity of 5-word shingles and keep the first document per cluster."""
    return drop_near_duplicates(docs, threshold=0.75, width=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words; upsampling duplicates rows."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its token ids decode back to the original text."""
    return encode(docs, load_codec(spark), check_round_trip=True).drop("parity")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint_and_release_shuffle(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs
