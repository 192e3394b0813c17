"""Queries that run each operator with its production settings on a full table of a corpus directory."""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.llm.byte_pairs import ByteVocabulary, decode_bytes, encode_bytes
from tallybarn.llm.chat import format_chats
from tallybarn.llm.collocations import mine_collocations
from tallybarn.llm.copies import group_exact_duplicates
from tallybarn.llm.id_digests import digest_ids
from tallybarn.llm.jaccard import group_near_duplicates
from tallybarn.llm.mixing import plan_mix
from tallybarn.llm.pieces import PieceCodec, encode
from tallybarn.llm.prefix_trie import build_prefix_trie
from tallybarn.llm.search import top_inner_products
from tallybarn.llm.sharding import pack_shards
from tallybarn.llm.substrings import remove_repeated_passages
from tallybarn.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def duckdb_sql(name: str) -> str:
    """Return the reference SQL used to cross-check a query's result in DuckDB."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def load_codec(spark: SparkSession, model_path: str | None = None) -> PieceCodec:
    """Load the SentencePiece model from ``model_path``, or the default model from the local ``TOKENIZER_DIR``."""
    return (
        PieceCodec.load(spark, model_path)
        if model_path
        else PieceCodec.from_bytes(_read_tokenizer_file(PIECE_MODEL_FILE))
    )


def load_byte_vocabulary(
    spark: SparkSession, path: str | None = None
) -> ByteVocabulary:
    """Load the BPE ranks from ``path``, or the default ranks from the local ``TOKENIZER_DIR``."""
    return (
        ByteVocabulary.load(spark, path)
        if path
        else ByteVocabulary.from_bytes(_read_tokenizer_file(BYTE_RANKS_FILE))
    )


def _read_tokenizer_file(name: str) -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a model's path, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def sentencepiece_tokens(
    spark: SparkSession, source_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document, checking the decode round trip and parity with the SentencePiece library."""
    documents = read_corpus(spark, source_dir, "documents")
    return encode(
        documents,
        load_codec(spark, model_path),
        check_round_trip=True,
        check_parity=True,
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and return word counts and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        read_corpus(spark, source_dir, "documents"), width=50
    )
    single_spaced = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return group_near_duplicates(
        read_corpus(spark, source_dir, "documents"), threshold=0.75, width=5
    )


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return group_exact_duplicates(
        read_corpus(spark, source_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 5 inner products of every 50th vector with all others, with components quantised to 1/256."""

    def quantise(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = read_corpus(spark, source_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantise)
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def packed_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts in the same shard."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = read_corpus(spark, source_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    return pack_shards(doc_metadata, F.col("digest"), F.col("size"), shards=40).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def formatted_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each conversation as ChatML, after the minimum-cost repair that makes its role sequence valid."""
    return format_chats(read_corpus(spark, source_dir, "conversations"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a weighted source mix the size of the corpus."""
    plan = plan_mix(read_corpus(spark, source_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_on_training_labels(
    spark: SparkSession, documents: DataFrame, source_dir: str
) -> ToxicityModel:
    """Fit the toxicity model on the labels outside the holdout set."""
    return fit_toxicity(
        documents, read_corpus(spark, source_dir, "labels").filter(~held_out())
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    documents = read_corpus(spark, source_dir, "documents")
    return score_toxicity(
        documents, fit_on_training_labels(spark, documents, source_dir)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among 2- to 4-word phrases that occur at least 30 times."""
    collocations = mine_collocations(
        read_corpus(spark, source_dir, "documents"),
        30,
        max_words=4,
        absorbed_at=0.8,
        top=2000,
    )
    return collocations.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "total_words": "n"}
    )


def trie_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return each node of the conversation prefix trie, with a digest of the conversation ids that end there."""
    trie = build_prefix_trie(turns, conversations)
    node_keys = ["conv_id", "depth"]
    end_nodes = trie.members.selectExpr(
        "end_conv_id AS conv_id", "depth", "conv_id AS member"
    )
    shared_nodes = trie.nodes.filter("n_convs > 1").join(
        digest_ids(end_nodes, node_keys, "member"), node_keys, "left"
    )
    unshared_nodes = trie.nodes.filter("n_convs = 1").withColumn(
        "sha256",
        F.when(F.col("n_ends") == 1, F.sha2(F.col("conv_id").cast("string"), 256)),
    )
    return shared_nodes.unionByName(unshared_nodes).select(
        *node_keys,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def byte_pair_tokens(
    spark: SparkSession, source_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Tokenize each document with byte-level BPE, and return digests of the token ids and the decoded bytes."""
    vocabulary = load_byte_vocabulary(spark, ranks_path)
    return encode_bytes(
        read_corpus(spark, source_dir, "documents"), vocabulary, packed=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode_bytes("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )
