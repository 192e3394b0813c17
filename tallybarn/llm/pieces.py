"""SentencePiece encoding and decoding using the ``tokenizers`` library.

The model is converted once (see :mod:`tallybarn.llm.piece_model`), validated against the SentencePiece library
on edge cases, and shipped in the task closure; its size scales with the vocabulary. Tasks process their
rows in multithreaded batches of bounded size. No shuffle is required.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallybarn.llm.batches import split_text_batches
from tallybarn.llm.piece_batches import (
    MAX_CALL_BYTES,
    encode_by_words,
    encode_full_texts,
)
from tallybarn.llm.piece_model import (
    CONTROL,
    UNIGRAM,
    PieceModel,
    build_tokenizer,
    parse_model,
)

_BATCH_BYTES = 4 << 20
_DECODE_BATCH_ROWS = 64

# Edge cases that expose conversion errors in the normaliser, metaspace marker or byte fallback.
_PROBES = [
    "",
    " ",
    "a",
    " two  spaces ",
    "tab\tand\nline",
    "Straße 12,5 €",
    "<s> <unk>",
    "日本語 \U0001f9ea",
]


@dataclass(frozen=True)
class PieceCodec:
    """A model file and its converted tokenizer, in a serialisable form that can be sent to tasks."""

    model_file: bytes
    tokenizer_json: str
    vocabulary_size: int
    control_ids: list[int]
    piece_widths: list[int] | None

    @classmethod
    def from_bytes(cls, model_file: bytes) -> PieceCodec:
        """Convert a model, raising ``ValueError`` if :meth:`encode_batch` differs from SentencePiece on the probes."""
        model = parse_model(model_file)
        tokenizer = build_tokenizer(model)
        reference = SentencePieceProcessor(model_proto=model_file)
        codec = cls(
            model_file,
            tokenizer.to_str(),
            len(model.pieces),
            model.ids_of(CONTROL),
            model.word_piece_widths(),
        )
        encoded = codec.encode_batch(tokenizer, pa.array(_PROBES)).to_pylist()
        mismatches = [
            text
            for text, ids in zip(_PROBES, encoded, strict=True)
            if not _encodings_match(model, ids, reference.encode(text))
        ]
        if mismatches:
            raise ValueError(
                f"the rebuilt tokenizer differs from SentencePiece on {mismatches!r}"
            )
        return codec

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PieceCodec:
        """Load and convert the model at ``path``, which can be on any file system Spark supports."""
        return cls.from_bytes(
            bytes(spark.read.format("binaryFile").load(path).first()["content"])
        )

    def tokenizer(self, threads: int) -> Tokenizer:
        """Deserialise the tokenizer for a task. The first call in a worker process sets its thread pool size."""
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        return Tokenizer.from_str(self.tokenizer_json)

    def encode_batch(self, tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self.piece_widths:
            return encode_by_words(tokenizer, np.array(self.piece_widths), texts)
        return encode_full_texts(tokenizer, texts)


def _encodings_match(
    model: PieceModel, actual_ids: list[int], expected_ids: list[int]
) -> bool:
    """Check that the ids are identical or, for a unigram model, a reordering that produces the same text (a tie)."""
    if model.algorithm != UNIGRAM or sorted(actual_ids) != sorted(expected_ids):
        return actual_ids == expected_ids
    actual_text, expected_text = (
        "".join(model.pieces[token_id].text for token_id in ids)
        for ids in (actual_ids, expected_ids)
    )
    return actual_text == expected_text


def encode(
    documents: DataFrame,
    codec: PieceCodec,
    check_round_trip: bool = False,
    check_parity: bool = False,
    threads: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens``, ``round_trip`` and ``parity`` for every row.

    ``round_trip`` is true if the ids decode to exactly the input text. It is false when the model normalises the
    text, e.g. a literal metaspace marker to a space. ``parity`` is true if the SentencePiece library produces the
    same ids. A disabled check leaves its column null. Set ``threads`` to match ``spark.task.cpus``.

    Null and empty texts produce no tokens, invalid UTF-8 is replaced with U+FFFD, and texts are never
    truncated. Rows are processed independently, so duplicate rows and null ids are preserved, and
    an empty input produces an empty result.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec.tokenizer(threads)
        reference = (
            SentencePieceProcessor(model_proto=codec.model_file)
            if check_parity
            else None
        )
        encoded = (
            batch.append_column(
                "token_ids", codec.encode_batch(tokenizer, batch["text"])
            )
            for batch in split_text_batches(batches, _BATCH_BYTES)
        )
        for chunk in split_text_batches(encoded, MAX_CALL_BYTES):
            texts, ids = chunk["text"].to_pylist(), chunk["token_ids"].to_numpy(
                zero_copy_only=False
            )
            round_trip = parity = [None] * len(chunk)
            if check_round_trip:
                round_trip = map(
                    str.__eq__,
                    tokenizer.decode_batch([row_ids.tolist() for row_ids in ids]),
                    texts,
                )
            if check_parity:
                parity = map(
                    np.array_equal, reference.encode_as_numpy(texts, num_threads=1), ids
                )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "token_ids": chunk["token_ids"],
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "round_trip": pa.array(round_trip, pa.bool_()),
                    "parity": pa.array(parity, pa.bool_()),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean, parity boolean"
    return texts.mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, codec: PieceCodec, threads: int = 2) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``token_ids``.

    Control, null and out-of-vocabulary ids are skipped, and a null list decodes to an empty string.
    Rows are processed independently, so duplicate rows are preserved, and an empty input produces an empty result.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec.tokenizer(threads)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                chunk = batch.slice(start, _DECODE_BATCH_ROWS)
                texts = tokenizer.decode_batch(chunk["token_ids"].to_pylist())
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": pa.array(texts, pa.string())}
                )

    decodable_ids = F.filter(
        F.coalesce("token_ids", F.array()),
        lambda token_id: token_id.between(0, codec.vocabulary_size - 1)
        & ~token_id.isin(*codec.control_ids),
    )
    rows = encoded.select(
        F.col("doc_id").cast("long").alias("doc_id"), decodable_ids.alias("token_ids")
    )
    return rows.mapInArrow(decode_batches, "doc_id long, text string")
