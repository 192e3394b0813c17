"""Byte-level BPE encoding and decoding using a rank file.

A regex pre-tokenizes each text into pieces, and the bytes of each piece are merged pairwise, lowest rank first; see
:mod:`tallybarn.llm.merge_forest`. Within a batch, each distinct word is split once and each distinct piece merged once.
The vocabulary is serialized with the task closure, and no shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallybarn.llm.batches import (
    to_bytes_array,
    to_binary_array,
    concat_bytes,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    split_text_batches,
)
from tallybarn.llm.merge_forest import PairRanks, merge_pieces

# Matches English contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Bytes that cannot start a whitespace character. The default pattern always starts a piece at a space before one.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
# The default pattern also always ends a piece at a letter followed by punctuation.
_IS_LETTER, _IS_MARK = (
    np.isin(range(256), list(chars.encode())) for chars in (ascii_letters, punctuation)
)
_ENCODE_BATCH_BYTES = 4 << 20
_DECODE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class ByteVocabulary:
    """A mapping from token bytes to rank, which is also the token id, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in self.ranks]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        if (
            len(set(self.ranks.values())) < len(self.ranks)
            or min(self.ranks.values()) < 0
        ):
            raise ValueError("ranks must be distinct and not negative")

    @classmethod
    def from_bytes(
        cls, rank_file: bytes, pattern: str = SPLIT_PATTERN
    ) -> ByteVocabulary:
        """Parse a ``.tiktoken`` file, which has a Base64-encoded token and its rank on each line."""
        lines = filter(None, map(bytes.split, rank_file.splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> ByteVocabulary:
        """Load the rank file at ``path`` from any file system that Spark supports."""
        return cls.from_bytes(
            bytes(spark.read.format("binaryFile").load(path).first()["content"]),
            pattern,
        )


def encode_bytes(
    documents: DataFrame, vocabulary: ByteVocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``token_ids`` and ``n_tokens``.

    The ids are an array, or with ``packed`` a binary value of little-endian unsigned 32-bit integers, the format used
    in training files. Special tokens are not recognized and are encoded as ordinary text. Rank ties are broken by
    merging the leftmost pair first, and a piece that is already in the vocabulary is emitted as a single token.

    Null and empty texts produce no tokens, invalid UTF-8 is replaced with U+FFFD, and texts and pieces are never
    truncated. Rows are processed independently, so duplicate rows and null ids are preserved, and empty input
    gives empty output. Columns other than ``doc_id`` and ``text`` are ignored regardless of their names.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in split_text_batches(batches, _ENCODE_BATCH_BYTES):
            encoder = encoder or _Encoder(vocabulary)
            offsets, ids = encoder.encode(chunk["text"].cast(pa.binary()))
            token_ids = (
                to_binary_array(
                    ids.astype(_TOKEN_ID_DTYPE), offsets * _TOKEN_ID_DTYPE.itemsize
                )
                if packed
                else to_list_array(offsets, ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "token_ids": token_ids,
                    "n_tokens": np.diff(offsets),
                }
            )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    schema = (
        f"doc_id long, token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    )
    return texts.mapInArrow(encode_batches, schema)


def decode_bytes(token_ids: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Decode a column of token ids, in either output format of :func:`encode_bytes`, to bytes.

    The result is binary because a truncated sequence can end mid-character; cast it to string to get the text. Null
    and empty sequences decode to empty bytes. A sequence with a null, unknown or incomplete packed id decodes to null.
    Rows are decoded independently and are never truncated.
    """

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
        tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        for batch in batches:
            is_packed = not pa.types.is_nested(batch.type)
            sizes = (
                (pc.binary_length if is_packed else pc.list_value_length)(batch)
                .fill_null(0)
                .to_numpy()
            )
            for start, end in pairwise(
                [*find_run_starts(np.cumsum(sizes) // _DECODE_BATCH_SIZE), len(batch)]
            ):
                id_lists = (
                    _unpack_token_ids(batch[start:end])
                    if is_packed
                    else batch[start:end]
                )
                ids = id_lists.flatten().fill_null(-1).to_numpy()
                token_bytes = tokens.take(
                    pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
                )
                offsets = lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
                yield pc.binary_join(to_list_array(offsets, token_bytes), b"")

    return decode_batches(token_ids)


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    """Unpack binary token ids into lists. A value that ends mid-id becomes a single out-of-vocabulary id."""
    values = [
        (
            value
            if len(value) % _TOKEN_ID_DTYPE.itemsize == 0
            else b"\xff" * _TOKEN_ID_DTYPE.itemsize
        )
        for value in to_bytes_array(packed)
    ]
    offsets = lengths_to_offsets(
        [len(value) // _TOKEN_ID_DTYPE.itemsize for value in values]
    )
    return to_list_array(
        offsets, np.frombuffer(b"".join(values), _TOKEN_ID_DTYPE).astype(np.int32)
    )


class _Encoder:
    """A BPE encoder, instantiated once per task."""

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        self._pairs = PairRanks(vocabulary.ranks)
        self._tokens = pa.array(vocabulary.ranks, pa.binary())
        self._token_ids = pa.array(
            [[rank] for rank in vocabulary.ranks.values()], pa.list_(pa.int32())
        )
        self._is_usual = vocabulary.pattern == SPLIT_PATTERN
        # This regex engine has the same Unicode tables as tiktoken. The regex package matches more letters.
        self._matches = Split(
            Regex(vocabulary.pattern), "removed", invert=True
        ).pre_tokenize_str

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts and return the per-text offsets and the flattened token ids."""
        words, word_offsets = self._words(texts)
        words = words.dictionary_encode()
        pieces, piece_offsets = self._pieces(words.dictionary)
        pieces = pieces.dictionary_encode()
        exact_match_ids = self._token_ids.take(
            pc.index_in(pieces.dictionary, self._tokens)
        )
        ids = pc.coalesce(exact_match_ids, merge_pieces(pieces.dictionary, self._pairs))
        for dict_array, offsets in ((pieces, piece_offsets), (words, word_offsets)):
            expanded_ids = ids.take(dict_array.indices)
            ids = to_list_array(
                expanded_ids.offsets.to_numpy()[offsets], expanded_ids.values
            )
        return ids.offsets.to_numpy().astype(np.int64), ids.values.to_numpy()

    def _words(self, texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts at guaranteed piece boundaries. None are known for a custom pattern, so texts stay unsplit."""
        if not self._is_usual:
            return texts, np.arange(len(texts) + 1)
        data = concat_bytes(texts)
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.append(
            (data[:-1] == ord(" ")) & _IS_WORD_START[data[1:]], [False, False]
        )
        is_boundary[1 : len(data)] |= _IS_LETTER[data[:-1]] & _IS_MARK[data[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(
            boundaries, text_starts
        )

    def _pieces(self, words: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize words into pieces. Most words contain only letters, which the default pattern never splits."""
        single_piece_mask = pc.and_(
            pc.match_substring_regex(words.view(pa.string()), r"\A ?\pL+\z"),
            self._is_usual,
        )
        pieces, offsets = [], [0]
        for word, is_single_piece in zip(
            to_bytes_array(words), single_piece_mask.to_numpy(zero_copy_only=False)
        ):
            pieces += (
                [word]
                if is_single_piece
                else [
                    piece for piece, _ in self._matches(word.decode(errors="replace"))
                ]
            )
            offsets.append(len(pieces))
        return pa.array(pieces, pa.binary()), np.array(offsets)
