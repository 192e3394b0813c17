"""Batch encoding of texts with a tokenizer converted from a SentencePiece model."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallybarn.llm.batches import (
    to_bytes_array,
    to_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from tallybarn.llm.piece_model import METASPACE_MARKER

# Limit the input per call, because the tokenizers library uses about 100 bytes of memory per token.
MAX_CALL_BYTES = 1 << 18
_WORDS_PER_LINE = 32


def encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, using multithreaded tokenizer calls of bounded size."""
    lengths, id_chunks = [], [np.empty(0, np.int32)]
    for chunk in split_text_batches([pa.record_batch({"text": texts})], MAX_CALL_BYTES):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                chunk["text"].to_pylist(), add_special_tokens=False
            )
        ]
        lengths += map(len, ids)
        id_chunks.append(np.fromiter(chain.from_iterable(ids), np.int32))
    return to_list_array(lengths_to_offsets(lengths), np.concatenate(id_chunks))


def encode_by_words(
    tokenizer: Tokenizer, piece_widths: np.ndarray, texts: pa.Array
) -> pa.ListArray:
    """Return the same ids as :func:`encode_full_texts`, encoding each distinct word only once.

    Words are joined into short lines, which tokenize much faster than single words or whole texts. The pieces
    cover their line exactly, so their byte widths give the word boundaries in the resulting ids; see
    :meth:`PieceModel.word_piece_widths`.
    """
    words, text_offsets = _split_with_leading_spaces(texts)
    words = words.dictionary_encode()
    distinct_words = words.dictionary
    # End the line after a text's trailing spaces, or they would merge with the next word's leading spaces.
    line_ends = (
        np.flatnonzero(pc.ends_with(distinct_words, " ").to_numpy(zero_copy_only=False))
        + 1
    )
    line_offsets = np.union1d(
        np.append(line_ends, len(distinct_words)),
        np.arange(0, len(distinct_words), _WORDS_PER_LINE),
    )
    lines = pc.replace_substring(
        pc.binary_join(to_list_array(line_offsets, distinct_words), ""),
        " ",
        METASPACE_MARKER,
    )
    ids = encode_full_texts(Tokenizer(tokenizer.model), lines).values.to_numpy()
    id_offsets = np.searchsorted(
        lengths_to_offsets(piece_widths[ids]),
        lengths_to_offsets(pc.binary_length(distinct_words).to_numpy()),
    )
    ids_per_word = to_list_array(id_offsets, ids).take(words.indices)
    return to_list_array(
        ids_per_word.offsets.to_numpy()[text_offsets], ids_per_word.values
    )


def _split_with_leading_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, including the dummy prefix, and each text's offset into them."""
    prefixed_texts = [
        text and b" " + text.replace(METASPACE_MARKER.encode(), b" ")
        for text in to_bytes_array(texts)
    ]
    content = b"".join(prefixed_texts)
    text_starts = lengths_to_offsets([len(text) for text in prefixed_texts])
    is_space = np.frombuffer(content + b" ", np.uint8) == ord(" ")
    is_word_start = is_space & ~np.roll(is_space, 1)
    is_word_start[text_starts] = True
    word_starts = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(content)
    )
    return words, np.searchsorted(word_starts, text_starts)
