"""Convert a SentencePiece model file to a tokenizer for the ``tokenizers`` library.

The file is a protocol buffer. The few required fields are parsed directly from the wire format, using the
field numbers in ``sentencepiece_model.proto``, so no generated code is needed.

Known difference: when a unigram model can segment a text into the same pieces in two different orders, the scores
tie, and SentencePiece's single-precision sums may favour the other order.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

METASPACE_MARKER = "\u2581"
UNKNOWN_SURFACE = " \u2047 "

# Enum values for the piece types and model types in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings parsed from a model file."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    def ids_of(self, *kinds: int) -> list[int]:
        """Return the ids of all pieces of the given kinds."""
        return [
            token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind in kinds
        ]

    def word_piece_widths(self) -> list[int] | None:
        """Return the number of text bytes each piece covers, or None if words cannot be encoded independently.

        Independent encoding requires a lossless model in which no piece extends from a word into the following space.
        """
        is_lossless = self.byte_fallback and not (
            self.character_map or self.remove_extra_whitespace
        )
        may_span_words = self.ids_of(USER_DEFINED) or any(
            METASPACE_MARKER in piece.text.lstrip(METASPACE_MARKER)
            for piece in self.pieces
        )
        has_marker = any(piece.text == METASPACE_MARKER for piece in self.pieces)
        if may_span_words or not (is_lossless and has_marker and self.add_dummy_prefix):
            return None
        return [
            (
                1
                if piece.kind == BYTE
                else len(piece.text.replace(METASPACE_MARKER, " ").encode())
            )
            for piece in self.pieces
        ]


def parse_model(content: bytes) -> PieceModel:
    """Parse a model file, raising ``ValueError`` if it is corrupt or its model type is unsupported."""
    fields = list(_fields(content))
    trainer_spec, normaliser_spec = (
        dict(_fields(dict(fields).get(field_number, b""))) for field_number in (2, 3)
    )
    entries = (
        dict(_fields(value)) for field_number, value in fields if field_number == 1
    )
    model = PieceModel(
        pieces=[
            Piece(
                entry.get(1, b"").decode(),
                *struct.unpack("<f", entry.get(2, bytes(4))),
                entry.get(3, NORMAL),
            )
            for entry in entries
        ],
        algorithm=trainer_spec.get(3, UNIGRAM),
        byte_fallback=bool(trainer_spec.get(35, False)),
        character_map=normaliser_spec.get(2, b""),
        add_dummy_prefix=bool(normaliser_spec.get(3, True)),
        remove_extra_whitespace=bool(normaliser_spec.get(4, True)),
    )
    whitespace_as_suffix = trainer_spec.get(24, False)
    escapes_whitespace = normaliser_spec.get(5, True)
    if len(model.ids_of(UNKNOWN)) != 1:
        raise ValueError("a SentencePiece model has exactly one unknown piece")
    if (
        model.algorithm not in (UNIGRAM, BPE)
        or whitespace_as_suffix
        or not escapes_whitespace
    ):
        raise ValueError(
            "only unigram and BPE models that mark the starts of words can be rebuilt"
        )
    return model


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the model's normaliser, metaspace marker, scored vocabulary, byte fallback and decoder."""
    tokenizer = Tokenizer(
        _build_unigram_model(model)
        if model.algorithm == UNIGRAM
        else _build_bpe_model(model)
    )
    normaliser_steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    decoder_steps = [
        decoders.ByteFallback(),
        decoders.Fuse(),
        decoders.Replace(METASPACE_MARKER, " "),
    ]
    if model.remove_extra_whitespace:
        normaliser_steps.append(normalizers.Replace(Regex(" {2,}"), " "))
        normaliser_steps.append(
            normalizers.Replace(Regex(rf"\A |[ {METASPACE_MARKER}]+\z"), "")
        )
    # SentencePiece adds a marker even before a leading space, which the library's Metaspace step would not.
    if model.add_dummy_prefix:
        normaliser_steps.append(normalizers.Prepend(METASPACE_MARKER))
        decoder_steps.append(decoders.Strip(" ", left=1))
    tokenizer.normalizer = normalizers.Sequence(
        [*normaliser_steps, normalizers.Replace(" ", METASPACE_MARKER)]
    )
    tokenizer.decoder = decoders.Sequence(decoder_steps)
    user_symbols = sorted(
        (piece.text for piece in model.pieces if piece.kind == USER_DEFINED),
        key=len,
        reverse=True,
    )
    if user_symbols:
        # User-defined symbols are split out and looked up whole, so the text between them must not match a byte piece.
        patterns = ["|".join(map(re.escape, user_symbols)), r"\A<(?=0x\h\h>\z)"]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(Regex(p), "isolated") for p in patterns]
        )
    return tokenizer


def _piece_strings(model: PieceModel) -> list[str]:
    """Return each piece's text. Pieces that must never match input get a space, which normalised text never has."""
    templates = {UNKNOWN: UNKNOWN_SURFACE, CONTROL: " {}", UNUSED: " {}"}
    return [
        templates.get(piece.kind, "{}").format(piece.text) for piece in model.pieces
    ]


def _build_unigram_model(model: PieceModel) -> models.Unigram:
    # Score byte pieces low enough that literal text such as "<0x41>" is tokenized as ordinary characters.
    byte_score = len("<0x00>") * (min(piece.score for piece in model.pieces) - 1)
    scores = [
        byte_score if piece.kind == BYTE else piece.score for piece in model.pieces
    ]
    return models.Unigram(
        list(zip(_piece_strings(model), scores)),
        model.ids_of(UNKNOWN)[0],
        model.byte_fallback,
    )


def _build_bpe_model(model: PieceModel) -> models.BPE:
    """Build a BPE model, deriving the merges from the vocabulary because the file does not store them.

    Two pieces merge if their concatenation is also a piece, highest score first.
    """
    tokens = _piece_strings(model)
    normal_scores = {
        piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
    }
    merges = [
        (text[:split_index], text[split_index:])
        for text in sorted(normal_scores, key=normal_scores.get, reverse=True)
        for split_index in range(1, len(text))
        if text[:split_index] in normal_scores and text[split_index:] in normal_scores
    ]
    return models.BPE(
        {text: token_id for token_id, text in enumerate(tokens)},
        merges,
        unk_token=tokens[model.ids_of(UNKNOWN)[0]],
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
        ignore_merges=bool(model.ids_of(USER_DEFINED)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protocol buffer message."""
    fixed_widths = {1: 8, 5: 4}
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            width, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (fixed_widths.get(wire_type), offset)
            )
            if width is None or offset + width > len(message):
                raise ValueError("the model file is damaged")
            value = message[offset : offset + width]
            offset = offset + width
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, start + index + 1
    raise ValueError("the model file is damaged")
