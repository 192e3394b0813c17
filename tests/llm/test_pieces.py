"""Tests for SentencePiece encoding and decoding. The small model files are built by hand, not trained."""

import random
import struct
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallybarn.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    parse_model,
)
from tallybarn.llm.pieces import PieceCodec, decode, encode
from tallybarn.llm.queries import load_codec, sentencepiece_tokens
from tests.llm.support import documents
from tests.support import get_data_dir, collect_sorted_rows

FRAGMENTS = [
    *"abc  \n\téａﬁ▁日\U0001f9ea\x00",
    "    ",
    "<s>",
    "<unk>",
    "<0x41>",
    "[sep]",
    " the",
    "ing",
    "12",
]


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_message(*fields):
    def encode_field(field_number, value):
        if isinstance(value, bytes):
            return (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
        if isinstance(value, float):
            return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        return encode_varint(field_number << 3) + encode_varint(value)

    return b"".join(encode_field(*field) for field in fields)


def model_file(algorithm, byte_fallback=True, dummy_prefix=True, squeeze=True):
    rng = random.Random(0)
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        ("[sep]", 0.0, USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    texts = [*"▁abcé<0x41>", "ab", "bc", "▁a", "▁ab", "abc", "ca", "▁▁", "cab"]
    pieces += [(text, -rng.uniform(1, 9), NORMAL) for text in texts]
    return encode_message(
        *(
            (1, encode_message((1, text.encode()), (2, score), (3, piece_type)))
            for text, score, piece_type in pieces
        ),
        (2, encode_message((3, algorithm), (35, byte_fallback))),
        (3, encode_message((1, b"identity"), (3, dummy_prefix), (4, squeeze))),
    )


def assert_parity(model_bytes):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)]
    model = parse_model(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    codec = PieceCodec.from_bytes(model_bytes)
    tokenizer = codec.tokenizer(threads=2)

    def normalize_ties(ids):
        """Sort runs of whitespace tokens, since a unigram model gives every ordering the same score."""
        runs = groupby(
            ids,
            lambda token_id: model.algorithm == UNIGRAM
            and not model.pieces[token_id].text.strip("▁"),
        )
        return [sorted(run) if is_tied else list(run) for is_tied, run in runs]

    for text, ids in zip(
        texts, codec.encode_batch(tokenizer, pa.array(texts)).to_pylist(), strict=True
    ):
        assert (
            normalize_ties(ids)
            == normalize_ties(tokenizer.encode(text).ids)
            == normalize_ties(reference.encode(text))
        ), repr(text)
    assert codec.encode_batch(tokenizer, pa.array(["", ""])).to_pylist() == [[], []]


@pytest.fixture(scope="module")
def codec(spark):
    return load_codec(spark)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize(
    ("dummy_prefix", "squeeze"), [(True, True), (True, False), (False, True)]
)
def test_rebuilt_models_match_sentencepiece(
    algorithm, byte_fallback, dummy_prefix, squeeze
):
    assert_parity(model_file(algorithm, byte_fallback, dummy_prefix, squeeze))


def test_precompiled_normalizer_matches_sentencepiece():
    assert_parity(
        model_file(UNIGRAM)
        + SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    )


def test_public_model_matches_sentencepiece(codec):
    assert_parity(codec.model_file)


def test_loading_validates_document_encoder(codec, monkeypatch):
    monkeypatch.setattr(
        "tallybarn.llm.pieces.encode_by_words",
        lambda _, __, texts: pa.array([[0]] * len(texts)),
    )
    with pytest.raises(ValueError, match="differs from SentencePiece"):
        PieceCodec.from_bytes(codec.model_file)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
def test_loading_rejects_token_order_mismatch(algorithm, monkeypatch):
    original_encode = SentencePieceProcessor.encode
    monkeypatch.setattr(
        SentencePieceProcessor,
        "encode",
        lambda self, text: original_encode(self, text)[::-1],
    )
    with pytest.raises(ValueError, match="differs from SentencePiece"):
        PieceCodec.from_bytes(model_file(algorithm))


def test_loading_accepts_reordered_ties_only_from_unigram_models(monkeypatch):
    # With the dummy prefix, two spaces tokenize as either "▁ ▁▁" or "▁▁ ▁".
    monkeypatch.setattr("tallybarn.llm.pieces._PROBES", ["  "])

    def encode_reversed(self, tokenizer, texts):
        ids = SentencePieceProcessor(model_proto=self.model_file).encode("  ")
        assert ids != ids[::-1]
        return pa.array([ids[::-1]])

    monkeypatch.setattr(PieceCodec, "encode_batch", encode_reversed)
    PieceCodec.from_bytes(model_file(UNIGRAM, squeeze=False))
    with pytest.raises(ValueError, match="differs from SentencePiece"):
        PieceCodec.from_bytes(model_file(BPE, squeeze=False))


@pytest.mark.parametrize(
    "content", [b"", b"\xff\xff", model_file(UNIGRAM)[:-3], model_file(3)], ids=range(4)
)
def test_rejects_corrupt_and_unsupported_model_files(content):
    with pytest.raises(ValueError):
        parse_model(content)


def test_edge_case_rows_round_trip(spark, codec):
    rows = [
        (1, None),
        (2, ""),
        (3, "  <s> \U0001f9ea\r\n"),
        (4, "again"),
        (4, "again"),
        (None, "x"),
    ]
    rows.append((5, "long é " * 99_000))
    encoded = encode(
        documents(spark, rows), codec, check_round_trip=True, check_parity=True
    )
    assert collect_sorted_rows(encoded.groupBy("round_trip", "parity").count()) == [
        (True, True, 7)
    ]
    assert collect_sorted_rows(decode(encoded, codec)) == collect_sorted_rows(
        documents(spark, rows).select("doc_id", "text").fillna("")
    )
    assert decode(encode(documents(spark, []), codec), codec).count() == 0


def test_reports_round_trip_failures(spark, codec):
    # A literal SentencePiece whitespace marker and an invalid UTF-8 byte.
    df = spark.createDataFrame(
        [(1, "a▁b".encode()), (2, b"a\xffb")], "doc_id long, raw binary"
    )
    encoded = encode(
        df.withColumn("text", F.col("raw").cast("string")), codec, check_round_trip=True
    )
    assert collect_sorted_rows(encoded, "doc_id", "round_trip", "parity") == [
        (1, False, None),
        (2, True, None),
    ]
    assert collect_sorted_rows(decode(encoded, codec)) == [(1, "a b"), (2, "a�b")]


def test_decoding_skips_control_tokens_and_invalid_ids(spark, tmp_path):
    (tmp_path / "small.model").write_bytes(model_file(UNIGRAM))
    codec = PieceCodec.load(spark, str(tmp_path / "small.model"))
    ids = SentencePieceProcessor(model_proto=codec.model_file).encode("abc 日")
    df = spark.createDataFrame(
        [(1, [1, *ids, None, -5, 10**6, 2]), (2, None)],
        "doc_id long, token_ids array<int>",
    )
    assert collect_sorted_rows(decode(df, codec)) == [(1, "abc 日"), (2, "")]


def test_all_corpus_documents_pass_parity_and_round_trip_checks(spark):
    checks = (
        sentencepiece_tokens(spark, get_data_dir("sf0.01"))
        .groupBy("round_trip", "parity")
        .count()
    )
    assert collect_sorted_rows(checks) == [(True, True, 1000)]
