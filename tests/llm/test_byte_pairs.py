"""Tests for byte-level BPE against tiktoken and a brute-force reference. The texts are synthetic."""

import hashlib
import os
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybarn.llm import byte_pairs
from tallybarn.llm.byte_pairs import (
    SPLIT_PATTERN,
    ByteVocabulary,
    decode_bytes,
    encode_bytes,
)
from tallybarn.llm.merge_forest import PairRanks, merge_pieces
from tallybarn.llm.queries import byte_pair_tokens, load_byte_vocabulary
from tests.llm.support import documents, get_executed_plan
from tests.support import get_data_dir, collect_sorted_rows, read_supplied_table

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "  two  spaces  ",
    "tab\tand\r\nlines\n\n",
    "I'm sure they'll've DON'T",
    "<|endoftext|>",
    "Straße 12,5 €",
    "日本語 \U0001f9ea‍",
    "\x00\x1c\x1f\x85\xa0 　 x",
    "é ٣½",
    "a" * 20_001,
    " " * 5000 + "x",
    "ab" * 4000,
    "=-" * 999,
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_byte_vocabulary(spark)


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def pack(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_of(encoder, texts):
    offsets, ids = encoder.encode(pa.array(texts).cast(pa.binary()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def naive_bpe_encode(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=40),
    st.randoms(),
    st.integers(1, 200),
)
def test_merge_pieces_matches_naive_bpe_across_batch_sizes(tokens, rng, num_pieces):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    rng = random.Random(rng.random())
    pieces = [
        bytes(rng.choices(b"abc", k=rng.randrange(34))) for _ in range(num_pieces)
    ]
    merged = merge_pieces(pa.array(pieces), PairRanks(ranks))
    assert merged.to_pylist() == [naive_bpe_encode(piece, ranks) for piece in pieces]


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, file):
    vocabulary = load_byte_vocabulary(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], file)
    )
    rng = random.Random(1)
    chars = "ab Z's\n\t1éЖ中\U0001f600.\xa0"
    texts = [*EDGE_CASE_TEXTS, *["".join(rng.choices(chars, k=60)) for _ in range(300)]]
    encoded = encode_bytes(documents(spark, enumerate(texts)).coalesce(2), vocabulary)
    result = encoded.select(
        "doc_id", "token_ids", decode_bytes("token_ids", vocabulary).cast("string")
    )
    assert collect_sorted_rows(result) == list(
        zip(
            range(len(texts)),
            build_tiktoken_encoding(vocabulary).encode_ordinary_batch(texts),
            texts,
        )
    )


def test_in_vocabulary_piece_encodes_as_one_token_even_if_unreachable_by_merges():
    encoder = byte_pairs._Encoder(ByteVocabulary(SINGLE_BYTES | {b"abc": 300}))
    assert ids_of(encoder, ["abc", "abcd"]) == [[300], list(b"abcd")]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"[\s\S]{1,7}"])
def test_presplitting_into_words_preserves_token_ids(vocabulary, pattern):
    vocabulary = ByteVocabulary(vocabulary.ranks, pattern)
    encoder = byte_pairs._Encoder(vocabulary)
    chars = map(chr, [*range(0x3100), *range(0xE000, 0x34000, 97)])
    texts = [f"a {char}b{char}'s {char} 's  {char}{char}1" for char in chars]
    assert ids_of(encoder, texts) == list(
        map(build_tiktoken_encoding(vocabulary).encode_ordinary, texts)
    )
    assert ids_of(encoder, ["", ""]) == [[], []]


def test_handles_nulls_duplicates_invalid_utf8_and_long_texts(spark, vocabulary):
    long_text = "grain " * 400_000
    df = documents(
        spark, [(1, None), (None, "a"), (2, "a"), (2, "a"), (3, long_text)]
    ).select("doc_id", "text")
    invalid_utf8_df = spark.sql("SELECT 4L AS doc_id, string(X'61FF') AS text")
    encoded = encode_bytes(
        df.union(invalid_utf8_df).coalesce(1), vocabulary, packed=True
    )
    assert collect_sorted_rows(
        encoded.select(
            "doc_id", "n_tokens", decode_bytes("token_ids", vocabulary).cast("string")
        )
    ) == [
        (None, 1, "a"),
        (1, 0, ""),
        (2, 1, "a"),
        (2, 1, "a"),
        (3, 400_001, long_text),
        (4, 2, "a�"),
    ]


def test_ignores_input_columns_that_collide_with_output_columns(spark, vocabulary):
    df = spark.sql(
        "SELECT 1L AS doc_id, 'hay bale' AS text, array(-1) AS token_ids, 'many' AS n_tokens"
    )
    ids = build_tiktoken_encoding(vocabulary).encode_ordinary("hay bale")
    assert collect_sorted_rows(encode_bytes(df, vocabulary)) == [(1, ids, len(ids))]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        encode_bytes(documents(spark, []), vocabulary)
        .select(decode_bytes("token_ids", vocabulary))
        .collect()
        == []
    )


def test_invalid_token_sequences_decode_to_null(spark):
    vocabulary = ByteVocabulary(SINGLE_BYTES | {b"ab": 300})
    sequences = [None, [], [300, 195], [97, None], [-1], [299], [301]]
    array_df = spark.createDataFrame(
        enumerate(sequences), "id long, ids array<long>"
    ).coalesce(1)
    assert [
        value
        for _, value in collect_sorted_rows(
            array_df.select("id", decode_bytes("ids", vocabulary))
        )
    ] == [
        b"",
        b"",
        b"ab\xc3",
        None,
        None,
        None,
        None,
    ]
    packed_df = spark.sql(
        "VALUES (0, X'61000000'), (1, X'6100'), (2, NULL) AS t (id, ids)"
    )
    assert collect_sorted_rows(
        packed_df.select("id", decode_bytes("ids", vocabulary))
    ) == [(0, b"a"), (1, None), (2, b"")]


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTES | {b"ab": 7}])
def test_rejects_lossy_vocabulary(ranks):
    with pytest.raises(ValueError):
        ByteVocabulary(ranks)


def test_query_matches_tiktoken_without_shuffle(spark, vocabulary):
    table = read_supplied_table("documents", "sf0.01")
    result = byte_pair_tokens(spark, get_data_dir("sf0.01"))
    texts = table["text"].fill_null("").to_pylist()
    encoded = map(build_tiktoken_encoding(vocabulary).encode_ordinary, texts)
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(pack(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(table["doc_id"].to_pylist(), texts, encoded)
    ]
    assert collect_sorted_rows(result) == sorted(expected)
    assert "Exchange" not in get_executed_plan(result)
