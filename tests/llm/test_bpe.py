"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import os
import random
from itertools import batched, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodmark.llm import bpe, queries
from floodmark.llm.pieces import SPLIT_PATTERN, split_pieces
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sort_rows, read_stored_rows


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("ranks", **options).encode_ordinary


def assert_round_trip(tokenizer, expected_ids, texts):
    text_bytes = pa.array([text.encode() for text in texts], pa.binary())
    token_ids = tokenizer.encode(text_bytes)
    assert [
        t[:40] for t, ids in zip(texts, token_ids.to_pylist()) if ids != expected_ids(t)
    ][:5] == []
    assert tokenizer.decode(token_ids).equals(text_bytes)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("aes'tdlrvm1. \n\t\x1c\x85\xa0é"), max_size=5))
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, expected_ids, texts):
    assert_round_trip(tokenizer, expected_ids, texts)


def test_pretokenization_matches_regex_for_all_short_texts():
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in product("'sre1! \n\u2003", repeat=n)
    ]
    pieces, offsets = split_pieces(pa.array(texts))
    actual = pa.ListArray.from_arrays(offsets, pieces.cast(pa.string())).to_pylist()
    assert actual == list(map(regex.compile(SPLIT_PATTERN).findall, texts))


def test_pretokenization_matches_tiktoken_across_code_points(tokenizer, expected_ids):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in batch) for batch in batched(code_points, 8)
    ]
    assert_round_trip(tokenizer, expected_ids, texts)


def test_encoding_handles_varied_piece_lengths_and_tied_ranks(tokenizer, expected_ids):
    rng = random.Random(0)
    lengths = [*range(1, 70), 1023, 1024, 1025, 5000]
    texts = [
        "".join(rng.choices(letters, k=n))
        for n in lengths
        for letters in ("a", "then", " ")
    ]
    assert_round_trip(tokenizer, expected_ids, [*texts, "<|endoftext|>", "\x01" * 2000])


def test_piece_in_vocabulary_encodes_as_single_token():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    token_ids = bpe.Tokenizer(ranks).encode(pa.array([b"abc", b"abcd"]))
    assert token_ids.to_pylist() == [[256], list(b"abcd")]


def test_unknown_ids_decode_to_null(tokenizer):
    token_ids = pa.array(
        [None, [], [0], [0, -1], [10**6], [None]], pa.list_(pa.int32())
    )
    assert tokenizer.decode(token_ids).to_pylist() == [b"", b"", b"!", None, None, None]


def test_edge_case_documents_round_trip(spark, tokenizer):
    encoded = bpe.encode(documents(spark, EDGE_CASE_DOCUMENTS), tokenizer)
    decoded = encoded.select(
        "doc_id", bpe.decode_token_ids(F.col("token_ids"), tokenizer).cast("string")
    )
    assert sort_rows(decoded.collect()) == sort_rows(
        (n, t or "") for n, t in EDGE_CASE_DOCUMENTS
    )
    assert bpe.encode(documents(spark, []), tokenizer).isEmpty()


def test_bpe_round_trip_query_matches_tiktoken(spark, small_data, expected_ids):
    def make_expected_row(doc_id, text):
        token_ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(data).hexdigest() for data in (token_ids, text.encode())),
        )

    expected = [
        make_expected_row(*row)
        for row in read_stored_rows(small_data, "documents", "doc_id", "text")
    ]
    actual = queries.bpe_round_trip(spark, small_data).collect()
    assert sort_rows(actual) == sort_rows(expected)
