"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from quietshelf.llm import bpe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

BYTES = [bytes([byte]) for byte in range(256)]


def make_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def encoders(tokens):
    return bpe.Encoder(tokens), make_reference_encoder(tokens)


def encode_texts(encoder, texts):
    return encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@given(
    st.lists(st.text(" \t\n\r\x1c\x85\xa0'stdlmaeh019.!é中😀́\0") | st.text(max_size=9))
)
def test_token_ids_match_tiktoken(encoders, texts):
    assert encode_texts(encoders[0], texts) == list(map(encoders[1], texts))


def test_ties_merge_leftmost_and_merges_can_enable_lower_rank_merges():
    tokens = BYTES + [b"aab", b"aa", b"ab", b"ba", b"aaaa", b"bab", b"bbbbb"]
    rng = random.Random(1)
    texts = ["bbbbb", *("".join(rng.choices("ab", k=n % 70)) for n in range(700))]
    assert encode_texts(bpe.Encoder(tokens), texts) == list(
        map(make_reference_encoder(tokens), texts)
    )


def test_edge_case_rows_round_trip(spark, tokens, encoders):
    long_text = random_text(random.Random(2), 50_000)
    texts = [None, "", "<|endoftext|>", "twice", "twice", "ab" * 10_000, long_text]
    tokenizer = bpe.Tokenizer(spark, tokens)
    docs = tokenizer.encode(
        with_conflicting_columns(
            make_documents_df(spark, [(None, t) for t in texts]), "token_ids"
        )
    )
    assert collect_tuples(docs.select("token_ids", tokenizer.decode("token_ids"))) == [
        (encoders[1](text or ""), (text or "").encode()) for text in texts
    ]
    assert_conflicting_columns_preserved(docs)


def test_round_trip_encodes_and_decodes_in_one_worker(spark, tokens, encoders):
    long_text = random_text(random.Random(4), 2000) * 200
    texts = [None, long_text, "", "<|endoftext|>", "twice", "twice", "é中😀"]
    tokenizer = bpe.Tokenizer(spark, tokens)
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "token_ids", "decoded", "lossless"
    )
    result_df = tokenizer.round_trip(docs.coalesce(1))
    assert collect_tuples(
        result_df.select("doc_id", "token_ids", "decoded", "lossless")
    ) == [
        (doc_id, encoders[1](text or ""), (text or "").encode(), True)
        for doc_id, text in enumerate(texts)
    ]
    assert_conflicting_columns_preserved(result_df)
    assert tokenizer.round_trip(make_documents_df(spark, [])).isEmpty()


def test_invalid_utf8_null_ids_and_unknown_ids(spark):
    tokenizer = bpe.Tokenizer(spark, BYTES)
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_df = tokenizer.encode(
        spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    )
    assert invalid_df.select("token_ids").first()[0] == list("a�".encode())
    assert collect_tuples(tokenizer.round_trip(invalid_df).select("lossless")) == [
        (False,)
    ]

    ids_df = make_df(spark, "ids array<int>", [(None,), ([104, None, 195],)])
    assert collect_tuples(ids_df.select(tokenizer.decode("ids"))) == [
        (b"",),
        (b"h\xc3",),
    ]
    with pytest.raises(PythonException, match="out of bounds"):
        ids_df.select(tokenizer.decode(lit([256]))).collect()
    with pytest.raises(ValueError, match="256 single bytes"):
        bpe.Tokenizer(spark, BYTES[1:])


def test_long_pieces_without_a_split_point(encoders):
    rng = random.Random(3)
    # Enough similarly sized pieces to be batched together, with varied lengths so they finish at different steps.
    batched_texts = ["".join(rng.choices("etaoinsh", k=300 + 5 * n)) for n in range(40)]
    texts = ["".join(rng.choices("abcdeé中", k=30_000)), "=" * 30_000, *batched_texts]
    assert encode_texts(encoders[0], texts) == list(map(encoders[1], texts))
