"""Test the BPE transducers against rank-based merging, tiktoken and Python's UTF-8 decoder."""

import random
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shredline.llm.bpe import SPLIT_PATTERN, TextEncoder, Tokenizer, read_ranks
from shredline.llm.transducers import MergeTransducer, StreamDecoder, merge_by_rank
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_parquet_rows,
    table,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encode(ranks):
    encoder = TextEncoder(ranks)
    return lambda text: encoder.encode(text).tolist()


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.text("abc", max_size=60),
)
@settings(deadline=None, max_examples=400)
def test_transducer_matches_merge_by_rank_for_any_vocabulary_with_cache_eviction(
    merges, text
):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(merges)
    }
    expected = [ranks[token] for token in merge_by_rank(text.encode(), ranks)]
    assert MergeTransducer(ranks, max_arcs=7).encode(text.encode()) == expected


@pytest.mark.parametrize(
    "data",
    [b"a" * 3000, b"=" * 3000, b"0123456789" * 300, random.Random(0).randbytes(3000)],
)
def test_transducer_emits_tokens_with_bounded_lookahead(ranks, data):
    transducer = MergeTransducer(ranks)
    state = 0
    tokens = []
    for offset in range(len(data)):
        state = transducer.feed(state, data[offset : offset + 1], tokens)
        assert len(transducer.pending(state)) <= 8
    assert [*tokens, *transducer.pending(state)] == transducer.encode(data)


@given(
    st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("aS't \n\t\x1c\x85\xa01é!😀")
)
@settings(deadline=None, max_examples=400)
def test_encoding_matches_tiktoken_for_any_text(encode, library, text):
    assert encode(text) == library(text)


def test_splitting_matches_tiktoken_for_assigned_unicode_characters(encode, library):
    characters = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    ]
    text = "".join(
        f"{character}'s " for character in characters[:9000] + characters[9000::23]
    )
    assert encode(text) == library(text)


@given(
    st.lists(st.binary(max_size=4) | st.text(max_size=2).map(str.encode)),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=400)
def test_decoder_output_is_independent_of_chunk_boundaries(fragments, chunk_size):
    data = b"".join(fragments)
    decoder = StreamDecoder(BYTE_RANKS)
    text = "".join(
        decoder.feed(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    )
    assert text + decoder.finish() == data.decode(errors="replace")


def test_decoder_buffers_multibyte_character_until_complete():
    decoder = StreamDecoder(BYTE_RANKS)
    assert [decoder.feed([byte]) for byte in "a€".encode()] == ["a", "", "", "€"]


def test_dataframe_encoding_matches_tiktoken_and_round_trips(
    spark, sample_dir, ranks, library
):
    edge_cases = [*EDGE_CASE_TEXTS, "<|endoftext|>", "many words " * 120_000]
    rows = [
        *read_parquet_rows(sample_dir, "documents", "doc_id", "text"),
        *((None, text) for text in edge_cases),
    ]
    df = make_documents_df(spark, rows).withColumnRenamed("key", "ids")
    tokenizer = Tokenizer(spark, ranks)
    expected = [
        (doc_id, "extra", library(text or ""), text or "") for doc_id, text in rows
    ]
    for decoded_df in (
        tokenizer.round_trip(df),
        tokenizer.decode(tokenizer.encode(df)),
    ):
        assert_rows(decoded_df.select("doc_id", "size", "ids", "text"), expected)
    assert tokenizer.round_trip(make_documents_df(spark, [])).isEmpty()


def test_decode_handles_null_and_unknown_token_ids(spark):
    df = table(
        spark, [(None,), ([104, None, 2**40, 105, 0xC3],)], ids=pa.list_(pa.int64())
    )
    assert_rows(
        Tokenizer(spark, BYTE_RANKS).decode(df).select("text"),
        [("",), ("h\ufffd\ufffdi\ufffd",)],
    )
