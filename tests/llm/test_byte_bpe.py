"""Tests that the backtracking BPE encoder matches tiktoken and that its token ids decode to the original text."""

import hashlib
import struct
import sys
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    byte_tokenizer,
    documents,
    physical_plan,
    random_text,
)
from tests.support.frames import create_df
from tickerfold.llm import queries
from tickerfold.llm.byte_bpe import Codec, decode, encode
from tickerfold.llm.tasks import WordCache
from tickerfold.llm.vocabulary import read_ranks, resolve_vocabulary_path


@cache
def codec(name=queries.BYTE_RANKS):
    return Codec(read_ranks(resolve_vocabulary_path(name)))


def assert_encodes_like_tiktoken(texts, name=queries.BYTE_RANKS):
    ids = codec(name).encode(pa.array(["not read", *texts], pa.string())[1:])
    assert ids.to_pylist() == [
        byte_tokenizer(name).encode_ordinary(text) for text in texts
    ]
    assert codec(name).decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, queries.MULTILINGUAL_RANKS])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n\t'sdlrevtm1.é  　€"), min_size=1, max_size=4))
def test_matches_tiktoken_on_arbitrary_texts(name, texts):
    assert_encodes_like_tiktoken(texts, name)


def test_matches_tiktoken_across_unicode_blocks():
    chars = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode // 4, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_encodes_like_tiktoken(["".join(f"{char}'s" for char in chars)])


def test_encodes_adjacent_texts_independently():
    assert_encodes_like_tiktoken(["\n\n", "0", "it", "'s", " ", "a"])


def test_matches_tiktoken_on_long_unbroken_runs():
    assert_encodes_like_tiktoken(
        [
            "a" * 30_001,
            "ab" * 9001,
            " " * 9999,
            "7" * 9001,
            random_text(0, 4000).replace(" ", ""),
        ]
    )


def test_backtracks_when_longest_match_has_no_valid_continuation():
    ranks = {chr(byte): byte for byte in range(256)} | {
        "cd": 256,
        "bc": 257,
        "ab": 258,
        "abc": 259,
    }
    assert Codec(ranks).tokens("abcd") == ["ab", "cd"]
    assert Codec(ranks).tokens("abce") == ["abc", "e"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        Codec({"a": 0})


def test_word_cache_clears_when_full_and_returns_correct_results():
    misses = []
    word_cache = WordCache(
        lambda words: misses.extend(words) or [word.upper() for word in words],
        max_bytes=300,
    )
    for words in ([b"a", b"b"], [b"b", b"c"], [b"a"]):
        assert word_cache.look_up(pa.array(words)) == [word.upper() for word in words]
    assert misses == [b"a", b"b", b"c", b"a"]


def test_edge_case_texts_round_trip_without_shuffle(spark):
    ranks_path = resolve_vocabulary_path(queries.BYTE_RANKS)
    round_trip_df = decode(
        encode(documents(spark, *EDGE_CASE_TEXTS), ranks_path), ranks_path
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        (byte_tokenizer().encode_ordinary(text), text.encode()) for text in texts
    ]
    assert collect_by_id(round_trip_df, "token_ids", "decoded") == dict(
        enumerate(expected)
    )
    assert "Exchange" not in physical_plan(round_trip_df)


def test_unknown_ids_decode_to_replacement_character(spark):
    df = create_df(
        spark,
        "doc_id int, token_ids array<int>",
        (0, None),
        (1, [64, -1, None, 10**6]),
        (2, []),
    )
    decoded = collect_by_id(
        decode(df, resolve_vocabulary_path(queries.BYTE_RANKS)), "decoded"
    )
    assert decoded == {0: b"", 1: "a���".encode(), 2: b""}


def test_corpus_digests_match_tiktoken(spark, corpus_dir, corpus_texts):
    def compute_digests(text):
        ids = byte_tokenizer().encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = collect_by_id(
        queries.encoding_digests(spark, corpus_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: compute_digests(text) for doc_id, text in corpus_texts.items()
    }
