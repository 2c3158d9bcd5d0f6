"""Transducer token counts match SentencePiece regardless of chunk and window boundaries."""

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    physical_plan,
    piece_tokenizer,
    random_text,
)
from tickerfold.llm import queries, token_counts
from tickerfold.llm.token_counts import CHUNK_CHARS, Transducer, count, count_tokens
from tickerfold.llm.vocabulary import read_piece_ranks, resolve_vocabulary_path


@cache
def transducer():
    return Transducer(read_piece_ranks(resolve_vocabulary_path(queries.PIECE_MODEL)))


def reference_token_counts(texts):
    return [len(piece_tokenizer().encode(text or "")) for text in texts]


piece_strategy = st.integers(259, 31_999).map(
    lambda piece_id: piece_tokenizer().id_to_piece(piece_id)
)
repeated_pieces_strategy = st.lists(
    st.builds(
        str.__mul__, piece_strategy | st.sampled_from(" a-=\n\r"), st.integers(1, 70)
    ),
    max_size=8,
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text()
        | st.lists(piece_strategy).map("".join)
        | repeated_pieces_strategy.map("".join),
        max_size=5,
    )
)
def test_counts_match_sentencepiece_for_arbitrary_texts(texts):
    assert count(transducer(), texts).tolist() == reference_token_counts(texts)


def test_transitions_emit_finalized_token_counts():
    machine = Transducer({"a": 9, "b": 9, "c": 9, "▁": 9, "bc": 1, "ab": 2})
    steps, state = [], np.zeros(1, np.int64)
    for symbol in machine.symbols("abcabé"):
        state, emitted = machine.run(state, np.array([[symbol]]))
        steps.append((machine.pending(state[0])[0], emitted[0]))
    assert steps == [("a", 0), ("ab", 0), ("", 2), ("a", 0), ("ab", 0), ("", 3)]


@pytest.mark.parametrize("unit", ["a", " ", "ab", "-", "=", "*", "abc", "\t"])
def test_counts_repeated_patterns_with_ambiguous_state_at_chunk_boundaries(unit):
    texts = [
        "x" * prefix_len + unit * (40 * CHUNK_CHARS + extra)
        for prefix_len in range(3)
        for extra in range(6)
    ]
    assert count(transducer(), texts).tolist() == reference_token_counts(texts)


def test_counts_unchanged_by_small_window_and_transition_cache(monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_TRANSITIONS", 50)
    texts = [
        random_text(1, 300),
        random_text(2, 300).replace(" ", ""),
        "",
        "short",
        " " * 999,
    ]
    assert count(transducer(), texts, window=301).tolist() == reference_token_counts(
        texts
    )


def test_counts_edge_case_and_long_texts_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, (random_text(3, 500) + "\n") * 700]
    counts_df = count_tokens(
        documents(spark, *texts), resolve_vocabulary_path(queries.PIECE_MODEL)
    )
    assert collect_by_id(counts_df, "n_tokens") == dict(
        enumerate(reference_token_counts(texts))
    )
    assert "Exchange" not in physical_plan(counts_df)


def test_corpus_token_lengths_match_reference(spark, corpus_dir, corpus_texts):
    counts = zip(corpus_texts.items(), reference_token_counts(corpus_texts.values()))
    expected = {
        doc_id: (len(text.encode()), n_tokens, n_tokens > 4096)
        for (doc_id, text), n_tokens in counts
    }
    assert (
        collect_by_id(
            queries.token_lengths(spark, corpus_dir),
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )
