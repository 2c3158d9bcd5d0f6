"""Exact SentencePiece BPE token counting with a finite-state transducer, without materialising the tokens.

The vocabulary is compiled into a deterministic transducer. A state is the suffix of the input whose tokenization can
still change, and each transition emits the number of tokens it finalises. Transitions are compiled lazily, since a
corpus uses only a small fraction of them.

Texts are split into fixed-size chunks that run through the transducer as a vectorised batch. This gives each chunk a
map from its candidate entry states to an exit state and token count. A parallel prefix scan composes each text's maps.

Null and empty texts have zero tokens. No BOS or EOS token is added, and special-token strings are treated as plain
text. Merge rank ties go to the leftmost pair, and duplicate rows are counted separately. Long texts are not truncated,
empty input gives an empty result, and an existing column with the same name as an output is overwritten.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from tickerfold.llm.tasks import MAX_SLICE_BYTES, with_text_columns
from tickerfold.llm.vocabulary import (
    SPACE_MARK,
    build_compatibility_check,
    read_piece_ranks,
)

CHUNK_CHARS = 128

# Symbols below this value represent characters that never merge and equal their token count. Symbol 0 is padding.
_FIRST_LETTER = 5
_LOOK_BACK_CHARS = 16
# Per-worker transition cache limits. Evicted transitions are recompiled on demand.
_TABLE_BITS = 20
_REMEMBERED_TRANSITIONS = 650_000
# Integer pairs are packed into one int64, with the second value in the low 32 bits.
_LOW = (1 << 32) - 1
_SCATTER = np.uint64(0x9E3779B97F4A7C15)


def count_tokens(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Add an ``n_tokens`` column to ``docs``. Requires no shuffle and broadcasts only the vocabulary."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        _Tokenizer(read_piece_ranks(model_file))
    )
    return with_text_columns(
        docs,
        lambda texts: [count(tokenizer.value.transducer, texts.to_pylist())],
        "n_tokens bigint",
    )


@dataclass
class _Tokenizer:
    ranks: Mapping[str, float]

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(self.ranks)


class Transducer:
    """Finite-state transducer that counts tokens for a vocabulary. State 0 has no pending text.

    Each state stores its pending text and, for each prefix of that text, the length of the last token in its encoding.
    """

    def __init__(self, ranks: Mapping[str, float]) -> None:
        self._ranks = ranks
        self._compatible = build_compatibility_check(ranks)
        self._unfinished = {
            piece[:length] for piece in ranks for length in range(len(piece))
        }
        self._letters = sorted(
            {char for piece in ranks if len(piece) > 1 for char in piece}
        )
        self._symbols = np.full(sys.maxunicode + 1, 4, np.int32)
        for n_bytes, end in ((3, 0x10000), (2, 0x800), (1, 0x80)):
            self._symbols[:end] = n_bytes
        self._symbols[[ord(piece) for piece in ranks if len(piece) == 1]] = 1
        self._symbols[list(map(ord, self._letters))] = _FIRST_LETTER + np.arange(
            len(self._letters)
        )
        self._symbols[ord(" ")] = self._symbols[ord(SPACE_MARK)]
        self._forget()

    def symbols(self, text: str) -> np.ndarray:
        """Encode ``text`` as transducer input symbols."""
        return self._symbols.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of ``chunks`` in lockstep from ``states`` and return their exit states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            transitions = self._moves(states << 32 | symbols)
            states = transitions >> 32
            token_counts += transitions & _LOW
        return states, token_counts

    def pending(self, state: int) -> tuple[str, int]:
        """Return the pending text of ``state`` and its token count if the input ends here."""
        text, last_lengths = self._states[state]
        return text, _count_prefix_tokens(last_lengths, len(text))

    def make_room(self) -> None:
        """Clear the transition cache if it exceeds its size limit. Clearing invalidates existing state IDs."""
        if self._transition.cache_info().currsize > _REMEMBERED_TRANSITIONS:
            self._forget()

    def _forget(self) -> None:
        self._states, self._numbers = [("", b"")], {"": 0}
        self._transition = cache(self._compile)
        self._table = np.zeros((1 << _TABLE_BITS, 2), np.int64)

    def _moves(self, keys: np.ndarray) -> np.ndarray:
        """Look up (next state, token count) for each (state, symbol), caching recent transitions in a hash table."""
        slots = (keys.view(np.uint64) * _SCATTER >> np.uint64(64 - _TABLE_BITS)).view(
            np.int64
        )
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if misses.size:
            entries[misses, 0], entries[misses, 1] = keys[misses], list(
                map(self._transition, keys[misses].tolist())
            )
            self._table[slots[misses]] = entries[misses]
        return entries[:, 1]

    def _compile(self, state_and_symbol: int) -> int:
        """Compile one transition.

        For any continuation, a token starts at some offset where the remaining text is a proper prefix of a piece.
        The tokens shared by the encodings up to all such offsets are therefore final.
        """
        (text, last_lengths), symbol = (
            self._states[state_and_symbol >> 32],
            state_and_symbol & _LOW,
        )
        if symbol < _FIRST_LETTER:
            return _count_prefix_tokens(last_lengths, len(text)) + symbol
        text += self._letters[symbol - _FIRST_LETTER]
        for start in range(len(text)):
            if (token := text[start:]) in self._ranks:
                prev_token = (
                    text[start - last_lengths[start - 1] : start] if start else ""
                )
                if self._compatible(prev_token, token):
                    break
        last_lengths += bytes([len(token)])

        boundaries = {
            offset
            for offset in range(len(text) + 1)
            if text[offset:] in self._unfinished
        }
        while len(boundaries) > 1:
            boundaries.remove(rightmost := max(boundaries))
            boundaries.add(rightmost - last_lengths[rightmost - 1])
        (finalised_end,) = boundaries
        next_state = self._numbers.setdefault(
            suffix := text[finalised_end:], len(self._states)
        )
        if next_state == len(self._states):
            self._states.append((suffix, last_lengths[finalised_end:]))
        return next_state << 32 | _count_prefix_tokens(last_lengths, finalised_end)


def _count_prefix_tokens(last_lengths: bytes, end: int) -> int:
    n_tokens = 0
    while end:
        end -= last_lengths[end - 1]
        n_tokens += 1
    return n_tokens


def count(
    transducer: Transducer, texts: Sequence[str], window: int = MAX_SLICE_BYTES
) -> np.ndarray:
    """Count the tokens in each text. Texts longer than ``window`` are scanned in slices to bound memory use."""
    totals = np.zeros(len(texts), np.int64)
    carryover = [(SPACE_MARK if text else "", 0) for text in texts]
    for start in range(0, max(map(len, texts), default=0), window):
        transducer.make_room()
        slices = [
            pending + text[start : start + window]
            for (pending, _), text in zip(carryover, texts)
        ]
        exit_states, token_counts = _scan(transducer, slices)
        totals += token_counts
        carryover = list(map(transducer.pending, exit_states.tolist()))
    return totals + np.array([n_tokens for _, n_tokens in carryover], np.int64)


def _scan(
    transducer: Transducer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's exit state and emitted token count, composing its chunk maps by pointer jumping.

    Texts are left-padded, since padding leaves state 0 unchanged.
    """
    n_chunks = np.array([len(text) // CHUNK_CHARS + 1 for text in texts])
    ends = np.cumsum(n_chunks)
    symbols = np.zeros(ends[-1] * CHUNK_CHARS, np.int32)
    for text, end in zip(texts, (ends * CHUNK_CHARS).tolist()):
        symbols[end - len(text) : end] = transducer.symbols(text)
    text_ids = np.repeat(np.arange(len(texts)), n_chunks)
    entry_keys, exit_states, token_counts = _build_state_maps(
        transducer, symbols.reshape(-1, CHUNK_CHARS), text_ids
    )

    next_chunks = (entry_keys >> 32) + 1
    successors = np.where(
        np.isin(next_chunks, ends),
        -1,
        np.searchsorted(entry_keys, next_chunks << 32 | exit_states),
    )
    while (active := np.flatnonzero(successors >= 0)).size:
        next_indices = successors[active]
        token_counts[active] += token_counts[next_indices]
        exit_states[active], successors[active] = (
            exit_states[next_indices],
            successors[next_indices],
        )
    starts = np.searchsorted(entry_keys, (ends - n_chunks) << 32)
    return exit_states[starts], token_counts[starts]


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Build all chunk state maps as three rows: sorted (chunk, entry state) keys, exit states and token counts.

    The previous chunk's suffix almost always determines the entry state. When it does not, as in a long run of one
    character, entries are added until every exit state of a chunk is an entry state of the next.
    """
    is_continuation = np.concatenate([[False], text_ids[1:] == text_ids[:-1], [False]])
    unresolved = np.flatnonzero(is_continuation)
    missing_keys = np.flatnonzero(~is_continuation[:-1]) << 32
    maps = np.empty((3, 0), np.int64)
    look_back = _LOOK_BACK_CHARS
    while missing_keys.size:
        predicted_states, _ = transducer.run(
            np.zeros_like(unresolved), chunks[unresolved - 1, -look_back:]
        )
        entry_keys = np.setdiff1d(
            np.append(missing_keys, unresolved << 32 | predicted_states), maps[0]
        )
        exit_states, token_counts = transducer.run(
            entry_keys & _LOW, chunks[entry_keys >> 32]
        )
        maps = np.hstack([maps, [entry_keys, exit_states, token_counts]])
        next_chunks = (entry_keys >> 32) + 1
        missing_keys = np.setdiff1d(
            (next_chunks << 32 | exit_states)[is_continuation[next_chunks]], maps[0]
        )
        unresolved = unresolved[
            np.isin(text_ids[unresolved], text_ids[missing_keys >> 32])
        ]
        look_back += 1
    return maps[:, np.argsort(maps[0])]
