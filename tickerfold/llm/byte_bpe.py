"""Byte-level BPE encoding and decoding, using greedy longest match with backtracking.

Bytes are represented as Latin-1 characters, so one Aho-Corasick pass finds the longest token at each position. The
encoder accepts it if it is compatible with the previous token, otherwise tries shorter ones, and backtracks if none
fits. Only the correct encoding of a prefix has all adjacent tokens compatible, so no position is reached twice. The
running time is linear in the text length, and the ids match those of standard rank-based merging.

A null or empty text produces no ids. Special token strings are treated as ordinary text. Merges of equal rank are
applied left to right, and duplicate rows are each encoded. Long texts are not truncated, empty input gives empty
output, and existing columns that share a name with an output column are overwritten.
"""

from __future__ import annotations

import string
import struct
from collections.abc import Callable, Mapping
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from tickerfold.llm.tasks import (
    WordCache,
    build_binary_array,
    flatten_binary_array,
    distribute_library,
    with_text_columns,
)
from tickerfold.llm.vocabulary import (
    build_compatibility_check,
    build_token_matcher,
    read_ranks,
)

# The GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# This regex engine agrees with tiktoken on which code points are letters and which are unassigned.
_PRE_TOKENIZER = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")

# Byte classes. _MAYBE_BLANK marks UTF-8 lead bytes that can start non-ASCII whitespace.
_SPACE, _BLANK, _MAYBE_BLANK, _OTHER_ASCII, _LETTER, _OTHER = range(6)
_BYTE_CLASSES = np.repeat(np.array([_OTHER_ASCII, _OTHER], np.uint8), 128)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b"\xc2\xe1\xe2\xe3")] = _MAYBE_BLANK
_BYTE_CLASSES[list(b"\t\n\v\f\r")] = _BLANK
_BYTE_CLASSES[ord(" ")] = _SPACE


def encode(docs: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Tokenize each text and add the result to ``docs`` as ``token_ids``."""
    codec = docs.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_file)))
    return with_text_columns(
        docs, lambda texts: [codec.value.encode(texts)], "token_ids array<int>"
    )


def decode(df: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null lists become empty bytes, and unknown ids U+FFFD."""
    distribute_library(df.sparkSession)
    codec = df.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_file)))

    def to_bytes(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return df.withColumn("decoded", arrow_udf(to_bytes, "binary")("token_ids"))


def round_trip(docs: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Encode and decode each text, adding ``packed_ids`` (little-endian uint32) and the ``decoded`` bytes."""
    codec = docs.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_file)))

    def encode_and_decode(texts: pa.StringArray) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        packed = build_binary_array(
            ids.values.to_numpy().astype("<u4").view(np.uint8),
            4 * ids.offsets.to_numpy(),
        )
        return [packed, codec.value.decode(ids)]

    return with_text_columns(
        docs, encode_and_decode, "packed_ids binary, decoded binary"
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are `SPLIT_PATTERN` match boundaries regardless of the surrounding text.

    These fall between texts, after a run of letters, before the last character of a whitespace run, and also after
    that character unless it is a space.
    """
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_last_whitespace = (
        (current_class <= _BLANK)
        & (next_class > _MAYBE_BLANK)
        & ~is_boundary[1 : len(data)]
    )
    is_last_letter = (current_class == _LETTER) & (
        (next_class <= _BLANK) | (next_class == _OTHER_ASCII)
    )
    is_boundary[: len(current_class)] |= is_last_whitespace
    is_boundary[1 : len(data)] |= is_last_letter | (
        is_last_whitespace & (current_class != _SPACE)
    )
    return np.flatnonzero(is_boundary)


class Codec:
    """Executor-side BPE codec. Only the ranks are broadcast; each worker builds its lookup structures lazily."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        if any(chr(byte) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = ranks

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text.

        Texts are split with `_find_safe_split_points`, and each distinct segment (usually a word) is encoded once.
        """
        data, offsets = flatten_binary_array(texts)
        split_points = _find_safe_split_points(data, offsets)
        segments = build_binary_array(data, split_points).dictionary_encode()
        encoded = pa.array(self._memo.look_up(segments.dictionary), pa.binary())
        packed, packed_offsets = flatten_binary_array(encoded.take(segments.indices))
        return pa.ListArray.from_arrays(
            packed_offsets[np.searchsorted(split_points, offsets)] // 4,
            packed.view("<i4"),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._token_bytes) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = flatten_binary_array(
            self._token_bytes.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        return build_binary_array(
            data,
            offsets[
                np.append(
                    0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
                )
            ],
        )

    def tokens(self, piece: str) -> list[str]:
        """Tokenize a single `SPLIT_PATTERN` match whose bytes are given as a Latin-1 string."""
        if piece in self.ranks:
            return [piece]
        longest_match = [""] * (len(piece) + 1)
        for end_index, token in self._matcher.iter(piece):
            longest_match[end_index + 1 - len(token)] = token
        is_compatible = self._compatible
        longest_prefix = self._shorter
        token_stack = [""]
        position = 0
        token = longest_match[0]
        while position < len(piece):
            if not token:
                position -= len(token_stack[-1])
                token = longest_prefix[token_stack.pop()]
            elif is_compatible(token_stack[-1], token):
                token_stack.append(token)
                position += len(token)
                token = longest_match[position]
            else:
                token = longest_prefix[token]
        return token_stack[1:]

    def _packed_ids(self, segment: bytes) -> bytes:
        text = segment.decode()
        pieces = (
            [text]
            if text.removeprefix(" ").isalpha()
            else [piece for piece, _ in _PRE_TOKENIZER.pre_tokenize_str(text)]
        )
        ids = [
            self.ranks[token]
            for piece in pieces
            for token in self.tokens(piece.encode().decode("latin-1"))
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(lambda segments: map(self._packed_ids, segments))

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        return build_token_matcher((token, token) for token in self.ranks)

    @cached_property
    def _compatible(self) -> Callable[[str, str], bool]:
        return build_compatibility_check(self.ranks)

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Mapping from each token to its longest proper prefix in the vocabulary."""
        return {
            token: next(
                (
                    token[:n]
                    for n in range(len(token) - 1, 0, -1)
                    if token[:n] in self.ranks
                ),
                "",
            )
            for token in self.ranks
        }

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        """Token bytes indexed by id, with a final entry holding the replacement character for unknown ids."""
        bytes_by_rank = {
            rank: token.encode("latin-1") for token, rank in self.ranks.items()
        }
        return pa.array(
            [
                bytes_by_rank.get(rank, "�".encode())
                for rank in range(max(bytes_by_rank) + 2)
            ],
            pa.binary(),
        )
