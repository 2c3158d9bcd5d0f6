"""Readers for public tokenizer vocabularies, and the merge rule shared by all byte-pair encodings (BPE)."""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Iterable, Mapping
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import sentencepiece

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

_PAIR_CACHE_SIZE = 1 << 18


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return Path(directory) / filename


def read_ranks(path: str | Path) -> dict[str, int]:
    """Read token ranks from a ``.tiktoken`` file, decoding token bytes as Latin-1."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {
        token: int(rank)
        for encoded, rank in entries
        if (token := base64.b64decode(encoded).decode("latin-1"))
    }


def read_piece_ranks(path: str | Path) -> dict[str, float]:
    """Read the ranks of the non-special pieces in a SentencePiece BPE model.

    The model must use byte fallback, add a leading space and apply no other normalisation.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    ids = range(model.get_piece_size())
    probe = "  ﬁ\tA "
    if sum(map(model.is_byte, ids)) != 256 or model.normalize(
        probe
    ) != f" {probe}".replace(" ", SPACE_MARK):
        raise ValueError(
            f"{path} must have byte fallback, a leading space and no other normalisation."
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    return {
        model.id_to_piece(i): -model.get_score(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }


def build_token_matcher(
    token_values: Iterable[tuple[str, object]],
) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton whose ``iter`` yields (end index, value) for every token occurrence."""
    automaton = ahocorasick.Automaton()
    for token, value in token_values:
        automaton.add_word(token, value)
    automaton.make_automaton()
    return automaton


def build_compatibility_check(ranks: Mapping[str, float]) -> Callable[[str, str], bool]:
    """Build a memoised check that two concatenated tokens encode back to the same pair. The first may be empty.

    BPE repeatedly merges the adjacent pair with the lowest rank, leftmost on ties, until no merge applies. A text's
    encoding is its only segmentation in which all adjacent tokens are compatible.
    """

    @cache
    def trace_merges(token: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first part, last part) for each step of encoding ``token`` in isolation."""
        parts, steps = list(token), []
        while True:
            pair_ranks = [
                ranks.get(first + second, math.inf) for first, second in pairwise(parts)
            ]
            steps.append(
                (min_rank := min(pair_ranks, default=math.inf), parts[0], parts[-1])
            )
            if min_rank == math.inf:
                return steps
            index = pair_ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_compatible(left: str, right: str) -> bool:
        """Replay both merge sequences together and check that no merge across the token boundary takes priority."""
        if trace_merges(right)[-1][1] != right:
            return False
        if not left:
            return True
        left_steps = iter(trace_merges(left))
        right_steps = iter(trace_merges(right))
        (left_rank, _, last), (right_rank, first, _) = next(left_steps), next(
            right_steps
        )
        while not left_rank > ranks.get(last + first, math.inf) <= right_rank:
            if right_rank < left_rank:
                right_rank, first, _ = next(right_steps)
            elif left_rank < math.inf:
                left_rank, _, last = next(left_steps)
            else:
                return True
        return False

    return is_compatible
