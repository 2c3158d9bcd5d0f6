"""Word tokenization and shingling. Words are split on ASCII whitespace, and only A to Z are lower-cased."""

from __future__ import annotations

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_utf8_words(text: bytes) -> list[bytes]:
    """Lower-case the ASCII letters in UTF-8 text and split it into words."""
    return text.lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``size`` words. Shorter input yields one shingle; empty input yields none."""
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the shingles in `shingle_set`, given the output of `hash_words`."""
    size = min(size, len(word_hashes))
    n_shingles = len(word_hashes) - size + 1
    hashes = word_hashes[:n_shingles]
    for offset in range(1, size):
        hashes = (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + n_shingles
        ]
    hashes = np.sort(hashes)
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
