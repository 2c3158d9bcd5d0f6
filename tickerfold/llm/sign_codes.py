"""One-bit quantization of rotated vectors, with error bounds on inner products (based on Gao and Long, 2024).

A rotated vector y is decomposed as ``alignment * s + r``, where the code s holds the signs of y and the alignment is
the projection coefficient of y onto s. For a query q, ``<s, q>`` is computed with popcounts against a few bit planes
of q. The residual term ``<r, q>`` is at most ``|r| |q|`` by Cauchy-Schwarz, so the bound holds for every pair rather
than only with high probability.

A single code leaves a residual of about 0.6 |y|, which is too large for effective pruning. The residual is therefore
rotated and quantized again, and each additional level tightens the bound by the same factor.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tickerfold.llm.vectors import WORD_BITS, pack_bits

# Tolerance relative to the product of both norms, well above double-precision rounding error.
_EPSILON = 1e-9


class Codes(NamedTuple):
    """Quantized vectors. ``signs`` is indexed by (level, word, vector) and ``alignments`` by (level, vector)."""

    signs: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray

    def take(self, indices: np.ndarray) -> Codes:
        """Return the codes of the vectors at ``indices``."""
        return Codes(*(array.take(indices, axis=-1) for array in self))


@dataclass(frozen=True)
class SignQuantizer:
    """Quantizes vectors to ``levels`` bits per component and queries to ``query_bits`` bits per component.

    The vector dimension must be a multiple of 64.
    """

    levels: int = 4
    query_bits: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.levels < 1 or not 1 <= self.query_bits <= 8:
            raise ValueError(
                "Codes need at least one level, and queries from one to eight bits."
            )

    def encode(self, vectors: np.ndarray) -> Codes:
        """Quantize a matrix with one vector per row."""
        residuals = vectors.astype(np.float64)
        signs = []
        alignments = []
        tolerance = _EPSILON * np.linalg.norm(residuals, axis=1)
        for rotation in self._rotations:
            residuals = _rotate_blocks(residuals, rotation)
            alignment = np.abs(residuals).mean(axis=1, keepdims=True)
            signs.append(pack_bits(residuals >= 0).T)
            alignments.append(alignment[:, 0])
            residuals -= np.where(residuals >= 0, alignment, -alignment)
        return Codes(
            np.stack(signs),
            np.stack(alignments),
            np.linalg.norm(residuals, axis=1) + tolerance,
        )

    def estimate(
        self, query: np.ndarray, codes: Codes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each quantized vector's estimated inner product with ``query`` and its absolute error bound."""
        rotated = query.astype(np.float64)
        estimates = np.zeros(len(codes.residuals))
        error_bounds = codes.residuals * np.linalg.norm(rotated)
        for rotation, signs, alignments in zip(
            self._rotations, codes.signs, codes.alignments
        ):
            rotated = _rotate_blocks(rotated, rotation)
            min_value = rotated.min()
            step = np.ptp(rotated) / (2**self.query_bits - 1) or 1.0
            quantized = np.rint((rotated - min_value) / step).astype(np.uint8)
            dequantized = min_value + step * quantized
            weighted_popcounts = np.zeros(signs.shape, np.uint16)
            for bit, plane in enumerate(
                pack_bits((quantized >> np.arange(self.query_bits)[:, None]) & 1 == 1)
            ):
                weighted_popcounts += np.bitwise_count(
                    signs & plane[:, None]
                ) * np.uint16(1 << bit)
            positive_sign_sums = (
                min_value * np.bitwise_count(signs) + step * weighted_popcounts
            ).sum(axis=0)
            estimates += alignments * (2 * positive_sign_sums - dequantized.sum())
            error_bounds += alignments * np.abs(rotated - dequantized).sum()
        return estimates, error_bounds

    @cached_property
    def _rotations(self) -> np.ndarray:
        return np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal(
                (self.levels, WORD_BITS, WORD_BITS)
            )
        ).Q


def _rotate_blocks(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Rotate each block of 64 components independently, so that the cost is linear in the vector dimension."""
    return (vectors.reshape(-1, WORD_BITS) @ rotation).reshape(vectors.shape)
