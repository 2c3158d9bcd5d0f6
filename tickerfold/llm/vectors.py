"""Integer-quantised embeddings and their bit planes, on which a dot product is a weighted popcount.

Plane b of a vector holds bit b of every component in two's complement, packed 64 components per word. The last plane
holds the sign bits. Bit-plane arrays have shape ``(..., planes, words)``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD_BITS = 64
BIGINT_MAX = 2**63 - 1

# NaN sorts above infinity in Spark, and a null vector evaluates to null.
IS_FINITE_EMBEDDING = "forall(embedding, x -> (abs(double(x)) < double('inf')) IS TRUE)"


def quantise_expr(scale: int) -> str:
    """Return SQL that quantises each ``embedding`` component to ``floor(scale * x)``, clamped to +/-2**62."""
    return f"transform(embedding, x -> floor(greatest(least({scale}D * double(x), {2**62}D), -{2**62}D)))"


def words_per_plane(dimensions: int) -> int:
    """Return the number of 64-bit words in one bit plane of a vector."""
    return max(1, -(-dimensions // WORD_BITS))


def to_padded_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, zero-padded to ``width``."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    values = list_array.flatten().to_numpy()
    if len(values) == len(list_array) * width:
        return values.reshape(len(list_array), width)
    matrix = np.zeros((len(list_array), width), values.dtype)
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = values
    return matrix


def to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Flatten each entry along the first axis into an Arrow list, reinterpreting uint64 as int64 for Spark."""
    flat = np.ascontiguousarray(rows).reshape(len(rows), -1)
    values = flat.view(np.int64) if flat.dtype == np.uint64 else flat
    return pa.ListArray.from_arrays(
        np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], values.ravel()
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans into 64-bit words along the last axis, whose length must be a multiple of 64."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        np.uint64
    )


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Encode the integer vectors in ``values`` using the minimum number of bit planes."""
    n_planes = 1 + int(max(values.max(initial=0), ~values.min(initial=0))).bit_length()
    return np.stack(
        [pack_bits((values >> plane) & 1 == 1) for plane in range(n_planes)], axis=-2
    )


def from_bit_planes(planes: np.ndarray) -> np.ndarray:
    """Decode bit planes into integer vectors. Inverse of `to_bit_planes`."""
    bits = np.unpackbits(
        np.ascontiguousarray(planes).view(np.uint8), axis=-1, bitorder="little"
    )
    return np.einsum("...pd,p->...d", bits, _bit_plane_weights(planes, np.int64))


def read_bit_planes(list_array: pa.Array, n_words: int) -> np.ndarray:
    """Read bit planes from any number of `to_list_array` batches, sign-extending vectors with fewer planes."""
    lengths = list_array.value_lengths().to_numpy()
    last = lengths[:, None] // n_words - 1
    offsets = (np.cumsum(lengths) - lengths)[:, None] + np.minimum(
        np.arange(last.max() + 1), last
    ) * n_words
    return (
        list_array.flatten()
        .to_numpy()
        .view(np.uint64)[offsets[..., None] + np.arange(n_words)]
    )


def bit_plane_dot_products(
    left: np.ndarray, right: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Compute exact dot products of bit-plane vectors. Leading axes broadcast; results must fit in ``dtype``."""
    total = 0
    right_weights = _bit_plane_weights(right, dtype)
    for plane, weight in enumerate(_bit_plane_weights(left, dtype)):
        popcounts = np.bitwise_count(left[..., plane : plane + 1, :] & right).sum(
            axis=-1, dtype=np.int64
        )
        total = total + weight * (popcounts.astype(dtype, copy=False) @ right_weights)
    return total


def select_int_dtype(max_value: int) -> type:
    """Return int64 if ``max_value`` fits, otherwise ``object`` for arbitrary-precision Python integers."""
    return np.int64 if max_value <= BIGINT_MAX else object


def _bit_plane_weights(planes: np.ndarray, dtype: type) -> np.ndarray:
    sign_plane = planes.shape[-2] - 1
    return np.array(
        [*(1 << plane for plane in range(sign_plane)), -(1 << sign_plane)], dtype
    )
