"""Build padded training batches from texts, using the same tokenizer to plan the batches and to fill them.

Texts are tokenized once and stored as packed ids, and `packing` fits the buckets from sequence lengths alone. Each
bucket is hash-partitioned into cells of a few dozen batches. Row counts give each cell's starting offset, so the ids
are shuffled once, by cell, then numbered and batched locally. Only batches that span cells are shuffled again.

Every document ends with an EOS token, the first id after the vocabulary, which is also used for padding. A null or
empty text is therefore a one-token sequence. Every row is packed, including duplicates and rows with a null id. Long
texts are split into several sequences without truncation. Empty input produces no batches, other columns are ignored,
and the output is independent of the input partitioning.
"""

from __future__ import annotations

import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerfold.llm.byte_bpe import SPLIT_PATTERN, Codec
from tickerfold.llm.packing import LengthBuckets, split_into_sequences
from tickerfold.llm.tasks import build_binary_array, with_text_columns
from tickerfold.llm.vocabulary import read_ranks
from tickerfold.operators.keys import aggregate, over_clause
from tickerfold.session import materialize

BATCHES_PER_CELL = 64

_SHORT_SEGMENT_BYTES = 200


def pack_documents(
    docs: DataFrame,
    ranks_file: str | Path,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Tokenize and batch documents, returning one row per ``batch_id``.

    ``input_ids`` is a row-major matrix with ``padded_length`` ids per row, stored as little-endian unsigned integers of
    ``id_bytes`` bytes. The arrays ``doc_ids``, ``contents``, ``token_starts`` and ``lengths`` give each sequence's
    source and unpadded length. ``contents`` holds content hashes that distinguish documents with the same id.
    """
    ranks = read_ranks(ranks_file)
    eos_id = max(ranks.values()) + 1
    id_bytes = 2 if eos_id < 1 << 16 else 4
    codec = docs.sparkSession.sparkContext.broadcast(_HybridCodec(ranks))

    def encode(texts: pa.StringArray) -> list[pa.BinaryArray]:
        ids = codec.value.encode(texts)
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(
            ids.values.to_numpy().astype(f"<u{id_bytes}"), offsets[1:], eos_id
        )
        return [
            build_binary_array(
                ids_with_eos.view(np.uint8),
                id_bytes * (offsets + np.arange(len(offsets))),
            )
        ]

    encoded = with_text_columns(docs.select("doc_id", "text"), encode, "ids binary")
    with_lengths = encoded.selectExpr(
        "doc_id",
        "ids",
        f"length(ids) div {id_bytes} AS length",
        "xxhash64(ids) AS content",
    )
    sequences = split_into_sequences(
        materialize(with_lengths, compression="zstd"), max_length
    )
    buckets = LengthBuckets.fit(sequences, max_length, n_buckets, token_budget)
    sliced_ids = expr(
        f"substr(ids, int(token_start) * {id_bytes} + 1, n_tokens * {id_bytes})"
    )
    assigned = _assign_batch_slots(
        buckets.assign(sequences.withColumn("ids", sliced_ids)), buckets
    )

    padded_expr = f"rpad(ids, padded_length * {id_bytes}, X'{eos_id.to_bytes(id_bytes, 'little').hex()}')"
    rows_expr = f"sort_array(collect_list(struct(slot, doc_id, content, token_start, n_tokens, string({padded_expr}) ids))) rows"
    batch_keys = ["batch_id", "bucket", "padded_length"]
    single_cell_batches = aggregate(
        assigned.filter("is_inner"), [*batch_keys, "cell"], rows_expr
    ).drop("cell")
    return single_cell_batches.union(
        aggregate(assigned.filter("NOT is_inner"), batch_keys, rows_expr)
    ).selectExpr(
        *batch_keys,
        "rows.doc_id AS doc_ids",
        "rows.content AS contents",
        "rows.token_start AS token_starts",
        "rows.n_tokens AS lengths",
        f"{id_bytes} AS id_bytes",
        "binary(array_join(rows.ids, '')) AS input_ids",
    )


def _assign_batch_slots(sequences: DataFrame, buckets: LengthBuckets) -> DataFrame:
    """Partition ``sequences`` by ``cell`` and assign batches and slots. ``is_inner`` flags batches within one cell."""
    cell_keys = ["bucket", "cell"]
    hash_expr = "xxhash64(doc_id, content, token_start)"
    with_cells = sequences.selectExpr(
        "*",
        f"pmod({hash_expr}, 1 + {buckets.n_batches} div {BATCHES_PER_CELL}) AS cell",
    )
    cell_sizes = aggregate(with_cells, cell_keys, "count(*) AS n_inside")
    cell_offsets = materialize(
        cell_sizes.selectExpr(
            "*",
            f"sum(n_inside) {over_clause(['bucket'], ['cell'])} - n_inside AS n_before",
        )
    )
    position_expr = f"n_before + row_number() {over_clause(cell_keys, [hash_expr, 'doc_id', 'content', 'token_start'])} AS position"
    is_inner_expr = f"position - slot > n_before AND position - slot + {buckets.slots} - 1 <= n_before + n_inside"
    numbered = (
        with_cells.join(cell_offsets, cell_keys)
        .selectExpr("*", position_expr)
        .selectExpr("*", *buckets.placement())
    )
    return numbered.selectExpr("*", f"{is_inner_expr} AS is_inner")


class _HybridCodec(Codec):
    """Equivalent `Codec` that delegates short segments to tiktoken, which is much faster but quadratic on long ones."""

    def _packed_ids(self, segment: bytes) -> bytes:
        if len(segment) > _SHORT_SEGMENT_BYTES:
            return super()._packed_ids(segment)
        ids = self._native.encode_ordinary(segment.decode())
        return struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _native(self) -> tiktoken.Encoding:
        ranks = {token.encode("latin-1"): rank for token, rank in self.ranks.items()}
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
