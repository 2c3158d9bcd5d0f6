"""Build training batches using length buckets that minimise padding for the corpus.

Documents are split into sequences of at most ``max_length`` tokens, so nothing is truncated. Spark computes a histogram
of sequence lengths, and dynamic programming picks the bucket boundaries that need the least padding. Each bucket's
sequences are then assigned, in pseudo-random order, to batches that fill the token budget; only the last batch of a
bucket can be partial.

A document with a zero, null or negative token count gets one row of length 0 with no bucket or batch. Duplicate rows
get separate slots. Ties between boundaries go to the lower ones. The plan is independent of input partitioning. Rows
with a null id are packed like any others, empty input gives an empty plan, and other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tickerfold.operators.keys import aggregate
from tickerfold.operators.ordering import with_position
from tickerfold.session import materialize


@dataclass(frozen=True)
class LengthBuckets:
    """The padded sequence length, batch size and first batch id of each bucket."""

    boundaries: Sequence[int]
    n_slots: Sequence[int]
    first_batches: Sequence[int]

    @classmethod
    def fit(
        cls, sequences: DataFrame, max_length: int, n_buckets: int, token_budget: int
    ) -> LengthBuckets:
        """Fit optimal buckets to `split_into_sequences` output, collecting at most ``max_length`` histogram rows."""
        if not (1 <= max_length <= token_budget and n_buckets >= 1):
            raise ValueError(
                "There must be a bucket, and max_length must be from 1 to token_budget."
            )
        histogram = dict(
            aggregate(
                sequences.filter("n_tokens > 0"), ["n_tokens"], "count(*)"
            ).collect()
        )
        boundaries = find_optimal_boundaries(histogram, n_buckets) or [max_length]
        bucket_sizes = [0] * len(boundaries)
        for length, n_sequences in histogram.items():
            bucket_sizes[bisect_left(boundaries, length)] += n_sequences
        batch_sizes = [token_budget // boundary for boundary in boundaries]
        n_batches = (
            -(-bucket_size // batch_size)
            for bucket_size, batch_size in zip(bucket_sizes, batch_sizes)
        )
        return cls(boundaries, batch_sizes, list(accumulate(n_batches, initial=0)))

    def assign(self, sequences: DataFrame) -> DataFrame:
        """Add a ``bucket`` column to ``sequences``."""
        bucket_expr = " + ".join(
            f"int(n_tokens > {boundary})" for boundary in self.boundaries
        )
        return sequences.selectExpr(
            "*", f"IF(n_tokens > 0, {bucket_expr}, NULL) AS bucket"
        )

    def placement(self) -> list[str]:
        """Return SQL expressions for padded length, batch id and slot, given a 1-based ``position`` in ``bucket``."""
        return [
            f"int({_lookup_by_bucket(self.boundaries)}) AS padded_length",
            f"{_lookup_by_bucket(self.first_batches)} + (position - 1) div {self.slots} AS batch_id",
            f"int((position - 1) % {self.slots}) AS slot",
        ]

    @property
    def slots(self) -> str:
        """SQL expression for the batch size of a row's ``bucket``."""
        return _lookup_by_bucket(self.n_slots)

    @property
    def n_batches(self) -> str:
        """SQL expression for the number of batches in a row's ``bucket``."""
        return _lookup_by_bucket(
            [end - start for start, end in pairwise(self.first_batches)]
        )


def plan_batches(
    docs: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return a batch plan with one row per sequence. ``docs`` must have ``doc_id`` and ``n_tokens``.

    Each sequence covers ``n_tokens`` tokens of ``doc_id``, starting at ``token_start``. It is padded to the
    ``padded_length`` of its ``bucket`` and assigned a ``slot`` in ``batch_id``. All indices are zero-based. A batch
    holds at most ``token_budget`` tokens, including padding.
    """
    sequences = split_into_sequences(
        materialize(docs.selectExpr("doc_id", "greatest(n_tokens, 0L) AS length")),
        max_length,
    )
    buckets = LengthBuckets.fit(sequences, max_length, n_buckets, token_budget)
    sort_keys = [xxhash64(lit(seed), "doc_id", "token_start"), *sequences.columns]
    ranked = with_position(buckets.assign(sequences), ["bucket"], sort_keys)
    return ranked.selectExpr(*sequences.columns, "bucket", *buckets.placement())


def split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    """Explode each document into one row per sequence, replacing ``length`` with ``token_start`` and ``n_tokens``."""
    starts = docs.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(length - 1, 0), {max_length}L)) AS token_start",
    )
    return starts.selectExpr(
        "* EXCEPT (length)",
        f"int(least(length - token_start, {max_length})) AS n_tokens",
    )


def fill_batches(plan: DataFrame, encoded_docs: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per batch in ``plan``, with padded ``input_ids`` and unpadded ``lengths`` in slot order.

    ``encoded_docs`` must have one row of ``token_ids`` per ``doc_id``. Sequences with no matching id are dropped.
    """
    ids = f"slice(token_ids, int(token_start) + 1, n_tokens) || array_repeat({pad_id}, padded_length - n_tokens) AS ids"
    sequences = plan.filter("batch_id IS NOT NULL").join(
        encoded_docs.select("doc_id", "token_ids"), "doc_id"
    )
    slots = sequences.selectExpr("batch_id", f"struct(slot, n_tokens, {ids}) AS entry")
    batches = aggregate(
        slots, ["batch_id"], "sort_array(collect_list(entry)) AS entries"
    )
    return batches.selectExpr(
        "batch_id", "entries.ids AS input_ids", "entries.n_tokens AS lengths"
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket upper bounds that minimise total padding."""
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    prefix_counts = np.array(
        list(accumulate((histogram[length] for length in lengths), initial=0)), np.int64
    )
    # min_cost[k, j]: minimum total tokens, including padding, for the j shortest lengths in k buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        min_cost[1:, end], backpointers[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )

    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.insert(0, lengths[end - 1])
        end = backpointers[bucket, end]
    return boundaries


def _lookup_by_bucket(values: Sequence[int]) -> str:
    return f"get(array({', '.join(f'{value}L' for value in values)}), bucket)"
