"""Hard negative mining for embedding models: triplets of anchor, same-label positive and different-label negative.

A row's score is the dot product of its quantised vector with the anchor's. Rows rank by descending score, with ties
broken by the smaller ``vec_id``. The search is exact. Each row has one-bit codes that bound its score (see
`sign_codes`); rows whose upper bound is below the best results so far are pruned, and the rest are scored with integer
arithmetic. Anchors and rows are compared block by block, so a task holds one block of each, nothing is broadcast, and a
frequent label or vector does not cause skew. Each block emits only its top-k rows per anchor.

The input requires ``vec_id``, ``embedding`` and ``label``; other columns are ignored. A row is dropped if any of these
is null, or if a component is null or non-finite. Duplicate ids keep the first row ordered by label and vector. Shorter
vectors are zero-padded, and scores saturate at 64 bits. No rows are returned for an anchor without a positive, a
positive without a negative in its score band, or empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from tickerfold.llm import vectors
from tickerfold.llm.sign_codes import Codes, SignQuantizer
from tickerfold.llm.tasks import distribute_library
from tickerfold.llm.vectors import BIGINT_MAX
from tickerfold.operators.keys import aggregate, first_per_key, top_per_key
from tickerfold.session import materialize, task_count

# Target maximum block sizes, in total vector components per block.
ROW_BLOCK_COMPONENTS = 1 << 23
ANCHOR_BLOCK_COMPONENTS = 1 << 21

_INTEGER_BITS = {"smallint": 15, "int": 31, "bigint": 63}
_PROBES_PER_RESULT = 3


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining ``n_positives`` per anchor and ``n_negatives`` per positive.

    Negatives must score within a percentage band of the positive's score. The upper bound excludes rows so similar
    that they are probably mislabelled, and the lower bound excludes easy negatives.
    """

    n_positives: int = 5
    n_negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256
    coder: SignQuantizer = SignQuantizer()

    def band(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum score allowed for a negative."""
        return (
            -(-self.least_percent * positive_score // 100),
            self.most_percent * positive_score // 100,
        )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's ``rank``."""
    index = QuantizedTable.build(embeddings, is_anchor, config.scale, config.coder)
    anchors = index.rows.filter("is_anchor").select("vec_id", "label", "components")

    def find_positives(
        block: VectorBlock, anchor: dict, is_same_label: np.ndarray
    ) -> Iterator[tuple]:
        search = block.search(
            anchor["components"], is_same_label & (block.ids != anchor["vec_id"])
        )
        yield anchor["vec_id"], *search.best(
            config.n_positives, -BIGINT_MAX, BIGINT_MAX
        )

    def find_negatives(
        block: VectorBlock, anchor: dict, is_same_label: np.ndarray
    ) -> Iterator[tuple]:
        search = block.search(anchor["components"], ~is_same_label)
        for positive in anchor["positives"]:
            matches = search.best(
                config.n_negatives, *config.band(positive["positive_score"])
            )
            yield anchor["vec_id"], positive["positive_id"], positive[
                "positive_score"
            ], *matches

    pair_cols = ["anchor_id", "positive_id"]
    positives = index.visit(anchors, find_positives, *pair_cols, "positive_score")
    top_positives = top_per_key(
        positives,
        ["anchor_id"],
        ["positive_score DESC", "positive_id"],
        config.n_positives,
        "place",
    )
    positives_by_anchor = aggregate(
        top_positives,
        ["anchor_id AS vec_id"],
        "collect_list(struct(positive_id, positive_score)) positives",
    )
    anchors_with_positives = materialize(anchors.join(positives_by_anchor, "vec_id"))
    negatives = index.visit(
        anchors_with_positives,
        find_negatives,
        *pair_cols,
        "positive_score",
        "negative_id",
        "negative_score",
    )
    top_negatives = top_per_key(
        negatives,
        pair_cols,
        ["negative_score DESC", "negative_id"],
        config.n_negatives,
        "rank",
    )
    return top_negatives.select(
        *pair_cols, "rank", "negative_id", "positive_score", "negative_score"
    )


@dataclass(frozen=True)
class QuantizedTable:
    """A materialized table of valid ``rows``, each with its integer ``components`` and sign codes."""

    rows: DataFrame
    coder: SignQuantizer
    width: int
    n_rows: int
    n_anchors: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, is_anchor: Column, scale: int, coder: SignQuantizer
    ) -> QuantizedTable:
        """Quantise and encode all valid rows, storing components in the narrowest integer type that fits."""
        distribute_library(embeddings.sparkSession)
        valid_df = embeddings.filter(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND {vectors.IS_FINITE_EMBEDDING}"
        ).select(
            col("vec_id").cast("bigint"),
            "label",
            is_anchor.eqNullSafe(True).alias("is_anchor"),
            expr(f"{vectors.quantise_expr(scale)} AS components"),
        )
        max_abs_expr = "max(greatest(array_max(components), -array_min(components)))"
        stats = valid_df.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(components))", max_abs_expr
        ).first()
        n_rows, n_anchors, dimensions, max_abs = (stat or 0 for stat in stats)
        width = vectors.WORD_BITS * vectors.words_per_plane(dimensions)
        int_type = next(
            name for name, bits in _INTEGER_BITS.items() if max_abs < 1 << bits
        )

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            chunk_size = max(1, ANCHOR_BLOCK_COMPONENTS // width)
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    codes = coder.encode(
                        vectors.to_padded_matrix(batch.slice(start, chunk_size), width)
                    )
                    list_arrays = (
                        vectors.to_list_array(np.moveaxis(part, -1, 0))
                        for part in (codes.signs, codes.alignments)
                    )
                    yield pa.StructArray.from_arrays(
                        [*list_arrays, pa.array(codes.residuals)], Codes._fields
                    )

        downcast_df = valid_df.withColumn(
            "components", col("components").cast(f"array<{int_type}>")
        )
        unique_df = first_per_key(
            downcast_df, ["vec_id"], ["label", "components", "is_anchor DESC"]
        )
        codes = arrow_udf(
            encode, "signs array<bigint>, alignments array<double>, residuals double"
        )("components")
        encoded_df = unique_df.withColumn("codes", codes).select(
            *unique_df.columns, "codes.*"
        )
        return cls(materialize(encoded_df), coder, width, n_rows, n_anchors)

    def visit(
        self,
        anchors: DataFrame,
        search_fn: Callable[[VectorBlock, dict, np.ndarray], Iterator[tuple]],
        *output_cols: str,
    ) -> DataFrame:
        """Call ``search_fn`` for every anchor on every row block, with a mask of the rows sharing the anchor's label.

        ``search_fn`` yields tuples with a scalar or an array for each bigint column in ``output_cols``.
        """
        coder, width = self.coder, self.width
        n_anchor_blocks = 1 + self.n_anchors * width // ANCHOR_BLOCK_COMPONENTS
        tasks_per_anchor_block = task_count(self.rows.sparkSession) // n_anchor_blocks
        n_row_blocks = max(
            1 + self.n_rows * width // ROW_BLOCK_COMPONENTS, tasks_per_anchor_block
        )

        def replicate_to_cells(
            df: DataFrame, n_blocks: int, n_other_blocks: int, cell_expr: str
        ) -> DataFrame:
            block_exprs = (
                f"pmod(xxhash64(vec_id), {n_blocks}) AS own",
                f"explode(sequence(0L, {n_other_blocks - 1})) AS other",
            )
            replicated_df = df.selectExpr("*", *block_exprs).selectExpr(
                *df.columns, f"{cell_expr} AS cell"
            )
            return replicated_df.repartition(n_blocks * n_other_blocks, "cell")

        def search_cell(rows: pa.Table, anchor_rows: pa.Table) -> pa.Table:
            output_chunks = [np.zeros((len(output_cols), 0), np.int64)]
            if len(rows) and len(anchor_rows):
                rows = rows.sort_by("vec_id")
                block = VectorBlock(rows, coder, width)
                unique_labels = rows["label"].unique()
                row_labels, anchor_labels = (
                    pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
                    for table in (rows, anchor_rows)
                )
                queries = vectors.to_padded_matrix(anchor_rows["components"], width)
                for anchor, query, label in zip(
                    anchor_rows.drop_columns("components").to_pylist(),
                    queries,
                    anchor_labels,
                ):
                    results = search_fn(
                        block, anchor | {"components": query}, row_labels == label
                    )
                    output_chunks += [
                        np.stack(np.broadcast_arrays(*columns)) for columns in results
                    ]
            return pa.table(
                list(np.concatenate(output_chunks, axis=1)), list(output_cols)
            )

        grouped_rows = replicate_to_cells(
            self.rows, n_row_blocks, n_anchor_blocks, f"other * {n_row_blocks} + own"
        ).groupBy("cell")
        grouped_anchors = replicate_to_cells(
            anchors, n_anchor_blocks, n_row_blocks, f"own * {n_row_blocks} + other"
        ).groupBy("cell")
        return grouped_rows.cogroup(grouped_anchors).applyInArrow(
            search_cell, ", ".join(f"{name} bigint" for name in output_cols)
        )


class VectorBlock:
    """A block of `QuantizedTable` rows, sorted by id."""

    def __init__(self, rows: pa.Table, coder: SignQuantizer, width: int) -> None:
        n_words = width // vectors.WORD_BITS
        signs = vectors.to_padded_matrix(rows["signs"], coder.levels * n_words).view(
            np.uint64
        )
        self.ids = rows["vec_id"].to_numpy()
        self._coder = coder
        self._components = vectors.to_padded_matrix(rows["components"], width)
        self._largest = int(np.abs(self._components).max())
        self._codes = Codes(
            np.ascontiguousarray(signs.T).reshape(coder.levels, n_words, -1),
            np.ascontiguousarray(
                vectors.to_padded_matrix(rows["alignments"], coder.levels).T
            ),
            rows["residuals"].to_numpy(),
        )

    def search(self, query: np.ndarray, is_eligible: np.ndarray) -> AnchorSearch:
        """Estimate the scores of the eligible rows from their codes."""
        eligible_indices = np.flatnonzero(is_eligible)
        dtype = vectors.select_int_dtype(
            len(query) * self._largest * int(np.abs(query).max())
        )

        def score(indices: np.ndarray) -> np.ndarray:
            exact_scores = self._components[eligible_indices[indices]].astype(
                dtype
            ) @ query.astype(dtype)
            return (
                exact_scores.clip(-BIGINT_MAX, BIGINT_MAX)
                if dtype is object
                else exact_scores
            )

        return AnchorSearch(
            self.ids[eligible_indices],
            *self._coder.estimate(query, self._codes.take(eligible_indices)),
            score,
        )


class AnchorSearch:
    """Search state for one anchor: score bounds for every candidate row, and a cache of lazily computed exact scores."""

    def __init__(
        self,
        ids: np.ndarray,
        estimates: np.ndarray,
        error_bounds: np.ndarray,
        score: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        self._ids = ids
        self._estimates = estimates
        self._score = score
        self._lows = np.minimum(estimates - error_bounds, BIGINT_MAX)
        self._highs = np.maximum(estimates + error_bounds, -BIGINT_MAX)
        self._scores = np.zeros(len(ids), np.int64)
        self.is_scored = np.zeros(len(ids), bool)

    def best(
        self, limit: int, min_score: int, max_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``limit`` rows scoring from ``min_score`` to ``max_score`` inclusive.

        A few rows with the best estimates are scored first. If enough of them are in range, their scores raise the
        minimum, and candidates whose upper bound falls below it are pruned.
        """
        candidates = np.flatnonzero(
            (self._highs >= min_score) & (self._lows <= max_score)
        )
        if len(candidates) > (n_probes := _PROBES_PER_RESULT * limit):
            estimates = self._estimates[candidates]
            score_gaps = np.abs(estimates - min(max_score, estimates.max()))
            _, scores = self._within(
                candidates[np.argpartition(score_gaps, n_probes)[:n_probes]],
                min_score,
                max_score,
            )
            if len(scores) >= limit:
                min_score = np.sort(scores)[-limit]
                candidates = candidates[self._highs[candidates] >= min_score]
        matches, scores = self._within(candidates, min_score, max_score)
        top_indices = np.argsort(-scores, kind="stable")[:limit]
        return self._ids[matches[top_indices]], scores[top_indices]

    def _within(
        self, indices: np.ndarray, min_score: int, max_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        unscored = indices[~self.is_scored[indices]]
        self._scores[unscored], self.is_scored[unscored] = self._score(unscored), True
        scores = self._scores[indices]
        in_range = (scores >= min_score) & (scores <= max_score)
        return indices[in_range], scores[in_range]
