"""Skew-tolerant ordered windows over groups of any size.

A plain window sorts each group in a single task, and one company can account for a third of a feed. Here rows are
range-partitioned by ``(keys, order_by)`` into slices of similar size, so a skewed group spans as many tasks as needed.
Windows are evaluated within each slice, then adjusted with values carried over from the group's other slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from tickerfold.operators.keys import aggregate, match, over_clause
from tickerfold.session import checkpoint

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key, with a fixed order within each group."""

    sliced: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Range-partition and sort ``rows``. Boundaries are sampled, so a checkpoint keeps them stable."""
        ordered = rows.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        numbered = ordered.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
        return cls(checkpoint(numbered), keys)

    @property
    def rows(self) -> DataFrame:
        """The rows, with all columns added so far."""
        return self.sliced.drop("_slice", "_row")

    def with_totals(
        self, amount: str, running_col: str, total_col: str
    ) -> OrderedGroups:
        """Add the running total (including the current row) and group total of ``amount``, which must be non-null."""
        preceding_sum = (
            f"sum(_summary) {over_clause(self.keys, ['_slice'], _PRECEDING_FRAME)}"
        )
        return self._extend(
            f"sum({amount})",
            f"struct({preceding_sum} AS earlier, sum(_summary) {over_clause(self.keys)} AS overall)",
            f"sum({amount}) {self._inside_slice(_CUMULATIVE_FRAME)} + coalesce(_carry.earlier, 0) AS {running_col}",
            f"coalesce(_carry.overall, sum({amount}) {self._inside_slice(_UNBOUNDED_FRAME)}) AS {total_col}",
        )

    def with_previous(self, *cols: str) -> OrderedGroups:
        """Add ``previous``, a struct of ``cols`` from the preceding row. It is null for the first row of a group."""
        struct_expr = f"struct({', '.join(cols)})"
        return self._extend(
            f"max_by({struct_expr}, _row)",
            f"lag(_summary) {over_clause(self.keys, ['_slice'])}",
            f"coalesce(lag({struct_expr}) {self._inside_slice()}, _carry) AS previous",
        )

    def _inside_slice(self, frame: str = "") -> str:
        return over_clause([*self.keys, "_slice"], ["_row"], frame)

    def _extend(
        self, summary_expr: str, carry_expr: str, *column_exprs: str
    ) -> OrderedGroups:
        """Add columns that may reference ``_carry``, which is computed from one ``_summary`` per group and slice.

        Only groups that span multiple slices need a carry, and only the first and last group of a slice can do so.
        At most two rows per slice are therefore broadcast, regardless of data size.
        """
        slice_keys = [*self.keys, "_slice"]
        carries = (
            aggregate(self.sliced, slice_keys, f"{summary_expr} AS _summary")
            .selectExpr(
                *slice_keys,
                f"{carry_expr} AS _carry",
                f"count(*) {over_clause(self.keys)} AS _slices",
            )
            .filter("_slices > 1")
            .drop("_slices")
        )
        joined = match(self.sliced, broadcast(carries), slice_keys)
        return replace(
            self, sliced=joined.selectExpr("*", *column_exprs).drop("_carry")
        )


def with_position(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    return (
        OrderedGroups.of(rows, keys, order_by)
        .with_totals("1", "position", "group_size")
        .rows
    )


def median_expr(value_col: str) -> str:
    """Return a SQL aggregate for the exact median of ``value_col``. Rows must be ranked by it using `with_position`."""
    return f"avg({value_col}) FILTER (WHERE 2 * position BETWEEN group_size AND group_size + 2)"


def with_rank_counts(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``group_size`` and the counts of group rows with a lower (``n_smaller``) or higher (``n_greater``) value.

    Equal values are aggregated before sorting, so a frequent value does not cause skew.
    """
    counts = aggregate(rows, [*keys, value_col], "count(*) AS n_equal")
    totals = (
        OrderedGroups.of(counts, keys, [value_col])
        .with_totals("n_equal", "n_up_to", "group_size")
        .rows
    )
    ranks = totals.selectExpr(
        *keys,
        value_col,
        "n_up_to - n_equal AS n_smaller",
        "group_size - n_up_to AS n_greater",
        "group_size",
    )
    return match(rows, ranks, [*keys, value_col], "inner")
