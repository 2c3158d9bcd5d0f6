"""Deduplicate, join and merge rows by key.

Keys and sort orders are SQL expressions. All key comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tickerfold.functions.literals import is_in_null_safe
from tickerfold.session import planned_bytes, task_count

LARGE_TABLE_BYTES = 1 << 30
SMALL_BATCH_ROWS = 1_000_000
MAX_PUSHDOWN_SYMBOLS = 1000

# Compressed input size per `cluster` task. Rows take about 20 times as much memory during the sort.
MAX_SINGLE_TASK_BYTES = 8 << 20
_MAX_TASKS = 100_000

# A key counts as hot at about 5,000 rows. No key outside the top 1,000 can hold more than 0.1% of the rows.
_SAMPLED_SHARE = 0.002
_SAMPLED_COPIES = 10
_HOT_KEYS = 1000


def over_clause(
    keys: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause."""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(keys)} {order_clause} {frame})"


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy`` and ``agg`` using SQL expression strings."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a ``row_number`` filter both before and after the shuffle for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Each map task emits at most ``limit`` rows, even for a hot key.
    """
    return rows.selectExpr(
        "*", f"row_number() {over_clause(keys, order_by)} AS {rank_col}"
    ).filter(f"{rank_col} <= {limit}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Unlike ``dropDuplicates``, the result does not depend on partitioning."""
    return top_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def match(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``other`` to ``rows`` on null-safe keys, keeping the key columns of ``rows``.

    Also use this join when ``rows`` may be skewed. Adaptive query execution splits a skewed partition only if both
    sides come directly from a shuffle. A plain equi-join reuses the partitioning of an aggregate or window on the
    same keys and so cannot be split; a null-safe join does not reuse it.
    """
    aliases = [f"_key{i}" for i in range(len(keys))]
    value_cols = [
        name
        for name in other.columns
        if name not in keys and how not in ("left_anti", "left_semi")
    ]
    right = other.selectExpr(
        *(f"{key} AS {alias}" for key, alias in zip(keys, aliases)), *value_cols
    )
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in zip(keys, aliases)
    )
    return rows.join(right, expr(join_condition), how).drop(*aliases)


def cluster(
    rows: DataFrame, partition_by: Sequence[str], range_by: Sequence[str]
) -> DataFrame:
    """Repartition ``rows`` to co-locate each ``partition_by`` group, splitting large ones into ``range_by`` ranges.

    A window whose keys include both needs no further shuffle, nor does a write partitioned by group. The partition
    count scales with input size to keep sorts in memory. Without a usable size estimate, Spark chooses the count.
    """
    n_partitions = 1 + planned_bytes(rows) // MAX_SINGLE_TASK_BYTES
    if n_partitions == 1:
        return rows.repartition(*map(expr, partition_by))
    count_args = (
        [max(n_partitions, task_count(rows.sparkSession))]
        if n_partitions <= _MAX_TASKS
        else []
    )
    return rows.repartitionByRange(*count_args, *map(expr, [*partition_by, *range_by]))


def prune_to_batch_symbols(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``stored`` to the symbols in ``batch`` if there are few enough to push down; otherwise return it as is."""
    symbols = [
        symbol
        for (symbol,) in batch.select("symbol")
        .distinct()
        .take(MAX_PUSHDOWN_SYMBOLS + 1)
    ]
    return (
        stored.filter(is_in_null_safe("symbol", symbols))
        if len(symbols) <= MAX_PUSHDOWN_SYMBOLS
        else stored
    )


def prune_to_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune ``stored`` before a join with ``batch``, keeping at least the rows whose key is in the batch.

    This avoids shuffling an entire large table to join a small batch. The batch is counted first and, if small, its
    keys are broadcast to filter the stored rows during the scan. If it also has few distinct symbols, they are
    pushed down as a predicate so that Parquet can skip non-matching pages.
    """
    if planned_bytes(stored) <= LARGE_TABLE_BYTES or batch.count() > SMALL_BATCH_ROWS:
        return stored
    if "symbol" in keys:
        stored = prune_to_batch_symbols(stored, batch)
    return match(stored, broadcast(batch), keys, "left_semi")


def get_new_rows(
    batch: DataFrame,
    stored: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first row for each key in ``batch`` that is not yet stored. Only the keys of ``stored`` are read.

    If ``partition_by`` is given, deduplication and `cluster` share one shuffle. In that case ``partition_by`` must be
    derivable from the keys, and ``order_by`` must contain plain column names, which sort ascending.
    """
    if partition_by:
        key_hash = f"xxhash64({', '.join(keys)})"
        clustered = cluster(
            get_insert_candidates(batch, stored, keys, order_by),
            partition_by,
            [keys[0], key_hash],
        )
        return first_per_key(clustered, [*partition_by, *keys, key_hash], order_by)
    deduped = first_per_key(batch, keys, order_by)
    return (
        deduped
        if stored is None
        else match(deduped, prune_to_batch_keys(stored, batch, keys), keys, "left_anti")
    )


def get_insert_candidates(
    batch: DataFrame,
    stored: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Prefilter ``batch`` for `get_new_rows` by dropping stored keys and most duplicates of hot keys.

    Hot keys are detected by sampling. A duplicate is dropped only if its ``order_by`` columns sort after a sampled
    row with the same key, so the first row per key is kept regardless of the sample.
    """
    rows = batch
    if planned_bytes(batch) > MAX_SINGLE_TASK_BYTES:
        key, sort_key = (f"struct({', '.join(cols)})" for cols in (keys, order_by))
        sample = batch.sample(_SAMPLED_SHARE, seed=0)
        key_counts = aggregate(
            sample,
            [f"{key} AS _key"],
            f"min({sort_key}) AS _place",
            "count(*) AS _copies",
        )
        hot_keys = (
            key_counts.filter(f"_copies >= {_SAMPLED_COPIES}")
            .orderBy(desc("_copies"))
            .limit(_HOT_KEYS)
        )
        rows = batch.join(
            broadcast(hot_keys),
            expr(f"{key} = _key AND {sort_key} > _place"),
            "left_anti",
        )
    return (
        rows
        if stored is None
        else match(rows, prune_to_batch_keys(stored, batch, keys), keys, "left_anti")
    )


def with_upsert_actions(
    rows: DataFrame, upserted: DataFrame, keys: Sequence[str], update_label: str
) -> DataFrame:
    """Add the upsert ``action`` for each row: kept, inserted, or the value of ``update_label``.

    ``upserted`` holds the upsert's changes. Its ``stored`` column is null unless an existing row matched.
    """
    actions = upserted.selectExpr(
        *keys, f"IF(stored IS NULL, 'inserted', '{update_label}') AS action"
    )
    return match(rows, actions, keys).fillna({"action": "kept"})


def replace_groups(
    stored: DataFrame, groups: DataFrame, replacements: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace all ``stored`` rows in the given ``groups`` with ``replacements``. A group may end up empty."""
    return match(stored, groups, keys, "left_anti").unionByName(
        replacements, allowMissingColumns=True
    )
