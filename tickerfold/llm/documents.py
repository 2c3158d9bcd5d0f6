"""Shared column expressions for document tables, and helpers for joining annotations back to documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_replace,
    struct,
    xxhash64,
)

from tickerfold.operators.keys import top_per_key
from tickerfold.session import materialize

BROADCAST_ROWS = 500_000

ColumnDeriver = Callable[[Column], Mapping[str, Column]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. The regex skips single spaces, which are the common case."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def row_key(*extra_cols: str) -> Column:
    """Build a key from ``doc_id`` and a content hash, to distinguish rows with null or duplicate ids."""
    return struct(
        col("doc_id"), xxhash64(text_or_empty(), *extra_cols).alias("content")
    )


def with_derived_columns(
    docs: DataFrame, value: Column, derive_columns: ColumnDeriver
) -> DataFrame:
    """Add the columns that ``derive_columns`` builds from ``value``, evaluating ``value`` only once."""
    temp_col = _temp_column_name(docs)
    return (
        docs.withColumn(temp_col, value)
        .withColumns(dict(derive_columns(col(temp_col))))
        .drop(temp_col)
    )


def join_annotations(
    docs: DataFrame,
    join_key: Column,
    annotations_df: DataFrame,
    derive_columns: ColumnDeriver,
) -> DataFrame:
    """Left join ``annotations_df`` on ``join_key`` = ``row_key`` and add the columns built by ``derive_columns``.

    ``annotations_df`` must have at most one row per key. ``derive_columns`` receives that row as a struct, or null if
    there is no match. The key is computed before the join, so texts are shuffled only if they are used downstream.
    """
    temp_col = _temp_column_name(docs)
    keyed_df = docs.withColumn(f"{temp_col}key", join_key)
    lookup_df = _broadcast_if_small(annotations_df).select(struct("*").alias(temp_col))
    joined_df = keyed_df.join(
        lookup_df, col(f"{temp_col}key") == col(temp_col)["row_key"], "left"
    )
    return joined_df.withColumns(dict(derive_columns(col(temp_col)))).drop(
        temp_col, f"{temp_col}key"
    )


def join_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Inner join the narrow ``keys_df`` to ``docs`` on ``row_key``, adding the ``text`` of every matching row."""
    return docs.select(row_key().alias("row_key"), "text").join(
        _broadcast_if_small(keys_df), "row_key"
    )


def filter_deduplicated(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Drop the documents that ``dedup_results`` marks as not ``kept``, and keep one row per id and text."""
    temp_col = _temp_column_name(docs)
    # Identical key types on both sides let the deduplication and the join share one shuffle of the texts.
    keyed_df = docs.withColumn(
        temp_col, row_key().cast(dedup_results.schema["row_key"].dataType)
    )
    unique_df = top_per_key(
        keyed_df, [temp_col], ["doc_id"], 1, f"{temp_col}rank"
    ).drop(f"{temp_col}rank")
    dropped_keys = dedup_results.filter("NOT kept").select("row_key")
    return unique_df.join(
        dropped_keys, unique_df[temp_col] == dropped_keys["row_key"], "left_anti"
    ).drop(temp_col)


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow ``df`` and broadcast it if within `BROADCAST_ROWS`, counting array elements as extra rows."""
    df = materialize(df)
    size_exprs = [
        "1",
        *(f"size({name})" for name, dtype in df.dtypes if dtype.startswith("array")),
    ]
    (n_rows,) = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()
    return broadcast(df) if n_rows <= BROADCAST_ROWS else df


def _temp_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
