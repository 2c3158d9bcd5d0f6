"""Common views of datasets that contain duplicates. Deduplication keeps the first row to arrive for each key.

The input can be either landed rows or a stored table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tickerfold.functions.literals import literal
from tickerfold.functions.periods import IS_QUARTER, utc_midnight
from tickerfold.operators.keys import first_per_key, union_all
from tickerfold.tables import get_arrival_order_columns

REPORT_KEY = ("symbol", "date")


def fetched_before(cutoff_date: date) -> str:
    """Return a SQL predicate for rows fetched before the start of ``cutoff_date`` in UTC."""
    return f"(fetched_at < {utc_midnight(cutoff_date)})"


def deduplicate_keep_first(
    df: DataFrame, key_columns: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Keep the first row to arrive for each key and drop null symbols, as the loader does."""
    return first_per_key(
        df.filter("symbol IS NOT NULL"),
        key_columns,
        get_arrival_order_columns(df.columns),
    )


def dated(df: DataFrame) -> DataFrame:
    """Drop null dates and deduplicate by company and date, regardless of period."""
    return deduplicate_keep_first(df.filter("date IS NOT NULL"))


def get_quarterly_rows(df: DataFrame) -> DataFrame:
    """Return one quarterly row per company and date.

    Annual rows are filtered out before deduplication so they cannot displace a Q4 row with the same date.
    """
    return dated(df.filter(IS_QUARTER))


def latest(df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest row by date for each company and ``group_columns``. Null dates sort last."""
    order_by = ["date DESC NULLS LAST", *get_arrival_order_columns(df.columns)]
    return first_per_key(
        df.filter("symbol IS NOT NULL"), ["symbol", *group_columns], order_by
    )


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str, *expressions: str
) -> DataFrame:
    """Select ``expressions`` from each DataFrame and union the results, with the source name in ``label_column``."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_column}", *expressions)
        for name, df in dfs_by_name.items()
    )


def unpivot_metrics(
    df: DataFrame, id_columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the ``metrics`` columns into ``metric`` and ``value``, dropping null values."""
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in metrics)
    return df.selectExpr(
        *id_columns, f"stack({len(metrics)}, {stack_args}) AS (metric, value)"
    ).filter("value IS NOT NULL")


def measures(df: DataFrame) -> list[str]:
    """Return the names of the double columns."""
    return [name for name, dtype in df.dtypes if dtype == "double"]
