"""Nearest-date and as-of joins by company.

Both operators first reduce each company to one entry per day, so the number of days bounds every group and window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tickerfold.operators.keys import aggregate, cluster, match, union_all, over_clause


def join_nearest_in_year(
    rows: DataFrame, sort_by: Sequence[str] = (), **candidates: DataFrame
) -> DataFrame:
    """For each named candidate set, add a struct with the ``date`` and values of each row's best match, or null.

    Matches are prioritized by same day, then same month, then same year. Within a tier the nearest date is chosen,
    and ties go to the earlier one. A match may be later than the row or have null values, but is never in another
    year. Candidates must be unique by ``symbol`` and ``date``, giving at most 366 per company and year. All lookups
    share a join key, so ``rows`` is shuffled at most once. With ``sort_by``, that shuffle is a `cluster` by
    ``year(date)`` and symbol, and the output is sorted by those and then ``sort_by`` for a downstream window to reuse.
    """
    joined = (
        _collect_yearly_candidates(rows, candidates, sort_by)
        if sort_by
        else _join_yearly_candidates(rows, candidates)
    )
    sort_key_expr = """candidate -> struct(month(candidate.date) <> month(date) AS other_month,
        abs(datediff(candidate.date, date)) AS days_off, candidate AS picked)"""
    return joined.selectExpr(
        *rows.columns,
        *(
            f"array_min(transform({name}, {sort_key_expr})).picked AS {name}"
            for name in candidates
        ),
    )


def match_tier_expr(name: str) -> str:
    """Return a SQL expression that classifies a `join_nearest_in_year` match as exact, month, year or none."""
    return f"""CASE WHEN {name} IS NULL THEN 'none' WHEN {name}.date = date THEN 'exact'
        WHEN month({name}.date) = month(date) THEN 'month' ELSE 'year' END"""


def greatest_until(rows: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """Add the maximum of column ``name`` over the company's events on or before each row's ``day``."""
    return _as_of_join(rows, events, name, "max", "day")


def least_from(rows: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """Add the minimum of column ``name`` over the company's events on or after each row's ``day``."""
    return _as_of_join(rows, events, name, "min", "day DESC")


def _join_yearly_candidates(
    rows: DataFrame, candidates: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one array column per candidate set, holding the candidates for each row's company and year."""
    joined = rows.selectExpr("*", "year(date) AS _year")
    for name, df in candidates.items():
        by_year = aggregate(
            df,
            ["symbol", "year(date) AS _year"],
            f"collect_list({_candidate_struct_expr(df)}) AS {name}",
        )
        joined = joined.join(by_year, ["symbol", "_year"], "left")
    return joined


def _collect_yearly_candidates(
    rows: DataFrame, candidates: Mapping[str, DataFrame], sort_by: Sequence[str]
) -> DataFrame:
    """Add the yearly candidate arrays with a union and a window, since a join cannot use range partitioning."""
    candidate_dfs = (
        df.dropna(subset=["symbol", "date"]).selectExpr(
            "symbol", "date", f"{_candidate_struct_expr(df)} AS {name}"
        )
        for name, df in candidates.items()
    )
    clustered = cluster(
        union_all([rows.selectExpr("*", "true AS _is_row"), *candidate_dfs]),
        ["year(date)"],
        ["symbol"],
    )
    year_window = over_clause(
        ["year(date)", "symbol"],
        sort_by,
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    array_exprs = (
        f"collect_list({name}) {year_window} AS {name}" for name in candidates
    )
    return clustered.selectExpr(*rows.columns, "_is_row", *array_exprs).filter(
        "_is_row"
    )


def _candidate_struct_expr(df: DataFrame) -> str:
    return f"struct({', '.join(['date', *(field for field in df.columns if field not in ('symbol', 'date'))])})"


def _as_of_join(
    rows: DataFrame, events: DataFrame, name: str, agg_func: str, order_by: str
) -> DataFrame:
    """Compute a running aggregate once per distinct company and day, then equi-join it back to ``rows``."""
    keys = ["symbol", "day"]
    timeline = union_all([rows.select(*keys), events.select(*keys, name)]).filter(
        "day IS NOT NULL"
    )
    daily_values = aggregate(
        timeline, keys, f"{agg_func}({name}) AS {name}"
    ).selectExpr(
        *keys,
        f"{agg_func}({name}) {over_clause(['symbol'], [order_by], 'ROWS UNBOUNDED PRECEDING')} AS {name}",
    )
    return match(rows, daily_values, keys)
