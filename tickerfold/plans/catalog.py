"""Queries over financial facts: coverage summaries, filters and time series.

Each function accepts either the stored ``financial_metrics`` table or facts computed on the fly. In the latter case,
Spark prunes the parts of the upstream plan that the query does not need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerfold.datasets import NUMERIC_DATASETS
from tickerfold.functions import bags
from tickerfold.functions.literals import literal, literals
from tickerfold.operators.keys import aggregate, over_clause

PERIOD_FILTERS = {
    "quarter": "fiscalquarter IS NOT NULL",
    "annual": "period IN ('FY', 'annual')",
}

_YEAR = "coalesce(fiscalyear, year(date))"
_DATE_RANGE = ("min(date) AS first_date", "max(date) AS last_date")
_TYPE_RANK = f"array_position(array({literals(dataset.metric_type for dataset in NUMERIC_DATASETS)}), metric_type)"


def companies(facts: DataFrame) -> DataFrame:
    """Return the fact count, metric type count and date range for each company."""
    return aggregate(
        facts,
        ["symbol"],
        "count(*) AS n_facts",
        "int(count(DISTINCT metric_type)) AS n_metric_types",
        *_DATE_RANGE,
    )


def metrics(facts: DataFrame) -> DataFrame:
    """Return the fact count, company count and date range for each metric type and metric."""
    exploded = facts.selectExpr(
        "metric_type",
        "symbol",
        "date",
        "explode_outer(map_keys(metric_values)) AS metric",
    )
    return aggregate(
        exploded.filter("metric IS NOT NULL"),
        ["metric_type", "metric"],
        "count(*) AS n_facts",
        "count(DISTINCT symbol) AS n_symbols",
        *_DATE_RANGE,
    )


def get_latest_facts(facts: DataFrame, *cols: str) -> DataFrame:
    """Return the date and ``cols`` of the latest fact, plus the fact count, for each company and metric type.

    Wrapping the date in a struct makes nulls sort lowest instead of being ignored, so an undated fact is selected
    only when there is no dated one.
    """
    return aggregate(
        facts,
        ["symbol", "metric_type"],
        f"max_by(struct({', '.join(('date', *cols))}), struct(date)) AS latest",
        "count(*) AS n_facts",
    ).select("symbol", "metric_type", "latest.*", "n_facts")


def filter_by_period(
    facts: DataFrame,
    metric_type: str,
    year: int,
    quarter: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Filter facts by metric type and fiscal year, and optionally by ``quarter`` (such as ``Q2``) and ``symbol``."""
    filters = {
        "metric_type": metric_type,
        _YEAR: year,
        "period": quarter,
        "symbol": symbol,
    }
    conditions = [
        f"{name} = {literal(value)}"
        for name, value in filters.items()
        if value is not None
    ]
    return facts.filter(" AND ".join(conditions))


def time_series(
    facts: DataFrame,
    metric_names: Sequence[str],
    first_year: int,
    last_year: int,
    period: str = "quarter",
) -> DataFrame:
    """Return one row per company, date and period, with a column per requested metric, numbered by ``position``.

    ``period`` is ``quarter`` or ``annual``. A metric present in several types, such as net income, is taken from the
    first type with a value: income, balance, cash flow, and so on. Rows where all metrics are null are dropped.
    """
    if period not in PERIOD_FILTERS:
        raise ValueError(
            f"period must be one of {list(PERIOD_FILTERS)}, not {period!r}"
        )
    metric_cols = list(dict.fromkeys(name.lower() for name in metric_names))
    if not metric_cols or not all(name.isidentifier() for name in metric_cols):
        raise ValueError(f"Expected one or more metric names, not {list(metric_names)}")

    keys = ("symbol", "date", "period")
    in_range = f"date IS NOT NULL AND {_YEAR} BETWEEN {first_year:d} AND {last_year:d} AND {PERIOD_FILTERS[period]}"
    values = facts.filter(in_range).selectExpr(
        *keys,
        f"{_TYPE_RANK} AS _rank",
        *(
            f"{bags.get_map_value('metric_values', name)} AS {name}"
            for name in metric_cols
        ),
    )
    series = aggregate(
        values,
        keys,
        *(
            f"min_by({name}, _rank) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            for name in metric_cols
        ),
    )
    return series.dropna("all", subset=metric_cols).selectExpr(
        *keys,
        f"row_number() {over_clause(['symbol'], ['date', 'period'])} AS position",
        *metric_cols,
    )
