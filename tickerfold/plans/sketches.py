"""Approximate market-wide aggregates using mergeable sketches, in a single pass with fixed memory per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerfold.functions.literals import literals
from tickerfold.functions.periods import utc_day
from tickerfold.operators.keys import aggregate
from tickerfold.plans import history

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_LOG_BUCKETS = 14
# The frequent-items sketch overcounts by at most 3.5 / capacity of all rows. Allocating this many counters per
# company that could reach the minimum share keeps the error under a tenth of that share.
_COUNTERS_PER_ITEM = 40
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_coverage(target_log: DataFrame) -> DataFrame:
    """Estimate distinct companies, analysts and company-analyst pairs per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    sketch_keys = {
        "symbols": "symbol",
        "analysts": "analyst_name",
        "pairs": "symbol, analyst_name",
    }
    monthly_sketches = aggregate(
        target_log.filter(
            "symbol IS NOT NULL AND published_date IS NOT NULL AND analyst_name <> ''"
        ),
        [f"trunc({utc_day('published_date')}, 'month') AS month"],
        "count(*) AS n_rows",
        *(
            f"hll_sketch_agg(xxhash64({cols}), {_LOG_BUCKETS}) AS {name}"
            for name, cols in sketch_keys.items()
        ),
    )
    periods_expr = "explode(array(substring_index(string(month), '-', 2), substring_index(string(month), '-', 1), 'all'))"
    return aggregate(
        monthly_sketches.selectExpr("*", f"{periods_expr} AS span"),
        ["span"],
        "sum(n_rows) AS n_rows",
        *(
            f"hll_sketch_estimate(hll_union_agg({name})) AS n_{name}"
            for name in sketch_keys
        ),
    )


def find_frequent_symbols(target_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return symbols accounting for at least ``min_share`` of rows. May include some just below the threshold."""
    cutoff = 0.75 * min_share
    top_k_expr = f"approx_top_k(symbol, {int(1 / cutoff) + 1}, {int(_COUNTERS_PER_ITEM / min_share)}) AS top"
    return (
        target_log.filter("symbol IS NOT NULL")
        .selectExpr(top_k_expr, "count(*) AS total_rows")
        .selectExpr("inline(top) AS (symbol, estimated_rows)", "total_rows")
        .filter(f"estimated_rows >= {cutoff!r}D * total_rows")
    )


def estimate_yearly_quantiles(
    ratios: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of each metric across all companies, per calendar year."""
    values = history.unpivot_metrics(
        history.dated(ratios), ["year(date) AS year"], history.measures(ratios)
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = aggregate(
        values,
        ["year", "metric"],
        "count(*) AS n_values",
        f"percentile_approx(value, array({fractions}), {_QUANTILE_ACCURACY}) AS quantiles",
    )
    explode_expr = f"inline(arrays_zip(array({literals(percentiles)}), quantiles)) AS (percent, value)"
    return quantiles.selectExpr("*", explode_expr).select(
        "year", "metric", "percent", "n_values", "value"
    )
