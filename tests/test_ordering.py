"""Tests that sliced windows match native window functions, even when a skewed group spans many slices."""

import random
import statistics
from collections import Counter, defaultdict

import pytest

from tests.support.frames import CLUSTER_LIKE_CONF, create_df, collect_tuples
from tickerfold.operators.ordering import (
    OrderedGroups,
    median_expr,
    with_position,
    with_rank_counts,
)
from tickerfold.session import settings

_RNG = random.Random(2)
ROWS = [
    (
        n,
        _RNG.choice(["hot"] * 12 + [None] * 6 + ["a", "b", f"lone {n}"]),
        float(_RNG.choice([1, 1, 1, n % 17])),
    )
    for n in range(900)
]


@pytest.fixture
def rows(spark):
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "12"}):
        yield create_df(spark, "n int, k string, v double", *ROWS).repartition(3)


def test_skewed_group_is_distributed_across_slices(rows):
    slice_sizes = Counter(
        collect_tuples(OrderedGroups.of(rows, ["k"], ["n"]).sliced, "_slice")
    )
    assert max(slice_sizes.values()) < len(ROWS) / 6


def test_lag_and_totals_match_native_window_functions(rows):
    sliced_df = (
        OrderedGroups.of(rows, ["k"], ["v", "n"])
        .with_previous("n")
        .with_totals("v", "so_far", "in_all")
        .rows
    )
    over_clause = "OVER (PARTITION BY k ORDER BY v, n)"
    expected = collect_tuples(
        rows,
        "n",
        f"lag(n) {over_clause}",
        f"sum(v) {over_clause}",
        "sum(v) OVER (PARTITION BY k)",
    )
    assert sorted(
        collect_tuples(sliced_df, "n", "previous.n AS before", "so_far", "in_all")
    ) == sorted(expected)


def test_medians_are_exact(rows):
    values_by_key = defaultdict(list)
    for n, key, _ in ROWS:
        values_by_key[key].append(n * n)
    squares_df = with_position(rows.selectExpr("k", "n * n AS v"), ["k"], ["v"])
    squares_df.createOrReplaceTempView("squares")
    medians_df = rows.sparkSession.sql(
        f"SELECT k, {median_expr('v')} FROM squares GROUP BY k"
    )
    assert dict(collect_tuples(medians_df)) == {
        key: statistics.median(group) for key, group in values_by_key.items()
    }


def test_tied_values_have_same_rank(rows):
    expected = collect_tuples(
        rows,
        "n",
        *(
            f"rank() OVER (PARTITION BY k ORDER BY v {direction}) - 1"
            for direction in ("ASC", "DESC")
        ),
    )
    assert sorted(
        collect_tuples(
            with_rank_counts(rows, ["k"], "v"), "n", "n_smaller", "n_greater"
        )
    ) == sorted(expected)
