"""Tests for date lookups and derived metrics against hand-calculated values."""

from datetime import date

import pytest

from tests.support.frames import create_df, collect_tuples
from tickerfold.datasets import CASH_FLOW_MODELS, ENTERPRISE_VALUES
from tickerfold.operators.lookup import (
    greatest_until,
    least_from,
    join_nearest_in_year,
    match_tier_expr,
)
from tickerfold.plans.valuation import Valuations, compute_combined_ratios
from tickerfold.tables import to_ddl

DAY = date(2023, 12, 31)
BASE_ROW = {"ingest_seq": 1, "symbol": "A", "date": DAY}
STATEMENT = {
    "revenue": 1000,
    "operatingincome": 200,
    "ebitda": 300,
    "interestexpense": 50,
    "capitalexpenditure": -100,
    "totaldebt": 500,
    "totalstockholdersequity": 800,
    "netincome": 160,
    "price": 40,
    "freecashflow": 120,
    "enterprisevaluemultiple": 10,
}
MARKET_DATA = {
    "enterprisevalue": 4000,
    "addtotaldebt": 400,
    "numberofshares": 100,
    "marketcapitalization": 4000,
}
EXPECTED_WITH_VALUATION = {
    "sales": 1000,
    "numberofshares": 100,
    "dilutedsharesoutstanding": 110,
    "ev_sales_ratio": 4,
    "ev_ebit_ratio": 20,
    "ebitda_interestexpense_ratio": 6,
    "ebit_interestexpense_ratio": 4,
    "ebitdalesscapex_interestexpense_ratio": 4,
    "totaldebt_ev_ratio": 0.1,
    "debt_to_equity_ratio": 0.5,
    "pe_ratio": 0.25,
    "free_cash_flow": 120,
    "fcf_yield": 0.03,
}


def metrics(spark, statement, valued=True):
    schema = "ingest_seq bigint, symbol string, date date, " + to_ddl(
        dict.fromkeys(statement, "double")
    )
    valuations = Valuations(
        create_df(
            spark,
            to_ddl(ENTERPRISE_VALUES.table.columns),
            *[BASE_ROW | MARKET_DATA] * valued
        ),
        create_df(
            spark,
            to_ddl(CASH_FLOW_MODELS.table.columns),
            *[BASE_ROW | {"dilutedsharesoutstanding": 110}] * valued
        ),
    )
    row = compute_combined_ratios(
        {"income": create_df(spark, schema, BASE_ROW | statement)}, valuations
    ).first()
    return {
        name: value for name, value in row.asDict().items() if isinstance(value, float)
    }


def test_computes_all_derived_metrics(spark):
    assert metrics(spark, STATEMENT) == EXPECTED_WITH_VALUATION


def test_missing_valuation_falls_back_to_statement_multiple_and_debt(spark):
    missing_metrics = ("numberofshares", "dilutedsharesoutstanding", "fcf_yield")
    overrides = {
        "ev_sales_ratio": 3,
        "ev_ebit_ratio": 15,
        "totaldebt_ev_ratio": 1 / 6,
        "debt_to_equity_ratio": 0.625,
    }
    expected = {
        name: value
        for name, value in EXPECTED_WITH_VALUATION.items()
        if name not in missing_metrics
    } | overrides
    assert metrics(spark, STATEMENT, valued=False) == pytest.approx(expected)


def test_metrics_with_zero_denominator_are_omitted(spark):
    actual = metrics(spark, STATEMENT | {"interestexpense": 0})
    assert actual == {
        name: value
        for name, value in EXPECTED_WITH_VALUATION.items()
        if "interest" not in name
    }


@pytest.mark.parametrize("sales", ["totalrevenue", "sales"])
def test_null_inputs_use_fallback_columns(spark, sales):
    overrides = {
        "revenue": None,
        sales: 1000,
        "operatingincome": None,
        "ebit": 200,
        "capitalexpenditure": 100,
    }
    assert metrics(spark, STATEMENT | overrides) == EXPECTED_WITH_VALUATION


def test_lookup_prefers_exact_date_then_month_then_year(spark):
    values_by_date = {
        date(2023, 3, 31): 100,
        date(2023, 6, 10): 200,
        date(2023, 6, 20): 300,
        date(2023, 7, 1): 400,
    }
    values_by_date[date(2023, 9, 30)] = None
    expected = {
        date(2023, 3, 31): ("exact", 100),
        date(2023, 6, 30): ("month", 300),
        date(2023, 6, 15): ("month", 200),
        date(2023, 1, 15): ("year", 100),
        date(2023, 9, 30): ("exact", None),
        date(2024, 1, 1): ("none", None),
        None: ("none", None),
    }
    candidates_df = create_df(
        spark,
        "symbol string, date date, v int",
        *(("A", *entry) for entry in values_by_date.items())
    )
    df = create_df(spark, "symbol string, date date", *(("A", day) for day in expected))
    actual = collect_tuples(
        join_nearest_in_year(df, pick=candidates_df),
        "date",
        match_tier_expr("pick"),
        "pick.v",
    )
    assert (
        len(actual) == len(expected)
        and {day: tuple(rest) for day, *rest in actual} == expected
    )


def test_as_of_lookups_are_inclusive_and_partitioned_by_symbol(spark):
    events_df = create_df(
        spark,
        "symbol string, day date, v int",
        ("A", date(2023, 1, 2), 9),
        ("A", date(2023, 1, 4), 5),
    )
    lookup_keys = [("A", date(2023, 1, day)) for day in (1, 2, 4, 5)] + [
        ("A", None),
        ("B", date(2023, 1, 3)),
    ]
    df = create_df(
        spark,
        "n int, symbol string, day date",
        *((n, *row) for n, row in enumerate(lookup_keys))
    )

    def run_lookup(lookup_fn):
        return [
            value
            for _, value in sorted(
                collect_tuples(lookup_fn(df, events_df, "v"), "n", "v")
            )
        ]

    assert run_lookup(greatest_until) == [None, 9, 9, 9, None, None]
    assert run_lookup(least_from) == [5, 5, 5, None, None, None]
