"""Date boundary tests with hand-computed results: each window includes its last day and excludes the next."""

from datetime import date, datetime, time, timedelta, timezone

import pytest

from tests.support import awkward
from tests.support.frames import collect_tuples
from tickerfold.queries import analysts, quality, valuation

DAY = date(2024, 3, 31)


def day(offset):
    return DAY + timedelta(offset)


def instant(offset, time_of_day=time()):
    return datetime.combine(day(offset), time_of_day, timezone.utc)


def quarter(symbol, offset, **fields):
    return {"symbol": str(symbol), "date": day(offset), "period": "Q1"} | fields


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that runs a query on the given landing tables and returns sorted rows of selected columns."""

    def run_query(query, *columns, **tables):
        sequenced_tables = {
            name: [{"ingest_seq": n} | row for n, row in enumerate(rows)]
            for name, rows in tables.items()
        }
        awkward.write_tables(tmp_path, sequenced_tables)
        return sorted(collect_tuples(query(spark, str(tmp_path)), *columns), key=str)

    return run_query


def test_growth_rates_look_back_75_to_105_and_350_to_380_days(ask):
    gaps = (74, 75, 105, 106, 349, 350, 380, 381)
    rows = [
        quarter(gap, offset, revenue=revenue)
        for gap in gaps
        for offset, revenue in ((-gap, -4), (0, 2))
    ]
    actual = ask(
        valuation.growth_rates,
        "int(symbol)",
        "revenue_qoq",
        "revenue_yoy",
        income_statements=rows,
    )
    matched_rows = {row for row in actual if row[1:] != (None, None)}
    assert matched_rows == {
        (75, 1.5, None),
        (105, 1.5, None),
        (350, None, 1.5),
        (380, None, 1.5),
    }


def test_ttm_requires_four_quarters_spanning_255_to_295_days(ask):
    spans = (254, 255, 295, 296)
    rows = [
        quarter(span, -days_back, revenue=2**n)
        for span in spans
        for n, days_back in enumerate((span, 180, 90, 0))
    ]
    actual = ask(
        valuation.trailing_twelve_months,
        "symbol",
        "date",
        "ttm_revenue",
        income_statements=rows,
    )
    assert actual == [("255", DAY, 15), ("295", DAY, 15)]


def test_price_target_is_scored_365_to_455_days_after_publication(ask):
    horizons = [str(horizon) for horizon in (364, 365, 455, 456)]
    end_of_day = instant(0, time(23, 59))
    targets = [
        {
            "symbol": n,
            "analyst_name": n,
            "published_date": end_of_day,
            "adj_price_target": 10,
        }
        for n in horizons
    ]
    prices = [{"symbol": n, "date": day(int(n)), "stockprice": 8} for n in horizons]
    actual = ask(
        analysts.analyst_scorecard, price_targets=targets, enterprise_values=prices
    )
    assert [row[1:] for row in actual] == [
        (1, 0, None, None),
        (1, 1, 0.25, 0),
        (1, 1, 0.25, 0),
        (1, 0, None, None),
    ]


def test_earnings_call_window_covers_30_days_before_and_7_after(ask):
    timestamps = [
        ts
        for offset in (-31, -1, 7)
        for ts in (instant(offset, time.max), instant(offset + 1))
    ]
    targets = [
        {"symbol": "A", "published_date": ts, "adj_price_target": 2**n}
        for n, ts in enumerate(timestamps)
    ]
    call = {"data_source": "earning_call_transcript", "symbol": "A", "date": DAY}
    actual = ask(
        analysts.earnings_call_reaction, price_targets=targets, company_texts=[call]
    )
    assert actual == [("A", DAY, 2, 2, 3, 12, 4)]


def test_surprise_excludes_estimates_made_on_filing_date(ask):
    actuals = [
        quarter(symbol, 0, period="FY", fillingdate="2024-05-10 23:00:00", revenue=12)
        for symbol in "AB"
    ]
    cases = [
        ("A", "2024-05-08", 6),
        ("A", "05/09/2024", 8),
        ("A", "2024-05-10", 12),
        ("B", "2024-05-10", 12),
    ]
    estimates = [
        {"symbol": s, "date": DAY, "estimatedate": estimate_date, "revenueavg": revenue}
        for s, estimate_date, revenue in cases
    ]
    tables = {"income_statements": actuals, "analyst_estimates": estimates}
    assert ask(analysts.estimate_surprise, "symbol", "revenue_surprise", **tables) == [
        ("A", 0.5)
    ]


def test_strength_score_requires_strict_improvement_but_allows_equal_share_count(ask):
    def make_quarter_pair(gap, baseline, updates):
        return [quarter(gap, -gap, **baseline), quarter(gap, 0, **baseline | updates)]

    income = {
        "netincome": 2,
        "revenue": 10,
        "grossprofit": 5,
        "weightedaverageshsout": 7,
    }
    balance = {
        "totalassets": 20,
        "totalcurrentassets": 4,
        "totalcurrentliabilities": 0,
        "longtermdebt": 5,
    }
    changes = {
        "income_statements": (income, {"netincome": 3}),
        "balance_sheets": (balance, {"longtermdebt": 4}),
        "cash_flow_statements": ({"cashfromoperations": 3, "netincome": -1}, {}),
    }
    tables = {
        name: make_quarter_pair(380, *metrics) + make_quarter_pair(381, *metrics)
        for name, metrics in changes.items()
    }
    actual = {
        row[0]: row[2:]
        for row in ask(valuation.financial_strength_score, **tables)
        if row[1] == DAY
    }
    assert actual == {
        "380": (
            day(-380),
            True,
            True,
            False,
            True,
            None,
            False,
            False,
            True,
            True,
            5,
            8,
        ),
        "381": (None, True, True, False, *[None] * 6, 2, 3),
    }


def test_backtest_uses_only_filed_earnings_at_most_one_year_old(ask):
    # Symbol -> (days from last quarter end to quote, days from filing to quote, quarterly net income).
    companies = {
        "CHEAP": (90, 1, 9),
        "OLD": (365, 300, 1),
        "STALE": (366, 300, 5),
        "UNFILED": (90, 0, 5),
    }
    income = [
        quarter(
            symbol,
            -quarter_age - days_back,
            netincome=net_income,
            fillingdate=str(day(-filing_age - days_back)),
        )
        for symbol, (quarter_age, filing_age, net_income) in companies.items()
        for days_back in (0, 90, 180, 270)
    ]
    quotes = [(symbol, 0, 10) for symbol in companies] + [
        ("CHEAP", 1, 11),
        ("CHEAP", 91, 15),
        ("OLD", 92, 99),
    ]
    values = [
        {"symbol": s, "date": day(n), "stockprice": price, "marketcapitalization": 100}
        for s, n, price in quotes
    ]
    assert ask(
        valuation.earnings_yield_backtest,
        income_statements=income,
        enterprise_values=values,
    ) == [
        (date(2024, 1, 1), 1, 1, 0, None, None),
        (date(2024, 1, 1), 3, 1, 1, 0.5, 0.5),
        (date(2024, 4, 1), 1, 1, 0, None, None),
    ]


def test_detects_symbol_case_and_whitespace_variants_across_landing_tables(ask):
    texts, targets = (
        [{"symbol": symbol} for symbol in symbols]
        for symbols in (["a", "A", "A"], ["\tB\n", "B "])
    )
    columns = ("table_name", "standard", "n_standard_rows")
    actual = ask(
        quality.symbol_variants, *columns, company_texts=texts, price_targets=targets
    )
    assert actual == [
        ("company_texts", "A", 2),
        ("price_targets", "B", 0),
        ("price_targets", "B", 0),
    ]
