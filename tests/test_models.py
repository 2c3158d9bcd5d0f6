"""Model tests covering holdout accuracy, target leakage and degenerate input."""

import math
import random
from datetime import date, datetime, timezone
from itertools import product

import pytest

from tests.support.awkward import QUARTER_ENDS
from tests.support.frames import create_df, collect_tuples
from tickerfold.datasets import (
    CASH_FLOW_MODELS,
    ENTERPRISE_VALUES,
    INCOME,
    NEWS,
    PRICE_TARGETS,
    RATIOS,
    TRANSCRIPTS,
)
from tickerfold.models import (
    bullishness,
    discount_rate,
    margin_clusters,
    news_categories,
    sales_multiple,
)
from tickerfold.models.revenue_forecast import backtest
from tickerfold.operators.conform import conform_to_schema
from tickerfold.tables import to_ddl

CUTOFF = date(2024, 7, 1)


def landed(spark, dataset, rows):
    numbered_rows = (
        {"ingest_seq": seq, "symbol": "A"} | row for seq, row in enumerate(rows)
    )
    return conform_to_schema(
        create_df(spark, to_ddl(dataset.table.columns), *numbered_rows), dataset
    )


def test_bullishness_model_trains_only_on_data_before_cutoff(spark):
    def make_target(year, analyst, price):
        published_at = datetime(year, 7, 1, tzinfo=timezone.utc)
        return {
            "published_date": published_at,
            "analyst_name": analyst,
            "price_target": price,
            "price_when_posted": 10,
        }

    def predict_probabilities(train_rows, holdout_price):
        holdout_rows = [
            make_target(2024, analyst, holdout_price)
            for analyst in ("Bear", "Unseen", "Bull")
        ]
        predictions_df = bullishness.predict(
            landed(spark, PRICE_TARGETS, holdout_rows + train_rows), CUTOFF
        )
        return [
            probability
            for _, probability in sorted(
                collect_tuples(predictions_df, "ingest_seq", "probability")
            )
        ]

    history = [make_target(2023, "Bull", 12), make_target(2023, "Bear", 8)] * 10
    bear, unseen, bull = baseline = predict_probabilities(history, 5)
    assert bear < unseen < bull
    assert predict_probabilities(history, 50) == pytest.approx(baseline)
    assert predict_probabilities([], 5) == [0.5] * 3
    assert all(
        0.5 < probability <= 1 for probability in predict_probabilities(history[:1], 5)
    )


def test_forecast_captures_trend_and_seasonality_despite_missing_quarter_and_unit_error(
    spark,
):
    revenues = [100 * 1.03**n * (1.5 if n % 4 == 0 else 1) for n in range(21)]
    rows = [
        {"date": day, "period": "Q1", "revenue": revenue}
        for day, revenue in zip(QUARTER_ENDS, revenues)
    ]
    rows[8]["revenue"] *= 1000
    rows[-1]["revenue"] = 1
    short_history = [row | {"symbol": "B"} for row in rows[:8]]

    (result,) = backtest(
        landed(spark, INCOME, rows[:5] + rows[6:] + short_history)
    ).collect()
    assert result[:4] == ("A", QUARTER_ENDS[-1], 1, revenues[-2])
    assert result.forecast_revenue == pytest.approx(revenues[-1])


def test_identical_points_share_cluster_in_small_dataset(spark):
    margins = {"A": 0.5, "B": 0.5, "C": -1, "OUT": 1.5}
    rows = [
        {"symbol": s, "date": CUTOFF}
        | dict.fromkeys(margin_clusters.MARGIN_FEATURES, m)
        for s, m in margins.items()
    ]
    clusters = dict(
        collect_tuples(
            margin_clusters.cluster(landed(spark, RATIOS, rows)), "symbol", "cluster"
        )
    )
    assert (
        set(clusters) == {"A", "B", "C"}
        and clusters["A"] == clusters["B"] != clusters["C"]
    )


def test_news_classifier_trains_only_on_releases_before_cutoff(spark):
    def predict_categories(*releases):
        rows = [
            dict(zip(("publisheddate", "title", "category"), row), url=str(n))
            for n, row in enumerate(releases)
        ]
        predictions_df = news_categories.predict(landed(spark, NEWS, rows), CUTOFF)
        return [
            category
            for _, category in sorted(
                collect_tuples(predictions_df, "ingest_seq", "predicted_category")
            )
        ]

    train_rows = [
        (date(2024, 6, 30), "Dividend raised", "payout"),
        (date(2024, 6, 30), "Lawsuit settled", "legal"),
    ]
    holdout_rows = [
        (CUTOFF, "A special DIVIDEND", "never learned"),
        (None, "New lawsuit", "payout"),
    ]
    assert predict_categories(*holdout_rows, *train_rows) == ["payout", "legal"]
    assert predict_categories((CUTOFF, None, None), train_rows[0]) == ["payout"]
    assert predict_categories(*holdout_rows) == [None, None]


def test_news_classifier_supports_high_cardinality_labels(spark):
    labels = ["".join(letters) for letters in product("abcdefghijk", repeat=3)]
    train_date = date(2024, 1, 1)
    rows = [
        {
            "publisheddate": train_date,
            "title": f"New {label}",
            "category": label,
            "url": label,
        }
        for label in labels
    ]
    rows += [{"title": f"New {label}", "url": label} for label in labels[::100]]
    predictions_df = news_categories.predict(landed(spark, NEWS, rows), CUTOFF)
    assert [
        category
        for _, category in sorted(
            collect_tuples(predictions_df, "ingest_seq", "predicted_category")
        )
    ] == labels[::100]


@pytest.mark.parametrize("rate", [0.020001, 0.1, 5000])
def test_implied_rate_is_bounded_only_by_growth_rate(spark, rate):
    company = {
        "longtermgrowthrate": 2,
        "price": 1,
        "dilutedsharesoutstanding": 100 / (rate - 0.02),
        "netdebt": 0,
    }
    rows = [
        company | {"year": str(2025 + n), "freecashflow": 100 * 1.02**n}
        for n in range(5)
    ]
    (result,) = discount_rate.solve_implied_rates(
        landed(spark, CASH_FLOW_MODELS, rows)
    ).collect()
    assert result.implied_rate == pytest.approx(rate, rel=1e-12)


@pytest.mark.parametrize(
    ("gross", "operating"), [(0.7, 0.3), (0, 0.3), (0.7, 0), (0, 0)]
)
def test_multiples_are_fitted_when_margins_are_collinear_or_constant(
    spark, gross, operating
):
    day, companies = date(2024, 3, 31), range(12)
    income_rows = [
        {"symbol": str(n), "date": day, "period": "Q1", "revenue": 30}
        | {"grossprofit": 1 + gross * n, "operatingincome": 1 + operating * n}
        for n in companies
    ]
    valuation_rows = [
        {
            "symbol": str(n),
            "date": day,
            "enterprisevalue": math.exp((gross + operating) * n),
        }
        for n in companies
    ]
    fitted_df = sales_multiple.fit_sales_multiples(
        landed(spark, INCOME, income_rows),
        landed(spark, ENTERPRISE_VALUES, valuation_rows),
    )
    assert [
        row.fitted_multiple / row.multiple for row in fitted_df.collect()
    ] == pytest.approx([1] * 12)
