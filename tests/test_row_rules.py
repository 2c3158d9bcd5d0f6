"""Tests for row-level expressions against hand-computed expected values."""

from datetime import date, datetime, timezone

import pytest

from tests.support.frames import evaluate
from tickerfold.functions import formatting, numbers, parsing, periods
from tickerfold.functions.literals import literal

NAN, INF = float("nan"), float("inf")


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def check(spark, expression, input_type, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, input_type, expected)))
        == expected
    )


def test_number_parsing_accepts_only_finite_decimals(spark):
    valid = {"12": 12.0, "-1.5": -1.5, "+.5": 0.5, "3.": 3.0, "1E3": 1000.0}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "N/A",
        "1,200",
        "1d",
        "0x10",
        " 1",
        "1\n",
        "١",
        None,
    ]
    check(
        spark,
        numbers.finite(parsing.parse_number("x")),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_whole_number_rejects_fractional_and_out_of_range_values(spark):
    expected = {
        2024.0: 2024,
        -(2.0**31): -(2**31),
        2.0**31: None,
        2.5: None,
        NAN: None,
        INF: None,
    }
    check(spark, parsing.whole_number("x"), "double", expected)


def test_parse_date_ignores_time_and_utc_offset(spark):
    valid = [
        "2024-03-01",
        "2024-03-01 06:01:36",
        "2024-03-01T23:30:00-05:00",
        "2024-03-01x",
        "03/01/2024",
    ]
    invalid = [
        "2024-02-30",
        "02/30/2024",
        "2024-3-1",
        "2024",
        "3/1/2024",
        "03/01/2024 9:00",
        "0000-01-01",
        "",
        None,
    ]
    check(
        spark,
        parsing.parse_date("x"),
        "string",
        dict.fromkeys(valid, date(2024, 3, 1)) | dict.fromkeys(invalid),
    )


def test_timestamps_default_to_utc(spark):
    valid = {
        "2024-03-01": utc(2024, 3, 1),
        "2024-03-01 06:01": utc(2024, 3, 1, 6, 1),
        "2024-03-01T06:01:36.250Z": utc(2024, 3, 1, 6, 1, 36, 250_000),
        "2024-03-01T23:30:00-05:00": utc(2024, 3, 2, 4, 30),
        "2024-03-01T01:30:00+0130": utc(2024, 3, 1),
    }
    invalid = [
        "03/01/2024",
        "2024-02-30",
        "2024-03-01T25:00:00",
        "2024-03-01 noon",
        "2024-03-01 06:01:36 CET",
        "",
        None,
    ]
    check(spark, parsing.parse_timestamp("x"), "string", valid | dict.fromkeys(invalid))


def test_names_are_normalized_to_lowercase_with_underscores(spark):
    expected = {
        "Net Income": "net_income",
        "net-debt": "net_debt",
        "fiscalYear": "fiscalyear",
        "É": "é",
    }
    check(spark, parsing.normalize_name("x"), "string", expected)


def test_fiscal_quarter_extracts_first_digit_after_q(spark):
    invalid = dict.fromkeys(["Q", "q1", "FY", "quarter", "Q-1", "Q 1", "Q٣", None])
    check(
        spark,
        periods.fiscal_quarter("x"),
        "string",
        {"Q1": 1, "Q10": 1, "Q7": 7, "Q0": 0} | invalid,
    )


def test_day_and_hour_truncation_uses_utc(spark):
    end_of_day = utc(2024, 3, 1, 23, 59, 59)
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 500_000)
    check(
        spark,
        periods.utc_day("x"),
        "timestamp",
        {end_of_day: date(2024, 3, 1), before_epoch: date(1969, 12, 31)},
    )
    check(
        spark,
        periods.utc_hour("x"),
        "timestamp",
        {end_of_day: utc(2024, 3, 1, 23), before_epoch: utc(1969, 12, 31, 23)},
    )


def test_equal_price_is_bullish_and_missing_price_is_not(spark):
    expected = {110.0: 1, 100.0: 1, 90.0: 0, None: 0, NAN: 0}
    check(spark, numbers.bullish(numbers.finite("x"), "100"), "double", expected)


@pytest.mark.parametrize(
    ("render", "expected"),
    [
        (
            formatting.price_text,
            {
                2.675: "$2.68",
                -0.0: "$0.00",
                -0.001: "$-0.00",
                12345.0: "$12345.00",
                None: "N/A",
            },
        ),
        (
            formatting.millions_text,
            {
                1.5e9: "$1500.0M",
                -250_000.0: "$-0.3M",
                -1.0: "$-0.0M",
                0.0: "N/A",
                None: "N/A",
            },
        ),
        (
            formatting.percent_text,
            {0.35: "35.0%", 0.0025: "0.3%", -0.0004: "-0.0%", 0.0: "N/A", None: "N/A"},
        ),
    ],
)
def test_report_number_formatting(spark, render, expected):
    check(spark, render("x"), "double", expected)


def test_sql_literals_round_trip_special_characters(spark):
    text = 'it\'s a \\ "name" ${spark.master} \n é \\u0041 -- /* */'
    assert spark.sql(
        f"SELECT {literal(text)}, {literal(7)}, {literal(None)}"
    ).first() == (text, 7, None)
