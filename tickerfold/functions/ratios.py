"""The thirteen metrics derived from a financial statement and its valuation."""

from __future__ import annotations

from collections.abc import Iterable

# Candidate source columns for each formula input. The first non-null value is used.
INPUTS = {
    "sales": ("revenue", "totalrevenue", "sales"),
    "ebit": ("operatingincome", "ebit"),
    "ebitda": ("ebitda",),
    "interest": ("interestexpense",),
    "net_income": ("netincome",),
    "capex": ("capitalexpenditure",),
    "free_cash_flow": ("freecashflow",),
    "debt": ("totaldebt",),
    "equity": ("totalstockholdersequity",),
    "price": ("stockprice", "price"),
    "multiple": (
        "enterprisevaluemultiple",
        "enterprisevaluetoebitda",
        "enterprisevalueoverebitda",
    ),
}
INPUT_COLUMNS = frozenset(name for names in INPUTS.values() for name in names)

_ENTERPRISE_VALUE = "coalesce(ev.enterprisevalue, {ebitda} * {multiple})"
_DEBT = "coalesce(ev.addtotaldebt, {debt})"

# Each metric is either [value] or [numerator, denominator]. pe_ratio is price divided by total net income, as
# downstream consumers expect, rather than the conventional per-share ratio.
_METRICS = {
    "sales": ["{sales}"],
    "numberofshares": ["ev.numberofshares"],
    "dilutedsharesoutstanding": ["dcf.dilutedsharesoutstanding"],
    "ev_sales_ratio": [_ENTERPRISE_VALUE, "{sales}"],
    "ev_ebit_ratio": [_ENTERPRISE_VALUE, "{ebit}"],
    "ebitda_interestexpense_ratio": ["{ebitda}", "{interest}"],
    "ebit_interestexpense_ratio": ["{ebit}", "{interest}"],
    "ebitdalesscapex_interestexpense_ratio": ["{ebitda} - abs({capex})", "{interest}"],
    "totaldebt_ev_ratio": [_DEBT, _ENTERPRISE_VALUE],
    "debt_to_equity_ratio": [_DEBT, "{equity}"],
    "pe_ratio": ["{price}", "{net_income}"],
    "free_cash_flow": ["{free_cash_flow}"],
    "fcf_yield": ["{free_cash_flow}", "ev.marketcapitalization"],
}

DERIVED_METRICS = tuple(_METRICS)


def derived_metrics(available_columns: Iterable[str]) -> dict[str, str]:
    """Build the SQL expression for each derived metric from ``available_columns``.

    Input rows must also have ``date`` and the valuation structs ``ev`` and ``dcf``. A metric is null if ``date``
    is null, an input is missing or the denominator is zero. Results are not rounded.
    """
    available = set(available_columns)
    inputs = {
        input_name: f"coalesce({', '.join([*(name for name in candidates if name in available), 'double(NULL)'])})"
        for input_name, candidates in INPUTS.items()
    }
    formulas = {
        name: f"try_divide({', '.join(terms)})" if terms[1:] else terms[0]
        for name, terms in _METRICS.items()
    }
    return {
        name: f"IF(date IS NULL, NULL, {formula.format(**inputs)})"
        for name, formula in formulas.items()
    }
