"""Model a company's EV/sales multiple as a function of its margins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerfold.operators.keys import aggregate
from tickerfold.plans import history
from tickerfold.plans.valuation import with_market_values
from tickerfold.session import checkpoint

# Margins lie in [-1, 1], so a variance below the first tolerance is rounding noise. The margins are treated as
# collinear when the fraction of one's variance left unexplained by the other is below the second tolerance.
_VARIANCE_TOLERANCE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-12


def fit_sales_multiples(
    income: DataFrame, enterprise_values: DataFrame, min_rows: int = 10
) -> DataFrame:
    """Return each quarter's actual and fitted multiple of enterprise value to annualised revenue.

    The log multiple is regressed on gross and operating margin by ordinary least squares, per calendar year.
    """
    quarters = history.get_quarterly_rows(income).filter("revenue > 0")
    margins = quarters.selectExpr(
        "symbol",
        "date",
        "revenue",
        "try_divide(grossprofit, revenue) AS gross",
        "try_divide(operatingincome, revenue) AS operating",
    ).filter("abs(gross) <= 1 AND abs(operating) <= 1")
    samples = checkpoint(
        with_market_values(margins, enterprise_values, "enterprisevalue")
        .filter("ev.enterprisevalue > 0")
        .selectExpr(
            "* EXCEPT (ev, revenue)",
            "year(date) AS year",
            "ev.enterprisevalue / (4 * revenue) AS multiple",
        )
    )
    # Broadcast the coefficients, which have only one row per calendar year.
    coefs = broadcast(_fit_yearly_regressions(samples).filter(f"n >= {min_rows}"))
    fitted = "mean_log + gross_slope * (gross - mean_gross) + operating_slope * (operating - mean_operating)"
    return samples.join(coefs, "year").selectExpr(
        "symbol", "date", "multiple", f"exp({fitted}) AS fitted_multiple"
    )


def _fit_yearly_regressions(samples: DataFrame) -> DataFrame:
    """Solve each year's regression from its moments, which are aggregated in parallel.

    Operating margin is residualised against gross margin. A redundant margin gets a zero slope, so the fitted values
    remain correct even when the two are collinear.
    """
    moments = aggregate(
        samples.selectExpr("*", "ln(multiple) AS log"),
        ["year"],
        "count(*) AS n",
        *(f"avg({name}) AS mean_{name}" for name in ("gross", "operating", "log")),
        "var_pop(gross) AS var_gross",
        "var_pop(operating) AS var_operating",
        "covar_pop(gross, operating) AS cov_margins",
        "covar_pop(gross, log) AS cov_gross",
        "covar_pop(operating, log) AS cov_operating",
    )
    return (
        moments.selectExpr(
            "*",
            f"IF(var_gross > {_VARIANCE_TOLERANCE}D, 1 / var_gross, 0) AS per_gross",
        )
        .selectExpr(
            "*", "var_operating - cov_margins * cov_margins * per_gross AS var_rest"
        )
        .selectExpr(
            "*",
            f"""IF(var_rest > greatest({_VARIANCE_TOLERANCE}D, {_COLLINEARITY_TOLERANCE}D * var_operating),
            (cov_operating - cov_margins * cov_gross * per_gross) / var_rest, 0) AS operating_slope""",
        )
        .selectExpr(
            "*",
            "(cov_gross - cov_margins * operating_slope) * per_gross AS gross_slope",
        )
    )
