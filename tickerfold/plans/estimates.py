"""Consensus estimates: listings, revisions and earnings surprises."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerfold.functions.numbers import relative_change
from tickerfold.operators.keys import first_per_key, over_clause
from tickerfold.plans import history
from tickerfold.plans.history import REPORT_KEY


def listing(estimates: DataFrame) -> DataFrame:
    """Return each company's stored estimates, numbered by ``position`` in descending fiscal date order."""
    return history.deduplicate_keep_first(estimates).selectExpr(
        *REPORT_KEY,
        f"row_number() {over_clause(['symbol'], ['date DESC NULLS LAST'])} AS position",
        "period",
        "revenueavg",
        "epsavg",
        "numanalystsrevenue",
    )


def compute_revisions(estimates: DataFrame) -> DataFrame:
    """Compute the change in revenue consensus for each fiscal date, relative to its previous and first versions."""
    window = over_clause(REPORT_KEY, ["estimatedate"])
    revisions = _deduplicate_daily_estimates(estimates).selectExpr(
        "*",
        f"row_number() {window} AS revision_no",
        f"lag(revenueavg) {window} AS previous",
        f"first(revenueavg) {window} AS original",
    )
    return revisions.selectExpr(
        *REPORT_KEY,
        "estimatedate",
        "revision_no",
        "revenueavg",
        f"{relative_change('revenueavg', 'previous')} AS change",
        f"IF(revision_no > 1, {relative_change('revenueavg', 'original')}, NULL) AS drift",
        "try_divide(revenuehigh - revenuelow, abs(revenueavg)) AS spread",
    )


def compute_surprises(income: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compare each annual result with the latest consensus estimate made before its filing date."""
    actuals = history.dated(income.filter("period = 'FY'")).select(
        *REPORT_KEY, "fillingdate", "revenue", "eps"
    )
    estimate_cols = (
        "estimatedate",
        "revenuelow",
        "revenueavg",
        "revenuehigh",
        "epsavg",
    )
    joined = actuals.join(
        _deduplicate_daily_estimates(estimates).select(*REPORT_KEY, *estimate_cols),
        list(REPORT_KEY),
    )
    return first_per_key(
        joined.filter("estimatedate < fillingdate"), REPORT_KEY, ["estimatedate DESC"]
    ).selectExpr(
        *REPORT_KEY,
        "estimatedate",
        "revenue",
        "revenueavg",
        "eps",
        "epsavg",
        f"{relative_change('revenue', 'revenueavg')} AS revenue_surprise",
        f"{relative_change('eps', 'epsavg')} AS eps_surprise",
        """CASE WHEN revenue IS NULL OR revenuelow IS NULL OR revenuehigh IS NULL THEN NULL
        WHEN revenue > revenuehigh THEN 'above' WHEN revenue < revenuelow THEN 'below' ELSE 'within' END AS outcome""",
    )


def _deduplicate_daily_estimates(estimates: DataFrame) -> DataFrame:
    """Deduplicate by company, fiscal date and estimate date, limiting each fiscal date to one version per day."""
    dated_estimates = estimates.filter("date IS NOT NULL AND estimatedate IS NOT NULL")
    return history.deduplicate_keep_first(
        dated_estimates, [*REPORT_KEY, "estimatedate"]
    )
