"""Audit reports on how the loader handles landed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickerfold.functions.periods import utc_day
from tickerfold.operators.keys import aggregate, match, over_clause
from tickerfold.operators.ordering import OrderedGroups
from tickerfold.plans import history
from tickerfold.plans.history import REPORT_KEY
from tickerfold.tables import get_arrival_order_columns


def summarize_daily_loads(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count inserted, skipped and rejected rows per table and fetch date, along with the row count after each load.

    Rows are aggregated by key and day first, so each partition of both windows has at most one row per day.
    """
    keys = ("table_name", *REPORT_KEY)
    landed = history.union_with_label(
        tables, "table_name", *REPORT_KEY, f"{utc_day('fetched_at')} AS run_date"
    )
    daily_key_counts = aggregate(
        landed, [*keys, "run_date"], "count(*) AS n"
    ).selectExpr(
        "*",
        f"""CASE WHEN symbol IS NULL THEN 'rejected' WHEN run_date = min(run_date) {over_clause(keys)} THEN 'new'
        ELSE 'stored' END AS state""",
    )
    load_stats = aggregate(
        daily_key_counts,
        ["table_name", "run_date"],
        "sum(n) AS n_processed",
        "count_if(state = 'new') AS n_inserted",
        "sum(IF(state = 'new', n - 1, 0)) AS n_skipped_in_batch",
        "sum(IF(state = 'stored', n, 0)) AS n_skipped_stored",
        "sum(IF(state = 'rejected', n, 0)) AS n_rejected",
    )
    return load_stats.selectExpr(
        "*",
        f"sum(n_inserted) {over_clause(['table_name'], ['run_date'])} AS n_rows_after",
    )


def classify_skipped_rows(income: DataFrame) -> DataFrame:
    """Classify each landed income row that the loader skips as a duplicate, restatement or period collision."""
    measures = history.measures(income)
    deduped = history.deduplicate_keep_first(income).selectExpr(
        *REPORT_KEY, f"struct(ingest_seq, period, {', '.join(measures)}) AS kept"
    )
    n_changed_expr = " + ".join(f"int(NOT {name} <=> kept.{name})" for name in measures)
    return (
        match(income.filter("symbol IS NOT NULL"), deduped, REPORT_KEY, "inner")
        .filter("ingest_seq <> kept.ingest_seq")
        .selectExpr("*", f"{n_changed_expr} AS n_changed")
        .selectExpr(
            "ingest_seq",
            *REPORT_KEY,
            "kept.ingest_seq AS kept_seq",
            """CASE WHEN NOT period <=> kept.period THEN 'period_collision' WHEN n_changed > 0 THEN 'restatement'
            ELSE 'duplicate' END AS reason""",
            "n_changed",
            "kept.revenue AS kept_revenue",
            "revenue AS skipped_revenue",
        )
    )


def build_version_history(statements: DataFrame, *tracked_cols: str) -> DataFrame:
    """Build an SCD Type 2 history of each statement, with a version and validity range per ``tracked_cols`` change."""
    statement_key = (*REPORT_KEY, "period")
    order_by = ("fetched_at", *get_arrival_order_columns(statements.columns))
    snapshots = statements.filter("symbol IS NOT NULL AND date IS NOT NULL").select(
        *statement_key, *order_by, *tracked_cols
    )
    is_new_version = f"NOT previous <=> struct({', '.join(tracked_cols)})"
    versioned = (
        OrderedGroups.of(snapshots, statement_key, order_by)
        .with_previous(*tracked_cols)
        .with_totals(f"int({is_new_version})", "own_version", "n_versions")
        .rows
    )
    # The first row of a version is also emitted for the previous version, to set its valid_to.
    exploded = versioned.selectExpr(
        "*",
        f"explode(IF({is_new_version} AND own_version > 1, array(0, 1), array(0))) AS closes",
    )
    version_filter = "FILTER (WHERE closes = 0)"
    return aggregate(
        exploded,
        [*statement_key, "int(own_version - closes) AS version_no"],
        *(f"min({name}) {version_filter} AS {name}" for name in tracked_cols),
        f"min(fetched_at) {version_filter} AS valid_from",
        "min(fetched_at) FILTER (WHERE closes = 1) AS valid_to",
        f"count(*) {version_filter} AS n_rows",
    )


def compute_filing_lags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the days from period end to filing, and from filing to fetch, for every landed statement."""
    return history.union_with_label(
        tables,
        "table_name",
        "ingest_seq",
        *REPORT_KEY,
        "fillingdate",
        "accepteddate",
        "datediff(fillingdate, date) AS filing_lag_days",
        f"datediff({utc_day('fetched_at')}, fillingdate) AS arrival_lag_days",
    )
