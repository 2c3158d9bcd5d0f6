"""Incrementally maintained views of the price target feed.

Targets are deduplicated to their first arrival, with no time limit. Streaming ``dropDuplicates`` cannot guarantee
this, since it keeps an arbitrary row within a batch. Instead, each job records the targets it has seen in a narrow
table, then recomputes only the results affected by the batch from that table. Replaying a batch is idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tickerfold.datasets import PRICE_TARGETS
from tickerfold.operators.keys import match, prune_to_batch_keys, union_all
from tickerfold.plans.price_targets import DAY, WEEK, weekly_sentiment
from tickerfold.session import run_concurrently
from tickerfold.sources.store import Partitions, Store
from tickerfold.streaming.job import StreamJob
from tickerfold.tables import Table, columns

_TARGET_COLUMNS = columns(
    bigint="ingest_seq",
    string="symbol analyst_name",
    timestamp="published_date",
    double="price_target",
    int="bullish",
)
_SENTIMENT_TARGETS = Table(
    "seen/sentiment_targets",
    _TARGET_COLUMNS,
    PRICE_TARGETS.key,
    sort_by=("symbol",),
    day=DAY,
)
_MATCH_TARGETS = Table(
    "seen/match_targets",
    _TARGET_COLUMNS,
    PRICE_TARGETS.key,
    sort_by=("symbol",),
    day=DAY,
)
_NEWS_DAYS = Table(
    "seen/news_days",
    columns(string="symbol", date="news_date"),
    key=("symbol", "news_date"),
    sort_by=("symbol",),
    day="news_date",
)

WEEKLY_SENTIMENT = Table(
    "weekly_sentiment",
    columns(
        string="symbol",
        date="week_start",
        bigint="n_targets n_bullish",
        double="low_target high_target",
    ),
    key=("symbol", "week_start"),
    version="n_targets",
)
NEWS_MATCHES = Table(
    "news_target_matches",
    columns(
        bigint="ingest_seq",
        date="news_date",
        string="symbol",
        timestamp="published_date",
        double="price_target",
        int="lag_days",
    ),
    key=("ingest_seq", "news_date"),
    day="news_date",
)
TABLES = (
    WEEKLY_SENTIMENT,
    NEWS_MATCHES,
    _SENTIMENT_TARGETS,
    _MATCH_TARGETS,
    _NEWS_DAYS,
)


def build_weekly_sentiment_job(store: Store, targets_df: DataFrame) -> StreamJob:
    """Build a job that maintains `WEEKLY_SENTIMENT`. A late-arriving target updates the week it was published in."""

    def process_batch(batch_df: DataFrame) -> None:
        years = _get_year_partitions_in_range(batch_df, DAY, 6)
        store.append_new(_SENTIMENT_TARGETS, batch_df)
        affected_keys_df = batch_df.selectExpr(
            "symbol", f"{WEEK} AS week_start"
        ).distinct()
        join_keys = WEEKLY_SENTIMENT.key
        stored_targets_df = store.read(_SENTIMENT_TARGETS, within=years).selectExpr(
            "*", f"{WEEK} AS week_start"
        )
        stored_targets_df = prune_to_batch_keys(
            stored_targets_df, affected_keys_df, join_keys
        )
        store.append(
            WEEKLY_SENTIMENT,
            weekly_sentiment(
                match(stored_targets_df, affected_keys_df, join_keys, "left_semi")
            ),
        )

    return StreamJob(
        store, WEEKLY_SENTIMENT.name, _select_valid_targets(targets_df), process_batch
    )


def build_news_match_job(
    store: Store, news_df: DataFrame, targets_df: DataFrame, max_lag_days: int = 2
) -> StreamJob:
    """Build a job that joins each target to its company's press release dates up to ``max_lag_days`` earlier.

    Matches are appended to `NEWS_MATCHES`. Either side of the join may arrive first, with any delay.
    """

    def explode_lag_window(news_days_df: DataFrame) -> DataFrame:
        lags_df = news_days_df.selectExpr(
            "symbol", "news_date", f"explode(sequence(0, {max_lag_days})) AS lag_days"
        )
        return lags_df.selectExpr("*", "date_add(news_date, lag_days) AS day")

    def process_batch(batch_df: DataFrame) -> None:
        batch_news_df = batch_df.filter("news_date IS NOT NULL")
        batch_targets_df = batch_df.filter("news_date IS NULL")
        years = _get_year_partitions_in_range(
            batch_df, f"coalesce(news_date, {DAY})", max_lag_days
        )
        append_new = store.append_new
        run_concurrently(
            store.spark,
            [
                partial(append_new, _NEWS_DAYS, batch_news_df),
                partial(append_new, _MATCH_TARGETS, batch_targets_df),
            ],
        )
        join_keys = ["symbol", "day"]
        affected_keys_df = (
            explode_lag_window(batch_news_df)
            .select(*join_keys)
            .union(batch_targets_df.selectExpr("symbol", DAY))
            .distinct()
        )
        news_windows_df = explode_lag_window(store.read(_NEWS_DAYS, within=years)).join(
            affected_keys_df, join_keys, "left_semi"
        )
        stored_targets_df = prune_to_batch_keys(
            store.read(_MATCH_TARGETS, within=years).selectExpr("*", f"{DAY} AS day"),
            affected_keys_df,
            join_keys,
        )
        append_new(
            NEWS_MATCHES, match(stored_targets_df, news_windows_df, join_keys, "inner")
        )

    releases_df = news_df.selectExpr(
        "ingest_seq", "symbol", "coalesce(publisheddate, date) AS news_date"
    ).dropna()
    return StreamJob(
        store,
        NEWS_MATCHES.name,
        union_all([releases_df, _select_valid_targets(targets_df)]),
        process_batch,
    )


def _get_year_partitions_in_range(
    batch_df: DataFrame, date_expr: str, n_days: int
) -> Partitions:
    """Return the year partitions covering all dates within ``n_days`` of any date in the batch."""
    years_df = batch_df.selectExpr(
        f"explode(sequence(year(date_sub({date_expr}, {n_days})), year(date_add({date_expr}, {n_days}))))"
    )
    return {str(max(year, 0)) for (year,) in years_df.distinct().collect()}


def _select_valid_targets(targets_df: DataFrame) -> DataFrame:
    return targets_df.filter(
        "symbol IS NOT NULL AND published_date IS NOT NULL"
    ).select(*_TARGET_COLUMNS)
