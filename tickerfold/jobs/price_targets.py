"""Jobs that load and deduplicate the price-target table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tickerfold.datasets import PRICE_TARGETS
from tickerfold.jobs.fetching import archive
from tickerfold.jobs.loading import load_rows, quarantine
from tickerfold.operators.keys import aggregate, union_all
from tickerfold.plans import price_targets
from tickerfold.session import run_concurrently, materialize
from tickerfold.sources.store import Store
from tickerfold.tables import Table, columns

TARGET_REPORTS = Table(
    "price_target_reports",
    columns(string="symbol", bigint="n_processed n_inserted n_skipped"),
)


def repair_targets(store: Store, log: DataFrame | None = None) -> DataFrame:
    """Overwrite the table with the deduplicated ``log``. Returns each target with its count of removed duplicates.

    ``log`` is an external log to import; by default the stored table is deduplicated in place.
    """
    table = PRICE_TARGETS.table
    log = store.read(table) if log is None else log
    rewrite = partial(
        store.replace,
        table.with_columns(n_removed="bigint"),
        price_targets.deduplicate_with_counts(log),
    )
    return run_concurrently(
        store.spark, [rewrite, partial(quarantine, store, table, log)]
    )[0]


def append_targets(
    store: Store, responses: DataFrame, log: DataFrame | None = None
) -> DataFrame:
    """Archive the price-target responses and append new targets. Returns a report with one row per company.

    If ``log`` is given, `repair_targets` first rebuilds the table from it, concurrently with response parsing.
    """
    responses = responses.filter(f"data_source = '{PRICE_TARGETS.source}'")

    def load() -> DataFrame:
        repair_steps = [] if log is None else [partial(repair_targets, store, log)]
        fetched = run_concurrently(
            store.spark,
            [
                lambda: materialize(price_targets.parse_targets(responses)),
                *repair_steps,
            ],
        )[0]
        inserted = load_rows(store, PRICE_TARGETS.table, fetched)
        flagged = union_all(
            [
                fetched.selectExpr("symbol", "false AS new"),
                inserted.selectExpr("symbol", "true AS new"),
            ]
        )
        report = aggregate(
            flagged.filter("symbol IS NOT NULL"),
            ["symbol"],
            "count_if(NOT new) AS n_processed",
            "count_if(new) AS n_inserted",
            "count_if(NOT new) - count_if(new) AS n_skipped",
        )
        return store.append(TARGET_REPORTS, report)

    return run_concurrently(store.spark, [load, partial(archive, store, responses)])[0]
