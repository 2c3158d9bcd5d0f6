"""Jobs that load the typed tables and populate the fact tables from them. Only corrections update existing rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tickerfold.datasets import (
    CASH_FLOW_MODELS,
    DATASETS,
    ENTERPRISE_VALUES,
    NUMERIC_DATASETS,
    PRICE_TARGETS,
    TEXT_DATASETS,
    Dataset,
)
from tickerfold.functions.literals import literal
from tickerfold.operators.conform import add_missing_columns
from tickerfold.operators.keys import aggregate, union_all, with_upsert_actions
from tickerfold.plans import facts, history
from tickerfold.plans.price_targets import fill_null_strings
from tickerfold.plans.valuation import Valuations
from tickerfold.session import run_concurrently
from tickerfold.sources.files import create_literal_df, create_empty_df
from tickerfold.sources.store import Partitions, Store
from tickerfold.streaming.job import StreamJob
from tickerfold.tables import (
    ACCEPTED,
    VALIDATION_EXPRS,
    FACT_KEY,
    FINANCIAL_METRICS,
    LINEAGE_COLUMNS,
    STATE,
    TEXT_METRICS,
    Table,
    columns,
)

LOAD_REPORTS = Table(
    "load_reports",
    columns(
        string="table_name", bigint="n_input n_rejected n_skipped n_inserted n_rows"
    ),
)
LOAD_AUDIT = Table(
    "load_audit",
    columns(
        string="table_name",
        date="run_date",
        bigint="n_processed n_inserted n_skipped_in_batch n_skipped_stored n_rejected n_rows_after",
    ),
)
FOLD_REPORTS = Table(
    "fold_reports",
    columns(string="metric_type", bigint="n_offered n_appended n_skipped"),
)


def load_rows(store: Store, table: Table, rows: DataFrame) -> DataFrame:
    """Append rows with new keys to a typed table, creating it if needed, and return the inserted rows.

    The same write quarantines rows with a null symbol. Existing keys are read only for the years in the input.
    """
    written_df = store.append_new(table.intake, _with_ingestion_metadata(rows))
    return written_df.filter(f"{STATE} = '{ACCEPTED}'").drop(STATE, "reject_id")


def quarantine(store: Store, table: Table, rows: DataFrame) -> None:
    """Quarantine rows with a null symbol, skipping duplicates. No other rows are loaded."""
    store.append_new(
        table.quarantine, _with_ingestion_metadata(rows.filter("symbol IS NULL"))
    )


def load_tables(store: Store, offered: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Load each dataset's rows into its typed table, and return the load report.

    The report has one row per table, including empty tables. Counts come from reading the tables back, because
    write-time counters would double-count retried tasks.
    """
    return _write_load_report(store, _load_tables_concurrently(store, offered))


def load_and_fold(
    store: Store, offered: Mapping[Dataset, DataFrame], run_date: date
) -> DataFrame:
    """Run `load_tables`, then `fold_tables`. Returns the load report, computed concurrently with the fact load."""
    write_report = partial(
        _write_load_report, store, _load_tables_concurrently(store, offered)
    )
    return run_concurrently(
        store.spark,
        [write_report, partial(fold_tables, store, run_date, list(offered))],
    )[0]


def _load_tables_concurrently(
    store: Store, offered: Mapping[Dataset, DataFrame]
) -> list[DataFrame]:
    """Load the tables concurrently. Returns partial counts of each one's input, rejected, inserted and stored rows."""

    def load(dataset: Dataset, rows: DataFrame) -> DataFrame:
        is_new = not store.exists(table := dataset.table)
        new_df = load_rows(
            store,
            table,
            fill_null_strings(rows) if dataset.source == PRICE_TARGETS.source else rows,
        )
        parts = (
            [(new_df, 1, 1)] if is_new else [(new_df, 1, 0), (store.read(table), 0, 1)]
        )
        name_expr = f"{literal(table.name)} AS table_name"
        return union_all(
            df.selectExpr(name_expr, f"{inserted} AS inserted", f"{stored} AS stored")
            for df, inserted, stored in parts
        )

    def count_input() -> DataFrame:
        by_name = {dataset.table_name: df for dataset, df in offered.items()}
        symbols_df = history.union_with_label(by_name, "table_name", "symbol")
        input_counts = aggregate(
            symbols_df, ["table_name"], "count(*)", "count_if(symbol IS NULL)"
        ).collect()
        counts = [(*row, 0, 0) for row in input_counts] + [
            (name, 0, 0, 0, 0) for name in by_name
        ]
        return create_literal_df(
            store.spark,
            columns(string="table_name", bigint="input rejected inserted stored"),
            counts,
        )

    return run_concurrently(
        store.spark, [count_input, *(partial(load, *item) for item in offered.items())]
    )


def _write_load_report(store: Store, tallies: Sequence[DataFrame]) -> DataFrame:
    report_df = aggregate(
        union_all(tallies),
        ["table_name"],
        "sum(input) AS n_input",
        "sum(rejected) AS n_rejected",
        "sum(input) - sum(rejected) - sum(inserted) AS n_skipped",
        "sum(inserted) AS n_inserted",
        "sum(stored) AS n_rows",
    )
    return store.append(LOAD_REPORTS, report_df)


def append_financial_facts(
    store: Store, by_type: Mapping[str, DataFrame], valuations: Valuations | None
) -> DataFrame:
    """Enrich, append and return new facts. The map columns of existing facts are not updated.

    Existing keys are read only for the metric types and years in the input.
    """
    existing_df = (
        store.read(FINANCIAL_METRICS, _get_affected_partitions(store, by_type))
        if store.exists(FINANCIAL_METRICS)
        else None
    )
    return store.append(
        FINANCIAL_METRICS.clustered,
        facts.build_financial_facts(by_type, valuations, existing_df, clustered=True),
    )


def append_valued_facts(store: Store, by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Append facts as `append_financial_facts` does, reading the store's valuations for only the input years."""
    existing_df = years = None
    if store.exists(FINANCIAL_METRICS):
        partitions = _get_affected_partitions(store, by_type)
        existing_df = store.read(FINANCIAL_METRICS, partitions)
        years = {label.rpartition("/")[2] for label in partitions}
    valuations = Valuations(
        store.read(ENTERPRISE_VALUES.table, years),
        store.read(CASH_FLOW_MODELS.table, years),
    )
    return store.append(
        FINANCIAL_METRICS.clustered,
        facts.build_financial_facts(by_type, valuations, existing_df, clustered=True),
    )


def append_text_facts(
    store: Store, by_type: Mapping[str, DataFrame], run_date: date
) -> DataFrame:
    """Append and return new documents.

    Existing documents outside the input years are read only if they were ingested without a date.
    """
    existing_df = undated_df = None
    if store.exists(TEXT_METRICS):
        existing_df = store.read(
            TEXT_METRICS,
            store.partitions_of(TEXT_METRICS, facts.documents(by_type, run_date)),
        )
        undated_df = store.read(TEXT_METRICS).filter("is_undated")
    return store.append(
        TEXT_METRICS.clustered,
        facts.build_text_facts(
            by_type, run_date, existing_df, undated_df, clustered=True
        ),
    )


def write_fact_load_report(
    store: Store, by_type: Mapping[str, DataFrame], appended_df: DataFrame
) -> DataFrame:
    """Record the input, appended and skipped row counts for each metric type."""
    input_df = history.union_with_label(
        by_type, "metric_type", "symbol IS NOT NULL AS offered"
    )
    report_df = aggregate(
        union_all(
            [input_df, appended_df.selectExpr("metric_type", "true AS appended")]
        ),
        ["metric_type"],
        "count_if(offered) AS n_offered",
        "count_if(appended) AS n_appended",
        "count_if(offered) - count_if(appended) AS n_skipped",
    )
    return store.append(FOLD_REPORTS, report_df)


def fold_tables(
    store: Store, run_date: date, datasets: Sequence[Dataset] = DATASETS
) -> dict[Table, DataFrame]:
    """Incrementally load both fact tables from the typed tables, and return the rows appended to each.

    A checkpointed file stream tracks the typed tables, so a run reads only files that no completed run has processed.
    The stream carries file paths, and each fact load scans only the columns it needs. Missing tables are skipped.
    """
    tables = {
        dataset.metric_type: dataset.table
        for dataset in (*DATASETS, *datasets)
        if dataset.metric_type
    }
    fact_loaders = {
        FINANCIAL_METRICS: (NUMERIC_DATASETS, partial(append_valued_facts, store)),
        TEXT_METRICS: (
            TEXT_DATASETS,
            partial(append_text_facts, store, run_date=run_date),
        ),
    }
    appended: dict[Table, list[DataFrame]] = {table: [] for table in fact_loaders}

    def load_fact_table(fact_table: Table, paths: Sequence[str]) -> None:
        sources, append = fact_loaders[fact_table]
        new_dfs = {
            dataset.metric_type: store.read_appended(tables[dataset.metric_type], paths)
            for dataset in sources
        }
        if by_type := {
            metric_type: df for metric_type, df in new_dfs.items() if df is not None
        }:
            appended[fact_table].append(append(by_type))

    def process_batch(files_df: DataFrame) -> None:
        paths = [path for (path,) in files_df.collect()]
        run_concurrently(
            store.spark,
            (partial(load_fact_table, table, paths) for table in fact_loaders),
        )

    StreamJob(
        store, "fold", store.file_stream(tables.values()), process_batch
    ).catch_up()
    return {
        table: union_all(dfs or [create_empty_df(store.spark, table.columns)])
        for table, dfs in appended.items()
    }


def apply_corrections(store: Store, by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Upsert the latest correction for each fact key, rewriting only the affected metric type and year partitions.

    Returns the whole table with each fact's ``action``: kept, inserted or replaced.
    """
    upserted_df = store.upsert(FINANCIAL_METRICS, facts.build_corrections(by_type))
    return with_upsert_actions(
        store.read(FINANCIAL_METRICS), upserted_df, FACT_KEY, "replaced"
    )


def _with_ingestion_metadata(rows: DataFrame) -> DataFrame:
    return add_missing_columns(rows, LINEAGE_COLUMNS).selectExpr("*", *VALIDATION_EXPRS)


def _get_affected_partitions(
    store: Store, by_type: Mapping[str, DataFrame]
) -> Partitions:
    return store.partitions_of(
        FINANCIAL_METRICS, history.union_with_label(by_type, "metric_type", "date")
    )
