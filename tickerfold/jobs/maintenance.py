"""Store maintenance jobs: compacting small files and splitting large buckets. No other job does either."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tickerfold.datasets import DATASETS, Dataset
from tickerfold.jobs import (
    exporting,
    fetching,
    loading,
    peers,
    price_targets,
    staging,
    watchlist,
)
from tickerfold.operators.keys import aggregate
from tickerfold.session import run_concurrently, planned_bytes
from tickerfold.sources.files import FILE_COLUMNS, Folder, create_literal_df
from tickerfold.sources.store import Partitions, Store
from tickerfold.streaming import monitors, targets
from tickerfold.tables import (
    BUCKET,
    BUCKET_OF,
    FETCH_LOG,
    FINANCIAL_METRICS,
    STOCK_PEERS,
    TEXT_METRICS,
    Table,
    columns,
    to_ddl,
)

SMALL_FILE_BYTES = 8 << 20
TARGET_BUCKET_BYTES = 128 << 20

_APPEND_TABLES = (
    FINANCIAL_METRICS,
    TEXT_METRICS,
    FETCH_LOG,
    loading.LOAD_REPORTS,
    loading.FOLD_REPORTS,
    peers.MERGE_REPORTS,
    peers.REPLACE_REPORTS,
    price_targets.TARGET_REPORTS,
    watchlist.WATCHLIST_REPORTS,
    monitors.FETCH_HEALTH,
    monitors.CURRENT_MARGINS,
    *targets.TABLES,
)
_OTHER_TABLES = (
    fetching.RAW_ARCHIVE,
    staging.STAGED_FILES,
    staging.SKIPPED_FILES,
    STOCK_PEERS,
    loading.LOAD_AUDIT,
    exporting.METRIC_MAPS,
)


def compact_store(
    store: Store, run_date: date, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Compact every table written by appends, and report the number of partitions rewritten per table.

    The incremental fact load skips rewritten rows, so any pending rows are loaded into the fact tables first.
    """
    loading.fold_tables(store, run_date, datasets)
    tables = [*(dataset.table.intake for dataset in datasets), *_APPEND_TABLES]
    counts = run_concurrently(
        store.spark, (partial(_compact_table, store, table) for table in tables)
    )
    report = zip((table.name for table in tables), counts)
    return create_literal_df(
        store.spark, columns(string="table_name", bigint="n_rewritten"), report
    )


def copy_store(
    store: Store,
    root: str,
    run_date: date,
    datasets: Sequence[Dataset] = DATASETS,
    bucket_bytes: int = TARGET_BUCKET_BYTES,
) -> DataFrame:
    """Copy every table's current rows to a new store at ``root``, and report the resulting row and bucket counts.

    Refreshing a company rewrites its buckets, which gets more expensive as they grow. The copy increases each table's
    bucket count as needed for the buckets of its largest dataset to average at most ``bucket_bytes``. Superseded
    generations, CSV exports and streaming checkpoints are not copied. As in `compact_store`, any pending rows are
    loaded into the fact tables first.
    """
    if Folder(store.spark, root).glob("*"):
        raise FileExistsError(f"{root} is not empty. Copy a store to a new folder.")
    loading.fold_tables(store, run_date, datasets)

    def copy_table(table: Table) -> tuple[str, int, int | None]:
        if (files_df := _list_data_files(store, table)) is None:
            return table.name, 0, None
        n_buckets = (
            _bucket_count(table, files_df, bucket_bytes) if table.bucket_by else None
        )
        return (
            table.name,
            _rewrite_partitions(
                store, Store(store.spark, root, n_buckets), table
            ).count(),
            n_buckets,
        )

    tables = [
        *(dataset.table.intake for dataset in datasets),
        *_APPEND_TABLES,
        *_OTHER_TABLES,
    ]
    report = run_concurrently(
        store.spark, (partial(copy_table, table) for table in tables)
    )
    return create_literal_df(
        store.spark,
        columns(string="table_name", bigint="n_rows", int="n_buckets"),
        report,
    )


def _compact_table(store: Store, table: Table) -> int:
    """Compact multi-file partitions with a small average file size, and return how many were rewritten."""
    if (files_df := _list_data_files(store, table)) is None:
        return 0
    stats_df = aggregate(
        files_df,
        [f"{table.label} AS label"],
        "count(*) AS n_files",
        "avg(length) AS mean_bytes",
    )
    fragmented = {
        row.label
        for row in stats_df.filter(
            f"n_files > 1 AND mean_bytes < {SMALL_FILE_BYTES}"
        ).collect()
    }
    if fragmented:
        _rewrite_partitions(store, store, table, fragmented)
    return len(fragmented)


def _list_data_files(store: Store, table: Table) -> DataFrame | None:
    """Return the ``length`` and partition of each current data file, or None if the table is missing or empty."""
    if not (folders := store.current(table)):
        return None
    schema = to_ddl(FILE_COLUMNS | table.levels)
    base_path = f"{store.root}/{table.folder}"
    files_df = store.spark.read.load(folders, "binaryFile", schema, basePath=base_path)
    return files_df.select("length", *table.levels) if planned_bytes(files_df) else None


def _bucket_count(table: Table, files_df: DataFrame, bucket_bytes: int) -> int:
    current_count = f"max(int(substring_index({BUCKET}, '{BUCKET_OF}', -1)))"
    required_count = (
        f"greatest({current_count}, ceil(sum(length) / {bucket_bytes})) AS n_buckets"
    )
    return (
        aggregate(files_df, table.partition_by, required_count)
        .selectExpr("max(n_buckets)")
        .first()[0]
    )


def _rewrite_partitions(
    source: Store, target: Store, table: Table, partitions: Partitions | None = None
) -> DataFrame:
    """Rewrite all or selected partitions, preserving any columns that other writers have added to a Parquet table."""
    if table.file_format == "parquet":
        reader = source.spark.read.options(
            mergeSchema=True, basePath=f"{source.root}/{table.folder}"
        )
        merged_df = reader.parquet(*source.current(table, partitions))
        table = table.with_columns(
            **dict(
                merged_df.drop(
                    "load_id", "generation", *table.levels, *table.columns
                ).dtypes
            )
        )
    df = source.read(table, partitions)
    return target.replace(
        table, df if table.levels else df.hint("rebalance"), partitions
    )
