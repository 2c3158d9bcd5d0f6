"""Exports for consumers without a map type: tables with JSON-encoded maps, and relational databases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tickerfold.datasets import DATASETS, Dataset
from tickerfold.sources.database import Database
from tickerfold.sources.files import create_literal_df
from tickerfold.sources.store import Store
from tickerfold.tables import FINANCIAL_METRICS, STOCK_PEERS, TEXT_METRICS

METRIC_MAPS = replace(FINANCIAL_METRICS, name="metric_bags").with_columns(
    metric_values="string", attributes="string"
)


def serialize_map_columns(df: DataFrame) -> DataFrame:
    """Serialize every map column to a JSON string."""
    return df.selectExpr(
        *(
            f"to_json({name}) AS {name}" if dtype.startswith("map<") else name
            for name, dtype in df.dtypes
        )
    )


def export_metric_maps(store: Store, facts_df: DataFrame) -> DataFrame:
    """Overwrite the previous export with ``facts_df``, serializing maps as JSON, and return the written rows."""
    return store.replace(METRIC_MAPS, serialize_map_columns(facts_df))


def export_store(
    store: Store, database: Database, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Sync the store to a database and return the row count of each database table.

    Typed and fact tables append only new keys. The peers table is overwritten, as its edges can change or be deleted.
    """
    append_tables = [
        *(dataset.table for dataset in datasets),
        FINANCIAL_METRICS,
        TEXT_METRICS,
    ]
    for table in append_tables:
        date_column = next(
            name
            for name in table.key
            if table.columns.get(name) in ("date", "timestamp")
        )
        database.append_new(
            table.name, serialize_map_columns(store.read(table)), table.key, date_column
        )
    database.replace(STOCK_PEERS.name, store.read(STOCK_PEERS))
    counts = [
        (table.name, database.count(table.name))
        for table in (*append_tables, STOCK_PEERS)
    ]
    return create_literal_df(
        store.spark, {"table_name": "string", "n_rows": "bigint"}, counts
    )
