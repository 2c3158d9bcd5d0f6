"""Helpers for comparing query results with expected rows, ignoring row order."""

from __future__ import annotations

import csv
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def read_table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def list_data_files(store, table):
    """Return the data files in the current version of a table."""
    return {
        path
        for folder in store.current(table)
        for path in local_path(folder).glob("part-*")
    }


def read_exported_rows(folder):
    """Read exported rows with the standard library CSV reader."""
    rows = []
    for path in sorted(local_path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in the landing folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that a DataFrame matches a list of dicts in any order. Only floats may differ, within ``tolerance``."""
    assert_same_table(actual.toArrow(), expected, tolerance)


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that an Arrow table matches a list of dicts in any order. Only floats may differ, within ``tolerance``."""
    columns = actual.column_names
    assert not expected or sorted(expected[0]) == sorted(columns)
    sort_columns = sorted(columns, key=lambda name: actual[name].type == "double")

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: [_sort_key(row[name]) for name in sort_columns]
        )

    actual_rows = sort_rows(actual.to_pylist())
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        mismatched_columns = [
            name
            for name in columns
            if not _values_match(left[name], right[name], tolerance)
        ]
        assert not mismatched_columns, f"{mismatched_columns} differ:\n{left}\n{right}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(value):
    if isinstance(value, datetime):
        return (True, value.timestamp())
    return (
        value is not None,
        float(f"{value:.6g}") if isinstance(value, float) else value,
    )


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right
