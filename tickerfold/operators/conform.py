"""Conform raw rows to declared schemas.

A raw row has two parallel string arrays: ``header``, the column names from its source file or record, and ``cells``.
This lets rows with different schemas share one DataFrame. Columns are resolved by name only when a cell is accessed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerfold.datasets import Dataset
from tickerfold.functions.literals import literal
from tickerfold.functions.numbers import finite
from tickerfold.functions.parsing import (
    normalize_name,
    parse_date,
    parse_number,
    parse_timestamp,
    whole_number,
)
from tickerfold.tables import LINEAGE_COLUMNS, Columns

_PARSERS = {
    "double": parse_number,
    "int": parse_number,
    "date": parse_date,
    "timestamp": parse_timestamp,
}
_NUMBER_CHECKS = {"double": finite, "int": whole_number}


def cell(name: str) -> str:
    """Return a SQL expression for a raw row's first cell with header ``name``, or null if there is none."""
    return f"get(cells, int(array_position(header, {literal(name)})) - 1)"


def normalize_header(df: DataFrame) -> DataFrame:
    """Normalise the column names in ``header``. This may produce duplicate names."""
    return df.withColumn(
        "header", F.expr(f"transform(header, name -> {normalize_name('name')})")
    )


def extract_columns(
    df: DataFrame, mapping: Mapping[str, str], *keep_cols: str
) -> DataFrame:
    """Select ``keep_cols``, then one string column per ``mapping`` entry (output column to header name).

    For duplicate header names, the first non-empty cell is used. Missing and empty cells become null.

    Names are looked up by 64-bit hash. Spark computes the shared hash array once per row, and its lambda excludes the
    lookups from whole-stage codegen, which would generate a single method too large for the JVM to compile.
    """
    hashes = (
        "zip_with(header, cells, (name, text) -> IF(text <> '', xxhash64(name), NULL))"
    )
    positions = {
        column: f"array_position({hashes}, xxhash64({literal(name)}))"
        for column, name in mapping.items()
    }
    return df.selectExpr(
        *keep_cols,
        *(
            f"get(cells, int({pos}) - 1) AS {column}"
            for column, pos in positions.items()
        ),
    )


def schema_cast_exprs(df: DataFrame, schema: Columns) -> list[str]:
    """Return SQL expressions that cast already typed columns to ``schema``. Missing columns become null."""
    existing = set(df.columns)
    return [
        f"CAST({name if name in existing else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in schema.items()
    ]


def add_missing_columns(df: DataFrame, schema: Columns) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    existing = set(df.columns)
    missing = {name: dtype for name, dtype in schema.items() if name not in existing}
    return df.selectExpr("*", *schema_cast_exprs(df, missing)) if missing else df


def cast_columns(df: DataFrame, schema: Columns, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, then the ``schema`` columns cast to their declared types. Drop all other columns.

    Strings are parsed strictly. Malformed values, non-finite numbers and missing columns become null.
    """
    source_types = dict(df.dtypes)
    parse_exprs, validation_exprs = [], []
    for name, dtype in schema.items():
        if name not in source_types:
            expr = f"CAST(NULL AS {dtype})"
        elif source_types[name] == "string" and dtype in _PARSERS:
            expr = _PARSERS[dtype](name)
        else:
            expr = (
                f"try_cast({name} AS {'double' if dtype in _NUMBER_CHECKS else dtype})"
            )
        parse_exprs.append(f"{expr} AS {name}")
        validation_exprs.append(
            f"{_NUMBER_CHECKS[dtype](name)} AS {name}"
            if dtype in _NUMBER_CHECKS
            else name
        )
    return df.selectExpr(*keep_cols, *parse_exprs).selectExpr(
        *keep_cols, *validation_exprs
    )


def conform_to_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast named columns to the dataset's schema and add its computed columns, preserving any lineage columns."""
    typed_df = cast_columns(df, dataset.fields, *_get_lineage_columns(df))
    return typed_df.withColumns(
        {name: F.expr(expr) for name, expr in dataset.computed.items()}
    )


def conform_raw_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Conform raw rows to the dataset's schema. The header must already be normalised."""
    mapping = {
        name: dataset.spellings.get(name, name).lower() for name in dataset.fields
    }
    return conform_to_schema(
        extract_columns(df, mapping, *_get_lineage_columns(df)), dataset
    )


def _get_lineage_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in LINEAGE_COLUMNS]
