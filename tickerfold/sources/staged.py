"""Read staged CSV files, parsing each file with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerfold.datasets import DATASETS
from tickerfold.functions import csv_text
from tickerfold.functions.literals import string_map_literal
from tickerfold.operators.conform import normalize_header, add_missing_columns
from tickerfold.operators.keys import union_all
from tickerfold.session import planned_bytes, repartition_for_parsing
from tickerfold.sources import large_csv
from tickerfold.sources.files import Folder, get_input_files
from tickerfold.tables import columns

# Larger files are read in chunks that each repeat the header. The PIECE columns give a chunk its file-level context.
WHOLE_FILE_BYTES = 16 << 20
PIECE = columns(int="rows_before", string="problem")

FILE_PREFIX = "substring_index(file_name, '_', 1)"

_TABLE_BY_PREFIX = string_map_literal(
    {dataset.file_prefix: dataset.table_name for dataset in DATASETS}
)
EXTRACT_NAME = f"coalesce({_TABLE_BY_PREFIX}[{FILE_PREFIX}], {FILE_PREFIX})"

# Unlike extract names, which come from file names, table names have low cardinality and are safe to partition by.
NO_TABLE = "other"
TABLE_NAME = f"coalesce({_TABLE_BY_PREFIX}[{FILE_PREFIX}], '{NO_TABLE}')"

# A file staged from an API response carries the ID of that response.
_ORIGIN = ("file_name", "response_id")
_WITHOUT_BYTE_ORDER_MARK = (
    r"IF(startswith(content, '\uFEFF'), substr(content, 2), content)"
)


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file under ``path`` as a ``file_name`` and ``content`` row, or in chunks if large (see `PIECE`).

    Subdirectories become part of the name: ``ratios/part-0.csv`` is read as ``ratios_part-0.csv``, so a directory per
    dataset is equivalent to a file prefix per dataset.
    """
    root = Folder(spark, path).uri
    depth = len([part for part in root.split("/") if part])
    relative_path_expr = f"regexp_replace(uri, '^(?:[^/]+/+){{{depth}}}', '')"
    file_name_expr = f"replace(url_decode(replace({relative_path_expr}, '+', '%2B')), '/', '_') AS file_name"

    reader = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
    scan_df = reader.load(root, "binaryFile")
    uri_expr = "_metadata.file_path AS uri"
    is_large = f"(_metadata.file_size > {WHOLE_FILE_BYTES})"
    non_empty_df = (
        scan_df.filter(f"NOT {is_large}")
        .selectExpr(uri_expr, "content")
        .selectExpr(file_name_expr, "string(content) AS content")
    )
    if (
        planned_bytes(scan_df) > WHOLE_FILE_BYTES
        and not scan_df.filter(is_large).isEmpty()
    ):
        line_exprs = (
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
        text_df = reader.text(root, lineSep="\n").filter(is_large)
        lines_df = text_df.selectExpr(
            uri_expr, "_metadata.file_size AS file_bytes", *line_exprs
        )
        non_empty_df = union_all(
            [
                non_empty_df,
                large_csv.pieces(lines_df.selectExpr(file_name_expr, "* EXCEPT (uri)")),
            ]
        )
    # The scan skips zero-byte files, but they still have to be reported.
    empty_files_df = (
        get_input_files(scan_df)
        .selectExpr(file_name_expr, "'' AS content")
        .join(non_empty_df, "file_name", "left_anti")
    )
    return union_all([non_empty_df, empty_files_df])


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each ``.csv`` file into its ``header`` and data ``rows``, and derive its extract name.

    An unreadable file has a ``problem`` code instead: ``empty``, ``open_quote`` for an unclosed quote, or
    ``overlong_row`` for a row with more cells than the header. Shorter rows are valid and just lack their trailing
    cells. A leading byte-order mark is ignored.
    """
    # Generators stop Spark from inlining these expensive expressions into downstream filters.
    tokenized_df = (
        repartition_for_parsing(
            add_missing_columns(files_df, {"response_id": "bigint"} | PIECE).filter(
                "endswith(file_name, '.csv')"
            )
        )
        .selectExpr(
            *_ORIGIN,
            *PIECE,
            f"explode(array({csv_text.lines(_WITHOUT_BYTE_ORDER_MARK)})) AS lines",
        )
        .selectExpr(
            *_ORIGIN,
            *PIECE,
            f"{csv_text.has_unclosed_quote('lines')} AS open_quote",
            f"explode(array(transform(lines, line -> {csv_text.cells('line')}))) AS grid",
        )
    )
    problem_expr = """coalesce(problem, CASE WHEN size(grid) = 0 THEN 'empty' WHEN open_quote THEN 'open_quote'
        WHEN exists(grid, cells -> size(cells) > size(grid[0])) THEN 'overlong_row' END)"""
    return tokenized_df.selectExpr(
        *_ORIGIN, "rows_before", "grid", f"{problem_expr} AS problem"
    ).selectExpr(
        *_ORIGIN,
        "coalesce(rows_before, 0) AS rows_before",
        f"{EXTRACT_NAME} AS extract_name",
        f"{TABLE_NAME} AS table_name",
        "problem",
        "IF(problem IS NULL, grid[0], NULL) AS header",
        "IF(problem IS NULL, slice(grid, 2, size(grid)), NULL) AS rows",
    )


def get_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that `parse_files` marked as unreadable, with the reason each is skipped."""
    return parsed_df.filter("problem IS NOT NULL").select("file_name", "problem")


def extract_raw_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows of readable files with their normalized header and a 1-based ``row_no``."""
    return _explode_rows(normalize_header(parsed_df))


def cells(parsed_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell with its original column name, without trimming or casting."""
    return (
        _explode_rows(parsed_df)
        .selectExpr(
            "file_name",
            "row_no",
            "posexplode(arrays_zip(header, cells)) AS (index, cell)",
        )
        .selectExpr(
            "file_name",
            "row_no",
            "index + 1 AS column_no",
            "cell.header column_name",
            "cell.cells AS value",
        )
        .filter("value <> ''")
    )


def _explode_rows(parsed_df: DataFrame) -> DataFrame:
    metadata_columns = ("extract_name", "table_name", "header")
    return (
        parsed_df.filter("problem IS NULL")
        .selectExpr(
            *_ORIGIN,
            *metadata_columns,
            "rows_before",
            "posexplode_outer(rows) AS (index, cells)",
        )
        .filter("index IS NOT NULL")
        .selectExpr(
            *_ORIGIN, "rows_before + index + 1 AS row_no", *metadata_columns, "cells"
        )
    )
