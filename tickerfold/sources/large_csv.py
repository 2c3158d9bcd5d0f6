"""Split CSV files of any size into small ones without loading a whole file into a single row or task.

Spark's text source reads a file line by line in parallel splits. Quoted fields can contain line breaks, so a split's
initial quote state is unknown. Lines are therefore grouped into chunks, and each chunk is parsed speculatively from
both states: outside and inside quotes. A window over the results, one narrow row per chunk, resolves each chunk's
actual initial state and row offset. Rows that span chunks are reassembled by row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerfold.functions import csv_text
from tickerfold.operators.keys import aggregate, match, union_all, over_clause
from tickerfold.session import LARGE_ROW_PARQUET_OPTIONS, materialize

PIECE_BYTES = 64 << 10

_BYTE_ORDER_MARK_BYTES = 3


def pieces(lines: DataFrame) -> DataFrame:
    """Split each file into pieces whose ``content`` holds the header and data rows from offset ``rows_before``.

    ``lines`` has ``file_name``, ``file_bytes``, the input ``split``, ``place`` (position in the split) and ``line``
    (without its line feed). A malformed file yields one row with its ``problem``, and a blank file yields no rows.
    """
    chunks = materialize(_build_chunks(lines), **LARGE_ROW_PARQUET_OPTIONS)
    states = materialize(_states(chunks))
    # An unclosed quote turns the rest of the file into one row, so drop those files before reassembling rows.
    aligned_chunks = materialize(
        _align_to_row_boundaries(
            chunks.join(states.filter("NOT is_left_open"), ["file_name", "chunk"])
        ),
        **LARGE_ROW_PARQUET_OPTIONS,
    )

    file_stats = aggregate(
        aligned_chunks,
        ["file_name"],
        "max(header) AS header",
        "max(n_cells) AS n_cells",
    )
    file_stats = file_stats.selectExpr(
        "file_name",
        "header",
        f"n_cells > size({csv_text.cells('header')}) AS is_overlong",
    )
    valid_pieces = match(
        aligned_chunks.drop("header"),
        file_stats.filter("NOT is_overlong"),
        ["file_name"],
        "inner",
    ).selectExpr(
        "file_name",
        r"IF(first_row = 0, text, concat(header, '\r\n', text)) AS content",
        "int(greatest(first_row - 1, 0)) AS rows_before",
    )
    overlong_row_errors = file_stats.filter("is_overlong").selectExpr(
        "file_name", "'overlong_row' AS problem"
    )
    unclosed_quote_errors = (
        states.filter("is_left_open")
        .selectExpr("file_name", "'open_quote' AS problem")
        .distinct()
    )
    return union_all([valid_pieces, overlong_row_errors, unclosed_quote_errors])


def _build_chunks(lines: DataFrame) -> DataFrame:
    running_window = over_clause(
        ["file_name", "split"], ["place"], "ROWS UNBOUNDED PRECEDING"
    )
    lines_with_part = lines.selectExpr(
        "*", f"sum(octet_length(line) + 1) {running_window} div {PIECE_BYTES} AS part"
    )
    text_expr = (
        r"array_join(sort_array(collect_list(struct(place, line))).line, '\n') AS text"
    )
    chunks = aggregate(
        lines_with_part, ["file_name", "split", "part", "file_bytes"], text_expr
    )
    return chunks.selectExpr(
        "file_name", "file_bytes", "struct(split, part) AS chunk", "text"
    )


def _states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's start and end quote states, the number of rows started before it, and its line terminator.

    A chunk either preserves the quote state, toggles it, or resets it to a fixed value. The state after any chunk is
    therefore the parity of a running count since the last reset.
    """
    outside_quotes_expr, inside_quotes_expr = (
        csv_text.lines(rf"concat('{prefix}', text, '\n')") for prefix in ("", '"')
    )
    parsed_df = chunks.selectExpr(
        "*",
        f"inline(array(struct({outside_quotes_expr}, {inside_quotes_expr}))) AS (outside, inside)",
    )
    transitions = parsed_df.selectExpr(
        "file_name",
        "file_bytes",
        "chunk",
        "octet_length(text) + 1 AS n_bytes",
        f"IF({csv_text.has_unclosed_quote('outside')}, 1, 0) AS opens",
        f"IF({csv_text.has_unclosed_quote('inside')}, 1, 0) AS stays_open",
        "size(outside) AS n_from_outside",
        "size(inside) - 1 AS n_from_inside",
    )
    running_window = over_clause(["file_name"], ["chunk"])
    file_window = over_clause(["file_name"])
    count_before_reset = f"coalesce(last(IF(opens = stays_open, n_opens - opens, NULL), true) {running_window}, 0)"
    lacks_trailing_newline = (
        f"sum(n_bytes) {file_window} - file_bytes IN (1, 1 - {_BYTE_ORDER_MARK_BYTES})"
    )
    return (
        transitions.selectExpr("*", f"sum(opens) {running_window} AS n_opens")
        .selectExpr("*", f"(n_opens - {count_before_reset}) % 2 = 1 AS ends_open")
        .selectExpr("*", f"lag(ends_open, 1, false) {running_window} AS starts_open")
        .selectExpr("*", "IF(starts_open, n_from_inside, n_from_outside) AS n_begun")
        .selectExpr(
            "file_name",
            "chunk",
            "starts_open",
            "ends_open",
            f"sum(n_begun) {running_window} - n_begun AS n_begun_before",
            f"max_by(ends_open, chunk) {file_window} AS is_left_open",
            rf"IF(chunk = max(chunk) {file_window} AND {lacks_trailing_newline}, '', '\n') AS ending",
        )
    )


def _align_to_row_boundaries(chunks: DataFrame) -> DataFrame:
    """Regroup chunks into ``text`` blocks of complete rows, each with its ``first_row`` index (the header is 0)."""
    rows_expr = csv_text.lines("""concat(IF(starts_open, '"', ''), text, ending)""")
    # Split each chunk into a leading partial row, its complete rows, and a trailing partial row.
    segments_expr = """stack(3,
        0, int(starts_open), int(starts_open), ends_open AND size(rows) = 1,
        int(starts_open), size(rows) - int(starts_open) - int(ends_open), 0, false,
        size(rows) - 1, int(ends_open AND size(rows) > int(starts_open)), 0, true
    ) AS (skipped, n_rows, n_added_quotes, is_open)"""
    segments = (
        chunks.selectExpr("* EXCEPT (text)", f"explode(array({rows_expr})) AS rows")
        .selectExpr("*", segments_expr)
        .filter("n_rows > 0")
        .selectExpr(
            "*",
            r"substr(array_join(slice(rows, skipped + 1, n_rows), '\r\n'), 1 + n_added_quotes) AS text",
        )
        .selectExpr(
            "file_name",
            "n_begun_before - int(starts_open) + skipped AS first_row",
            r"struct(chunk, IF(is_open, left(text, length(text) - length('\r\n')), text) AS text) AS segment",
        )
    )
    reassembled_df = aggregate(
        segments,
        ["file_name", "first_row"],
        "array_join(sort_array(collect_list(segment)).text, '') text",
    )
    return reassembled_df.selectExpr(
        "*", f"explode(array({csv_text.lines('text')})) AS rows"
    ).selectExpr(
        *reassembled_df.columns,
        "IF(first_row = 0, rows[0], NULL) AS header",
        f"array_max(transform(rows, line -> size({csv_text.cells('line')}))) AS n_cells",
    )
