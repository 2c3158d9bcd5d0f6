"""Build a narrow table of document lines and remove selected lines from texts. Runs entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    md5,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from tickerfold.llm.documents import (
    ColumnDeriver,
    row_key,
    collapse_whitespace,
    text_or_empty,
    join_annotations,
)
from tickerfold.operators.keys import aggregate
from tickerfold.session import materialize


def build_line_table(
    docs: DataFrame, normalize: Callable[[Column], Column] = lambda line: line
) -> DataFrame:
    """Materialize one row per non-blank line: ``row_key``, ``source``, ``line_no``, ``line_hash`` and ``n_words``.

    Texts are split on line feeds. The 128-bit hash is computed after trimming, collapsing whitespace and ``normalize``.
    """
    keyed = docs.select(
        row_key("source").alias("row_key"),
        "source",
        split(text_or_empty(), "\n").alias("lines"),
    )
    lines = keyed.selectExpr(
        "row_key", "source", "posexplode_outer(lines) AS (line_no, line)"
    )
    line = col("line")
    non_blank = lines.filter(line.rlike(r"\S")).withColumn(
        "line", trim(collapse_whitespace(line))
    )
    n_words = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
    return materialize(
        non_blank.withColumns(
            {"line_hash": unhex(md5(normalize(line))), "n_words": n_words}
        ).drop("line")
    )


def remove_lines(
    docs: DataFrame, lines_to_remove: DataFrame, derive_columns: ColumnDeriver
) -> DataFrame:
    """Remove the given `build_line_table` rows from the texts of ``docs``. Texts with no removals are unchanged.

    ``derive_columns`` builds extra columns from a struct of the ``n_lines`` and ``n_words`` removed from each text.
    """
    removals = aggregate(
        lines_to_remove, ["row_key"], "collect_set(struct(line_no, n_words)) AS lines"
    ).selectExpr(
        "row_key",
        "lines.line_no AS numbers",
        "aggregate(lines, 0L, (total, line) -> total + line.n_words) AS n_words",
    )

    def build_columns(removed: Column) -> dict[str, Column]:
        counts = struct(
            coalesce(array_size(removed["numbers"]), lit(0))
            .cast("bigint")
            .alias("n_lines"),
            coalesce(removed["n_words"], lit(0)).alias("n_words"),
        )
        remaining = let(
            split(text_or_empty(), "\n"),
            lambda lines: _exclude_indices(lines, removed["numbers"]),
        )
        return {
            "text": when(removed.isNull(), col("text")).otherwise(
                array_join(remaining, "\n")
            ),
            **derive_columns(counts),
        }

    return join_annotations(docs, row_key("source"), removals, build_columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if it is used for every array element."""
    return transform(array(value), body)[0]


def _exclude_indices(lines: Column, indices: Column) -> Column:
    return transform(
        array_except(sequence(lit(0), size(lines) - 1), indices),
        lambda index: lines[index],
    )
