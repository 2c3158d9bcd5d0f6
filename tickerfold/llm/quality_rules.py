"""Rule-based quality filtering using only built-in Spark functions.

Base rules reject texts that are too short or too repetitive. Template lines, which appear in too many documents from
the same host, are then removed. Documents that lose too much content in this step are also rejected.

The host is the ``source`` column; all null sources count as one host. Before comparison, lines are lower-cased,
whitespace is collapsed and numbers are replaced with 0, so that dates and counters do not hide a template. Rows with
the same ``doc_id``, including null, count as one document. A value exactly at a limit passes. Null and empty texts have
zero counts and fail the base rules. Long texts are not truncated, empty input yields empty output, and existing output
columns are overwritten.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerfold.llm.documents import text_or_empty, with_derived_columns
from tickerfold.llm.lines import let, build_line_table, remove_lines
from tickerfold.operators.keys import aggregate, match
from tickerfold.session import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document quality and per-host template detection.

    A line is a template line if it appears in more than ``max_line_docs`` of a host's documents. On small hosts, it
    also qualifies if it appears in more than ``max_line_percent`` of the documents and in at least ``min_line_docs``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_docs: int = 10
    max_line_percent: int = 50
    min_line_docs: int = 3
    max_removed_percent: int = 70


def apply_rules(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove template lines from ``docs``, adding rule results and the `with_base_counts` of the original texts.

    The result columns are ``base_failed``, ``n_lines_removed``, ``n_words_removed``, ``depleted`` and ``kept``. A
    document is ``depleted`` if template removal leaves fewer than ``min_words`` or drops more than
    ``max_removed_percent`` of its words.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    flagged_df = with_base_counts(docs).withColumn(
        "base_failed", (n_words < limits.min_words) | is_repetitive
    )

    def build_result_columns(removed: Column) -> dict[str, Column]:
        below_min_words = (removed["n_words"] > 0) & (
            n_words - removed["n_words"] < limits.min_words
        )
        is_depleted = below_min_words | (
            100 * removed["n_words"] > limits.max_removed_percent * n_words
        )
        return {
            "n_lines_removed": removed["n_lines"],
            "n_words_removed": removed["n_words"],
            "depleted": is_depleted,
            "kept": ~col("base_failed") & ~is_depleted,
        }

    lines_df = build_line_table(
        docs, lambda line: regexp_replace(lower(line), "[0-9]+", "0")
    )
    templates_df = materialize(find_template_lines(lines_df, docs, limits))
    return remove_lines(
        flagged_df,
        match(lines_df, templates_df, ["source", "line_hash"], "left_semi"),
        build_result_columns,
    )


def find_template_lines(
    lines_df: DataFrame, docs: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the (``source``, ``line_hash``) pairs that exceed the limits, with ``n_docs`` and ``n_host_docs``."""
    frequent_df = aggregate(
        lines_df,
        ["source", "line_hash"],
        f"{_count_distinct('row_key.doc_id')} AS n_docs",
    )
    frequent_df = frequent_df.filter(
        f"n_docs > {limits.max_line_docs} OR n_docs >= {limits.min_line_docs}"
    )
    host_counts_df = aggregate(
        docs, ["source"], f"{_count_distinct('doc_id')} AS n_host_docs"
    )
    return match(frequent_df, host_counts_df, ["source"], "inner").filter(
        f"n_docs > {limits.max_line_docs} OR 100 * n_docs > {limits.max_line_percent} * n_host_docs"
    )


def _count_distinct(nullable_col: str) -> str:
    return f"count(DISTINCT {nullable_col} IS NULL, coalesce({nullable_col}, 0))"


def with_base_counts(docs: DataFrame) -> DataFrame:
    """Add five count columns for each text in ``docs``.

    The columns are ``n_words``; ``word_chars``, the total word length in code points; ``n_symbols``; ``n_dup_lines``,
    the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by any window of
    `WINDOW_WORDS` words that occurs more than once in the text.
    """
    text = text_or_empty()

    def build_counts(words: Column) -> Column:
        non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        values = (
            F.size(words),
            length(concat_ws("", words)),
            octet_length(text)
            - octet_length(regexp_replace(text, f"{SYMBOL_PATTERN}+", "")),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(array_distinct(lines)),
            ),
            when(F.size(words) > WINDOW_WORDS, _count_repeated_words(words)).otherwise(
                0
            ),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(_COUNT_COLUMNS, values, strict=True)
            )
        )

    counts_struct = let(array_remove(split(text, r"\s+"), ""), build_counts)
    return with_derived_columns(
        docs,
        counts_struct,
        lambda counts: {name: counts[name] for name in _COUNT_COLUMNS},
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Only windows with duplicate hashes are compared as strings."""

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(WINDOW_WORDS), start - get(starts, i - 1)),
        )
        return F.aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _filter_to_duplicate_keys(
            sequence(lit(0), F.size(hashes) - 1), lambda start: hashes[start]
        )
        duplicates = _filter_to_duplicate_keys(
            candidates,
            lambda start: concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)),
        )
        all_distinct = F.size(array_distinct(hashes)) == F.size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(duplicates), count_covered_words)
        )

    return let(_window_hashes(words, WINDOW_WORDS), count_from_hashes)


def _window_hashes(words: Column, size: int) -> Column:
    """Hash each window of ``size`` words by combining the hashes of its halves. ``size`` must be a power of two."""
    if size == 1:
        return transform(words, lambda word: xxhash64(word))
    half = size // 2

    def combine_halves(hashes: Column) -> Column:
        starts = sequence(lit(0), F.size(hashes) - half - 1)
        return transform(
            starts,
            lambda start: shiftleft(hashes[start], half).bitwiseXOR(
                hashes[start + half]
            ),
        )

    return let(_window_hashes(words, half), combine_halves)


def _filter_to_duplicate_keys(
    starts: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the ``starts`` whose key occurs more than once, by sorting on the key and comparing adjacent entries."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["key"].isin(
                get(sorted_entries, i - 1)["key"], get(sorted_entries, i + 1)["key"]
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    entries = transform(
        starts, lambda start: struct(key_fn(start).alias("key"), start.alias("start"))
    )
    return let(sort_array(entries), select_duplicates)
