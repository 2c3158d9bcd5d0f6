"""PII detection using rule-based matching followed by pattern bootstrapping (Pantel and Pennacchiotti, 2006).

Valid email addresses, IP addresses, card numbers and phone numbers are the seeds. Patterns are the context words around
identifiers and the formats of numbers. Patterns and identifiers form a bipartite graph over the corpus, which is scored
iteratively: a pattern by how reliably it co-occurs with known identifiers of one PII type, and an unknown identifier by
its best pattern. Identifiers discovered by trusted patterns count as known in the next iteration, and all their
occurrences are reported. Context patterns find identifiers in new formats. Format patterns find adjacent numbers, which
the base rules parse as a single number and reject.

Pattern support counts distinct identifiers, so duplicate texts and rows do not increase confidence. Seeds keep their
type, and confidence ties go to the type that sorts last. Null and empty texts have no spans and are left unchanged.
Long texts are not truncated, empty input yields empty output, and existing output columns are overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, size, when

from tickerfold.functions.literals import literals
from tickerfold.llm.documents import row_key, join_annotations
from tickerfold.llm.identifiers import (
    PII_TYPES,
    MIN_IDENTIFIER_CHARS,
    is_candidate,
    mentions,
)
from tickerfold.llm.tasks import distribute_library, valid_utf8_text, with_text_columns
from tickerfold.llm.vocabulary import build_token_matcher
from tickerfold.operators.keys import aggregate, match
from tickerfold.session import materialize

MAX_LITERAL_SEED_CHARS = 2_000_000

_MENTIONS_SCHEMA = "array<struct<start int, end int, kind string, value string, shape string, patterns map<string, double>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and stopping criteria for identifier bootstrapping.

    A pattern is trusted for a PII type once it matches ``min_support`` known identifiers and reaches
    ``min_confidence``. Bootstrapping stops when an iteration finds nothing new, which is guaranteed on a finite graph,
    or after ``max_turns`` iterations if set. Only values accepted by `identifiers.is_candidate`, with ``least_chars``
    as the minimum length, can be discovered.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    max_turns: int | None = None
    least_chars: int = MIN_IDENTIFIER_CHARS


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rules: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start offset and then in `PII_TYPES` order.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, an ``is_base`` flag for rule-based matches,
    and a ``confidence``. ``seeds`` can supply additional known identifiers, such as customer numbers, as ``value`` and
    ``kind`` rows; any kind is allowed. Seeds that are not candidates, such as short codes and names, are matched
    literally in every task, so a ValueError is raised if their total length exceeds `MAX_LITERAL_SEED_CHARS`.
    """
    seed_matcher = (
        None if seeds is None else _build_seed_matcher(seeds, rules.least_chars)
    )

    def extract_mentions(texts: pa.StringArray) -> list[list]:
        return [
            [
                mentions(text, rules.least_chars, seed_matcher)
                for text in texts.to_pylist()
            ]
        ]

    extracted_df = with_text_columns(
        docs.select(row_key().alias("row_key"), "text"),
        extract_mentions,
        f"mentions {_MENTIONS_SCHEMA}",
    )
    # Use inline_outer: with inline, Spark would add a filter on the array and evaluate the UDF twice per text.
    mentions_df = materialize(
        extracted_df.selectExpr("row_key", "inline_outer(mentions)").filter(
            "value IS NOT NULL"
        )
    )

    base_matches_df = mentions_df.filter("kind IS NOT NULL")
    all_seeds_df = base_matches_df.select("value", "kind")
    if seeds is not None:
        all_seeds_df = all_seeds_df.unionByName(seeds.select("value", "kind").dropna())
    learned_df = (
        mentions_df.filter("kind IS NULL")
        .drop("kind")
        .join(bootstrap_identifiers(mentions_df, all_seeds_df, rules), "value")
    )
    spans_df = base_matches_df.selectExpr(
        "*", "true AS is_base", "1D AS confidence"
    ).unionByName(learned_df.selectExpr("*", "false AS is_base"))
    sort_keys = f"start, array_position(array({literals(PII_TYPES)}), kind)"
    sorted_spans_sql = f"sort_array(collect_set(struct({sort_keys}, struct(kind, start, end, is_base, confidence) AS span))).span"
    doc_spans_df = aggregate(spans_df, ["row_key"], f"{sorted_spans_sql} AS spans")
    return join_annotations(
        docs,
        row_key(),
        doc_spans_df,
        lambda text: {"spans": coalesce(text["spans"], array())},
    )


def bootstrap_identifiers(
    mentions_df: DataFrame, seeds: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for all ``seeds`` and the identifiers discovered from them."""
    edges_df = mentions_df.selectExpr(
        "value", "shape", "explode(patterns) AS (pattern, share)"
    )
    graph_df = materialize(
        aggregate(edges_df, ["pattern", "value", "shape"], "max(share) AS share")
    )
    known_df = materialize(
        aggregate(seeds, ["value"], "max(kind) AS kind", "1D AS confidence")
    )
    for _ in count() if rules.max_turns is None else range(rules.max_turns):
        candidates_df = match(
            graph_df,
            find_trusted_patterns(graph_df, known_df, rules),
            ["pattern"],
            "inner",
        )
        shape_matches_df = candidates_df.filter("array_contains(shapes, shape)")
        best_df = aggregate(
            shape_matches_df, ["value"], "max(struct(confidence, kind)) AS best"
        ).select("value", "best.*")
        discovered_df = materialize(best_df.join(known_df, "value", "left_anti"))
        if discovered_df.isEmpty():
            break
        known_df = known_df.unionByName(discovered_df)
    return known_df


def find_trusted_patterns(
    graph_df: DataFrame, known_df: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Return each trusted (``pattern``, ``kind``) pair with its ``confidence`` and known identifier ``shapes``.

    Confidence is the mean, over all of the pattern's identifiers, of their confidence in that kind times their share,
    smoothed with one negative pseudo-count. Unknown identifiers therefore penalise a pattern, which prevents semantic
    drift.
    """
    support_df = aggregate(
        graph_df.join(known_df, "value"),
        ["pattern", "kind"],
        "count(*) AS n_known",
        "sum(CAST(share * confidence AS decimal(10, 9))) AS weight",
        "collect_set(shape) AS shapes",
    ).filter(f"n_known >= {rules.min_support}")
    scored_df = support_df.join(
        aggregate(graph_df, ["pattern"], "count(*) AS n_all"), "pattern"
    )
    scored_df = scored_df.selectExpr(
        "pattern", "kind", "shapes", "double(weight) / (n_all + 1) AS confidence"
    )
    return scored_df.filter(col("confidence") >= rules.min_confidence)


def redact(annotated_df: DataFrame) -> DataFrame:
    """Replace each span in the output of `detect_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the kind of the first. Only texts with at least one span are sent to Python.
    """
    distribute_library(annotated_df.sparkSession)

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    redacted_text = arrow_udf(redact_batch, "string")(
        when(size("spans") > 0, valid_utf8_text()), "spans"
    )
    return annotated_df.withColumn("text", coalesce(redacted_text, "text"))


def _build_seed_matcher(
    seeds: DataFrame, min_chars: int
) -> ahocorasick.Automaton | None:
    def flag_candidates(texts: pa.StringArray) -> list[list[bool]]:
        return [[is_candidate(value, min_chars) for value in texts.to_pylist()]]

    values_df = (
        seeds.filter("value <> '' AND kind IS NOT NULL")
        .selectExpr("value AS text")
        .distinct()
    )
    literal_seeds_df = materialize(
        with_text_columns(values_df, flag_candidates, "is_candidate boolean").filter(
            "NOT is_candidate"
        )
    )
    if literal_seeds_df.selectExpr(
        f"sum(length(text)) > {MAX_LITERAL_SEED_CHARS}"
    ).first()[0]:
        raise ValueError(
            "Too many seeds would have to be searched for literally. Lower least_chars, or split them."
        )
    entries = [
        (value, len(value)) for (value,) in literal_seeds_df.select("text").collect()
    ]
    return build_token_matcher(entries) if entries else None


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join(parts) + text[offset:]
