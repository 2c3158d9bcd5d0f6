"""Remove boilerplate lines that appear on many distinct sites, such as notices and share buttons.

The number of sites per line hash is estimated with a HyperLogLog sketch. Sketches merge during aggregation, so even a
line on a third of all pages causes no task skew. Estimates far from the threshold are used directly; only lines near
the threshold get an exact distinct count.

The site is the ``source`` column, and all null sources count as one site. Lines are compared after trimming and
collapsing whitespace, and blank lines are always kept. Repeats within a text or site, and duplicate rows, do not
increase the site count. The ``min_sites`` threshold is inclusive. Null texts stay null. Long texts are not truncated,
empty input gives empty output, and existing columns with an output column's name are overwritten.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tickerfold.llm.lines import build_line_table, remove_lines
from tickerfold.operators.keys import aggregate, match
from tickerfold.session import materialize

# Estimates within this many standard errors of the threshold need an exact count.
_ERROR_MARGIN_SIGMAS = 6
# Lines with at most this many words appear in unrelated texts by chance.
_SHORT_LINE_WORDS = 2


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 4,
    keep_first: bool = False,
    sketch_bits: int = 12,
    short_line_sites: int | None = None,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites, and add ``n_lines_removed`` and ``n_words_removed``.

    Lines on two or three sites usually come from copied documents, which are left to document-level deduplication.
    Lines of one or two words recur by chance, so ``short_line_sites`` can set a separate threshold for them.

    With ``keep_first``, each line is kept in the lowest-id document that contains it, which preserves one copy of a
    widely syndicated article.
    """
    lines = build_line_table(docs)
    matched = lines.join(
        materialize(
            find_cross_site_lines(lines, min_sites, sketch_bits, short_line_sites)
        ),
        "line_hash",
    )
    lines_to_remove = (
        matched.filter("NOT row_key.doc_id <=> first_id") if keep_first else matched
    )
    return remove_lines(
        docs,
        lines_to_remove,
        lambda counts: {
            "n_lines_removed": counts["n_lines"],
            "n_words_removed": counts["n_words"],
        },
    )


def find_cross_site_lines(
    lines: DataFrame,
    min_sites: int,
    sketch_bits: int = 12,
    short_line_sites: int | None = None,
) -> DataFrame:
    """Return each ``line_hash`` found on at least ``min_sites`` sites, or ``short_line_sites`` for short lines.

    ``lines`` comes from `build_line_table`. ``n_sites`` is an estimate unless ``is_exact``, and ``first_id`` is the
    lowest id of any document containing the line. Each sketch has up to ``2**sketch_bits`` registers.
    """
    threshold = f"if(min(n_words) <= {_SHORT_LINE_WORDS}, {short_line_sites or min_sites}, {min_sites}) AS needed"
    margin = (
        f"ceil({_ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits)}D * needed)"
    )
    estimate = f"hll_sketch_estimate(hll_sketch_agg(xxhash64(source), {sketch_bits})) AS n_sites"
    approx_counts = aggregate(
        lines, ["line_hash"], estimate, "min(row_key.doc_id) AS first_id", threshold
    )
    candidates = materialize(approx_counts.filter(f"n_sites >= needed - {margin}"))

    borderline = candidates.filter(f"n_sites <= needed + {margin}").drop("n_sites")
    occurrences = match(lines, borderline, ["line_hash"], "inner")
    exact = aggregate(
        occurrences,
        ["line_hash", "first_id", "needed"],
        "count(DISTINCT struct(source)) AS n_sites",
    )
    above_margin = candidates.filter(f"n_sites > needed + {margin}").selectExpr(
        "*", "false AS is_exact"
    )
    return above_margin.unionByName(
        exact.filter("n_sites >= needed").selectExpr("*", "true AS is_exact")
    ).drop("needed")
