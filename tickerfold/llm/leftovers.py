"""Line-level deduplication for a corpus that still contains duplicate documents.

An article copied to several sites consists of cross-site lines. Removing them from the later copies leaves only bylines
and edited sentences, which have no value and which document-level deduplication can no longer detect. A document is
therefore dropped if it is a near-duplicate (variant) of the canonical document that retains most of its removed words,
or if too few words remain. Each document is compared with at most that one document, however many share its lines, and
salting spreads the copies of a heavily duplicated document across tasks.

Documents with no removed lines are always kept unchanged, even if null, empty or short. Ties for the canonical document
are broken by lowest id, then by lowest text hash. Duplicate rows get the same result. All other behaviour matches
`line_dedup`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerfold.llm.documents import row_key, join_annotations
from tickerfold.llm.line_dedup import find_cross_site_lines
from tickerfold.llm.lines import build_line_table, remove_lines
from tickerfold.llm.near_dedup import LshConfig
from tickerfold.llm.tasks import distribute_library, valid_utf8_text
from tickerfold.operators.keys import aggregate, first_per_key, match, union_all
from tickerfold.session import materialize

# Two texts that are each 80% similar to one original are at least 60% similar to each other.
VARIANTS = LshConfig(percent=60)
SUSPECTS_PER_PART = 250


def remove_boilerplate_and_leftovers(
    docs: DataFrame,
    min_sites: int = 4,
    short_line_sites: int | None = None,
    min_words: int = 20,
    variants: LshConfig = VARIANTS,
) -> DataFrame:
    """Keep each cross-site line only in its first document, and add ``n_lines_removed``.

    Drop documents with removed lines if fewer than ``min_words`` remain or they are near-duplicates under ``variants``.
    """
    lines = build_line_table(docs)
    cross_site_lines = materialize(
        find_cross_site_lines(lines, min_sites, short_line_sites=short_line_sites)
    )
    later_occurrences = lines.join(cross_site_lines, "line_hash").filter(
        "NOT row_key.doc_id <=> first_id"
    )
    duplicates = materialize(
        later_occurrences.select("row_key", "line_no", "n_words", "first_id")
    )
    variant_lines = lines.join(
        _verify_variants(
            docs, _find_variant_candidates(lines, duplicates, variants), variants
        ),
        "row_key",
        "left_semi",
    )
    cleaned = remove_lines(
        docs,
        union_all([duplicates, variant_lines]),
        lambda counts: {"n_lines_removed": counts["n_lines"]},
    )
    has_min_words = col("text").rlike(rf"^(?:\s*+\S++){{{max(1, min_words)}}}")
    return cleaned.filter((col("n_lines_removed") == 0) | has_min_words)


def _find_variant_candidates(
    lines: DataFrame, duplicate_lines: DataFrame, variants: LshConfig
) -> DataFrame:
    """Pair each ``row_key`` with the ``first_id`` retaining most of its removed words, if word counts are similar."""
    removed_counts = aggregate(
        duplicate_lines, ["row_key", "first_id"], "sum(n_words) AS n_lost"
    )
    best_matches = first_per_key(
        removed_counts, ["row_key"], ["n_lost DESC", "first_id"]
    )
    length_expr = "aggregate(collect_set(struct(line_no, n_words)).n_words, 0L, (total, n) -> total + n) AS length"
    lengths = materialize(aggregate(lines, ["row_key"], length_expr))
    bounds = aggregate(
        lengths,
        ["row_key.doc_id AS first_id"],
        "min(length) AS shortest",
        "max(length) AS longest",
    )
    pairs = match(best_matches.join(lengths, "row_key"), bounds, ["first_id"], "inner")
    length_filter = f"100 * length >= {variants.percent} * shortest AND 100 * longest >= {variants.percent} * length"
    return materialize(pairs.filter(length_filter).select("row_key", "first_id"))


def _verify_variants(
    docs: DataFrame, suspects: DataFrame, variants: LshConfig
) -> DataFrame:
    """Return the ``row_key`` of each candidate whose shingle similarity meets the threshold."""
    distribute_library(docs.sparkSession)
    pairs = _with_both_texts(docs, suspects)
    verified_pairs = pairs.mapInArrow(
        variants.confirm, pairs.select("src", "dst").schema
    )
    return materialize(verified_pairs.selectExpr("src AS row_key"))


def _with_both_texts(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Pair each candidate, ``src``, with its canonical document, ``dst``, and attach both texts.

    Hot join keys are salted, with at most one salt per shuffle partition. The canonical text is replicated per salt.
    """

    def lookup_texts(join_key: str, lookup: DataFrame) -> DataFrame:
        keyed = docs.select(
            "doc_id", row_key("source").alias("src"), valid_utf8_text().alias("text")
        )
        annotated = join_annotations(
            keyed,
            col(join_key),
            lookup,
            lambda row: {"dst": row["first_id"], "found": row},
        )
        return annotated.dropna(subset="dst")

    max_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = aggregate(
        suspects,
        ["first_id"],
        f"least({max_salts}, 1 + count(*) div {SUSPECTS_PER_PART}) AS n_parts",
    )
    src_texts = lookup_texts("src", match(suspects, salt_counts, ["first_id"], "inner"))
    src_texts = src_texts.selectExpr(
        "src", "dst", "text AS src_text", "pmod(xxhash64(src), found.n_parts) AS part"
    )
    canonical = lookup_texts(
        "doc_id", salt_counts.selectExpr("first_id AS row_key", "*")
    ).select("dst", "text", "found.n_parts")
    dst_texts = first_per_key(canonical, ["dst"], ["xxhash64(text)"])
    dst_texts = dst_texts.selectExpr(
        "dst", "text AS dst_text", "explode(sequence(0, n_parts - 1)) AS part"
    )
    return match(src_texts, dst_texts, ["dst", "part"], "inner").drop("part")
