"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition produces one sorted run of distinct digests, each with its minimum id and row count. Every round
merges ``fan_in`` adjacent runs into one, as in a binomial tree, until a single run remains. Runs are partitioned into
digest ranges that shrink at the rate the runs grow, so a task only ever holds part of a run, and a text appears at most
``fan_in`` times per merge regardless of how many duplicates it has.

At every level, entries with the same digest merge only if their length and an independent hash also match. The full
texts within each final group are then compared.

Texts are equal if they are identical after collapsing each run of whitespace to one space; nothing is trimmed. Null is
treated as empty. Duplicate rows each count towards the group size and all get the same result. A row with a null id is
kept only if every id in its group is null. Long texts are not truncated, empty input gives an empty result, and other
columns are ignored.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from tickerfold.llm.documents import (
    row_key,
    collapse_whitespace,
    text_or_empty,
    join_texts,
)
from tickerfold.operators.keys import aggregate
from tickerfold.session import materialize

_FINGERPRINT = ["digest", "n_bytes", "witness"]
# Number of digest ranges for the run of a single input partition.
_RANGES_PER_RUN = 256


def exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each row.

    ``keep_id`` is the minimum id in the row's duplicate group. Apply the result with `documents.filter_deduplicated`.
    ``compare_texts`` costs a second scan; if it finds a fingerprint collision, the merge is retried with a new seed for
    the independent hash.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    for seed in count():
        fingerprints = materialize(_compute_fingerprints(docs, seed))
        duplicate_groups = materialize(
            merge_runs(fingerprints, fan_in).filter("n_rows > 1")
        )
        members = fingerprints.join(duplicate_groups, _FINGERPRINT, "left")
        if not compare_texts or _is_collision_free(members.filter("n_rows > 1"), docs):
            break
    keep_id_expr = "IF(n_rows IS NULL, row_key.doc_id, least.doc_id)"
    return members.selectExpr(
        "row_key.doc_id",
        f"{keep_id_expr} AS keep_id",
        "coalesce(n_rows, 1) AS group_size",
        f"row_key.doc_id <=> {keep_id_expr} AS kept",
        "translate(hex(digest), 'ABCDEF', 'abcdef') AS text_sha256",
        "row_key",
    )


def merge_runs(rows: DataFrame, fan_in: int) -> DataFrame:
    """Tree-merge ``rows`` by ``run`` into one row per fingerprint, with its minimum id (``least``) and ``n_rows``."""
    entries = rows.selectExpr(
        "*",
        "struct(row_key.doc_id IS NULL AS missing, row_key.doc_id) AS least",
        "1L AS n_rows",
    )
    runs = _merge_by_fingerprint(entries, ["run"])
    last_run = rows.agg(F.max("run")).first()[0] or 0
    n_ranges = _RANGES_PER_RUN
    while True:
        last_run = last_run // fan_in
        n_ranges = n_ranges * fan_in
        digest_range = f"bigint(conv(hex(substr(digest, 1, 7)), 16, 10)) div {max(1, 2**56 // n_ranges)}"
        rekeyed_df = runs.withColumns(
            {"run": expr(f"run div {fan_in}"), "digest_range": expr(digest_range)}
        )
        runs = _merge_by_fingerprint(
            rekeyed_df.repartition("run", "digest_range"), ["run", "digest_range"]
        )
        if last_run == 0:
            return runs.drop("run", "digest_range")


def _merge_by_fingerprint(entries: DataFrame, group_cols: list[str]) -> DataFrame:
    """Aggregate by ``group_cols`` and fingerprint. The struct ``min`` forces a sort aggregate, with no hash table."""
    return aggregate(
        entries,
        [*group_cols, *_FINGERPRINT],
        "min(least) AS least",
        "sum(n_rows) AS n_rows",
    )


def _compute_fingerprints(docs: DataFrame, seed: int) -> DataFrame:
    texts = docs.select(
        row_key().alias("row_key"), collapse_whitespace(text_or_empty()).alias("text")
    )
    return texts.withColumns(
        {"run": spark_partition_id(), **_fingerprint(col("text"), seed)}
    ).drop("text")


def _fingerprint(text: Column, seed: int) -> dict[str, Column]:
    return dict(
        zip(
            _FINGERPRINT,
            (unhex(sha2(text, 256)), octet_length(text), xxhash64(lit(seed), text)),
        )
    )


def _is_collision_free(members: DataFrame, docs: DataFrame) -> bool:
    """Return whether each fingerprint in ``members`` maps to a single text. Texts are deduplicated before grouping."""
    texts = join_texts(
        members.select("row_key", *_FINGERPRINT).dropDuplicates(["row_key"]), docs
    )
    distinct_texts = texts.select(
        *_FINGERPRINT, collapse_whitespace(text_or_empty()).alias("text")
    ).distinct()
    return (
        aggregate(distinct_texts, _FINGERPRINT, "count(*) AS n_texts")
        .filter("n_texts > 1")
        .isEmpty()
    )
