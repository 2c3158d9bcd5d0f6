"""Convert a collection of legacy ARC files to WARC, deduplicating payloads.

The files are read twice. The first pass builds an index of digests and locations. Spark selects the original for each
digest using partial aggregation, so heavily duplicated pages cause no skew. The second pass writes the records, turning
each duplicate into a revisit record that keeps its HTTP headers and references the original. Payloads are not shuffled
if the revisits are small enough to broadcast, and are shuffled once otherwise.

Only complete responses are deduplicated. Empty and very large payloads are converted like any others, and duplicate
records and files get distinct ids. Corrupt input is reported without failing the job, and truncated records are written
with ``WARC-Truncated``. A folder with no records produces WARC files with no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickerfold.llm.arc import CAPTURE_COLUMNS, read_arc
from tickerfold.llm.documents import join_annotations
from tickerfold.llm.warc import write_warc
from tickerfold.operators.keys import aggregate, match
from tickerfold.session import materialize


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert all ARC files under ``source`` into the new folder ``target``, and return any parse errors.

    Payloads under ``min_revisit_bytes`` are always stored, since a revisit would be no smaller. The original is the
    capture with the lowest ``precedence``, an expression over `arc.CAPTURE_COLUMNS` (excluding the payload) that
    defaults to the date. Nulls sort last, and ties are broken by file name and offset.
    """
    index = materialize(
        read_arc(spark, source, [name for name in CAPTURE_COLUMNS if name != "payload"])
    )
    revisits = find_revisits(
        index, min_revisit_bytes, col("date") if precedence is None else precedence
    )

    def build_output_columns(revisit: Column) -> dict[str, Column]:
        return {
            "record_type": when(revisit.isNull(), col("record_type")).otherwise(
                "revisit"
            ),
            "payload": when(revisit.isNull(), col("payload")),
            "truncated": when(revisit.isNotNull(), "length").when(
                col("problem") == "truncated", "unspecified"
            ),
            **{
                name: revisit[name]
                for name in ("refers_to", "refers_to_url", "refers_to_date")
            },
        }

    captures = read_arc(spark, source).filter("record_id IS NOT NULL")
    keyed_revisits = revisits.withColumnRenamed("record_id", "row_key")
    write_warc(
        join_annotations(
            captures, col("record_id"), keyed_revisits, build_output_columns
        ),
        target,
    )
    return index.filter("problem IS NOT NULL").select(
        "archive", "offset", "url", "problem"
    )


def find_revisits(index: DataFrame, min_bytes: int, precedence: Column) -> DataFrame:
    """Return the ``record_id`` of each capture with a duplicate payload, plus the id, URL and date of its original."""
    candidates = index.filter(
        f"record_type = 'response' AND problem IS NULL AND payload_bytes >= {min_bytes}"
    )
    original_expr = "min(struct(precedence IS NULL, precedence, archive, offset, record_id, url, date)) AS original"
    originals = aggregate(
        candidates.withColumn("precedence", precedence),
        ["payload_digest"],
        original_expr,
        "count(*) AS n_copies",
    )
    duplicates = match(
        candidates.select("record_id", "payload_digest"),
        originals.filter("n_copies > 1"),
        ["payload_digest"],
    )
    return duplicates.filter("record_id <> original.record_id").selectExpr(
        "record_id",
        "original.record_id AS refers_to",
        "original.url AS refers_to_url",
        "original.date AS refers_to_date",
    )
