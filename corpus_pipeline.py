"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds ``documents.parquet`` and ``labels.parquet``. All but
the last preserve the input columns, regardless of their names, and keep ``n_chars`` up to date unless it is null.

Long texts are not truncated, and every stage accepts an empty table. Null and empty texts are scored like very short
ones, pass through the next three stages unchanged, and are encoded as a single end-of-text token. Duplicate rows are
retained until the near-dedup stage. See each `tickerfold.llm` operator for how it handles ties and nulls in other
columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tickerfold.llm.batches import pack_documents
from tickerfold.llm.documents import filter_deduplicated
from tickerfold.llm.leftovers import remove_boilerplate_and_leftovers
from tickerfold.llm.near_dedup import near_duplicates
from tickerfold.llm.pii import detect_pii, redact
from tickerfold.llm.quality_classifier import QualityModel
from tickerfold.llm.queries import (
    BYTE_RANKS,
    CONTEXT_TOKENS,
    SHORT_LINE_SITES,
    read_documents,
    training_labels,
)
from tickerfold.llm.vocabulary import resolve_vocabulary_path
from tickerfold.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects. Without labels, none are dropped."""
    model = QualityModel.fit(docs, training_labels(spark, sf_dir))
    return _apply_text_transform(
        docs, lambda df: model.score(df).filter("predicted = 1")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared across sites from all but the first document, and drop the remnants of duplicates."""
    return _apply_text_transform(
        docs,
        partial(remove_boilerplate_and_leftovers, short_line_sites=SHORT_LINE_SITES),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and drop duplicate rows."""
    return filter_deduplicated(docs, near_duplicates(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace all PII with placeholders. No document is dropped."""
    return _apply_text_transform(docs, lambda df: redact(detect_pii(df)))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and pack the padded token ids into length-bucketed training batches."""
    return pack_documents(docs, resolve_vocabulary_path(BYTE_RANKS), CONTEXT_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_batches),
]


def run_stages(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """Return every stage's output by name. Each is written to the shared directory as Parquet for the next to read."""
    results, docs = {}, read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = results[name] = materialize(stage(spark, docs, sf_dir))
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training batches for the cleaned corpus. Use `run_stages` to also get the texts they refer to."""
    return run_stages(spark, sf_dir)["packing"]


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter or rewrite texts with ``transform``. Other columns go in a struct so operators cannot overwrite them."""
    input_cols = [name for name in docs.columns if name in ("doc_id", "text", "source")]
    quoted_names = {
        name: "`{}`".format(name.replace("`", "``"))
        for name in docs.columns
        if name not in input_cols
    }
    passthrough = (
        [struct(*quoted_names.values()).alias("others")] if quoted_names else []
    )
    transformed_df = transform(docs.select(*input_cols, *passthrough))
    columns = {
        name: col(name if name in input_cols else f"others.{quoted_names[name]}")
        for name in docs.columns
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(
            columns["n_chars"].isNotNull(), coalesce(length, columns["n_chars"])
        )
    return transformed_df.select(
        *(column.alias(name) for name, column in columns.items())
    )
