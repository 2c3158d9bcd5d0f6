"""Corpus operators with production settings, exposed as ``query(spark, data_dir)`` functions over full tables.

Vocabularies are loaded from the directory set in TOKENIZER_DIR. One third of the documents, selected by ID hash, is
held out from all training so that models can be trained and evaluated in the same run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickerfold.llm import byte_bpe
from tickerfold.llm.batches import pack_documents
from tickerfold.llm.clustering import cluster_vectors
from tickerfold.llm.exact_dedup import exact_duplicates
from tickerfold.llm.identifiers import PII_TYPES
from tickerfold.llm.language_id import LanguageModel
from tickerfold.llm.line_dedup import remove_boilerplate
from tickerfold.llm.near_dedup import LshConfig, near_duplicates
from tickerfold.llm.pii import detect_pii
from tickerfold.llm.quality_classifier import QualityModel
from tickerfold.llm.quality_rules import apply_rules
from tickerfold.llm.token_counts import count_tokens
from tickerfold.llm.vocabulary import resolve_vocabulary_path
from tickerfold.session import repartition_for_parsing

BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHORT_LINE_SITES = 10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_for_parsing(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` labels, excluding held-out documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())


def held_out() -> Column:
    """Return a predicate for rows in the holdout set. Rows with a null ``doc_id`` are never held out."""
    return expr("crc32(string(doc_id)) % 3 <=> 1")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and return each document's probability of being labelled good."""
    docs = read_documents(spark, data_dir)
    scored_df = QualityModel.fit(docs, training_labels(spark, data_dir)).score(docs)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared across sites and count the lines and words removed from each text."""
    cleaned_df = remove_boilerplate(
        read_documents(spark, data_dir), short_line_sites=SHORT_LINE_SITES
    )
    return cleaned_df.select("doc_id", "text", "n_lines_removed", "n_words_removed")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the base rules and retains enough content after template removal."""
    return apply_rules(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("n_lines_removed", "n_words_removed", "depleted"),
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training batches and return each batch's metadata and a digest of its padded token IDs."""
    batches_df = pack_documents(
        read_documents(spark, data_dir),
        resolve_vocabulary_path(BYTE_RANKS),
        CONTEXT_TOKENS,
    )
    return batches_df.selectExpr(
        "* EXCEPT (input_ids)", "sha2(input_ids, 256) AS ids_sha256"
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each text's byte-level BPE token IDs and of their decoded bytes."""
    return byte_bpe.round_trip(
        read_documents(spark, data_dir), resolve_vocabulary_path(BYTE_RANKS)
    ).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on the corpus's own language tags."""
    docs = read_documents(spark, data_dir)
    model = LanguageModel.fit(
        docs.filter(~held_out()), resolve_vocabulary_path(MULTILINGUAL_RANKS)
    )
    return model.predict(docs).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return near_duplicates(
        read_documents(spark, data_dir), LshConfig(shingle_words=4)
    ).drop("row_key")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation and flag the one to keep in each group."""
    return exact_duplicates(read_documents(spark, data_dir)).drop("row_key")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each text, along with counts and a digest of the rule-based matches."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = detect_pii(read_documents(spark, data_dir))
    return pii_df.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{pii_type}'))) AS n_{pii_type}"
            for pii_type in PII_TYPES
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_discovered",
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's length in bytes and SentencePiece tokens, and whether it exceeds the context window."""
    return count_tokens(
        read_documents(spark, data_dir), resolve_vocabulary_path(PIECE_MODEL)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations of k-means with k=8 and return each vector's cluster and distance, plus the inertia."""
    return cluster_vectors(read_embeddings(spark, data_dir), n_clusters=8, seed=3)
