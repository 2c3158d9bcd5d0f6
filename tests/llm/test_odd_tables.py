"""Every operator handles nulls in any column, duplicate rows, conflicting column names and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support.frames import create_df, collect_tuples
from tickerfold.llm import byte_bpe
from tickerfold.llm.exact_dedup import exact_duplicates
from tickerfold.llm.language_id import LanguageModel
from tickerfold.llm.line_dedup import remove_boilerplate
from tickerfold.llm.near_dedup import near_duplicates
from tickerfold.llm.packing import plan_batches
from tickerfold.llm.pii import detect_pii, redact
from tickerfold.llm.quality_classifier import QualityModel
from tickerfold.llm.quality_rules import apply_rules
from tickerfold.llm.queries import BYTE_RANKS, PIECE_MODEL
from tickerfold.llm.token_counts import count_tokens
from tickerfold.llm.vocabulary import resolve_vocabulary_path

CONFLICTING_COLUMNS = (
    *(
        "score",
        "predicted",
        "kept",
        "spans",
        "n_tokens",
        "n_words",
        "n_lines_removed",
        "decoded",
        "lang_pred",
    ),
    *(
        "row_key",
        "line",
        "lines",
        "digest",
        "node",
        "run",
        "quality",
        "bucket",
        "position",
        "_rank",
        "_slice",
    ),
    *("x", "others", "_" * 16, "with.dot"),
)


def classify(docs):
    labels = create_df(
        docs.sparkSession,
        "doc_id bigint, quality int",
        (None, 1),
        (1, 0),
        (4, 1),
        (4, 1),
        (5, None),
    )
    return QualityModel.fit(docs, labels).score(docs)


OPERATORS = {
    "quality_classifier": classify,
    "line_dedup": lambda docs: remove_boilerplate(docs, 2),
    "quality_rules": apply_rules,
    "packing": lambda docs: plan_batches(docs.withColumn("n_tokens", length("text"))),
    "byte_bpe": lambda docs: byte_bpe.round_trip(
        docs, resolve_vocabulary_path(BYTE_RANKS)
    ),
    "language_id": lambda docs: LanguageModel.fit(
        docs, resolve_vocabulary_path(BYTE_RANKS), 1
    ).predict(docs),
    "near_dedup": near_duplicates,
    "exact_dedup": exact_duplicates,
    "pii": lambda docs: redact(detect_pii(docs)),
    "token_counts": lambda docs: count_tokens(
        docs, resolve_vocabulary_path(PIECE_MODEL)
    ),
}


def edge_case_documents(spark):
    # The email address is synthetic.
    complete_row = {
        "doc_id": 77,
        "text": f"{random_text(0, 40)}\na@b.example",
        "lang": "en",
        "source": "site",
        "n_chars": 3,
    }
    return documents(
        spark,
        *EDGE_CASE_TEXTS,
        complete_row,
        complete_row,
        *(complete_row | {column: None} for column in complete_row),
        {"doc_id": None},
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result_unaffected_by_conflicting_columns(spark, name):
    docs = edge_case_documents(spark)
    baseline = OPERATORS[name](docs)
    with_conflicts = OPERATORS[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    )
    assert Counter(collect_tuples(baseline, "doc_id")) == Counter(
        collect_tuples(docs, "doc_id")
    )
    assert sorted(collect_tuples(with_conflicts, *baseline.columns), key=str) == sorted(
        collect_tuples(baseline), key=str
    )
    assert len(set(with_conflicts.columns)) == len(with_conflicts.columns)
    assert "text" not in baseline.columns or set(CONFLICTING_COLUMNS) <= set(
        with_conflicts.columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert collect_tuples(OPERATORS[name](documents(spark))) == []


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text is corrupted on purpose.
    docs = spark.sql("SELECT 0L AS doc_id, string(X'61FF62') AS text")
    assert collect_tuples(OPERATORS["byte_bpe"](docs), "decoded") == [("a�b".encode(),)]
