"""Each stage processes the output of the previous stage and leaves clean documents unchanged."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    brute_force_components,
    collect_by_id,
    documents,
    random_text,
    shingles,
)
from tests.llm.test_odd_tables import CONFLICTING_COLUMNS, edge_case_documents
from tests.llm.test_packing import assert_batches_match_texts
from tests.llm.test_pii import plain_spans
from tests.support.compare import read_table
from tests.support.frames import create_df, collect_tuples


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    return corpus_pipeline.run_stages(spark, corpus_dir)


@pytest.fixture(scope="module")
def texts(results):
    return {
        name: collect_by_id(docs, "text")
        for name, docs in results.items()
        if name != "packing"
    }


@pytest.fixture(scope="module")
def unlabelled_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("unlabelled")
    documents(spark).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_stages_preserve_document_schema(spark, results, texts):
    for name in texts:
        assert results[name].dtypes == documents(spark).dtypes
        assert results[name].filter("n_chars <> length(text)").isEmpty()


def test_drops_low_quality_documents(corpus_dir, texts):
    labels = read_table(corpus_dir, "labels")
    assert sum(
        (row["doc_id"] in texts["quality_classifier"]) == row["quality"]
        for row in labels
    ) > 0.98 * len(labels)


def test_cross_site_line_is_kept_in_one_document(results, texts):
    before = texts["quality_classifier"]
    sources = collect_by_id(results["quality_classifier"], "source")
    doc_ids_by_line = {}
    for doc_id, text in before.items():
        for line in text.split("\n"):
            doc_ids_by_line.setdefault(tuple(line.split()), set()).add(doc_id)

    def is_line_kept(line, doc_id):
        ids = doc_ids_by_line[tuple(line.split())]
        min_sites = 10 if len(line.split()) <= 2 else 4
        return (
            not line.split()
            or doc_id == min(ids)
            or len({sources[other_id] for other_id in ids}) < min_sites
        )

    def should_drop(doc_id):
        removed_words_by_owner = Counter()
        for line in before[doc_id].split("\n"):
            removed_words_by_owner[min(doc_ids_by_line[tuple(line.split())])] += (
                0 if is_line_kept(line, doc_id) else len(line.split())
            )
        pair = [
            before[doc_id],
            before[
                min(
                    removed_words_by_owner,
                    key=lambda owner_id: (-removed_words_by_owner[owner_id], owner_id),
                )
            ],
        ]
        (doc_shingles, owner_shingles), lengths = (
            shingles(text, 5) for text in pair
        ), [len(text.split()) for text in pair]
        is_variant = 10 * len(doc_shingles & owner_shingles) >= 6 * len(
            doc_shingles | owner_shingles
        ) and 10 * min(lengths) >= 6 * max(lengths)
        return any(removed_words_by_owner.values()) and (
            is_variant or len(expected[doc_id].split()) < 20
        )

    expected = {
        n: "\n".join(line for line in text.split("\n") if is_line_kept(line, n))
        for n, text in before.items()
    }
    assert (
        texts["line_dedup"]
        == {n: text for n, text in expected.items() if not should_drop(n)}
        != before
    )


def test_input_near_duplicates_and_depleted_documents_are_not_packed(texts):
    before = texts["quality_classifier"]
    component_ids = brute_force_components(before, 5)
    assert (
        len({component_ids[doc_id] for doc_id in texts["pii"]})
        == len(texts["pii"])
        < len(before)
    )
    assert all(
        text == before[doc_id] or len(text.split()) >= 20
        for doc_id, text in texts["near_dedup"].items()
    )


def test_keeps_one_document_per_near_duplicate_group(texts):
    representative_ids = set(brute_force_components(texts["line_dedup"], 5).values())
    assert (
        texts["near_dedup"]
        == {doc_id: texts["line_dedup"][doc_id] for doc_id in representative_ids}
        != texts["line_dedup"]
    )


def test_redacts_pii_and_leaves_other_documents_unchanged(texts):
    before, after = texts["near_dedup"], texts["pii"]
    assert (
        {n for n in before if after[n] != before[n]}
        == {n for n in before if plain_spans(before[n])}
        != set()
    )
    assert not any(map(plain_spans, after.values()))


def test_packs_cleaned_texts(results, texts):
    assert_batches_match_texts(results["packing"], texts["pii"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, unlabelled_dir, name, stage
):
    docs = edge_case_documents(spark).union(
        documents(spark, {"doc_id": 99, "text": random_text(9, 50) * 2000})
    )
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    result = stage(spark, docs, unlabelled_dir)
    rows = result.toArrow().to_pylist()
    ids = {
        doc_id
        for row in rows
        for doc_id in (row["doc_ids"] if name == "packing" else [row["doc_id"]])
    }
    assert ids == {doc_id for (doc_id,) in collect_tuples(docs, "doc_id")}
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "mine"
        }
        assert docs.count() - len(rows) == (5 if name == "near_dedup" else 0)


def test_empty_corpus_produces_no_batches(spark, unlabelled_dir):
    assert collect_tuples(corpus_pipeline.run(spark, unlabelled_dir)) == []
