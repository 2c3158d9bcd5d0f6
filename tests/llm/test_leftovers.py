"""Tests that near duplicates are dropped, not reduced to their unique lines, while pages sharing a passage are kept."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import collect_by_id, documents, random_text
from tests.support.frames import CLUSTER_LIKE_CONF, collect_tuples
from tickerfold.llm import leftovers
from tickerfold.llm.leftovers import remove_boilerplate_and_leftovers
from tickerfold.session import settings

ARTICLE = [random_text(f"paragraph {n}", 30) for n in range(10)]
SIXTEEN_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_docs_with_unique_sources(spark, *texts):
    return documents(
        spark, *({"source": f"site{n}", "text": text} for n, text in enumerate(texts))
    )


def edited(n):
    """Return the article with one word added to paragraph ``n`` and a byline appended."""
    return "\n".join(
        [
            *ARTICLE[:n],
            f"{ARTICLE[n]} edit{n}",
            *ARTICLE[n + 1 :],
            f"by {random_text(n, 3)}",
        ]
    )


def test_deduplicates_article_across_six_sites(spark, tmp_path):
    docs = make_docs_with_unique_sources(spark, *map(edited, range(6)))
    for stage in (
        corpus_pipeline.drop_boilerplate,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs = stage(spark, docs, str(tmp_path))
    assert collect_by_id(docs, "text") == {0: edited(0)}


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_drops_only_near_duplicates_and_documents_with_little_text_left(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tickerfold.llm.documents.BROADCAST_ROWS", broadcast_rows)
    unique = {6: random_text(6, 200), 7: random_text(7, 20), 8: random_text(8, 19)}
    texts_with_excerpt = ("\n".join([text, *ARTICLE[6:]]) for text in unique.values())
    docs = make_docs_with_unique_sources(
        spark, *map(edited, range(6)), *texts_with_excerpt, "short", "", None
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        cleaned = collect_tuples(
            remove_boilerplate_and_leftovers(docs.union(docs)),
            "doc_id",
            "text",
            "n_lines_removed",
        )
    expected = [
        (0, edited(0), 0),
        (6, unique[6], 4),
        (7, unique[7], 4),
        (9, "short", 0),
        (10, "", 0),
        (11, None, 0),
    ]
    assert sorted(cleaned, key=str) == sorted(expected * 2, key=str)


def test_distributes_comparisons_for_one_article_across_tasks(spark, monkeypatch):
    pairs_per_partition = Counter()
    with_both_texts = leftovers._with_both_texts

    def spy_with_both_texts(docs, candidates_df):
        pairs_df = with_both_texts(docs, candidates_df)
        pairs_per_partition.update(
            partition
            for (partition,) in pairs_df.selectExpr("spark_partition_id()").collect()
        )
        return pairs_df

    monkeypatch.setattr(leftovers, "_with_both_texts", spy_with_both_texts)
    monkeypatch.setattr(leftovers, "SUSPECTS_PER_PART", 10)
    docs = make_docs_with_unique_sources(
        spark, *(edited(n % len(ARTICLE)) for n in range(201))
    )
    with settings(spark, {**CLUSTER_LIKE_CONF, **SIXTEEN_PARTITIONS_CONF}):
        assert collect_by_id(remove_boilerplate_and_leftovers(docs), "text") == {
            0: edited(0)
        }
    assert pairs_per_partition.total() == 200
    assert max(pairs_per_partition.values()) < 200 / 3
