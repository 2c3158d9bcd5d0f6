"""Queries match their reference SQL with both broadcast and shuffle joins."""

import pytest

from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.frames import CLUSTER_LIKE_CONF
from tickerfold.llm import queries, query_sql
from tickerfold.session import settings


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
@pytest.mark.parametrize(
    "name", ["texts_without_boilerplate", "rule_verdicts", "exact_duplicate_groups"]
)
def test_query_matches_reference_sql(
    spark, corpus_dir, monkeypatch, name, broadcast_rows
):
    monkeypatch.setattr("tickerfold.llm.documents.BROADCAST_ROWS", broadcast_rows)
    expected = (
        connect_duckdb(corpus_dir)
        .sql(getattr(query_sql, name.upper()))
        .to_arrow_table()
        .to_pylist()
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_same_rows(getattr(queries, name)(spark, corpus_dir), expected)
