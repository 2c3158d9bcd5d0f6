"""Tests that the merge tree finds the lowest id per text for any number of runs, even when digests collide."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, physical_plan
from tests.support.frames import CLUSTER_LIKE_CONF, create_df, collect_tuples
from tickerfold.llm import exact_dedup
from tickerfold.llm.documents import filter_deduplicated
from tickerfold.llm.exact_dedup import exact_duplicates, merge_runs
from tickerfold.session import materialize, settings


@pytest.mark.parametrize(("n_runs", "fan_in"), [(1, 8), (11, 2), (20, 3)])
def test_duplicate_groups_match_brute_force(spark, n_runs, fan_in):
    long_prefix = "word " * 100_000
    variants = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a\tb",
        "a \r\n b",
        " a b",
        "a b\n",
        "a b ",
        "A b",
        "a b",
    ]
    texts = [
        *random.Random(0).choices(variants, k=150),
        long_prefix + "x",
        long_prefix + "y",
        long_prefix + " x",
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)

    result_df = exact_duplicates(documents(spark, *texts).repartition(n_runs), fan_in)
    assert collect_by_id(result_df, "keep_id", "group_size", "kept", "text_sha256") == {
        doc_id: (
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_merges_runs_in_order_with_logarithmic_shuffle_count(spark):
    schema = "row_key struct<doc_id bigint>, run int, digest binary, n_bytes int, witness bigint"
    merged_df = merge_runs(
        create_df(
            spark, schema, *(({"doc_id": 50 - n}, n, b"d", 1, 0) for n in range(27))
        ),
        3,
    )
    plan = physical_plan(merged_df)
    assert len(re.findall(r"Exchange hashpartitioning\(run\S+ digest_range", plan)) == 3
    assert not re.search("HashAggregate|SinglePartition|Python", plan)
    assert collect_tuples(merged_df, "least.doc_id", "n_rows") == [(24, 27)]


@pytest.mark.parametrize(
    ("n_blind_tries", "compare_texts", "n_broadcast"),
    [(0, False, 9), (1, True, 9), (1, True, 0)],
)
def test_colliding_digests_do_not_merge_texts(
    spark, monkeypatch, n_blind_tries, compare_texts, n_broadcast
):
    def colliding_fingerprint(
        text, seed, original_fingerprint=exact_dedup._fingerprint
    ):
        witness_override = {"witness": lit(0)} if seed < n_blind_tries else {}
        return (
            original_fingerprint(text, seed)
            | {"digest": lit(b"same")}
            | witness_override
        )

    monkeypatch.setattr(exact_dedup, "_fingerprint", colliding_fingerprint)
    monkeypatch.setattr("tickerfold.llm.documents.BROADCAST_ROWS", n_broadcast)
    result_df = exact_duplicates(
        documents(spark, "ab", "cd", "ab", "cd", "ef"), compare_texts=compare_texts
    )
    assert collect_by_id(result_df, "keep_id") == {0: 0, 1: 1, 2: 0, 3: 1, 4: 4}


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (4, "a"), (4, "a"), (None, "b"), (4, "c"), (2, "c")]
    docs = documents(
        spark, *({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    )
    result_df = exact_duplicates(docs)
    expected = [
        (None, 4, 3, False),
        *[(4, 4, 3, True)] * 2,
        (None, None, 1, True),
        (4, 2, 2, False),
        (2, 2, 2, True),
    ]
    assert sorted(
        collect_tuples(result_df, "doc_id", "keep_id", "group_size", "kept"), key=str
    ) == sorted(expected, key=str)
    assert sorted(
        collect_tuples(filter_deduplicated(docs, result_df), "text", "doc_id")
    ) == [("a", 4), ("b", None), ("c", 2)]
    with settings(spark, CLUSTER_LIKE_CONF):
        assert (
            physical_plan(filter_deduplicated(docs, materialize(result_df))).count(
                "Exchange"
            )
            == 2
        )
