"""Bucket boundaries are optimal, and batches contain every token exactly once within the token budget."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, byte_tokenizer, documents, random_text
from tests.support.frames import (
    CLUSTER_LIKE_CONF,
    create_df,
    physical_plan,
    collect_tuples,
)
from tickerfold import session
from tickerfold.llm import queries
from tickerfold.llm.batches import pack_documents
from tickerfold.llm.packing import find_optimal_boundaries, fill_batches, plan_batches
from tickerfold.llm.vocabulary import resolve_vocabulary_path

END = 50_256


def assert_valid_plan(plan, lengths, token_budget):
    """Assert that every token is assigned exactly once and only the last batch of a bucket has free slots."""
    covered, batches = Counter(), defaultdict(list)
    for row in sorted(plan, key=lambda row: row["token_start"]):
        assert row["token_start"] == covered[row["doc_id"]]
        covered[row["doc_id"]] += row["n_tokens"]
        if row["n_tokens"]:
            batches[row["batch_id"]].append(row)
    assert dict(covered) == lengths
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, rows in batches.items():
        (padded_length,) = {row["padded_length"] for row in rows}
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
        assert (
            max(row["n_tokens"] for row in rows) <= padded_length
            and len(rows) * padded_length <= token_budget
        )
        is_last = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0]["bucket"] == rows[0]["bucket"] + 1
        )
        assert is_last or len(rows) == token_budget // padded_length


def unpacked(batches):
    """Yield one row per sequence, with its ``ids`` read from the batch matrix and stripped of padding."""
    for batch in batches.toArrow().to_pylist():
        matrix = np.frombuffer(batch["input_ids"], f"<u{batch['id_bytes']}").reshape(
            -1, batch["padded_length"]
        )
        sequences = zip(
            *(
                batch[name]
                for name in ("doc_ids", "contents", "token_starts", "lengths")
            ),
            matrix,
            strict=True,
        )
        for slot, (*origin, n_tokens, ids) in enumerate(sequences):
            assert (ids[n_tokens:] == END).all()
            slot_fields = {
                "slot": slot,
                "n_tokens": n_tokens,
                "ids": ids[:n_tokens].tolist(),
            }
            yield batch | dict(
                zip(("doc_id", "content", "token_start"), origin)
            ) | slot_fields


def assert_batches_match_texts(batches, texts):
    """Assert that the batches are valid and their sequences concatenate to the token IDs of each text."""
    expected = {
        doc_id: [*byte_tokenizer().encode_ordinary(text), END]
        for doc_id, text in texts.items()
    }
    rows = list(unpacked(batches))
    rebuilt = defaultdict(list)
    assert_valid_plan(
        rows, {doc_id: len(ids) for doc_id, ids in expected.items()}, 65_536
    )
    for row in sorted(rows, key=lambda row: row["token_start"]):
        rebuilt[row["doc_id"]] += row["ids"]
    assert rebuilt == expected


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, n_buckets):
    def total_padded_length(boundaries):
        return sum(
            n * min(end for end in boundaries if end >= length)
            for length, n in histogram.items()
        )

    *shorter_lengths, longest = sorted(histogram)
    best = min(
        total_padded_length([*subset, longest])
        for size in range(n_buckets)
        for subset in combinations(shorter_lengths, size)
    )
    actual = find_optimal_boundaries(histogram, n_buckets)
    assert len(actual) <= n_buckets and total_padded_length(actual) == best


def test_tie_break_prefers_lower_boundary():
    assert find_optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_batch_plan_for_skewed_lengths_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = dict(
        enumerate(
            [0, 64, 65, 128, 5000]
            + [17] * 300
            + [rng.randrange(200) for _ in range(300)]
        )
    )
    docs = create_df(spark, "doc_id bigint, n_tokens bigint", *lengths.items())
    baseline = plan_batches(docs, 64, 4, 300)
    assert_valid_plan(baseline.toArrow().to_pylist(), lengths, 300)
    with session.settings(spark, CLUSTER_LIKE_CONF):
        assert sorted(
            collect_tuples(plan_batches(docs.repartition(7), 64, 4, 300))
        ) == sorted(collect_tuples(baseline))


def test_rows_without_tokens_and_duplicate_rows(spark):
    docs = create_df(
        spark,
        "doc_id bigint, n_tokens bigint",
        (1, None),
        (2, -3),
        (3, 0),
        (4, 5),
        (4, 5),
        (None, 5),
    )
    plan = plan_batches(docs, 8, 2, 100)
    assert sorted(collect_tuples(plan.filter("doc_id < 4"))) == [
        (doc_id, 0, 0, None, None, None, None) for doc_id in (1, 2, 3)
    ]
    assert sorted(collect_tuples(plan.filter("n_tokens = 5"), "batch_id", "slot")) == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]


def test_batches_are_filled_with_padded_ids(spark):
    encoded = create_df(
        spark,
        "doc_id bigint, token_ids array<int>",
        (0, [1, 2, 3, 4, 5]),
        (1, [6]),
        (2, []),
    )
    plan = plan_batches(
        encoded.selectExpr("doc_id", "size(token_ids) AS n_tokens"), 3, 1, 9
    )
    ((ids, lengths),) = collect_tuples(
        fill_batches(plan, encoded, pad_id=0), "input_ids", "lengths"
    )
    assert sorted(zip(ids, lengths)) == [([1, 2, 3], 3), ([4, 5, 0], 2), ([6, 0, 0], 1)]


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(
            create_df(spark, "doc_id bigint, n_tokens bigint"),
            max_length=10,
            token_budget=9,
        )


def test_packs_edge_case_texts_and_null_or_duplicate_ids_losslessly_on_any_physical_plan(
    spark, monkeypatch
):
    monkeypatch.setattr("tickerfold.llm.batches.BATCHES_PER_CELL", 2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(1, 90)),
        (None, random_text(2, 9)),
        (4, random_text(3, 500)),
        (4, random_text(3, 500)),
    ]
    docs = documents(
        spark, *({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    )
    batches = pack_documents(
        docs, resolve_vocabulary_path(queries.BYTE_RANKS), 64, 4, 300
    )
    encoded = [
        (doc_id, [*byte_tokenizer().encode_ordinary(text or ""), END])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    actual = list(unpacked(batches))
    sequences = [(row["doc_id"], row["token_start"], row["ids"]) for row in actual]
    assert sorted(sequences, key=str) == sorted(expected, key=str)
    assert len({(row["doc_id"], row["content"]) for row in actual}) == len(rows) - 1
    rekeyed_rows = [
        row | {"doc_id": doc_id, "token_start": 0} for doc_id, row in enumerate(actual)
    ]
    assert_valid_plan(
        rekeyed_rows, {row["doc_id"]: row["n_tokens"] for row in rekeyed_rows}, 300
    )

    with session.settings(spark, CLUSTER_LIKE_CONF):
        repacked = pack_documents(
            docs.repartition(3), resolve_vocabulary_path(queries.BYTE_RANKS), 64, 4, 300
        )
        assert sorted(collect_tuples(repacked)) == sorted(collect_tuples(batches))
    assert all(
        re.search(r"ReusedExchange \[[^]]*ids#", physical_plan(df))
        for df in (batches, repacked)
    )


def test_corpus_batches_match_texts_with_low_padding(spark, corpus_dir, corpus_texts):
    batches = pack_documents(
        queries.read_documents(spark, corpus_dir),
        resolve_vocabulary_path(queries.BYTE_RANKS),
    )
    assert_batches_match_texts(batches, corpus_texts)
    manifest = queries.training_batches(spark, corpus_dir)
    assert dict(collect_tuples(manifest, "batch_id", "ids_sha256")) == dict(
        collect_tuples(batches, "batch_id", "sha2(input_ids, 256)")
    )
    fill_ratio_expr = "sum(aggregate(lengths, 0, (total, n) -> total + n)) / sum(size(lengths) * padded_length)"
    assert collect_tuples(manifest, fill_ratio_expr)[0][0] > 0.9
