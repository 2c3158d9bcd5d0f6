"""Connected components match an all-pairs comparison, while the number of comparisons stays roughly linear."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    collect_by_id,
    documents,
    random_text,
    shingles,
)
from tests.support.frames import CLUSTER_LIKE_CONF, create_df, collect_tuples
from tickerfold.llm import components, near_dedup, queries
from tickerfold.llm.documents import filter_deduplicated
from tickerfold.llm.near_dedup import LshConfig, near_duplicates
from tickerfold.session import settings


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["one", "other"])
    return " ".join(words)


def assert_equals_brute_force(spark, texts, shingle_size):
    actual = collect_by_id(
        near_duplicates(documents(spark, *texts), LshConfig(shingle_size)),
        "n_shingles",
        "component_id",
        "kept",
    )
    component_ids = brute_force_components(dict(enumerate(texts)), shingle_size)
    assert actual == {
        n: (len(shingles(text, shingle_size)), component_ids[n], component_ids[n] == n)
        for n, text in enumerate(texts)
    }
    return component_ids


def test_edge_case_texts_thresholds_and_transitive_chains(spark):
    words = random_text(0, 400).split()
    long_text = random_text(1, 30_000)
    at_threshold = [" ".join(words[:n]) for n in (103, 83)] + [
        " ".join(words[200 : 200 + n]) for n in (103, 82)
    ]
    chain = [
        " ".join(random_text(2, 400).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    texts = [
        *at_threshold,
        *chain,
        long_text,
        apply_random_edits(long_text, 0, 50),
        "One  two",
        "one\ntwo",
        "É b",
        "é b",
        *EDGE_CASE_TEXTS * 2,
    ]
    component_ids = assert_equals_brute_force(spark, texts, 4)
    assert [component_ids[doc_id] for doc_id in (1, 3, 23, 25, 27, 29)] == [
        0,
        3,
        4,
        24,
        26,
        29,
    ]


def test_large_group_near_threshold_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_FIRST_PIVOTS", 2)
    with settings(spark, CLUSTER_LIKE_CONF):
        component_ids = assert_equals_brute_force(
            spark,
            [
                apply_random_edits(random_text(3, 70), seed, 2 + seed % 2)
                for seed in range(250)
            ],
            5,
        )
    assert 20 < len(set(component_ids.values())) < 230


def track_pair_counts(monkeypatch, func_name):
    """Patch ``func_name`` and return a list that records the number of pairs passed to each call."""
    pair_counts = []
    original = getattr(near_dedup, func_name)
    monkeypatch.setattr(
        near_dedup,
        func_name,
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original(pairs, *args),
    )
    return pair_counts


def test_large_group_of_templated_pages_sends_few_texts_to_python(spark, monkeypatch):
    n_hashed, n_sent = (
        track_pair_counts(monkeypatch, func_name)
        for func_name in ("_plausible", "_confirmed")
    )
    assert_equals_brute_force(
        spark,
        [apply_random_edits(random_text(6, 100), seed, 4) for seed in range(600)],
        4,
    )
    assert sum(n_hashed) > 10 * 600 and sum(n_sent[1:]) < 600


def test_hot_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    n_hashed, n_compared = (
        track_pair_counts(monkeypatch, func_name)
        for func_name in ("_plausible", "_confirmed")
    )
    passage = random_text(4, 100)
    partial_overlaps = [
        f"{passage} {random_text(seed, 40)}" for seed in range(1000, 2000)
    ]
    near_duplicate_texts = [
        f"{passage} {random_text(seed, 3)}" for seed in range(2000, 3000)
    ]
    actual = collect_by_id(
        near_duplicates(
            documents(
                spark,
                *partial_overlaps,
                *near_duplicate_texts,
                *[random_text(5, 50)] * 1000,
            )
        ),
        "component_id",
    )
    assert actual == {
        doc_id: min(doc_id, doc_id // 1000 * 1000 or doc_id) for doc_id in range(3000)
    }
    assert sum(n_compared + n_hashed) < 25 * 2000


def test_null_and_duplicate_ids(spark):
    first, second, third = (random_text(seed, 90) for seed in range(3))
    rows = [
        (None, first),
        (4, first + " x"),
        (4, first + " x"),
        (None, second),
        (4, third),
        (2, third + " y"),
    ]
    docs = documents(
        spark, *({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    )
    actual = near_duplicates(docs)
    expected = [
        (None, 4, False),
        (4, 4, True),
        (4, 4, True),
        (None, None, True),
        (4, 2, False),
        (2, 2, True),
    ]
    assert sorted(
        collect_tuples(actual, "doc_id", "component_id", "kept"), key=str
    ) == sorted(expected, key=str)
    assert sorted(
        collect_tuples(filter_deduplicated(docs, actual), "doc_id", "text"), key=str
    ) == sorted(rows[1::2], key=str)


def test_half_key_collision_rate_matches_theory():
    texts = [
        " ".join(random_text(seed, 104).split()[:n_words])
        for seed in range(400)
        for n_words in (104, 84)
    ]
    half_keys = np.array(LshConfig().sign(pa.array(texts))[2])
    n_collisions = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    probability = 0.8**4
    assert n_collisions.mean() == pytest.approx(28 * probability, rel=0.05)
    assert n_collisions.var() == pytest.approx(
        28 * probability * (1 - probability), rel=0.25
    )
    assert LshConfig().miss_probability(0.8) < 1e-5


def test_bucket_collision_requires_two_matching_half_keys(spark):
    rows = [
        (0, [1, 2, 3]),
        (1, [1, 4, 3]),
        (2, [1, 5, 6]),
        (3, [7, 5, 6]),
        (4, [1, 2, 3]),
    ]
    star_edges = collect_tuples(
        near_dedup.build_bucket_star_edges(
            create_df(spark, "node bigint, halves array<bigint>", *rows)
        ),
        "dst",
        "src",
    )
    assert sorted(star_edges) == [(0, 1), (0, 4), (2, 3)]


def test_star_edges_match_fully_enumerated_lsh_tables(spark):
    rng, buckets = random.Random(0), {}
    rows = [
        (node, [10 * index + rng.randrange(5) for index in range(6)])
        for node in range(150)
    ]
    for node, half_keys in rows:
        for key in combinations(half_keys, 2):
            buckets.setdefault(key, []).append(node)
    star_edges = collect_tuples(
        near_dedup.build_bucket_star_edges(
            create_df(spark, "node bigint, halves array<bigint>", *rows)
        ),
        "dst",
        "src",
    )
    assert sorted(star_edges) == sorted(
        {(center, leaf) for center, *leaves in buckets.values() for leaf in leaves}
    )


def test_generates_only_keys_missing_from_both_leaders(spark, monkeypatch):
    key_counts = []

    def match_spy(rows, other, keys, how, match=near_dedup.match):
        if keys == ["key"]:
            key_counts.append(rows.count())
        return match(rows, other, keys, how)

    monkeypatch.setattr(near_dedup, "match", match_spy)
    rows = list(enumerate([[0, 8], [1, 9], [2, 7], *[[0, 2]] * 300, [1, 2], [1, 2]]))
    star_edges = collect_tuples(
        near_dedup.build_bucket_star_edges(
            create_df(spark, "node bigint, halves array<bigint>", *rows)
        ),
        "dst",
        "src",
    )
    assert sorted(star_edges) == [*((3, node) for node in range(4, 303)), (303, 304)]
    assert key_counts == [2]


def test_merges_components_with_edges_spanning_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    edges = [
        *((n, n + 1) for n in random.Random(0).sample(range(60), 60)),
        *combinations(range(100, 105), 2),
    ]
    roots = components.merge_components(
        create_df(spark, "src bigint, dst bigint", *edges).repartition(7)
    )
    assert sorted(collect_tuples(roots)) == [(n, 0) for n in range(1, 61)] + [
        (n, 100) for n in range(101, 105)
    ]


def test_corpus_components_match_brute_force(spark, corpus_dir, corpus_texts):
    actual = collect_by_id(
        queries.near_duplicate_groups(spark, corpus_dir), "n_shingles", "component_id"
    )
    component_ids = brute_force_components(corpus_texts, 4)
    assert actual == {
        doc_id: (len(shingles(text, 4)), component_ids[doc_id])
        for doc_id, text in corpus_texts.items()
    }
