"""Tests that hard negative mining with one-bit quantization matches brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support.compare import read_table
from tests.support.frames import (
    CLUSTER_LIKE_CONF,
    create_df,
    physical_plan,
    collect_tuples,
)
from tests.test_lost_executors import losing_the_executor
from tickerfold.llm import hard_negatives
from tickerfold.llm.hard_negatives import (
    VectorBlock,
    QuantizedTable,
    MiningConfig,
    mine_hard_negatives,
)
from tickerfold.llm.queries import read_embeddings
from tickerfold.llm.sign_codes import SignQuantizer
from tickerfold.session import settings

LIMIT = 2**63 - 1


def table(spark, rows):
    return create_df(spark, "vec_id bigint, embedding array<double>, label int", *rows)


def random_embeddings(n_rows, dimensions, stddev=1.0):
    rng = random.Random(n_rows)
    return [
        (n, [rng.gauss(0, stddev) for _ in range(dimensions)], rng.randrange(4))
        for n in range(n_rows)
    ]


def collect_mined_triplets(df, anchor_stride, config=MiningConfig()):
    return sorted(
        collect_tuples(
            mine_hard_negatives(df, col("vec_id") % anchor_stride == 0, config)
        )
    )


def brute_force_triplets(rows, anchor_stride):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = (label, [math.floor(256 * x) for x in vector])
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor, (label, query) in valid_rows.items():
        if anchor % anchor_stride:
            continue
        scores = {
            n: sum(a * b for a, b in zip(query, vector))
            for n, (_, vector) in valid_rows.items()
            if n != anchor
        }
        scores = {n: max(-LIMIT, min(score, LIMIT)) for n, score in scores.items()}
        ranked = sorted(scores, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if valid_rows[n][0] == label][:5]:
            pos_score = scores[positive]
            negatives = [
                n
                for n in ranked
                if valid_rows[n][0] != label
                and 30 * pos_score <= 100 * scores[n] <= 90 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, n, pos_score, scores[n])
                for rank, n in enumerate(negatives[:10], 1)
            ]
    return sorted(triplets)


@given(
    st.integers(1, 5),
    st.integers(1, 8),
    st.integers(0, 24),
    st.sampled_from([64, 192]),
    st.integers(0, 99),
)
def test_inner_product_estimates_are_within_error_bounds(
    levels, query_bits, bits, width, seed
):
    rng = np.random.default_rng(seed)
    quantizer = SignQuantizer(levels, query_bits, seed)
    rows = rng.integers(-(2**bits), 2**bits, (12, width), endpoint=True)
    rows = np.vstack(
        [
            rows,
            -rows[:2],
            rows[:4] * (rng.random(width) < 0.03),
            rows[:1] * 0,
            rows[:1] * 0 + 1,
        ]
    )
    codes = quantizer.encode(rows)
    for query in rows:
        estimates, error_bounds = quantizer.estimate(query, codes)
        assert (np.abs(rows @ query - estimates) <= error_bounds).all()


def test_error_bounds_prune_most_rows_before_exact_scoring(spark, sample_dir):
    index = QuantizedTable.build(
        read_embeddings(spark, sample_dir), lit(True), 256, SignQuantizer()
    )
    rows = index.rows.toArrow().sort_by("vec_id")
    block = VectorBlock(rows, index.coder, index.width)
    scored_fractions = []
    for query in rows["components"][:20].to_pylist():
        search = block.search(np.array(query), np.ones(len(rows), bool))
        assert len(search.best(10, 5_000, 20_000)[0]) == 10
        scored_fractions.append(search.is_scored.mean())
    assert np.mean(scored_fractions) < 0.25


@pytest.mark.parametrize(
    "coder", [SignQuantizer(), SignQuantizer(levels=1, query_bits=1)]
)
def test_matches_brute_force_on_sample_embeddings(spark, corpus_dir, coder):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table(corpus_dir, "embeddings")
    ]
    assert (
        collect_mined_triplets(
            read_embeddings(spark, corpus_dir), 20, MiningConfig(coder=coder)
        )
        == brute_force_triplets(rows, 20)
        != []
    )


def test_handles_ties_duplicate_vectors_and_many_blocks_despite_executor_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK_COMPONENTS", 64 * 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK_COMPONENTS", 64 * 20)
    rounded = [
        (n, [round(x) / 256 for x in vector], label)
        for n, vector, label in random_embeddings(600, 3, 2)
    ]
    rows = [
        (n, vector if n % 3 else [3 / 256, 0.0, 1 / 256], label)
        for n, vector, label in rounded
    ]
    with settings(spark, CLUSTER_LIKE_CONF), losing_the_executor(spark):
        result_df = mine_hard_negatives(table(spark, rows), col("vec_id") % 10 == 0)
        assert sorted(collect_tuples(result_df)) == brute_force_triplets(rows, 10)
    assert "Broadcast" not in physical_plan(result_df)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = random_embeddings(60, 5)
    rows += [
        rows[0],
        rows[3],
        (5, [9.0], 0),
        (None, [1.0], 1),
        (70, None, 1),
        (75, [1.0], None),
        (80, [], 1),
    ]
    rows += [(85, [0.5] * 700, 2), (-5, [0.0] * 5, 2), (90, [1.0], 77)]
    rows += [
        (100 + 5 * n, [invalid, 1.0], 1)
        for n, invalid in enumerate([None, math.nan, math.inf])
    ]
    colliding_cols = dict.fromkeys(
        ["components", "is_anchor", "cell", "rank", "x", "codes"], lit("mine")
    )
    assert collect_mined_triplets(
        table(spark, rows).withColumns(colliding_cols), 5
    ) == brute_force_triplets(rows, 5)


def test_negative_score_range_is_inclusive(spark):
    scores = {
        1: (100, 0),
        2: (91, 1),
        3: (90, 1),
        4: (30, 1),
        5: (29, 1),
        6: (-100, 0),
        7: (-50, 1),
    }
    rows = [
        (0, [1 / 256], 0),
        *((n, [score / 256], label) for n, (score, label) in scores.items()),
    ]
    assert collect_mined_triplets(table(spark, rows), 100) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 4, 100, 30),
    ]


def test_large_scores_are_exact_until_they_saturate(spark):
    rows = random_embeddings(120, 4, 6e6)
    expected = brute_force_triplets(rows, 10)
    assert collect_mined_triplets(table(spark, rows), 10) == expected
    assert {row[4] == LIMIT for row in expected} == {True, False}


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]])
def test_returns_no_triplets_for_too_few_rows(spark, rows):
    assert collect_mined_triplets(table(spark, rows), 100) == []
