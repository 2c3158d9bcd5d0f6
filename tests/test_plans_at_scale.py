"""Tests for physical plan properties that timings on small datasets cannot reveal."""

import re

import pytest

from tests.support.frames import CLUSTER_LIKE_CONF, physical_plan
from tickerfold.operators.keys import aggregate, match
from tickerfold.queries import analysts, peers, valuation
from tickerfold.session import settings, repartition_for_parsing


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [(analysts.price_target_report, 1), (peers.peer_metrics, 5)],
)
def test_partial_deduplication_runs_before_shuffle(
    spark, sample_dir, query, n_shuffles
):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = physical_plan(query(spark, sample_dir))
    assert (
        plan.count("row_number(), 1, Partial")
        == plan.count("row_number(), 1, Final")
        > 0
    )
    assert plan.count("Exchange hashpartitioning") == n_shuffles


def test_valuation_lookups_share_one_shuffle_of_statements(spark, sample_dir):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = physical_plan(valuation.derived_metrics(spark, sample_dir))
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning") <= 6


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_aggregate_splits_skewed_partition(spark, how):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, CLUSTER_LIKE_CONF | skew_join_conf):
        skewed_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
            "IF(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v"
        )
        joined_df = match(
            skewed_df, aggregate(skewed_df, ["k"], "count(*) AS n"), ["k"], how
        )
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(
    ("size", "shuffled"), [(100_000, False), (3_000_000, True), (10**14, False)]
)
def test_repartitions_for_parsing_only_when_scan_would_leave_cores_idle(
    spark, monkeypatch, size, shuffled
):
    monkeypatch.setattr("tickerfold.session.planned_bytes", lambda _: size)
    monkeypatch.setattr("tickerfold.session.task_count", lambda _: 8)
    assert (
        "Exchange" in physical_plan(repartition_for_parsing(spark.range(9)))
    ) == shuffled
