"""Tests that queries with no SQL equivalent match plain Python reference implementations."""

import json
import math
from collections import Counter, defaultdict
from datetime import timezone

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, connect_duckdb, read_table
from tickerfold.datasets import MARGINS
from tickerfold.queries import analysts, facts, peers, valuation
from tickerfold.queries.sql import equivalent_sql

IDENTIFIERS = ["data_source", "symbol", "year", "quarter", "period", "date"]


def sql_rows(data_dir, query_name, source_table=""):
    connection = connect_duckdb(data_dir)
    return (
        connection.sql(equivalent_sql(query_name).replace("source_table", source_table))
        .to_arrow_table()
        .to_pylist()
    )


def expected_record_fields(response):
    """Return each response record's fields as strings, adding request parameters that no record contains."""
    body = (
        brute_force.parse_json(response["body"]) if response["status"] == 200 else None
    )
    records = [
        item
        for item in (body if isinstance(body, list) else [body])
        if isinstance(item, dict) and item
    ]
    request_params = {
        name: response[name]
        for name in IDENTIFIERS[1:5]
        if not any(name in record for record in records)
    }
    return [
        {
            name: None if v is None else str(v)
            for name, v in (record | request_params).items()
        }
        for record in records
    ]


@pytest.fixture
def files(data_dir):
    return list(brute_force.parse_valid_files(read_table(data_dir, "staged_files")))


@pytest.fixture
def staged_rows(files):
    return [
        (name, row_no, brute_force.non_empty_cells(header, row))
        for name, header, rows in files
        for row_no, row in enumerate(rows, 1)
    ]


@pytest.fixture
def master_rows(files, staged_rows):
    files_without_source = {
        name
        for name, header, _ in files
        if "data_source" not in map(brute_force.normalized, header)
    }
    return [
        (
            name,
            row_no,
            cells
            | (
                {"data_source": name.split("_")[0] or None}
                if name in files_without_source
                else {}
            ),
        )
        for name, row_no, cells in staged_rows
    ]


@pytest.fixture
def edges(data_dir):
    return [
        (row["symbol"], row["peer_symbol"])
        for row in read_table(data_dir, "stock_peers")
    ]


def test_metric_bag_export(spark, data_dir):
    expected_by_key = {
        (row["symbol"], row["date"]): row
        for row in sql_rows(data_dir, "kept", "financial_ratios")
    }
    exported_rows = facts.metric_bag_export(spark, data_dir).toArrow().to_pylist()

    assert len(exported_rows) == len(expected_by_key)
    for row in exported_rows:
        source_row = expected_by_key.pop((row["symbol"], row["date"]))
        metrics = {
            name: value
            for name, value in source_row.items()
            if isinstance(value, float)
        }
        assert (json.loads(row["bag_json"]), row["n_keys"]) == (metrics, len(metrics))
        assert [row[name] for name in MARGINS] == [source_row[name] for name in MARGINS]


def test_peer_groups(spark, data_dir, edges):
    mutual_edges = set(edges) & {(target, source) for source, target in edges}
    components = brute_force.components(brute_force.peer_lists(edges), mutual_edges)
    expected = [
        {"symbol": node, "group_symbol": min(members), "group_size": len(members)}
        for node, members in components.items()
    ]
    assert_same_rows(peers.peer_groups(spark, data_dir), expected)


def test_peer_centrality(spark, data_dir, edges):
    adjacency = brute_force.peer_lists(edges)
    in_degrees = Counter(peer for neighbors in adjacency.values() for peer in neighbors)
    expected = [
        {
            "symbol": node,
            "score": score,
            "n_listed_by": in_degrees[node],
            "n_peers": len(adjacency[node]),
        }
        for node, score in brute_force.page_rank(edges, 20).items()
    ]
    assert_same_rows(peers.peer_centrality(spark, data_dir), expected)


def test_peer_crawl_depth(spark, data_dir, edges):
    responses = read_table(data_dir, "api_responses")
    origins = {
        row["symbol"]
        for row in responses
        if row["data_source"] == "earning_call_transcript"
    }
    reachable_nodes = brute_force.nearest_origins(edges, origins)
    expected = [
        {"symbol": node, "hops": hops, "origin": origin}
        for node, (hops, origin) in reachable_nodes.items()
    ]
    assert_same_rows(peers.peer_crawl_depth(spark, data_dir), expected)


def test_approx_coverage_counts(spark, data_dir):
    pairs_by_span = defaultdict(list)
    for row in read_table(data_dir, "price_targets"):
        if row["symbol"] is not None and row["published_date"] and row["analyst_name"]:
            month = row["published_date"].astimezone(timezone.utc).strftime("%Y-%m")
            for span in (month, month[:4], "all"):
                pairs_by_span[span].append((row["symbol"], row["analyst_name"]))
    estimates = analysts.approx_coverage_counts(spark, data_dir).collect()

    assert sorted((row.span, row.n_rows) for row in estimates) == sorted(
        (span, len(pairs)) for span, pairs in pairs_by_span.items()
    )
    for row in estimates:
        exact_counts = [
            len(set(values))
            for values in (*zip(*pairs_by_span[row.span]), pairs_by_span[row.span])
        ]
        assert [row.n_symbols, row.n_analysts, row.n_pairs] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_approx_top_symbols(spark, data_dir):
    counts = Counter(
        row["symbol"]
        for row in read_table(data_dir, "price_targets")
        if row["symbol"] is not None
    )
    total = counts.total()
    estimates = analysts.approx_top_symbols(spark, data_dir).collect()

    assert {row.symbol for row in estimates} >= {
        symbol for symbol, count in counts.items() if count >= 0.01 * total
    }
    for row in estimates:
        assert row.total_rows == total
        assert (
            abs(row.estimated_rows - counts[row.symbol])
            <= 0.005 * total
            <= counts[row.symbol]
        )


def test_approx_metric_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in sql_rows(data_dir, "dated", "financial_ratios"):
        for metric, value in row.items():
            if isinstance(value, float):
                groups[row["date"].year, metric].append(value)
    quantiles = valuation.approx_metric_quantiles(spark, data_dir).collect()

    expected_keys = [
        (*group, percent) for group in groups for percent in (5, 25, 50, 75, 95)
    ]
    assert sorted(row[:3] for row in quantiles) == sorted(expected_keys)
    for row in quantiles:
        values = np.array(groups[row.year, row.metric])
        assert row.n_values == len(values) and values.min() <= row.value <= values.max()
        assert (values < row.value).sum() <= (row.percent + 1) / 100 * len(values) + 1
        assert (values <= row.value).sum() >= (row.percent - 1) / 100 * len(values) - 1
