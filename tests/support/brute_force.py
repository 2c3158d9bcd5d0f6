"""Brute-force Python reference implementations of operations SQL cannot express. They share no logic with the library."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date

import duckdb

from tests.support import awkward
from tickerfold.queries.sql import equivalent_sql

TABLE_BY_PREFIX = {
    "income": "income_statements",
    "balance": "balance_sheets",
    "cash": "cash_flow_statements",
    "ratios": "financial_ratios",
    "analyst": "analyst_estimates",
    "earning": "earnings_transcripts",
    "news": "company_news",
    "enterprise": "enterprise_values",
    "dcf": "discounted_cash_flow",
    "price": "price_targets",
}
INVALID = object()


def parse_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def split_csv(content):
    """Parse CSV one character at a time and return ``(error, rows)``. The error is None for a valid file."""
    rows, row, cell, state, position = [], [], "", "line start", 0
    while position < len(content):
        char = content[position]
        pair = content[position : position + 2]
        if state == "quoted":
            if pair == '""':
                position += 1
            elif char == '"':
                state, char = "plain", ""
            cell += char
        elif char == "\n" or pair == "\r\n":
            if state != "line start":
                rows.append([*row, cell])
            row, cell, state = [], "", "line start"
        elif char == ",":
            row, cell, state = [*row, cell], "", "cell start"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            cell, state = cell + char, "plain"
        position += 1
    if state == "quoted":
        return "open_quote", []
    if state != "line start":
        rows.append([*row, cell])
    if not rows:
        return "empty", []
    return (
        ("overlong_row", [])
        if any(len(row) > len(rows[0]) for row in rows)
        else (None, rows)
    )


def parse_valid_files(files):
    """Yield the name, header and data rows of each valid CSV file, sorted by file name."""
    for file in sorted(files, key=lambda file: file["file_name"]):
        error, rows = split_csv(file["content"])
        if file["file_name"].endswith(".csv") and not error:
            yield file["file_name"], rows[0], rows[1:]


def normalized(name):
    return re.sub("[ -]", "_", name.lower())


def non_empty_cells(names, values):
    cells = {}
    for name, value in zip(names, values):
        if value:
            cells.setdefault(normalized(name), value)
    return cells


def extract_name(file_name):
    prefix = file_name.split("_")[0]
    return TABLE_BY_PREFIX.get(prefix, prefix)


def cast_value(text, dtype):
    if text is None or dtype == "string":
        return text
    try:
        if dtype == "date":
            if match := re.fullmatch(r"(\d\d)/(\d\d)/(\d{4})", text, re.ASCII):
                return date(int(match[3]), int(match[1]), int(match[2]))
            return (
                date.fromisoformat(text[:10])
                if re.match(r"\d{4}-\d\d-\d\d", text, re.ASCII)
                else None
            )
        number = float(text) if set(text) <= set("0123456789+-.eE") else math.nan
    except ValueError:
        return None
    if dtype == "int":
        return (
            int(number) if number.is_integer() and -(2**31) <= number < 2**31 else None
        )
    return number if dtype == "double" and math.isfinite(number) else None


def expected_fact_summary(records):
    """Build the expected summary of both fact tables from ``(table name, cells, origin)`` tuples in ingestion order."""
    text_sources = {
        "earnings_transcripts": "earning_call_transcript",
        "company_news": "news_press_releases",
    }
    rows_by_table = defaultdict(list)
    for ingest_seq, (table, cells, _) in enumerate(records):
        name = "company_texts" if table in text_sources else table
        if table in TABLE_BY_PREFIX.values():
            row = {
                column: cast_value(cells.get(column), dtype)
                for column, dtype in awkward.SCHEMAS[name].items()
            }
            rows_by_table[name].append(
                row | {"ingest_seq": ingest_seq, "data_source": text_sources.get(table)}
            )
    connection = duckdb.connect()
    for name in awkward.SCHEMAS:
        connection.from_arrow(awkward.to_arrow_table(name, rows_by_table[name])).create(
            name
        )
    common_columns = (
        "symbol, date, metric_type, period, fiscalyear, fiscalquarter, ingest_seq"
    )
    facts = connection.sql(
        f"""SELECT {common_columns}, n_metrics, bag['ev_sales_ratio'] AS ev_sales_ratio FROM ({equivalent_sql("fact_bags")})
        UNION ALL BY NAME SELECT {common_columns}, length(content) AS content_chars FROM ({equivalent_sql("documents")})"""
    )
    return [
        records[fact.pop("ingest_seq")][2] | fact
        for fact in facts.to_arrow_table().to_pylist()
    ]


def peer_lists(edges):
    """Map each company to the set of peers it lists, excluding self-loops."""
    adjacency = {node: set() for edge in edges for node in edge}
    for source, target in edges:
        adjacency[source] |= {target} - {source}
    return adjacency


def page_rank(edges, iterations):
    adjacency = peer_lists(edges)
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        contributions = Counter()
        for node, peers in adjacency.items():
            for peer in peers or adjacency:
                contributions[peer] += scores[node] / len(peers or adjacency)
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * contributions[node]
            for node in adjacency
        }
    return scores


def nearest_origins(edges, origins):
    """Return ``(hops, nearest origin)`` for each reachable node by relaxing all edges until convergence."""
    nearest = {origin: (0, origin) for origin in origins}
    while True:
        previous = dict(nearest)
        for source, target in edges:
            if source in nearest:
                candidate = (nearest[source][0] + 1, nearest[source][1])
                nearest[target] = min(nearest.get(target, candidate), candidate)
        if nearest == previous:
            return nearest


def components(nodes, edges):
    """Map each node to the members of its connected component."""
    members = {node: {node} for node in nodes}
    for left, right in edges:
        merged = members[left] | members[right]
        members.update(dict.fromkeys(merged, merged))
    return members


def two_hop_neighbours(edges, limit):
    adjacency = peer_lists(edges)
    for node, peers in adjacency.items():
        path_counts = Counter(
            neighbour
            for peer in peers
            for neighbour in adjacency[peer] - peers - {node}
        )
        for position, candidate in enumerate(
            sorted(
                path_counts, key=lambda neighbour: (-path_counts[neighbour], neighbour)
            )[:limit],
            1,
        ):
            yield {
                "src": node,
                "candidate": candidate,
                "n_paths": path_counts[candidate],
                "position": position,
            }
