"""Incremental connected components over edges between integer node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tickerfold.llm.tasks import distribute_library
from tickerfold.operators.graph import find_component_roots
from tickerfold.session import materialize

LINKS_PER_TASK = 500_000


def merge_components(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Merge ``edges`` (``src``, ``dst``) into ``roots`` and return the component ``root`` of each non-root ``node``.

    Each task first contracts its local edges into star graphs, like a combiner, leaving few or no distributed steps.
    """
    distribute_library(edges.sparkSession)
    edges = materialize(edges)
    if roots is not None:
        if edges.isEmpty():
            return roots
        edges = edges.unionByName(roots.selectExpr("node AS src", "root AS dst"))
    coalesced_df = edges.coalesce(edges.count() // LINKS_PER_TASK + 1)
    return find_component_roots(
        coalesced_df.mapInArrow(_contract_edges, "src bigint, dst bigint")
    )


def with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.append(edges["src"].to_numpy(), edges["dst"].to_numpy()), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (parents[endpoints[0]] != parents[endpoints[1]]).any():
        np.minimum.at(
            parents, parents[endpoints].max(axis=0), parents[endpoints].min(axis=0)
        )
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return pa.record_batch({"src": nodes, "dst": nodes[parents]})
