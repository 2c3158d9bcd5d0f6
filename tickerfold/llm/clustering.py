"""Integer k-means clustering, with distances computed from bit planes.

Each vector is quantised and packed once, using one machine word per bit plane of 64 components. Its dot product with a
centroid is then a weighted sum of AND-popcounts, which gives the exact squared distance. Each iteration scans the
packed table once: every task computes partial sums per cluster, and only those are shuffled, regardless of cluster
size. The sums and distances are exact, so the result does not depend on partitioning or task retries.

The input requires ``vec_id`` and ``embedding``; other columns are ignored. A vector is dropped if it is null, has the
wrong length, or has a null or non-finite component. Duplicate rows and rows with a null id are all counted. Distance
ties go to the lowest cluster index, and an empty cluster keeps its centroid. With fewer vectors than clusters there are
fewer centroids, and empty input gives an empty result. Vectors of large magnitude are still assigned exactly, but a
distance or inertia that overflows 64 bits is reported as null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from tickerfold.functions.literals import literal, literals
from tickerfold.llm import vectors
from tickerfold.llm.tasks import distribute_library
from tickerfold.operators.keys import aggregate
from tickerfold.session import materialize

_WORDS_PER_CHUNK = 1 << 18


def cluster_vectors(
    embeddings: DataFrame,
    n_clusters: int,
    dimensions: int = 64,
    max_iter: int = 10,
    scale: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return each vector's ``cluster`` and squared ``distance`` to its centroid after ``max_iter`` Lloyd iterations.

    ``cluster_inertia`` and ``inertia`` are the per-cluster and overall sums of those distances. ``centroid_sha256`` is
    the digest of the centroid's comma-separated components.
    """
    packed_df = pack_vectors(embeddings, dimensions, scale)
    centroids = Centroids.fit(packed_df, n_clusters, dimensions, max_iter, seed)
    assigned_df = materialize(centroids.assign(packed_df))
    inertia_expr = "IF(count(distance) = count(*), try_sum(distance), NULL)"
    inertias = dict(aggregate(assigned_df, ["cluster"], inertia_expr).collect())
    total_inertia = (
        None if None in inertias.values() else _bigint_or_none(sum(inertias.values()))
    )
    inertia_literals = literals(
        inertias.get(cluster) for cluster in range(len(centroids.components))
    )
    return assigned_df.selectExpr(
        "*",
        f"CAST(array({inertia_literals}) AS array<bigint>)[cluster] AS cluster_inertia",
        f"bigint({literal(total_inertia)}) AS inertia",
        f"CAST(array({literals(centroids.digests())}) AS array<string>)[cluster] AS centroid_sha256",
    )


def pack_vectors(
    embeddings: DataFrame, dimensions: int = 64, scale: int = 1024
) -> DataFrame:
    """Return a materialized DataFrame of ``vec_id`` and the bit ``planes`` of ``floor(scale * embedding)``."""
    distribute_library(embeddings.sparkSession)
    width = vectors.WORD_BITS * vectors.words_per_plane(dimensions)

    def pack(components: pa.Array) -> pa.Array:
        return vectors.to_list_array(
            vectors.to_bit_planes(vectors.to_padded_matrix(components, width))
        )

    valid_df = embeddings.filter(
        f"size(embedding) = {dimensions} AND {vectors.IS_FINITE_EMBEDDING}"
    )
    planes = arrow_udf(pack, "array<bigint>")(expr(vectors.quantise_expr(scale)))
    return materialize(
        valid_df.select(col("vec_id").cast("bigint"), planes.alias("planes"))
    )


@dataclass(frozen=True, eq=False)
class Centroids:
    """Integer centroid ``components``, one row per centroid. The full set of vectors stays on the executors."""

    components: np.ndarray

    @classmethod
    def fit(
        cls,
        packed_df: DataFrame,
        n_clusters: int,
        dimensions: int = 64,
        max_iter: int = 10,
        seed: int = 0,
    ) -> Centroids:
        """Fit the centroids, initialising them from the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.

        Runs up to ``max_iter`` iterations and stops early once the centroids have converged.
        """
        if n_clusters < 1:
            raise ValueError("There must be at least one cluster.")
        sample_order = expr(f"sha2(concat('{seed}:', vec_id), 256)").asc_nulls_last()
        sample = (
            packed_df.orderBy(sample_order, "planes")
            .limit(n_clusters)
            .select("planes")
            .toArrow()["planes"]
            .combine_chunks()
        )
        if not len(sample):
            return cls(np.zeros((0, dimensions), np.int64))
        planes = vectors.read_bit_planes(sample, vectors.words_per_plane(dimensions))
        centroids = cls(vectors.from_bit_planes(planes)[:, :dimensions])
        for _ in range(max_iter):
            previous = centroids
            centroids = centroids.moved(packed_df)
            if np.array_equal(previous.components, centroids.components):
                break
        return centroids

    def moved(self, packed_df: DataFrame) -> Centroids:
        """Return updated centroids, each the mean of its assigned vectors, rounded down."""
        partial_sums = packed_df.select("planes").mapInArrow(
            self._sums, "cluster int, n bigint, sums array<decimal(38)>"
        )
        exploded_df = partial_sums.selectExpr(
            "cluster", "n", "posexplode(sums) AS (place, total)"
        )
        components = self.components.copy()
        for cluster, dim, total, n in aggregate(
            exploded_df, ["cluster", "place"], "sum(total)", "sum(n)"
        ).collect():
            components[cluster, dim] = int(total) // n
        return Centroids(components)

    def assign(self, packed_df: DataFrame) -> DataFrame:
        """Return the nearest ``cluster`` and the squared ``distance`` to it for each ``vec_id`` in ``packed_df``."""

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, planes, clusters, partial_distances in self._nearest(batches):
                distances = partial_distances + vectors.bit_plane_dot_products(
                    planes, planes, partial_distances.dtype
                )
                if distances.dtype == object:
                    distances = list(map(_bigint_or_none, distances))
                columns = [
                    chunk["vec_id"],
                    pa.array(clusters, pa.int32()),
                    pa.array(distances, pa.int64()),
                ]
                yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

        return packed_df.mapInArrow(
            assign_batches, "vec_id bigint, cluster int, distance bigint"
        )

    def digests(self) -> list[str]:
        """Return the SHA-256 of each centroid, serialised as comma-separated decimal integers."""
        return [
            hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()
            for row in self.components.tolist()
        ]

    def _nearest(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk with its planes, nearest clusters, and squared distances minus the rows' squared norms."""
        n_words = vectors.words_per_plane(dimensions := self.components.shape[1])
        centroid_planes = vectors.to_bit_planes(
            np.pad(
                self.components, [(0, 0), (0, vectors.WORD_BITS * n_words - dimensions)]
            )
        )
        chunk_size = max(1, _WORDS_PER_CHUNK // max(1, centroid_planes.size))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                planes = vectors.read_bit_planes(chunk["planes"], n_words)
                dtype = vectors.select_int_dtype(
                    dimensions << 2 * max(planes.shape[1], centroid_planes.shape[1])
                )
                scores = vectors.bit_plane_dot_products(
                    centroid_planes, centroid_planes, dtype
                ) - 2 * vectors.bit_plane_dot_products(
                    planes[:, None], centroid_planes, dtype
                )
                yield chunk, planes, scores.argmin(axis=1), scores.min(axis=1)

    def _sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(self.components), np.int64)
        sums = np.zeros(self.components.shape, object)
        for _, planes, clusters, partial_distances in self._nearest(batches):
            order = np.argsort(clusters)
            cluster_ids, starts, sizes = np.unique(
                clusters[order], return_index=True, return_counts=True
            )
            members = vectors.from_bit_planes(planes[order])[:, : sums.shape[1]].astype(
                partial_distances.dtype
            )
            sums[cluster_ids] += np.add.reduceat(members, starts).astype(object)
            counts[cluster_ids] += sizes
        non_empty = np.flatnonzero(counts)
        totals = pa.array(sums[non_empty].tolist(), pa.list_(pa.decimal128(38)))
        yield pa.record_batch(
            {
                "cluster": pa.array(non_empty, pa.int32()),
                "n": counts[non_empty],
                "sums": totals,
            }
        )


def _bigint_or_none(value: int) -> int | None:
    return value if value <= vectors.BIGINT_MAX else None
