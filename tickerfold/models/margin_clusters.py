"""Cluster companies by margins, as a learned alternative to the peer lists in the source data."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast

from tickerfold.operators.keys import aggregate
from tickerfold.plans import history
from tickerfold.session import checkpoint

MARGIN_FEATURES = ("grossprofitmargin", "ebitdamargin", "netprofitmargin")


def cluster(ratios: DataFrame, n_clusters: int = 6, seed: int = 7) -> DataFrame:
    """Return each company's latest margins, k-means ``cluster`` and ``distance`` to the cluster centroid.

    Companies with a margin outside +/-100% are excluded, since each outlier would form its own cluster.
    """
    features = checkpoint(
        history.latest(ratios.filter("date IS NOT NULL"))
        .filter(" AND ".join(f"abs({name}) <= 1" for name in MARGIN_FEATURES))
        .select(
            "symbol",
            *MARGIN_FEATURES,
            array_to_vector(array(*MARGIN_FEATURES)).alias("features"),
        )
    )
    if features.isEmpty():
        return features.selectExpr(
            "symbol", *MARGIN_FEATURES, "0 AS cluster", "0D AS distance"
        )
    clustered = (
        KMeans(k=n_clusters, seed=seed, tol=1e-3, predictionCol="cluster")
        .fit(features)
        .transform(features)
    )
    # Broadcast the centroids, which have only one row per cluster.
    centroids = broadcast(
        aggregate(
            clustered,
            ["cluster"],
            *(f"avg({name}) AS mean_{name}" for name in MARGIN_FEATURES),
        )
    )
    sq_dist = " + ".join(f"pow({name} - mean_{name}, 2)" for name in MARGIN_FEATURES)
    return clustered.join(centroids, "cluster").selectExpr(
        "symbol", *MARGIN_FEATURES, "cluster", f"sqrt({sq_dist}) AS distance"
    )
