"""K-means clustering on two columns, with each iteration computed as an aggregate over all points.

Several deterministic initializations are refined together in the same passes. Random
initialization, as in MLlib, can waste clusters on a few outliers and is not reproducible.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    from_json,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
)

from rostrum.operators.reshape import fan_out
from rostrum.sources.checkpoints import checkpoint, checkpoint_and_measure

# Each initialization splits the points into quantile buckets along one of these directions, so the
# result is at least as good as any of those splits.
_DIRECTIONS = [(1, 0), (0, 1), (1, 1), (1, -1)]
# Stop when no initialization reduces its sum of squared distances by more than this fraction.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 500


def assign_clusters(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Add a ``cluster`` label, numbered from 0 in centroid order along the first column.

    ``columns`` must name two columns without nulls. Distances are Euclidean after dividing each
    column by its standard deviation.
    """
    df, stats = checkpoint_and_measure(df, deviations=array(*map(stddev_pop, columns)))
    if None in stats["deviations"]:
        return df.withColumn("cluster", lit(0))
    x, y = (
        col(name) / (stddev or 1) for name, stddev in zip(columns, stats["deviations"])
    )
    points = checkpoint(
        df.groupBy(x.alias("x"), y.alias("y")).agg(count("*").alias("n"))
    )

    centroids = _init_centroids(points, k)
    costs = np.inf
    for _ in range(_MAX_ITERATIONS):
        prev_costs = costs
        centroids, costs = _update_centroids(points, centroids)
        if (costs >= (1 - _TOLERANCE) * prev_costs).all():
            break
    best_centroids = _centroids_literal([sorted(centroids[costs.argmin()].tolist())])[0]
    return df.withColumn(
        "cluster", _nearest_centroid(x, y, best_centroids, k)["cluster"]
    )


def _init_centroids(points: DataFrame, k: int) -> np.ndarray:
    """Return ``k`` initial centroids per direction. Empty buckets reuse another bucket's centroid."""
    projections = [a * col("x") + b * col("y") for a, b in _DIRECTIONS]
    fractions = [(i + 1) / k for i in range(k)]
    quantiles = points.agg(
        *[percentile_approx(value, fractions) for value in projections]
    ).first()
    variants = [
        {
            "start": init_idx,
            "cluster": sum(
                ((value > bound).cast("int") for bound in bounds[:-1]), lit(0)
            ),
        }
        for init_idx, (value, bounds) in enumerate(zip(projections, quantiles))
    ]
    buckets = fan_out(points, variants, keep=points.columns).groupBy("start", "cluster")
    means = sorted(buckets.agg(*_weighted_means()).collect())
    centroids = np.tile(means[0][2:], (len(_DIRECTIONS), k, 1))
    for init_idx, cluster, *mean in means:
        centroids[init_idx, cluster] = mean
    return centroids


def _update_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one iteration of Lloyd's algorithm.

    Returns the updated centroids and each initialization's cost before the update.
    """
    x, y = col("x"), col("y")
    exploded = points.select(
        "*",
        posexplode(_centroids_literal(centroids.tolist())).alias("start", "centres"),
    )
    nearest = _nearest_centroid(x, y, col("centres"), centroids.shape[1])
    assigned = exploded.withColumn("nearest", nearest)
    clusters = assigned.groupBy("start", "nearest.cluster")
    cost = col("nearest.distance") * col("n")

    new_centroids = np.full_like(centroids, np.nan)
    costs = np.zeros(len(centroids))
    for init_idx, cluster, cluster_cost, *mean in sorted(
        clusters.agg(F.sum(cost), *_weighted_means()).collect()
    ):
        new_centroids[init_idx, cluster] = mean
        costs[init_idx] += cluster_cost
    # Reinitialize empty clusters at the highest-cost point.
    if (is_empty := np.isnan(new_centroids[:, :, 0])).any():
        max_cost_points = assigned.groupBy("start").agg(F.max(struct(cost, x, y)))
        for init_idx, (_, *point) in max_cost_points.collect():
            new_centroids[init_idx, is_empty[init_idx]] = point
    return new_centroids, costs


def _nearest_centroid(x: Column, y: Column, centroids: Column, k: int) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``cluster`` index."""
    distances = [
        (x - centroids[i][0]) ** 2 + (y - centroids[i][1]) ** 2 for i in range(k)
    ]
    candidates = [
        struct(distance.alias("distance"), lit(i).alias("cluster"))
        for i, distance in enumerate(distances)
    ]
    return array_min(array(*candidates))


def _centroids_literal(centroids: list[list[list[float]]]) -> Column:
    """Return the centroids as a constant array column.

    Unlike scalar literals, arrays are not inlined in generated code, so every pass can reuse it.
    """
    return from_json(lit(json.dumps(centroids)), "array<array<array<double>>>")


def _weighted_means() -> list[Column]:
    return [F.sum(col(axis) * col("n")) / F.sum("n") for axis in "xy"]
