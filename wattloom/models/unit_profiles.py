"""Clusters units by their daily output profile: baseload, daytime, peaking and so on."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.sources.scratch import materialize

DAY_PARTS = ("night", "morning", "afternoon", "evening")
_MAX_ITERATIONS = 100
# Convergence tolerance: stop when an iteration would reduce the squared error by less than this fraction.
_TOLERANCE = 1e-4

Centroid = Sequence[float]


def compute_output_profiles(dispatch: DataFrame) -> DataFrame:
    """Return each unit's mean output per six-hour period as a fraction of its peak, excluding units that never ran."""
    power = F.col("dispatch_mw")
    day_part = F.floor(F.hour("interval_datetime") / 6)
    means = [
        F.avg(F.when(day_part == index, power)).alias(name)
        for index, name in enumerate(DAY_PARTS)
    ]
    units = (
        dispatch.groupBy("duid")
        .agg(F.max(F.abs(power)).alias("peak"), *means)
        .filter(F.col("peak") > 0)
    )
    return units.select(
        "duid",
        *(
            F.coalesce(F.try_divide(name, "peak"), F.lit(0.0)).alias(name)
            for name in DAY_PARTS
        ),
    )


def cluster_units(
    dispatch: DataFrame, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Return the output profiles with a k-means ``cluster_id``.

    Uses fewer than ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles = materialize(compute_output_profiles(dispatch), "unit-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = profiles.select(array_to_vector(F.array(*DAY_PARTS)).alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3).fit(
        vectors
    )
    centroids = _fill_empty_clusters(
        profiles,
        [centroid.tolist() for centroid in model.clusterCenters()],
        num_clusters,
    )
    return profiles.withColumn("cluster_id", _nearest_centroid(centroids))


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    def squared_distance(centroid: Centroid) -> Column:
        return sum(
            (F.col(name) - value) ** 2 for name, value in zip(DAY_PARTS, centroid)
        )

    distances = [
        F.struct(squared_distance(centroid).alias("distance"), F.lit(index).alias("id"))
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*distances))["id"]


def _fill_empty_clusters(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Refine the centroids so that ``num_clusters`` clusters are non-empty.

    When many units share a profile, Spark's k-means can return duplicate or unused centroids. In that case, split
    the cluster with the largest squared error and continue Lloyd's algorithm; otherwise this takes one pass.
    """
    profile = F.array(*DAY_PARTS)
    for _ in range(_MAX_ITERATIONS):
        centroids = sorted(centroids)
        clusters = (
            profiles.groupBy(_nearest_centroid(centroids).alias("id"))
            .agg(
                F.count("*").alias("size"),
                F.array(*map(F.avg, DAY_PARTS)).alias("mean"),
                (sum(map(F.var_pop, DAY_PARTS)) * F.count("*")).alias("spread"),
                F.min(profile).alias("first"),
                F.max(profile).alias("last"),
            )
            .collect()
        )
        means = {
            cluster.id: cluster.first if cluster.first == cluster.last else cluster.mean
            for cluster in clusters
        }
        splittable = [cluster for cluster in clusters if cluster.first != cluster.last]
        if splittable and len(clusters) < num_clusters:
            to_split = max(splittable, key=lambda cluster: cluster.spread)
            centroids = [
                *(mean for index, mean in means.items() if index != to_split.id),
                to_split.first,
                to_split.last,
            ]
            continue
        sse_reduction = sum(
            cluster.size * math.dist(centroids[cluster.id], means[cluster.id]) ** 2
            for cluster in clusters
        )
        if len(clusters) == len(centroids) and sse_reduction <= _TOLERANCE * sum(
            cluster.spread for cluster in clusters
        ):
            break
        centroids = list(means.values())
    return centroids
