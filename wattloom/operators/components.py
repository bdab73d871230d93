"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.sources.scratch import Materializer, materialize


def connected_components(
    pairs: DataFrame,
    src_col: str,
    dst_col: str,
    materializer: Materializer | None = None,
) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``. The smallest nodes themselves get no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node. Long
    chains shrink geometrically, the number of edges never grows, and a node's neighbours are only
    aggregated to their minimum, never collected. ``materializer`` persists the edges between iterations.
    """
    materializer = materializer or partial(materialize, label="edges")
    edges = pairs.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materializer(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _has_converged(edges):
        edges = materializer(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_smallest_neighbours(edges), "high")
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
