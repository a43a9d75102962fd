"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallybook.operators.skew import skew_aware_join
from tallybook.sources.workspace import cached, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``high``-to-``low`` edges until each non-root node has one edge, to its component's minimum node.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and long chains converge in a few iterations.
    """
    edges = materialize(edges)
    while not _has_converged(edges):
        with cached(_large_star(edges)) as large_star_edges:
            edges = materialize(_small_star(large_star_edges))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_aware_join(edges, min_neighbours, ["low"], ["high"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    joined = skew_aware_join(edges, _min_neighbours(edges), ["high"], ["low"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, 1 AS lower), struct(low AS node, 0 AS lower)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("lower").alias("lower"), count("*").alias("links")
    )
    return degrees.filter("lower = 1 AND links > 1").isEmpty()
