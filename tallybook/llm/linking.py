"""Cluster near-duplicate candidates without materializing the matching pairs.

The similarity joins collapse exact duplicates into one *item*, partition the items into *tiles* of
bounded size, and list the tile pairs that may contain a link. Each pair is compared in one task, which
returns at most one row per item: its link count and minimum reachable id within that pair. This spreads
even a very large group of near duplicates across many tasks, and only a spanning forest of its links is
written. When link counts are not needed, :func:`find_cores` allows most of its tile pairs to be skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallybook.operators.components import connected_components
from tallybook.operators.skew import skew_aware_join
from tallybook.sources.workspace import materialize

Comparison = Callable[[pa.Table, pa.Table], np.ndarray]

# Up to this many tiles, comparing all pairs is cheaper than finding their core first.
_HOT_KEY_TILE_THRESHOLD = 8


def distinct_items(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per ``item``, with its minimum member ``id`` as ``node`` and its member count as ``copies``."""
    by_item = members.filter(col("item").isNotNull()).groupBy("item")
    return by_item.agg(
        F.min("id").alias("node"), count("*").alias("copies"), *aggregates
    )


def assign_tiles(df: DataFrame, keys: Sequence[str], load: Column) -> DataFrame:
    """Add a ``tile`` column, hash-partitioning each key's rows by ``item`` so ``load`` sums to about 1 per tile."""
    with_tile_counts = skew_aware_join(
        df, _tile_counts(df, keys, load, more_than=1), keys, ["item"]
    )
    return materialize(
        with_tile_counts.withColumn("tile", xxhash64(*keys, _tile_number())).drop(
            "tiles"
        )
    )


def find_links(
    items: DataFrame,
    tile_assignments: DataFrame,
    tile_pairs: DataFrame,
    compare: Comparison,
) -> DataFrame:
    """Compare tile pairs and return one row per tile pair and linked ``item``.

    Each row has the item's node (``high``), its minimum reachable node (``low``) and its link count (``links``).

    ``tile_assignments`` maps items to tiles, and ``tile_pairs`` lists ``left`` and ``right`` tiles, which
    may be equal. ``compare`` receives the rows of ``items`` for each side, with the pair's columns, and
    returns a boolean match matrix. It must report any two items in at most one tile pair.
    """

    def compare_pair(table: pa.Table) -> pa.Table:
        return _links_by_item(table, compare)

    pair_sides = tile_pairs.withColumn(
        "tile", explode(array_distinct(array("left", "right")))
    )
    joined = (
        tile_assignments.select("item", "tile")
        .join(pair_sides, "tile")
        .join(items, "item")
    )
    links = joined.groupBy("left", "right").applyInArrow(
        compare_pair, "item binary, high long, low long, links long"
    )
    return materialize(links)


def find_cores(
    df: DataFrame,
    key: str,
    load: Column,
    compare_tiles: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame | None:
    """Return the cores of hot keys in the :func:`find_links` schema, or None if there are no hot keys.

    A core is a group of items, larger than one tile, known to be connected to the same ``low`` node, so
    further links among them cannot change the clusters. A hot key's tiles form a binary tree, and
    ``compare_tiles``, given tile assignments and tile pairs, compares each tile with its parent only,
    which keeps the cost linear.
    """
    hot_keys = _tile_counts(df, [key], load, more_than=_HOT_KEY_TILE_THRESHOLD)
    if hot_keys.isEmpty():
        return None
    tile = xxhash64(key, _tile_number())
    parent = xxhash64(key, shiftright(_tile_number(), 1))
    tiled = skew_aware_join(df, hot_keys, [key], ["item"], "inner").select(
        "item", load, tile, parent
    )
    tiled = materialize(tiled.toDF("item", "load", "tile", "parent"))
    links = compare_tiles(
        tiled, tiled.selectExpr("parent AS left", "tile AS right").distinct()
    )

    linked_items = (
        links.groupBy("item", "high")
        .agg(F.sum("links").alias("links"))
        .join(tiled, "item")
    )
    components = linked_items.join(_components(links), "high", "left").withColumn(
        "low", coalesce("low", "high")
    )
    components = materialize(components.select(*links.columns, "load"))
    cores = _tile_counts(components, ["low"], col("load"), more_than=1)
    return skew_aware_join(components, cores, ["low"], ["item"], "left_semi").select(
        *links.columns
    )


def assign_clusters(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members``, using the ``links`` returned by :func:`find_links`.

    A member with a null item forms a singleton cluster.
    """
    link_counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    clusters = (
        distinct_items(members)
        .join(link_counts, "item", "left")
        .filter("copies > 1 OR links > 0")
        .join(_components(links), col("node") == col("high"), "left")
        .selectExpr(
            "item",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(low, node) AS component_id",
        )
    )
    defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "id"),
    }
    return skew_aware_join(
        members, materialize(clusters), ["item"], ["id"]
    ).withColumns(defaults)


def _tile_counts(
    df: DataFrame, keys: Sequence[str], load: Column, more_than: int
) -> DataFrame:
    return materialize(
        df.groupBy(*keys)
        .agg(ceil(F.sum(load)).alias("tiles"))
        .filter(col("tiles") > more_than)
    )


def _tile_number() -> Column:
    return pmod(xxhash64("item"), col("tiles"))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.filter("high != low").select("high", "low").distinct()
    )


def _links_by_item(table: pa.Table, compare: Comparison) -> pa.Table:
    is_left = pc.equal(table["tile"], table["left"])
    left = table.filter(is_left)
    right = table.filter(pc.invert(is_left))
    if len(right):
        cross_matches = compare(left, right)
        left_mask = cross_matches.any(axis=1)
        right_mask = cross_matches.any(axis=0)
        linked = pa.concat_tables([left.filter(left_mask), right.filter(right_mask)])
        adjacency = np.zeros((len(linked), len(linked)), bool)
        adjacency[: left_mask.sum(), left_mask.sum() :] = cross_matches[left_mask][
            :, right_mask
        ]
    else:
        tile_matches = np.triu(compare(left, left), 1)
        has_link = tile_matches.any(axis=0) | tile_matches.any(axis=1)
        linked = left.filter(has_link)
        adjacency = tile_matches[has_link][:, has_link]
    adjacency |= adjacency.T
    ids = linked["node"].to_numpy()
    n_links = np.broadcast_to(linked["copies"].to_numpy(), adjacency.shape).sum(
        axis=1, where=adjacency
    )
    return pa.table(
        {
            "item": linked["item"],
            "high": ids,
            "low": _min_reachable_nodes(adjacency, ids),
            "links": n_links,
        }
    )


def _min_reachable_nodes(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    min_nodes = nodes.copy()
    unvisited = np.ones(len(nodes), bool)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_nodes[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_nodes
