"""Exact cosine similarity join for embeddings, using range joins in low-dimensional subspaces.

Unit vectors with cosine similarity of at least ``c`` are within a squared distance of ``2 - 2c``. A rotation
preserves that distance and spreads it across the coordinates, which are split into blocks. Each block gets a
proportional share of the distance budget. By the pigeonhole principle, at least one stays within its share.

Each block is range-joined on a grid. A vector is assigned to one cell and also probes the higher-numbered
cells within its radius. Pairs within a block's budget are verified against the original vectors and emitted
only by the first block that finds them, so the union of all candidate pairs is never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    count,
    expr,
    first,
    greatest,
    isnotnull,
    lit,
    log2,
    lpad,
    size,
    unhex,
    when,
    xxhash64,
)

from tallybook.llm.linking import (
    distinct_items,
    find_links,
    assign_tiles,
    assign_clusters,
)
from tallybook.operators.skew import skew_aware_join
from tallybook.sources.workspace import materialize

# Rotated coordinates are quantized to multiples of 1 / _SCALE so that every task computes identical distances.
_SCALE = 32_000
_MATMUL_BATCH_ROWS = 256
_PROBE_BATCH_SIZE = 1 << 20


class _Block(NamedTuple):
    axes: slice
    budget: float
    """Maximum squared distance for a candidate pair in this block, including a margin for rounding error."""


def cluster_by_cosine(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    block_size: int = 8,
    tile_vectors: int = 4096,
) -> DataFrame:
    """Cluster vectors by cosine similarity, returning each row's ID, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same label and dimension and their double-precision cosine
    similarity is at least ``min_cosine``. There are no false negatives. If ``label_column`` is None, all
    rows are compared. ``n_links`` counts a row's direct neighbors, ``component_id`` is the lowest integer
    ID in its connected component, and ``kept`` marks the row with that ID. ``block_size`` and
    ``tile_vectors`` do not affect the result.

    A row has no links if its ID or label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite element. Duplicate rows are all returned and are linked to each other. Other
    columns are ignored.
    """
    label = col(label_column) if label_column else lit(0)
    df = vectors.select(col(id_column).cast("long"), label, vector_column).toDF(
        "id", "label", "vector"
    )
    is_valid = expr(
        "forall(vector, x -> abs(x) < double('infinity')) AND exists(vector, x -> x != 0)"
    )
    digest = concat(
        *(
            lpad(F.hex(xxhash64(lit(salt), "label", "vector")), 16, "0")
            for salt in (0, 1)
        )
    )
    df = df.withColumn(
        "item", when(isnotnull("id") & isnotnull("label") & is_valid, unhex(digest))
    )

    items = distinct_items(
        df, first("label").alias("label"), first("vector").alias("vector")
    )
    rotated = arrow_udf(_rotate, "array<smallint>")("vector")
    items = items.withColumns(
        {"space": xxhash64("label", size("vector")), "rotated": rotated}
    )
    items = materialize(items.drop("label"))

    def generate_partition_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_probes(batch, min_cosine, block_size)

    def verify(left: pa.Table, right: pa.Table) -> np.ndarray:
        return _verify_candidates(left, right, min_cosine, block_size)

    grid_depth = greatest(ceil(log2(count("*") / tile_vectors)), lit(0))
    grids = materialize(items.groupBy("space").agg(grid_depth.alias("halvings")))
    points = skew_aware_join(
        items.select("item", "space", "rotated"), grids, ["space"], ["item"]
    )
    probes = materialize(
        points.mapInArrow(
            generate_partition_probes,
            "item binary, space long, block long, cell long, at_home boolean",
        )
    )

    cell_keys = ["space", "block", "cell"]
    tile_assignments = assign_tiles(
        probes, [*cell_keys, "at_home"], lit(1 / tile_vectors)
    )
    tiles = tile_assignments.drop("item").distinct()
    home_tiles = tiles.filter("at_home").select(*cell_keys, col("tile").alias("left"))
    tile_pairs = (
        home_tiles.join(tiles, cell_keys)
        .filter("NOT at_home OR left <= tile")
        .selectExpr("left", "tile AS right", "block")
    )

    members = materialize(df.select("id", "item"))
    clusters = assign_clusters(
        members, find_links(items.drop("space"), tile_assignments, tile_pairs, verify)
    )
    is_canonical = col("id").eqNullSafe(col("component_id"))
    return clusters.select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        is_canonical.alias("kept"),
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(list_array), -1)
    )


def _rescale_vectors(list_array: pa.Array) -> np.ndarray:
    """Scale vectors to roughly unit length by a power of two, which is exact and avoids overflow when squaring."""
    vectors = _to_matrix(list_array)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rotate(vectors: pa.Array) -> pa.Array:
    """Normalize, rotate and quantize vectors, using one fixed random rotation per dimensionality."""
    dims = pc.list_value_length(vectors).to_numpy()
    values = np.zeros(dims.sum(), np.int16)
    for dim in np.unique(dims):
        q, r = np.linalg.qr(np.random.RandomState(dim).standard_normal((dim, dim)))
        rotated = _rescale_vectors(vectors.filter(dims == dim)) @ (
            q * np.sign(r.diagonal())
        )
        rotated *= _SCALE / np.linalg.norm(rotated, axis=1, keepdims=True)
        values[np.repeat(dims == dim, dims)] = rotated.round().ravel()
    return pa.ListArray.from_arrays(np.cumsum([0, *dims], dtype=np.int32), values)


def _blocks(dimension: int, min_cosine: float, block_size: int) -> list[_Block]:
    blocks = []
    for axes in np.array_split(np.arange(dimension), math.ceil(dimension / block_size)):
        radius = (
            _SCALE * math.sqrt((2 - 2 * min_cosine) * len(axes) / dimension)
            + math.sqrt(len(axes))
            + 1
        )
        blocks.append(_Block(slice(axes[0], axes[-1] + 1), radius**2))
    return blocks


def _generate_probes(
    batch: pa.RecordBatch, min_cosine: float, block_size: int
) -> Iterator[pa.RecordBatch]:
    """For each block, yield each vector's home cell and the higher-numbered cells within its radius."""
    grids = np.column_stack(
        [
            pc.list_value_length(batch["rotated"]).to_numpy(),
            batch["halvings"].to_numpy(),
        ]
    )
    for dimension, grid_depth in np.unique(grids, axis=0).tolist():
        group = batch.filter((grids == (dimension, grid_depth)).all(axis=1))
        chunk_size = max(_PROBE_BATCH_SIZE >> grid_depth, 1)
        for start in range(0, len(group), chunk_size):
            chunk = group.slice(start, chunk_size)
            coordinates = _to_matrix(chunk["rotated"])
            for block_index, (axes, budget) in enumerate(
                _blocks(dimension, min_cosine, block_size)
            ):
                point_ids, cells, is_home = _cells_within_radius(
                    coordinates[:, axes], budget, grid_depth, dimension
                )
                probe_cols = {
                    "block": np.full(len(cells), block_index),
                    "cell": cells,
                    "at_home": is_home,
                }
                yield pa.record_batch(
                    {name: chunk[name].take(point_ids) for name in ("item", "space")}
                    | probe_cols
                )


def _cells_within_radius(
    points: np.ndarray, max_sq_dist: float, grid_depth: int, dimension: int
) -> tuple:
    """Search a grid of ``2 ** grid_depth`` equiprobable cells axis by axis, pruning those beyond ``max_sq_dist``."""
    distribution = NormalDist(0, _SCALE / math.sqrt(dimension))
    point_ids = np.arange(len(points))
    sq_dists = np.zeros(len(points))
    cells = np.zeros(len(points), np.int64)
    home_cells = np.zeros(len(points), np.int64)
    for axis, values in enumerate(points.T):
        num_bins = 1 << len(range(axis, grid_depth, points.shape[1]))
        edges = np.array(
            [
                -np.inf,
                *(
                    round(distribution.inv_cdf(i / num_bins))
                    for i in range(1, num_bins)
                ),
                np.inf,
            ]
        )
        home_cells = home_cells * num_bins + np.searchsorted(edges, values, "right") - 1
        deltas = values[:, None] - np.clip(values[:, None], edges[:-1], edges[1:])
        next_sq_dists = sq_dists[:, None] + deltas[point_ids] ** 2
        parents, bins = np.nonzero(next_sq_dists <= max_sq_dist)
        point_ids = point_ids[parents]
        cells = cells[parents] * num_bins + bins
        sq_dists = next_sq_dists[parents, bins]
        is_home_or_higher = cells >= home_cells[point_ids]
        point_ids = point_ids[is_home_or_higher]
        cells = cells[is_home_or_higher]
        sq_dists = sq_dists[is_home_or_higher]
    return point_ids, cells, cells == home_cells[point_ids]


def _within_radius(block: _Block, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x, y = left[:, block.axes], right[:, block.axes]
    return (
        x @ y.T - (y**2).sum(axis=1) / 2
        >= ((x**2).sum(axis=1)[:, None] - block.budget) / 2
    )


def _verify_candidates(
    left: pa.Table, right: pa.Table, min_cosine: float, block_size: int
) -> np.ndarray:
    """Return a boolean matrix of links between two tiles, excluding pairs found by an earlier block."""
    left_points = _to_matrix(left["rotated"])
    right_points = _to_matrix(right["rotated"])
    left_vectors = _rescale_vectors(left["vector"])
    right_vectors = _rescale_vectors(right["vector"])
    *earlier_blocks, block = _blocks(left_points.shape[1], min_cosine, block_size)[
        : left["block"][0].as_py() + 1
    ]
    linked = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(left), _MATMUL_BATCH_ROWS):
        candidates = _within_radius(
            block, left_points[start : start + _MATMUL_BATCH_ROWS], right_points
        )
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        x = left_vectors[start + rows]
        y = right_vectors[columns]
        cosines = x @ y.T / np.sqrt((x**2).sum(axis=1)[:, None] * (y**2).sum(axis=1))
        matches = candidates[np.ix_(rows, columns)] & (cosines >= min_cosine)
        for earlier_block in earlier_blocks:
            if matches.any():
                matches &= ~_within_radius(
                    earlier_block, left_points[start + rows], right_points[columns]
                )
        linked[np.ix_(start + rows, columns)] = matches
    return linked
