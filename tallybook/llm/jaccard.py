"""Exact Jaccard similarity join on word shingles, using parity sketches.

A sketch is an array of 64-bit blocks, and each shingle hash is XORed into one of them. Shingles shared
by two sets cancel out, so the block-level Hamming distance between two sketches is at most the size of
the sets' symmetric difference. The threshold implies a maximum difference, the *budget*, so by the
pigeonhole principle two matching sets agree in at least one of any budget + 1 blocks.

1. Bucket sets into power-of-two size bands, each with its own number of blocks. Sketch each set for
   its own band and for any higher band that could contain a match.
2. Count all block values. A sketch with more unique blocks than its budget has no match, which prunes
   most of a corpus without shuffling any text.
3. Join the remaining sketches on their budget + 1 rarest blocks (prefix filtering). Blocks from widely
   quoted passages rank last, so they only join texts that contain little else.
4. Group candidates into tiles, filter them by the bitwise Hamming distance of finer sketches, and
   verify them against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallybook.llm.batches import map_text_batches
from tallybook.llm.linking import (
    distinct_items,
    find_cores,
    find_links,
    assign_tiles,
    assign_clusters,
)
from tallybook.llm.lookups import join_findings
from tallybook.llm.words import value_counts, shingle_hashes
from tallybook.operators.skew import skew_aware_join, narrowed, get_sample_limit
from tallybook.sources.workspace import materialize

# Enough extra blocks that even a tiny set almost always has more nonzero blocks than its budget.
_SPARE_BLOCKS = 16
_MORE_THAN_ANY_COUNT = 1 << 48
_BITS_PER_SHINGLE = 4
_SHINGLES_PER_PRODUCT = 4096
_NO_CORE = ""


class _Sketch(NamedTuple):
    name: int
    """Sketch id, unique per shingle set and size band."""
    surplus: int
    """Number of blocks in excess of budget + 1."""
    blocks: np.ndarray
    """Join keys for the nonzero blocks, plus one key for the empty blocks if too few are nonzero."""


class _Threshold(NamedTuple):
    """A Jaccard threshold stored as a fraction to avoid rounding errors at the boundary."""

    shared: int
    total: int

    def budget(self, summed_sizes: int | np.ndarray) -> int | np.ndarray:
        """Return the largest symmetric difference at which two sets still meet the threshold."""
        return summed_sizes * (self.total - self.shared) // (self.total + self.shared)

    def sketches(self, shingles: np.ndarray) -> Iterator[_Sketch]:
        """Yield a sketch for each size band that could contain a match. A band is identified by its upper bound."""
        size = len(shingles)
        max_match_size = size * self.total // self.shared
        for exponent in (
            range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1)
            if size
            else ()
        ):
            band = 1 << exponent
            budget = self.budget(size + min(max_match_size, band))
            blocks = np.zeros(3 * self.budget(2 * band) // 2 + _SPARE_BLOCKS, np.uint64)
            np.bitwise_xor.at(blocks, shingles % len(blocks), shingles)
            nonzero_blocks = blocks[blocks != 0]
            join_keys = (
                nonzero_blocks
                if len(nonzero_blocks) > budget
                else np.pad(nonzero_blocks, (0, 1))
            ) ^ band
            sketch_id = xxhash.xxh3_64_intdigest(shingles, seed=exponent) - (1 << 63)
            yield _Sketch(
                sketch_id, len(join_keys) - budget - 1, join_keys.view(np.int64)
            )


def cluster_by_jaccard(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_texts: int = 256,
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Cluster near-duplicate documents, returning each row's id, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split on ASCII whitespace, and A to Z are lowercased. Two rows are linked if the Jaccard
    similarity of their shingles is at least ``threshold``; results are exact barring 64-bit hash
    collisions. ``n_links`` counts the other rows linked directly, and ``component_id`` is the minimum
    integer id in the connected component. The tile sizes bound per-task memory and do not affect the
    result.

    Counting links is quadratic in the size of a group of distinct near duplicates. With
    ``count_links=False``, ``n_links`` is omitted and the same components are found without comparing
    texts that are already known to be connected.

    Texts are never truncated, and a text shorter than a shingle forms a single shingle. A row with a
    null id, or null or blank text, has no links and uses its own id as ``component_id``. Duplicate
    rows are all returned and link to each other. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    limit = _Threshold(*Fraction(str(threshold)).as_integer_ratio())

    def map_shingles(
        texts: DataFrame, schema: str, row_fn: Callable[[np.ndarray], tuple]
    ) -> DataFrame:
        def process_batch(batch: pa.Array) -> list:
            return list(
                zip(
                    *(
                        row_fn(value_counts(hashes)[0])
                        for hashes in shingle_hashes(batch, shingle_words)
                    )
                )
            )

        return map_text_batches(texts, "text", process_batch, schema).drop("text")

    def to_summary_row(shingles: np.ndarray) -> tuple:
        digest = xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        return (
            len(shingles),
            digest,
            [(sketch.name, sketch.surplus) for sketch in limit.sketches(shingles)],
        )

    def to_sketch_row(shingles: np.ndarray) -> tuple:
        return ([(sketch.name, sketch.blocks) for sketch in limit.sketches(shingles)],)

    def to_shingle_row(shingles: np.ndarray) -> tuple:
        return (shingles.view(np.int64),)

    def compute_blocks(df: DataFrame) -> DataFrame:
        rows = map_shingles(
            df.select("text"),
            "sketches array<struct<sketch: long, blocks: array<long>>>",
            to_sketch_row,
        )
        return rows.select(inline("sketches")).select(
            "sketch", explode("blocks").alias("block")
        )

    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    texts = texts.withColumn("row", struct("id", xxhash64("text").alias("hash")))
    summary_schema = "n_shingles long, item binary, sketches array<struct<sketch: long, surplus: int>>"
    members = map_shingles(texts, summary_schema, to_summary_row)
    members = materialize(
        members.withColumn("item", when(col("id").isNotNull(), col("item")))
    )
    items = distinct_items(
        members,
        *(F.min(column).alias(column) for column in ("row", "n_shingles", "sketches")),
    )
    items = materialize(items)

    # Sampling a few blocks per task is enough for any block that could fill a task to appear several times.
    sample_size = get_sample_limit(docs.sparkSession)
    sample = texts.sample(
        sample_size
        / max(members.agg(F.sum("n_shingles")).first()[0] or 0, sample_size),
        seed=0,
    )
    shared_blocks = _shared_blocks(
        compute_blocks(texts), _find_hot_blocks(compute_blocks(sample), sample_size)
    )
    anchored_items = _assign_anchors(_rarest_blocks(shared_blocks, items))

    def compare_tiles(tile_assignments: DataFrame, tile_pairs: DataFrame) -> DataFrame:
        candidates = materialize(
            items.drop("sketches").join(tile_assignments, "item", "left_semi")
        )
        unique_texts = narrowed(
            texts.drop("id"), candidates.select("row"), candidates.count()
        ).dropDuplicates(["row"])
        sets = map_shingles(
            unique_texts.join(candidates, "row"), "shingles array<long>", to_shingle_row
        )
        return find_links(
            sets.drop("row"),
            tile_assignments,
            tile_pairs,
            partial(_verify_candidates, limit=limit),
        )

    load = greatest(lit(1 / tile_texts), col("n_shingles") / tile_shingles)
    cores = (
        None
        if count_links
        else find_cores(anchored_items, "anchor", load, compare_tiles)
    )
    links = compare_tiles(*_pigeonhole_join(anchored_items, cores, load))
    clusters = assign_clusters(members, links if cores is None else links.union(cores))
    clusters = clusters.select(
        col("id").alias(id_column), "n_shingles", "component_id", "n_links"
    )
    return clusters if count_links else clusters.drop("n_links")


def deduplicate_by_cluster(
    docs: DataFrame,
    clusters: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the documents with the minimum id in each cluster returned by :func:`cluster_by_jaccard`.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept. All columns are preserved.
    """
    by_id = (
        clusters.select(col(id_column).alias("key"), "component_id")
        .dropna()
        .groupBy("key")
    )
    id_stats = by_id.agg(
        bool_or(col("key") == col("component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    duplicate_ids = materialize(id_stats.filter("NOT stays OR rows > 1").drop("rows"))
    flagged_docs = join_findings(docs, col(id_column), duplicate_ids, id_column)
    unique_docs = flagged_docs.filter(col("stays").isNull()).select("doc.*")
    if duplicate_ids.filter("stays").isEmpty():
        return unique_docs
    return unique_docs.union(
        flagged_docs.filter("stays")
        .select("doc.*")
        .dropDuplicates([id_column, text_column])
    )


def _find_hot_blocks(sampled_blocks: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent blocks that occur more than once in the sample."""
    repeated_blocks = (
        sampled_blocks.groupBy("block")
        .agg(count("*").alias("in_sample"))
        .filter("in_sample > 1")
    )
    return materialize(repeated_blocks.orderBy(desc("in_sample"), "block").limit(limit))


def _shared_blocks(blocks: DataFrame, hot_blocks: DataFrame) -> DataFrame:
    """Return blocks that occur in multiple sketches, each with a ``frequency`` that is consistent across sketches.

    Hot blocks are salted so that their rows cannot overload a single task. They are assumed to be
    shared and more frequent than all other blocks, which can only add candidates.
    """
    is_hot = col("in_sample").isNotNull()
    salted = blocks.join(broadcast(hot_blocks), "block", "left")
    salted = salted.withColumn("salt", when(is_hot, spark_partition_id()))
    block_window = Window.partitionBy("block", "salt")
    is_shared = is_hot | (
        F.min("sketch").over(block_window) < F.max("sketch").over(block_window)
    )
    frequency = coalesce(
        col("in_sample") + _MORE_THAN_ANY_COUNT, count("*").over(block_window)
    )
    block_frequencies = salted.select(
        "sketch", "block", frequency.alias("frequency"), is_shared.alias("shared")
    )
    return block_frequencies.filter("shared").drop("shared")


def _rarest_blocks(shared_blocks: DataFrame, items: DataFrame) -> DataFrame:
    """Return the shared blocks among each sketch's budget + 1 rarest blocks. Most sketches have none."""
    sorted_blocks = sort_array(collect_set(struct("frequency", "block")))["block"]
    ranked = shared_blocks.groupBy("sketch").agg(sorted_blocks.alias("shared"))
    sketches = items.select("item", "n_shingles", inline("sketches")).join(
        ranked, "sketch"
    )
    prefix_expr = (
        "explode(slice(shared, 1, greatest(size(shared) - surplus, 0))) AS block"
    )
    return materialize(sketches.selectExpr("item", "n_shingles", prefix_expr))


def _assign_anchors(blocks: DataFrame) -> DataFrame:
    """Return each item with its shared ``blocks`` and an ``anchor``, the key used to partition items into tiles.

    The anchor is the largest bucket containing the item or one of its neighbors. This packs a group of near
    duplicates and its outliers into a few full tiles, so a block joins those tiles instead of many items.
    """
    buckets = (
        blocks.groupBy("block")
        .count()
        .filter("count > 1")
        .selectExpr("block", "struct(count, block) AS anchor")
    )
    by_item = skew_aware_join(
        blocks, materialize(buckets), ["block"], ["item"], "inner"
    ).groupBy("item", "n_shingles")
    items = materialize(
        by_item.agg(
            collect_list("block").alias("blocks"), F.max("anchor").alias("anchor")
        )
    )

    item_blocks = items.select("item", "anchor", explode("blocks").alias("block"))
    neighbor_anchors = materialize(
        item_blocks.groupBy("block").agg(F.max("anchor").alias("nearby"))
    )
    by_item = skew_aware_join(
        item_blocks, neighbor_anchors, ["block"], ["item"], "inner"
    ).groupBy("item")
    return materialize(
        items.drop("anchor").join(
            by_item.agg(F.max("nearby")["block"].alias("anchor")), "item"
        )
    )


def _pigeonhole_join(
    items: DataFrame, cores: DataFrame | None, load: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each item to one tile and pair the tiles that share a block, skipping pairs within the same core."""
    if cores is None:
        items = items.withColumn("core", lit(_NO_CORE))
    else:
        items = items.join(
            cores.selectExpr("item", "string(low) AS core"), "item", "left"
        ).fillna({"core": _NO_CORE})
    tiled = assign_tiles(items, ["anchor", "core"], load)

    # Join to each block's cores before expanding to their tiles, so pairs within a core are never generated.
    index = materialize(
        tiled.select(explode("blocks").alias("block"), "core", "tile").distinct()
    )
    joined = index.toDF("block", "own", "other").join(
        index.drop("tile").distinct(), "block"
    )
    pairs = joined.filter((col("own") == _NO_CORE) | (col("own") < col("core"))).join(
        index, ["block", "core"]
    )
    pairs = pairs.selectExpr(
        "least(tile, other) AS left", "greatest(tile, other) AS right"
    )
    return tiled.select("item", "tile"), pairs.distinct()


def _verify_candidates(
    left: pa.Table, right: pa.Table, limit: _Threshold
) -> np.ndarray:
    """Return a boolean matrix marking the pairs from two tiles whose symmetric difference is within budget."""
    sizes = left["n_shingles"].to_numpy()[:, None] + right["n_shingles"].to_numpy()
    width = 1 + int(sizes.max()) // 2 * _BITS_PER_SHINGLE // 64
    right_bits = _parity_bits(right, width)
    distances = np.array(
        [
            np.bitwise_count(bits ^ right_bits).sum(axis=1)
            for bits in _parity_bits(left, width)
        ]
    )
    matches = distances <= limit.budget(sizes)
    if matches.any():
        row_mask = matches.any(axis=1)
        column_mask = matches.any(axis=0)
        candidates = np.ix_(row_mask, column_mask)
        differences = sizes[candidates] - 2 * _intersection_sizes(
            left.filter(row_mask), right.filter(column_mask)
        )
        matches[candidates] = differences <= limit.budget(sizes[candidates])
    return matches


def _flatten_shingles(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten shingle sets into parallel arrays of row indices and hashes."""
    return (
        np.repeat(np.arange(len(sets)), sets["n_shingles"].to_numpy()),
        pc.list_flatten(sets["shingles"]).to_numpy(),
    )


def _parity_bits(sets: pa.Table, width: int) -> np.ndarray:
    """Build a parity sketch of ``width`` 64-bit words per set, where each shingle flips one bit."""
    rows, hashes = _flatten_shingles(sets)
    bits = np.zeros(len(sets) * width, np.int64)
    np.bitwise_xor.at(bits, rows * width + (hashes >> 6) % width, 1 << (hashes & 63))
    return bits.view(np.uint64).reshape(len(sets), width)


def _intersection_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in column chunks."""
    sides = [_flatten_shingles(left), _flatten_shingles(right)]
    common_hashes = np.intersect1d(
        *(value_counts(hashes)[0] for _, hashes in sides), assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_hashes), _SHINGLES_PER_PRODUCT):
        lhs, rhs = (
            _incidence_matrix(
                *side, common_hashes[start : start + _SHINGLES_PER_PRODUCT]
            )
            for side in sides
        )
        counts += (lhs @ rhs.T).astype(np.int64)
    return counts


def _incidence_matrix(
    rows: np.ndarray, hashes: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    in_range = np.flatnonzero((hashes >= vocabulary[0]) & (hashes <= vocabulary[-1]))
    columns = np.searchsorted(vocabulary, hashes[in_range])
    is_match = vocabulary[columns] == hashes[in_range]
    matrix = np.zeros((rows[-1] + 1, len(vocabulary)), np.float32)
    matrix[rows[in_range[is_match]], columns[is_match]] = 1
    return matrix
