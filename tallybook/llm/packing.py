"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Duplicates within a sequence would teach a model to repeat itself, and single-source
sequences distort the data mixture. Each bin therefore tracks two bitmaps: its duplicate clusters and
the sources that have reached their limit. Bins are sorted by remaining capacity, and each piece is
assigned to the tightest-fitting bin with no conflict in either bitmap.

Pieces are hash-partitioned into shards of bounded size, each packed by one task. Every shard roughly
matches the corpus's source and length distribution, so a dominant source or cluster causes no skew.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallybook.sources.workspace import materialize

_PIECE = ("id", "copy", "piece", "source", "cluster")
_SHARD_SHIFT = 32
_CONFLICT_PRIORITY = 1 / 3


def pack_documents(
    docs: DataFrame,
    capacity: int,
    *,
    max_per_source: int = 1,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    source_column: str = "source",
    cluster_column: str = "cluster",
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign every token of every document to a bin of at most ``capacity`` tokens.

    Returns one row per piece with its identifiers (the id column, ``copy``, ``piece``, ``source``,
    ``cluster``), token range (``token_start``, ``n_tokens``) and placement (``bin_id``, ``bin_offset``).
    A bin holds at most one piece per cluster and ``max_per_source`` pieces per source. Ties are broken
    by piece identifiers, so the result is independent of input partitioning.

    Long documents are split into full-length pieces and a remainder. A null or non-positive length
    produces one row with zero tokens and a null bin. Null sources and clusters never conflict, and null
    ids are packed normally. Duplicate rows are all packed and distinguished by ``copy``. Other columns
    are ignored.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError("capacity, max_per_source and shard_pieces must be positive")
    length = greatest(col(length_column).cast("long"), lit(0))
    doc_sizes = docs.select(id_column, source_column, cluster_column, length).toDF(
        "id", "source", "cluster", "length"
    )
    doc_sizes = doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("copies"))
    doc_sizes = materialize(
        doc_sizes.withColumn(
            "pieces", expr(f"greatest(length - 1, 0) DIV {capacity} + 1")
        )
    )
    counts = doc_sizes.selectExpr(
        "sum(copies)", f"sum(copies * (length DIV {capacity}))"
    ).first()
    n_partial_shards, n_full_shards = (
        math.ceil((count or 1) / shard_pieces) for count in counts
    )

    pieces = (
        doc_sizes.withColumn(
            "copy", expr(f"explode(sequence(0L, copies - 1, {shard_pieces}))")
        )
        .withColumn(
            "copy",
            expr(f"explode(sequence(copy, least(copy + {shard_pieces}, copies) - 1))"),
        )
        .withColumn("piece", expr("explode(sequence(0L, pieces - 1))"))
        .withColumn("token_start", col("piece") * capacity)
        .selectExpr(
            *_PIECE,
            "token_start",
            f"least(length - token_start, {capacity}) AS n_tokens",
        )
    )
    output_schema = (
        StructType(list(pieces.schema))
        .add("bin_id", "long")
        .add("bin_offset", "long")
        .toNullable()
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, max_per_source)

    # Shard full-length pieces separately: they cannot share a bin and would only reduce the options for short pieces.
    piece_hash = shiftrightunsigned(xxhash64(*_PIECE, "n_tokens"), 1)
    shard_id = when(
        col("n_tokens") < capacity, piece_hash % n_partial_shards
    ).otherwise(n_partial_shards + piece_hash % n_full_shards)
    sharded_pieces = pieces.withColumn("shard", shard_id)
    return (
        sharded_pieces.groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
        .withColumnRenamed("id", id_column)
    )


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
    max_per_source: int,
) -> list[tuple[int, int]]:
    """Pack pieces in input order and return the bin index and offset of each.

    Sources and clusters are single-bit masks, or 0 for null. Ties go to the earliest-created bin.
    """
    open_bins: list[tuple[int, int]] = []
    saturated_sources: list[int] = []
    bin_clusters: list[int] = []
    source_counts: Counter[tuple[int, int]] = Counter()
    placements = []
    for length, source, cluster in zip(lengths, sources, clusters):
        for position in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            remaining, bin_index = open_bins[position]
            if not (
                saturated_sources[bin_index] & source
                or bin_clusters[bin_index] & cluster
            ):
                del open_bins[position]
                break
        else:
            remaining, bin_index = capacity, len(bin_clusters)
            saturated_sources.append(0)
            bin_clusters.append(0)
        bin_clusters[bin_index] |= cluster
        source_counts[bin_index, source] += 1
        if source_counts[bin_index, source] == max_per_source:
            saturated_sources[bin_index] |= source
        if remaining > length:
            insort(open_bins, (remaining - length, bin_index))
        placements.append((bin_index, capacity - remaining))
    return placements


def _pack_shard(shard: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    pieces = shard.sort_by([(column, "ascending") for column in _PIECE])
    lengths = pieces["n_tokens"].to_numpy()
    sources = _dictionary_encode(pieces["source"])
    clusters = _dictionary_encode(pieces["cluster"])
    # Prioritize long pieces and those with many conflicts; if packed last, each would need a new bin.
    conflicts = np.maximum(
        _count_conflicts(sources) / max_per_source, _count_conflicts(clusters)
    )
    conflict_rate = np.minimum(conflicts * capacity / max(lengths.sum(), 1), 1)
    order = np.argsort(
        -(lengths / capacity + _CONFLICT_PRIORITY * conflict_rate), kind="stable"
    )
    order = order[lengths[order] > 0]

    placements = np.zeros((len(pieces), 2), np.int64)
    local_placements = best_fit(
        lengths[order].tolist(),
        _bits(sources[order]),
        _bits(clusters[order]),
        capacity,
        max_per_source,
    )
    placements[order] = np.reshape(local_placements, (-1, 2)) + (
        shard["shard"][0].as_py() << _SHARD_SHIFT,
        0,
    )
    bin_ids, offsets = (pa.array(column, mask=lengths == 0) for column in placements.T)
    return (
        pieces.drop_columns("shard")
        .append_column("bin_id", bin_ids)
        .append_column("bin_offset", offsets)
    )


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    """Encode a shard's values as integer codes starting at 1, with 0 for null."""
    return (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )


def _count_conflicts(codes: np.ndarray) -> np.ndarray:
    return (np.bincount(codes)[codes] - 1) * (codes > 0)


def _bits(codes: np.ndarray) -> list[int]:
    """Map each code to a unique bit so the bitmaps have no collisions. The null code maps to 0."""
    return [(1 << code) >> 1 for code in codes.tolist()]
