"""Test conflict-constrained best-fit bin packing against a brute-force search and check its invariants."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import jobs
from tallybook.llm.packing import best_fit, pack_documents

SIZED_DOCUMENT_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
BITMASK_STRATEGY = st.sampled_from([0, 1, 2, 1 << 70])


def assert_valid_packing(pieces, capacity, max_per_source=1):
    bins = defaultdict(list)
    for piece in pieces:
        if piece.bin_id is not None:
            bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        used = 0
        for piece in sorted(bin_pieces, key=lambda piece: piece.bin_offset):
            assert piece.bin_offset == used
            used += piece.n_tokens
        assert used <= capacity
        for column, limit in (("source", max_per_source), ("cluster", 1)):
            assert (
                max(
                    Counter(
                        p[column] for p in bin_pieces if p[column] is not None
                    ).values(),
                    default=0,
                )
                <= limit
            )
    return sum(piece.n_tokens for piece in pieces) / capacity / len(bins)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), BITMASK_STRATEGY, BITMASK_STRATEGY),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 3),
)
def test_best_fit_assigns_each_piece_to_fullest_compatible_bin(pieces, max_per_source):
    bins, expected = [], []
    for length, source, cluster in pieces:
        candidates = [
            (-sum(lengths), bin_id)
            for bin_id, (lengths, sources, clusters) in enumerate(
                zip(*bin_pieces) for bin_pieces in bins
            )
            if sum(lengths) + length <= 10
            and not (
                source
                and sources.count(source) >= max_per_source
                or cluster
                and cluster in clusters
            )
        ]
        neg_offset, bin_id = min(candidates, default=(0, len(bins)))
        bins += [] if candidates else [[]]
        bins[bin_id].append((length, source, cluster))
        expected.append((bin_id, -neg_offset))
    assert best_fit(*zip(*pieces), 10, max_per_source) == expected


def test_packing_is_complete_and_efficient_with_skewed_source_and_cluster(spark):
    rng = random.Random(8)
    rows = [
        (n, rng.randint(1, 250), f"s{rng.randrange(9) * bool(n % 3)}", n * (n % 3 != 1))
        for n in range(3000)
    ]
    docs = spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA)
    pieces = sorted(
        pack_documents(docs, 100, max_per_source=2, shard_pieces=500).collect()
    )
    assert assert_valid_packing(pieces, 100, 2) > 0.97
    assert [(piece.doc_id, piece.token_start, piece.n_tokens) for piece in pieces] == [
        (doc_id, start, min(length - start, 100))
        for doc_id, length, *_ in rows
        for start in range(0, length, 100)
    ]
    assert max(Counter(piece.bin_id >> 32 for piece in pieces).values()) < 600
    assert (
        sorted(
            pack_documents(
                docs.repartition(3), 100, max_per_source=2, shard_pieces=500
            ).collect()
        )
        == pieces
    )


def test_packing_handles_edge_cases(spark):
    rows = [
        (1, None, "a", 1),
        (2, 0, "a", 1),
        (3, -5, "a", 1),
        (None, 2, None, None),
        (4, 2, None, None),
    ]
    rows += [(5, 3, "a", 1)] * 3
    docs = spark.createDataFrame(
        [(*row, 1, 2) for row in rows],
        f"{SIZED_DOCUMENT_SCHEMA}, bin_id int, shard int",
    )
    pieces = pack_documents(docs, 10).collect()
    assert {
        (p.doc_id, p.copy): (p.n_tokens, p.bin_id, p.bin_offset) for p in pieces
    } == {
        **{(doc_id, 0): (0, None, None) for doc_id in (1, 2, 3)},
        **{(5, copy): (3, copy, 0) for copy in range(3)},
        (4, 0): (2, 0, 3),
        (None, 0): (2, 0, 5),
    }
    assert len(pack_documents(docs, 10, shard_pieces=2).collect()) == len(rows)
    assert pack_documents(docs.limit(0), 10).collect() == []
    with pytest.raises(ValueError, match="positive"):
        pack_documents(docs, 0)


def test_packing_preserves_token_counts_on_sample_corpus(spark, sample_ledger):
    pieces = jobs.packed_sequences(spark, sample_ledger).collect()
    assert assert_valid_packing(pieces, 2048) > 0.98
    packed = Counter()
    for piece in pieces:
        packed[piece.doc_id] += piece.n_tokens
    assert packed == {
        row.doc_id: row.n_tokens
        for row in jobs.document_token_counts(spark, sample_ledger).collect()
    }
