"""Tests on inputs that make naive graph algorithms quadratic or intractable, checked against naive reference SQL."""

from __future__ import annotations

import random
from itertools import pairwise
from unittest.mock import Mock

import pytest

from tallybook.operators import chains
from tallybook.operators.transfers import find_connected_components
from tallybook.plans import audits, audits_sql, journal, journal_sql
from tallybook.schemas import FACTS, JOURNAL
from tests.support import MAX_CENTS, assert_results_equal, at, append_rows, query, rows


def step(account: str, seq: int, balance_before: int, balance_after: int) -> tuple:
    return (
        "spark",
        "t",
        account,
        balance_after - balance_before,
        seq,
        balance_after,
        at(),
    )


def test_fact_chains_with_deep_and_wide_conflicts_match_reference_sql(spark, tmp_path):
    rng = random.Random(3)
    facts = [
        step("rival", seq, seq - 1 + offset, seq + offset)
        for seq in range(1, 100)
        for offset in (0, 1000)
    ]
    facts.remove(step("rival", 70, 69, 70))
    facts += [
        step("dense", seq, before, after)
        for seq in range(1, 5)
        for before in range(12)
        for after in range(1, 13)
    ]
    facts += [
        step("rootless", seq, before, after)
        for seq in range(1, 4)
        for before in range(1, 12)
        for after in range(1, 12)
    ]
    facts += [
        ("spark", "t", "extreme", -MAX_CENTS, 1, MAX_CENTS, at()),
        step("extreme", MAX_CENTS - 1, 0, 1),
    ]
    facts += [
        step(f"tangle {account}", seq, rng.randrange(3), rng.randrange(3))
        for account in range(60)
        for seq in range(1, 25)
        for _ in range(rng.randrange(3, 9))
    ]
    data_dir = append_rows(tmp_path, FACTS, facts)
    verified_df = audits.verify_fact_chains(spark, data_dir)
    assert_results_equal(verified_df, query(data_dir, audits_sql.VERIFY_FACT_CHAINS))
    assert {("rival", 99, 69, 69), ("dense", 4, 4, 1), ("rootless", 3, 0, None)} <= set(
        rows(verified_df)
    )


def test_fact_chains_use_path_doubling_with_many_conflicting_balances(
    spark, tmp_path, monkeypatch
):
    facts = [
        step("a", seq, seq - 1 + offset, seq + offset)
        for seq in range(1, 33)
        for offset in range(0, 9000, 1000)
    ]
    monkeypatch.setattr(chains, "_extended", extend_spy := Mock(wraps=chains._extended))
    assert rows(
        audits.verify_fact_chains(spark, append_rows(tmp_path, FACTS, facts))
    ) == [("a", 32, 32, 32)]
    assert extend_spy.call_count <= 5


def test_sequence_gap_can_extend_to_max_bigint(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, FACTS, [step("a", seq, 0, 0) for seq in (3, 3, 4, MAX_CENTS)]
    )
    gaps = rows(
        audits.audit_fact_sequence_gaps(spark, data_dir),
        "first_missing",
        "last_missing",
        "missing",
    )
    assert gaps == [(1, 2, 2), (5, MAX_CENTS - 1, MAX_CENTS - 5)]


@pytest.mark.parametrize("seed", [1, 2])
def test_pruning_dense_time_windows_preserves_transfer_matches(spark, tmp_path, seed):
    rng, lines = random.Random(seed), []
    for amount in range(1, 400):
        accounts = rng.choice(["aaaaaaaaab", "aaaaaaaabc", "abcdefghij"])
        for sign, start_ms in ((-1, rng.randrange(4_000)), (1, rng.randrange(4_000))):
            for _ in range(rng.choice([1, 12, 30])):
                created_at = at(milliseconds=start_ms + rng.randrange(1_500))
                lines.append(
                    (
                        len(lines),
                        rng.choice(accounts),
                        f"t{len(lines)}",
                        sign * amount,
                        1,
                        0,
                        created_at,
                    )
                )
    data_dir = append_rows(tmp_path, JOURNAL, lines)
    expected = query(data_dir, journal_sql.MATCH_TRANSFER_LEGS)
    assert expected.num_rows > 20
    assert_results_equal(journal.match_transfer_legs(spark, data_dir), expected)


def test_connected_components_span_long_chains_and_large_hubs(spark):
    chain = [f"chain {i:03d}" for i in range(200)]
    random.Random(1).shuffle(chain)
    spokes = [f"spoke {i:03d}" for i in range(300)]
    edges = [*pairwise(chain), *(("the hub", spoke) for spoke in spokes), ("y", "x")]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high string, low string"
    )
    components = (chain, [*spokes, "the hub"], ["x", "y"])
    assert rows(find_connected_components(edges_df)) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )
