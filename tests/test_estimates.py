"""Tests that approximate results stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta
from pathlib import Path

import pytest

from tallybook.plans import estimates, estimates_sql
from tallybook.schemas import FACTS, JOURNAL
from tests.support import at, append_rows, query, rows


@pytest.fixture(params=["large_ledger", "hostile_ledger"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def close_to(expected: int):
    return pytest.approx(expected, rel=0.05, abs=2)


def assert_quantiles_within_tolerance(spark, data_dir: str) -> None:
    reference_sql = estimates_sql.DAILY_SORTED_SIZES
    estimated = rows(estimates.approx_amount_quantiles(spark, data_dir))
    for (*group, line_count, p50, p90, p99), (*expected_group, amounts) in zip(
        estimated, rows(query(data_dir, reference_sql)), strict=True
    ):
        assert (group, line_count) == (expected_group, len(amounts))
        assert p50 <= p90 <= p99
        for quantile, amount in ((0.5, p50), (0.9, p90), (0.99, p99)):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.005 * line_count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * line_count <= max_rank + tolerance


def test_distinct_counts(spark, data):
    reference_sql = estimates_sql.DAILY_DISTINCT_COUNTS
    expected = [
        (*row[:3], close_to(row[3]), close_to(row[4]))
        for row in rows(query(data, reference_sql))
    ]
    assert rows(estimates.approx_distinct_daily(spark, data)) == expected


def test_weekly_active_accounts(spark, data):
    accounts_by_day = dict(rows(query(data, estimates_sql.DAILY_ACTIVE_ACCOUNTS)))
    windows = {
        end_day: [
            accounts_by_day[day]
            for day in accounts_by_day
            if end_day - timedelta(7) < day <= end_day
        ]
        for end_day in accounts_by_day
    }
    expected = [
        (end_day, len(window), close_to(len(set().union(*window))))
        for end_day, window in windows.items()
    ]
    assert rows(estimates.approx_weekly_active_accounts(spark, data)) == expected


def test_top_accounts(spark, data):
    exact_counts = dict(rows(query(data, estimates_sql.FACTS_PER_ACCOUNT)))
    tolerance = sum(exact_counts.values()) / 1000
    top_accounts = rows(estimates.approx_top_accounts(spark, data))
    assert [rank for rank, _, _ in top_accounts] == list(range(1, 11))
    assert top_accounts == sorted(top_accounts, key=lambda row: (-row[2], row[1]))
    assert all(
        abs(count - exact_counts[account]) <= tolerance
        for _, account, count in top_accounts
    )
    min_top_count = min(exact_counts.pop(account) for _, account, _ in top_accounts)
    assert max(exact_counts.values()) <= min_top_count + 2 * tolerance


def test_top_accounts_returns_ten_rows_with_few_heavy_hitters(spark, tmp_path):
    accounts = [f"a{i}" for i in range(60_000)] + 500 * ["busy"]
    data_dir = append_rows(
        tmp_path,
        FACTS,
        [("spark", "t", account, 1, 1, 1, at()) for account in accounts],
    )
    top_accounts = rows(estimates.approx_top_accounts(spark, data_dir))
    assert (len(top_accounts), top_accounts[0][1]) == (10, "busy")


def test_amount_quantiles(spark, data):
    assert_quantiles_within_tolerance(spark, data)


def test_amount_quantiles_beyond_double_precision(spark, tmp_path):
    amounts = [*range(2**53 - 600, 2**53 + 400), *range(-(2**62) - 500, -(2**62))]
    assert_quantiles_within_tolerance(
        spark,
        append_rows(
            tmp_path, JOURNAL, [(n, "a", f"t{n}", n, 1, 0, at()) for n in amounts]
        ),
    )


def test_processed_id_filter_is_compact_with_no_false_negatives(spark, data, out):
    exact_flags = dict(rows(query(data, estimates_sql.PROCESSED_FLAGS)))
    approx_flags = dict(rows(estimates.approx_processed_check(spark, data, out)))
    assert approx_flags.keys() == exact_flags.keys()
    assert all(approx_flags[tx_id] for tx_id in approx_flags if exact_flags[tx_id])
    false_positive_flags = [
        approx_flags[tx_id] for tx_id in approx_flags if not exact_flags[tx_id]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 2
    stored_bytes = sum(file.stat().st_size for file in Path(out).rglob("*.parquet"))
    assert stored_bytes <= 3 * query(data, "FROM processed_ids").num_rows + 10_000
