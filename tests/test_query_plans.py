"""Tests for physical plan properties that determine how jobs perform at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tallybook.catalog import JOBS
from tallybook.operators import decoding, offsets
from tallybook.schemas import JOURNAL, MESSAGES, NUMERIC_FIELDS
from tallybook.sources.folders import read_table
from tests.support import session_settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def explained(spark, capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield explain


def test_decoding_parses_once_within_jit_limit_without_shuffle(
    spark, small_ledger, explained
):
    messages_df = read_table(spark, small_ledger, MESSAGES)
    for classified_df in (
        decoding.classify_events(messages_df, *NUMERIC_FIELDS),
        decoding.classify_row_changes(messages_df),
    ):
        plan = explained(decoding.accepted(classified_df))
        fallback_parses = re.findall(r"\.doubtful\) OR isnull\(from_json\(", plan)
        assert plan.count("from_json(") - len(fallback_parses) == 1
        assert "Exchange" not in plan and "Python" not in plan
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            explained(decoding.accepted(classified_df), "codegen"),
        )
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_committed_offset_filter_is_pushed_down_to_scan(spark, small_ledger, explained):
    unconsumed_df = decoding.decode_events(
        read_table(spark, small_ledger, MESSAGES)
    ).filter(offsets.is_unconsumed({3: 41}))
    assert (
        "Or(Not(EqualTo(partition_id,3)),GreaterThanOrEqual(msg_offset,41))"
        in explained(unconsumed_df)
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("account_lookup", "EqualTo(account_id,house-clearing)"),
        (
            "account_fact_range",
            "EqualTo(account_id,house-clearing), GreaterThanOrEqual(event_seq,20)",
        ),
        ("balances_as_of", "LessThanOrEqual(created_at"),
        ("latest_facts", "TakeOrderedAndProject"),
        ("recent_lines_per_account", "5, Partial"),
        ("top_accounts_daily", "10, Partial"),
        ("current_balances", "partial_min"),
    ],
)
def test_rows_are_reduced_before_shuffle(
    spark, small_ledger, explained, name, expected
):
    assert expected in explained(JOBS[name](spark, small_ledger))


@pytest.mark.parametrize(
    "name",
    [
        "compare_ingest_paths",
        "match_transfer_legs",
        "fact_staleness_daily",
        "trailing_day_activity",
    ],
)
def test_range_and_matching_queries_avoid_nested_loop_joins(
    spark, as_if_large, hostile_ledger, explained, name
):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python",
        explained(JOBS[name](spark, hostile_ledger)),
    )


def test_rollup_expands_only_hourly_aggregates(spark, small_ledger, explained):
    above_expand, *below_expand = explained(
        JOBS["fact_volume_rollup"](spark, small_ledger)
    ).split("Expand")
    assert len(below_expand) == 1 and "FileScan" not in above_expand
    assert all(
        "Aggregate" in branch for branch in below_expand[0].split("FileScan")[:-1]
    )


def test_offset_filter_scales_to_thousands_of_partitions(spark):
    messages_df = spark.range(6000).selectExpr(
        "id % 3000 AS partition_id", "id AS msg_offset"
    )
    assert (
        messages_df.filter(
            offsets.is_consumed(dict.fromkeys(range(2000), 3000))
        ).count()
        == 2000
    )
