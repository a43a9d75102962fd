"""Tests for keeping the fact table sorted during ingestion and for single-account lookups."""

from __future__ import annotations

from itertools import groupby

import pytest

from tallybook.plans import facts, ingest_sql
from tallybook.schemas import FACTS, LINE_FIELDS, MESSAGES
from tallybook.streaming.sorted_facts import SortedPart, plan_compaction
from tests.support import at, make_insert_event, query, rows

ALL_FACTS_SQL = f"SELECT source, {', '.join(LINE_FIELDS)} FROM tx_facts UNION ALL ({ingest_sql.INGEST_FACTS_VIEW})"


def assert_sorted_partitions(df, max_parts: int) -> None:
    stored_rows = rows(df, "part_no", "row_no", "account_id", "event_seq", "tx_id")
    for expected_part_no, (part_no, part_rows) in enumerate(
        groupby(stored_rows, key=lambda row: row[0])
    ):
        row_numbers, sort_keys = zip(*((row[1], row[2:]) for row in part_rows))
        assert part_no == expected_part_no < max_parts
        assert list(row_numbers) == list(range(len(row_numbers))) and list(
            sort_keys
        ) == sorted(sort_keys)


def test_compaction_has_bounded_write_amplification():
    parts, rows_written = [SortedPart(100_000, 0)], 0
    for _ in range(1000):
        parts.append(SortedPart(1, 0))
        if len(parts) > 3:
            parts = plan_compaction(parts, 3)
            rows_written += parts[-1].rows
    assert (
        parts[0] == SortedPart(100_000, 0)
        and sum(part.rows for part in parts) == 101_000
    )
    assert rows_written < 50 * 1000
