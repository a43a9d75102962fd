"""Tests that table maintenance jobs are lossless and idempotent."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from tallybook.plans import audits, facts, journal
from tallybook.schemas import FACTS, JOURNAL, PROJECTION, RUNNING_STATE
from tallybook.sources.folders import read_table
from tallybook.sources.store import TableStore
from tallybook.sources.tables import read_rows
from tests.support import MAX_CENTS, at, append_rows, ledger, rows


def test_clustering_preserves_facts_and_sorts_across_files(spark, hostile_ledger):
    clustered_df = facts.cluster_fact_table(spark, hostile_ledger, files=5)
    assert rows(clustered_df, *FACTS.columns) == rows(
        read_table(spark, hostile_ledger, FACTS)
    )
    stored_rows = rows(
        clustered_df, "file_no", "row_no", "account_id", "event_seq", "tx_id"
    )
    rows_per_file = Counter(row[0] for row in stored_rows)
    assert [row[:2] for row in stored_rows] == [
        (file_no, row_no)
        for file_no in range(5)
        for row_no in range(rows_per_file[file_no])
    ]
    assert [row[2:] for row in stored_rows] == sorted(row[2:] for row in stored_rows)


def test_clustering_splits_duplicate_facts_across_files(spark, tmp_path):
    data_dir = append_rows(tmp_path, FACTS, 900 * [("spark", "t", "a", 1, 1, 1, at())])
    assert (
        max(
            Counter(
                rows(facts.cluster_fact_table(spark, data_dir, files=4), "file_no")
            ).values()
        )
        < 400
    )


def test_deduplication_is_idempotent(spark, hostile_ledger, out):
    deduplicated_df = facts.deduplicate_facts(spark, hostile_ledger, out)
    assert rows(facts.deduplicate_facts(spark, out), *FACTS.columns) == rows(
        deduplicated_df, *FACTS.columns
    )
    quarantined_count = read_rows(spark, FACTS, f"{out}/facts_without_ids").count()
    merged_count = sum(copies for (copies,) in rows(deduplicated_df, "copies"))
    assert (
        quarantined_count + merged_count
        == read_table(spark, hostile_ledger, FACTS).count()
    )


def test_backfill_is_idempotent(spark, small_ledger, out):
    appended_counts = [
        facts.backfill_missing_facts(spark, small_ledger, out).count() for _ in range(2)
    ]
    assert appended_counts[0] > 0 == appended_counts[1]
    assert (
        TableStore(spark, out).read(FACTS).count()
        == read_table(spark, small_ledger, FACTS).count() + appended_counts[0]
    )


def test_restated_journal_passes_audits(spark, hostile_ledger, out):
    assert journal.restate_journal(spark, hostile_ledger, out).count() > 0
    for check in (
        journal.restate_journal,
        audits.audit_journal_chain,
        audits.reconcile_running_state,
    ):
        assert check(spark, out).count() == 0


def test_restatement_fails_on_balance_overflow(spark, tmp_path):
    data_dir = append_rows(
        tmp_path,
        JOURNAL,
        [(1, "a", "t1", MAX_CENTS, 1, 0, at()), (2, "a", "t2", 1, 2, 0, at())],
    )
    with pytest.raises(Exception, match="balance overflow"):
        journal.restate_journal(spark, data_dir)


def test_statements_include_inactive_months_and_are_partitioned_by_month(
    spark, tmp_path, out
):
    data_dir = append_rows(
        tmp_path,
        JOURNAL,
        [(1, "a", "t1", 5, 1, 5, at(days=-59)), (2, "b", "t2", -2, 1, -2, at())],
    )
    statements_df = journal.monthly_statements(spark, data_dir, out)
    statements = rows(
        statements_df, "account_id", "opening_cents", "lines", "closing_cents"
    )
    assert statements == [
        ("a", 0, 1, 5),
        ("a", 5, 0, 5),
        ("a", 5, 0, 5),
        ("b", 0, 1, -2),
    ]
    assert len(list(Path(out).glob("statements/month_start=2025-0[123]-01"))) == 3


def test_constraint_violations_are_counted_per_rule(spark, tmp_path):
    lines = [
        (1, "a" * 65, "t", 1, 1, 1, at()),
        (1, "a", "t", None, 2, 1, at()),
        (2, "a", "t", 1, 3, 1, at()),
    ]
    data_dir = ledger(tmp_path, {JOURNAL: lines, PROJECTION: [("", 1, 1, None, at())]})
    assert rows(
        audits.audit_table_constraints(spark, data_dir).filter("violations > 0")
    ) == [
        ("account_projection", "account_id", "length", 1),
        ("journal_lines", "account_id", "length", 1),
        ("journal_lines", "amount_cents", "not_null", 1),
        ("journal_lines", "id", "unique", 2),
        ("journal_lines", "tx_id", "unique", 3),
    ]


def test_account_ids_are_normalized_to_match_running_state(spark, tmp_path, out):
    raw_account_ids = ["cafe", "CAFÉ  ", " cafe", "unknown", ""]
    rows_by_table = {
        RUNNING_STATE: [("cafe", 0, 0), ("Cafe", 0, 0), (" ", 0, 0)],
        JOURNAL: [
            (i, account_id, f"t{i}", 1, 1, 1, at())
            for i, account_id in enumerate(raw_account_ids)
        ],
        FACTS: 2 * [("spark", "t", "café", 5, 1, 1, at())],
    }
    assert rows(
        journal.unify_account_ids(spark, ledger(tmp_path, rows_by_table), out)
    ) == [
        ("journal_lines", " ", 1, 1, 1),
        ("journal_lines", " cafe", 1, 0, 1),
        ("journal_lines", "Cafe", 1, 1, 1),
        ("journal_lines", "cafe", 1, 0, 1),
        ("journal_lines", "unknown", 1, 0, 1),
        ("tx_facts", "Cafe", 2, 2, 10),
    ]
    assert rows(spark.read.parquet(f"{out}/account_spellings")) == [
        ("", " "),
        ("CAFÉ  ", "Cafe"),
        ("café", "Cafe"),
    ]
    rerun_df = journal.unify_account_ids(
        spark, append_rows(out, RUNNING_STATE, rows_by_table[RUNNING_STATE])
    )
    assert set(rows(rerun_df, "respelled_rows")) == {(0,)}
