"""Tests for the balance projection consumer and the jobs that repair its state."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import udf

from tallybook.operators.skew import narrowed
from tallybook.plans import projection
from tallybook.schemas import (
    JOURNAL,
    MESSAGES,
    OFFSETS,
    PROCESSED,
    PROJECTION,
    REJECTED_MESSAGES,
)
from tallybook.settings import SINGLE_TASK_ROWS
from tallybook.sources.store import TableStore
from tests.support import (
    at,
    make_insert_event,
    append_rows,
    ledger,
    make_message,
    rows,
    session_settings,
)

# Each event (tx_id, account_id, event_seq, balance_after) is paired with its expected delivery outcome.
EVENTS_WITH_OUTCOMES = [
    (("t1", "A", 1, 500), "applied"),
    (("t1", "A", 1, 500), "duplicate"),
    (("t3", "A", 3, 900), "applied"),
    (("t2", "A", 2, 300), "stale"),
    (("t2", "A", 2, 300), "duplicate"),
    (("t4", "A", 3, 111), "stale"),
    (("t3", "B", 9, 999), "duplicate"),
    (("t5", "C", 0, -50), "applied"),
    (("t1", "A", 7, 777), "duplicate"),
]
INPUT_MESSAGES = [
    make_message(offset, make_insert_event(*event))
    for offset, (event, _) in enumerate(EVENTS_WITH_OUTCOMES)
]
EXPECTED_BALANCES = [("A", 900, 3, "t3"), ("C", -50, 0, "t5")]

INITIAL_STATE = {
    PROJECTION: [
        ("ahead", 1, 9, "p1", at()),
        ("behind", 1, 1, None, at()),
        ("quiet", 1, 1, "p3", at()),
    ],
    PROCESSED: [("seen", at())],
    OFFSETS: [("projection", 0, 2, at())],
    MESSAGES: [
        make_message(1, make_insert_event("skipped", "quiet", 5, 5)),
        make_message(2, make_insert_event("stale", "ahead", 9, 5)),
        make_message(3, make_insert_event("newer", "behind", 2, 5)),
        make_message(4, make_insert_event("seen", "quiet", 6, 6)),
        make_message(5, make_insert_event("", "quiet", 7, 7)),
        make_message(8, None),
    ],
}


def refreshed_accounts(store: TableStore) -> list[str]:
    return [
        account_id
        for account_id, updated_at in rows(
            store.read(PROJECTION), "account_id", "updated_at"
        )
        if updated_at != at()
    ]


def test_set_based_rules_match_sequential_processing(spark, as_if_large, tmp_path):
    rng = random.Random(1)
    events = [
        (f"t{rng.randrange(1500)}", rng.choice("aaabcd"), n // 40 - rng.randrange(5), n)
        for n in range(2000)
    ]
    seen_tx_ids = set()
    balances = {}
    expected_outcomes = []
    for tx_id, account_id, seq, balance in events:
        if tx_id in seen_tx_ids:
            expected_outcomes.append("duplicate")
        elif account_id in balances and seq <= balances[account_id][2]:
            expected_outcomes.append("stale")
        else:
            expected_outcomes.append("applied")
            balances[account_id] = (account_id, balance, seq, tx_id)
        seen_tx_ids.add(tx_id)
    data_dir = append_rows(
        tmp_path,
        MESSAGES,
        [
            make_message(n // 3, make_insert_event(*event), n % 3)
            for n, event in enumerate(events)
        ],
    )
    outcome_rows = rows(
        projection.delivery_outcomes(spark, data_dir),
        "msg_offset",
        "partition_id",
        "outcome",
    )
    assert [outcome for *_, outcome in outcome_rows] == expected_outcomes
    assert rows(projection.current_balances(spark, data_dir)) == sorted(
        balances.values()
    )


def test_every_delivery_has_one_outcome(spark, tmp_path):
    data_dir = append_rows(tmp_path, MESSAGES, INPUT_MESSAGES)
    outcomes = rows(
        projection.delivery_outcomes(spark, data_dir), "msg_offset", "outcome"
    )
    assert outcomes == [
        (offset, outcome) for offset, (_, outcome) in enumerate(EVENTS_WITH_OUTCOMES)
    ]
    assert rows(projection.current_balances(spark, data_dir)) == EXPECTED_BALANCES


@pytest.mark.parametrize("cut", [1, 3, 6])
def test_stream_resumes_from_rebuilt_projection(spark, tmp_path, out, cut):
    data_dir = ledger(tmp_path, {**INITIAL_STATE, MESSAGES: INPUT_MESSAGES[:cut]})
    projection.replay_rebuild_projection(spark, data_dir, out, group="second")
    append_rows(tmp_path, MESSAGES, INPUT_MESSAGES[cut:])
    assert (
        rows(projection.project_balances_stream(spark, data_dir, out, group="second"))
        == EXPECTED_BALANCES
    )
    assert rows(TableStore(spark, out).read(PROCESSED), "tx_id") == [
        (f"t{i}",) for i in range(1, 6)
    ]
    with pytest.raises(ValueError, match="live state"):
        projection.replay_rebuild_projection(spark, data_dir, out, group="third")


def test_balances_ids_rejects_and_offsets_are_written_in_one_commit(
    spark, tmp_path, out
):
    projection.project_balances_stream(spark, ledger(tmp_path, INITIAL_STATE), out)
    store = TableStore(spark, out)
    assert store.version == 1
    assert refreshed_accounts(store) == ["behind"]
    assert [
        (tx_id, processed_at == at())
        for tx_id, processed_at in rows(store.read(PROCESSED))
    ] == [
        ("newer", False),
        ("seen", True),
        ("stale", False),
    ]
    assert rows(store.read(REJECTED_MESSAGES), "reason") == [("no_tx_id",)]
    assert rows(store.read(OFFSETS), "next_offset") == [(9,)]


def test_rebuild_rejects_live_state_even_for_same_consumer_group(spark, tmp_path, out):
    data_dir = ledger(tmp_path, INITIAL_STATE)
    projection.project_balances_stream(spark, data_dir, out)
    with pytest.raises(ValueError, match="live state"):
        projection.replay_rebuild_projection(spark, data_dir, out, group="projection")


def test_rebuild_is_idempotent(spark, tmp_path, out):
    data_dir = append_rows(tmp_path, MESSAGES, [*INPUT_MESSAGES, make_message(20, "{")])
    for _ in range(2):
        assert (
            rows(projection.replay_rebuild_projection(spark, data_dir, out))
            == EXPECTED_BALANCES
        )
        assert [
            TableStore(spark, out).read(table).count()
            for table in (PROCESSED, REJECTED_MESSAGES, OFFSETS)
        ] == [5, 1, 1]


def test_consumer_still_applies_backlog_after_recording_processed_ids(
    spark, tmp_path, out
):
    data_dir = ledger(tmp_path, INITIAL_STATE)
    projection.record_processed_ids(spark, data_dir, out)
    expected = [("ahead", 1, 9, "p1"), ("behind", 5, 2, "newer"), ("quiet", 1, 1, "p3")]
    assert rows(projection.project_balances_stream(spark, data_dir, out)) == expected
    assert rows(TableStore(spark, out).read(PROCESSED), "tx_id") == [
        ("newer",),
        ("seen",),
        ("stale",),
    ]


def test_merge_is_idempotent(spark, tmp_path, out):
    data_dir = ledger(tmp_path, INITIAL_STATE)
    actions = rows(
        projection.merge_projection_batch(spark, data_dir, out),
        "account_id",
        "merge_action",
    )
    assert actions == [("ahead", "stale"), ("behind", "updated")]
    merged = rows(TableStore(spark, out).read(PROJECTION))
    assert [row in INITIAL_STATE[PROJECTION] for row in merged] == [True, False, True]
    assert rows(
        projection.merge_projection_batch(spark, data_dir, out), "merge_action"
    ) == [("stale",), ("stale",)]
    assert rows(TableStore(spark, out).read(PROJECTION)) == merged


def test_record_processed_ids_is_idempotent(spark, tmp_path, out):
    data_dir = ledger(tmp_path, INITIAL_STATE)
    assert [
        projection.record_processed_ids(spark, data_dir, out).count() for _ in range(2)
    ] == [2, 0]
    assert rows(TableStore(spark, out).read(PROCESSED), "tx_id") == [
        ("newer",),
        ("seen",),
        ("stale",),
    ]


def test_repair_is_idempotent(spark, tmp_path, out):
    lines = [
        (1, "ahead", "t1", 4, 2, 4, at()),
        (2, "quiet", "p3", 1, 1, 1, at()),
        (3, "new", "t3", 7, 1, 7, at()),
    ]
    data_dir = ledger(tmp_path, {**INITIAL_STATE, JOURNAL: lines})
    actions = rows(
        projection.repair_projection(spark, data_dir, out), "account_id", "merge_action"
    )
    assert actions == [("ahead", "updated"), ("behind", "deleted"), ("new", "inserted")]
    assert projection.repair_projection(spark, data_dir, out).count() == 0
    assert rows(TableStore(spark, out).read(PROJECTION), "account_id") == [
        ("ahead",),
        ("new",),
        ("quiet",),
    ]
    assert refreshed_accounts(TableStore(spark, out)) == ["ahead", "new"]


def test_prune_processed_ids_is_idempotent(spark, small_ledger, out):
    first_run, second_run = (
        rows(projection.prune_processed_ids(spark, small_ledger, out)) for _ in range(2)
    )
    assert first_run == second_run


def test_backlog_drain_resumes_with_saved_end_offsets(
    spark, tmp_path, out, monkeypatch
):
    data_dir = append_rows(tmp_path, MESSAGES, INPUT_MESSAGES)
    original_commit = TableStore.commit

    def commit_first_part_only(store, *args, **kwargs):
        if store.marks.get("parts_done") == 1:
            raise ConnectionError("storage went away")
        original_commit(store, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableStore, "commit", commit_first_part_only)
        projection.drain_backlog_rounds(spark, data_dir, out, parts=3)
    append_rows(
        tmp_path,
        MESSAGES,
        [make_message(50, make_insert_event("beyond the stops", "D", 1, 1))],
    )
    report = rows(projection.drain_backlog_rounds(spark, data_dir, out, parts=3))
    assert report == [
        (1, 3, 2, 0, 1, 1, 900),
        (2, 3, 0, 2, 1, 1, 900),
        (3, 3, 1, 0, 2, 2, 850),
    ]
    assert (
        rows(TableStore(spark, out).read(PROJECTION).drop("updated_at"))
        == EXPECTED_BALANCES
    )


def test_backlog_drain_evaluates_account_keys_once_per_part(
    spark, tmp_path, out, monkeypatch
):
    evaluation_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_evaluation(account_id):
        evaluation_count.add(1)
        return account_id

    def narrowed_spy(table, keys, count):
        if keys.columns == ["account_id"]:
            keys = keys.withColumn("account_id", count_evaluation("account_id"))
        return narrowed(table, keys, count)

    monkeypatch.setattr("tallybook.streaming.projection.narrowed", narrowed_spy)
    data_dir = append_rows(tmp_path, MESSAGES, INPUT_MESSAGES)
    with session_settings(spark, {SINGLE_TASK_ROWS: "0"}):
        report = rows(projection.drain_backlog_rounds(spark, data_dir, out, parts=2))
    assert report == [(1, 5, 2, 1, 2, 1, 900), (2, 4, 1, 1, 2, 2, 850)]
    # The first part has no stored state to look up, and the second has two new transactions.
    assert evaluation_count.value == 2
