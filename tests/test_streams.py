"""Tests for stateful consumers across restarts, including crashes between the store commit and Spark's commit.

All messages, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallybook.catalog import JOBS
from tallybook.plans import live
from tallybook.schemas import (
    JOURNAL,
    MESSAGES,
    OFFSETS,
    PROCESSED,
    PROJECTION,
    REQUESTS,
)
from tallybook.sources.folders import get_table_path
from tallybook.sources.store import TableStore
from tallybook.streaming import deadlines, monitoring, resequencing
from tallybook.streaming.posting import start_posting
from tallybook.streaming.projection import start_projection
from tallybook.streaming.runner import StreamConfig
from tests.support import (
    assert_results_equal,
    at,
    make_insert_event,
    append_rows,
    ledger,
    make_message,
    query,
    rows,
    get_reference_sql,
)


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
@pytest.mark.parametrize("name", ["stream_hourly_volume"])
def test_replayed_batch_is_applied_exactly_once(
    spark, hostile_ledger, out, monkeypatch, name, committed
):
    original_commit = TableStore.commit

    def fail_on_second_batch(store, *args, **kwargs):
        should_fail = store.version == 1
        if committed or not should_fail:
            original_commit(store, *args, **kwargs)
        if should_fail:
            raise ConnectionError("the job was killed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the job was killed"
    ):
        patch.setattr(TableStore, "commit", fail_on_second_batch)
        JOBS[name](spark, hostile_ledger, out, feed=StreamConfig(batches=3))
    result = JOBS[name](spark, hostile_ledger, out, feed=StreamConfig(batches=3))
    assert_results_equal(result, query(hostile_ledger, get_reference_sql(name)))


@pytest.mark.parametrize("name", ["post_requests_stream", "project_balances_stream"])
def test_cache_eviction_before_commit_does_not_change_results(
    spark, hostile_ledger, monkeypatch, name
):
    original_commit = TableStore.commit
    evicted_rdd_ids = []

    def evict_cache_and_commit(store, *args, **kwargs):
        block_manager_master = spark._jsc.sc().env().blockManager().master()
        for rdd_id in spark._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        original_commit(store, *args, **kwargs)

    monkeypatch.setattr(TableStore, "commit", evict_cache_and_commit)
    result = JOBS[name](spark, hostile_ledger, feed=StreamConfig(batches=2))
    assert evicted_rdd_ids
    assert_results_equal(result, query(hostile_ledger, get_reference_sql(name)))


def test_running_consumer_processes_new_files(spark, tmp_path, out):
    source_path = get_table_path(append_rows(tmp_path, MESSAGES, []), MESSAGES)
    consumer = start_projection(
        TableStore(spark, out),
        StreamConfig(source_path, f"{out}/checkpoint", "100 milliseconds"),
    )
    try:
        for seq in (1, 2):
            append_rows(
                tmp_path,
                MESSAGES,
                [make_message(seq, make_insert_event(f"t{seq}", "a", seq, 10 * seq))],
            )
            # Wait twice: the first call may return after a trigger that listed the directory before the append.
            consumer.processAllAvailable()
            consumer.processAllAvailable()
            assert rows(TableStore(spark, out).read(PROJECTION), "balance_cents") == [
                (10 * seq,)
            ]
    finally:
        consumer.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_consumer_compacts_tables_between_batches(spark, tmp_path, out):
    for offset in range(5):
        append_rows(
            tmp_path,
            MESSAGES,
            [
                make_message(
                    offset,
                    make_insert_event(f"t{offset % 4}", "a", offset % 4, offset % 4),
                )
            ],
        )
    config = StreamConfig(
        get_table_path(str(tmp_path), MESSAGES), f"{out}/checkpoint", files_per_batch=1
    )
    start_projection(TableStore(spark, out, compact_after=2), config).awaitTermination()
    store = TableStore(spark, out)
    assert store.version > 5
    assert rows(store.read(PROJECTION), "balance_cents") == [(3,)]
    assert rows(store.read(PROCESSED), "tx_id") == [(f"t{i}",) for i in range(4)]


def test_buffered_events_survive_restarts_and_are_released_once_in_order(
    spark, tmp_path, out
):
    batches = [
        ([3, 2, 5], ("a", 0, None, 3)),
        ([1, 2, 0], ("a", 3, 3, 1)),
        ([4, 1, 7], ("a", 5, 5, 1)),
    ]
    for batch_id, (event_seqs, expected) in enumerate(batches):
        events = [
            make_insert_event(f"t{batch_id}-{seq}", "a", seq, seq + 100 * batch_id)
            for seq in event_seqs
        ]
        data_dir = append_rows(
            tmp_path,
            MESSAGES,
            [make_message(10 * batch_id + i, event) for i, event in enumerate(events)],
        )
        assert rows(live.stream_resequence_events(spark, data_dir, out)) == [expected]
    released_df = TableStore(spark, out).appended(resequencing.RELEASED_EVENTS)
    rows_in_file_order = rows(
        released_df.select("_metadata.file_path", "_metadata.row_index", "tx_id")
    )
    assert [tx_id for *_, tx_id in rows_in_file_order] == [
        "t1-1",
        "t0-2",
        "t0-3",
        "t2-4",
        "t0-5",
    ]


def test_journal_line_is_overdue_only_after_topic_time_passes_deadline(
    spark, tmp_path, out
):
    lines = [
        (i, "a", tx_id, 1, i, i, at())
        for i, tx_id in enumerate(["just in time", "late"])
    ]
    data_dir = ledger(
        tmp_path,
        {
            JOURNAL: lines,
            MESSAGES: [
                make_message(0, make_insert_event("old", "a", 1, 1), sent=at(hours=-1))
            ],
        },
    )
    assert live.stream_delivery_deadline(spark, data_dir, out).count() == 2
    assert (
        TableStore(spark, out).read(deadlines.OVERDUE_LINES).count()
        == TableStore(spark, out).read(deadlines.RECENT_DELIVERIES).count()
        == 0
    )
    for delay_ms, tx_id in enumerate(["just in time", "late"]):
        append_rows(
            tmp_path,
            MESSAGES,
            [
                make_message(
                    1 + delay_ms,
                    make_insert_event(tx_id, "a", 1, 1),
                    sent=at(minutes=5, milliseconds=delay_ms),
                )
            ],
        )
    assert rows(live.stream_delivery_deadline(spark, data_dir, out), "tx_id") == [
        ("late",)
    ]
    assert rows(TableStore(spark, out).read(deadlines.OVERDUE_LINES), "tx_id") == [
        ("late",)
    ]


def test_monitor_tracks_offsets_and_warns_on_consumer_lag(spark, tmp_path, out, caplog):
    def make_posting_message(offset: int, minutes: int) -> tuple:
        envelope = {
            "op": "c",
            "after": {"created_at": at(minutes=minutes - 1).isoformat()},
        }
        return make_message(offset, envelope, sent=at(minutes=minutes))

    store = TableStore(spark, out)
    limits = monitoring.FreshnessLimits(delay_seconds=900, backlog_messages=100)
    steps = [
        (
            [
                make_posting_message(0, 0),
                make_posting_message(1, 30),
                make_posting_message(2, 60),
            ],
            3,
            1,
        ),
        ([make_posting_message(3, 90), make_posting_message(4, 120)], 3, 4),
    ]
    for step, (messages, balances_offset, facts_offset) in enumerate(steps):
        config = StreamConfig(
            get_table_path(append_rows(tmp_path, MESSAGES, messages), MESSAGES),
            f"{out}/checkpoint",
        )
        offset_commits = [
            ("projection", 0, balances_offset, at()),
            ("flink", 0, facts_offset, at()),
        ]
        offsets_dir = append_rows(tmp_path / str(step), OFFSETS, offset_commits)
        monitoring.start_freshness_monitor(
            store, config, get_table_path(offsets_dir, OFFSETS), limits
        ).awaitTermination()
    assert rows(store.read(monitoring.FRESHNESS)) == [
        (1, at(minutes=60), "flink", 3, 1, 1.0, 2, 0, 1860.0, "facts_behind"),
        (1, at(minutes=60), "projection", 3, 3, 3.0, 0, 0, 0.0, None),
        (2, at(minutes=120), "flink", 2, 3, 3.0, 1, 0, 60.0, None),
        (2, at(minutes=120), "projection", 2, 0, 0.0, 2, 0, 1860.0, "balances_behind"),
    ]
    assert rows(store.read(monitoring.UNREAD_MESSAGES), "msg_offset") == [(3,), (4,)]
    assert "balances_behind" in caplog.text


def test_monitor_counts_messages_sent_before_first_offset_commit(spark, tmp_path, out):
    data_dir = ledger(
        tmp_path, {MESSAGES: [make_message(offset, None) for offset in range(3)]}
    )
    assert (
        live.stream_freshness_monitor(spark, data_dir, out, feed=StreamConfig()).count()
        == 0
    )
    append_rows(tmp_path, OFFSETS, [("flink", 0, 1, at())])
    append_rows(tmp_path, MESSAGES, [make_message(3, None)])
    report_df = live.stream_freshness_monitor(spark, data_dir, out, feed=StreamConfig())
    assert rows(report_df, "observation", "read_messages", "backlog_messages") == [
        (1, 1, 3)
    ]


def test_monitor_warns_of_stalled_consumer_on_idle_topic(spark, tmp_path, out):
    tables = {
        MESSAGES: [make_message(0, None), make_message(1, None, sent=at())],
        OFFSETS: [("flink", 0, 1, at())],
    }
    data_dir = ledger(tmp_path, tables)
    store = TableStore(spark, out)
    append_rows(tmp_path, OFFSETS, [("flink", 0, 2, at(hours=2))])
    config = StreamConfig(get_table_path(data_dir, MESSAGES), f"{out}/checkpoint")
    limits = monitoring.FreshnessLimits(900, 100)
    for minutes in (1, 60, 120):
        clock = partial(at, minutes=minutes)
        monitoring.start_freshness_monitor(
            store, config, get_table_path(data_dir, OFFSETS), limits, clock
        ).awaitTermination()
    observations = rows(
        store.read(monitoring.FRESHNESS),
        "observation",
        "backlog_messages",
        "delay_seconds",
        "warning",
    )
    assert observations == [
        (1, 1, 60, None),
        (2, 1, 3600, "facts_behind"),
        (3, 0, 0, None),
    ]


def test_later_batch_deduplicates_without_rescanning_stored_ids(spark, tmp_path, out):
    existing_tx_ids = [f"t{i}" for i in range(500)]
    tables = {
        PROCESSED: [(tx_id, at()) for tx_id in existing_tx_ids],
        JOURNAL: [
            (i, "a", tx_id, 0, i, 0, at()) for i, tx_id in enumerate(existing_tx_ids)
        ],
    }
    data_dir = ledger(tmp_path, tables)

    def run_and_count_input_rows(start_consumer, source_table, target_table) -> int:
        store = TableStore(spark, f"{out}/{target_table.name}").start_from(
            {target_table: get_table_path(data_dir, target_table)}
        )
        stream = start_consumer(
            store,
            StreamConfig(
                get_table_path(data_dir, source_table), f"{store.root}/checkpoint"
            ),
        )
        stream.awaitTermination()
        return sum(progress.numInputRows for progress in stream.recentProgress)

    consumers = [
        (start_projection, MESSAGES, PROCESSED),
        (start_posting, REQUESTS, JOURNAL),
    ]
    assert [run_and_count_input_rows(*consumer) for consumer in consumers] == [500, 500]
    next(Path(get_table_path(data_dir, PROCESSED)).iterdir()).write_bytes(
        b"made unreadable by the test"
    )
    Path(get_table_path(data_dir, JOURNAL)).rename(tmp_path / "archived")
    append_rows(
        data_dir,
        MESSAGES,
        [
            make_message(0, make_insert_event("t7", "a", 1, 1)),
            make_message(1, make_insert_event("new", "a", 2, 2)),
            make_message(2, "{"),
        ],
    )
    body = '{"accountId":"a","amountCents":1}'
    append_rows(data_dir, REQUESTS, [(1, "t7", body, at()), (2, "new", body, at())])
    assert [run_and_count_input_rows(*consumer) for consumer in consumers] == [3, 2]
    for target_table in (PROCESSED, JOURNAL):
        store = TableStore(spark, f"{out}/{target_table.name}")
        assert rows(store.appended(target_table), "tx_id") == [("new",)]
        assert (
            spark.read.format("statestore").load(store.marks["checkpoint"]).count()
            == 501
        )


@pytest.mark.parametrize("name", ["project_balances_stream"])
def test_backlog_is_consumed_in_bounded_blocks_without_copying_input(
    spark, hostile_ledger, out, name
):
    result = JOBS[name](
        spark, hostile_ledger, out, feed=StreamConfig(block_messages=150)
    )
    assert_results_equal(result, query(hostile_ledger, get_reference_sql(name)))
    commit_paths = sorted(Path(out).glob("commits/*/whole/consumer_offsets"))
    messages_read = [
        spark.read.parquet(str(path)).groupBy().sum("messages_read").first()[0]
        for path in commit_paths
    ]
    assert len(messages_read) > 1 and messages_read[:-1] == list(
        range(150, messages_read[-1], 150)
    )
    assert not Path(out, "replay").exists()
