"""Tests for posting: validation, running state, reruns and failures. Request bodies are synthetic."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from uuid import UUID

import pytest

from tallybook.plans import audits, posting, posting_sql
from tallybook.schemas import (
    JOURNAL,
    PROJECTION,
    REJECTED_REQUESTS,
    REQUESTS,
    RUNNING_STATE,
)
from tallybook.sources.store import TableStore
from tallybook.streaming.posting import POSTED_JOURNAL
from tallybook.streaming.runner import StreamConfig
from tests.support import (
    MAX_CENTS,
    assert_results_equal,
    at,
    make_dataframe,
    append_rows,
    ledger,
    query,
    rows,
)


def request(
    request_id: int, account_id: str, amount_cents: int, tx_id: str | None = None
) -> tuple:
    return (
        request_id,
        tx_id,
        json.dumps({"accountId": account_id, "amountCents": amount_cents}),
        at(),
    )


def test_request_validation_verdicts(spark, tmp_path):
    cases = [
        ('{"accountId":"a","amountCents":"500"}', ("valid", "a", 500)),
        ('{"accountId":7,"amountCents":-5,"note":[1]}', ("valid", "7", -5)),
        ('{"accountId":" a","amountCents":"+007"}', ("valid", " a", 7)),
        (
            '{"accountId":"a","amountCents":-9223372036854775808}',
            ("valid", "a", -MAX_CENTS - 1),
        ),
        (
            '{"accountId":"a","amountCents":9223372036854775808}',
            ("bad_amount", None, None),
        ),
        ('{"accountId":"a","amountCents":12.0}', ("bad_amount", None, None)),
        ('{"accountId":"a","amountCents":1e2}', ("bad_amount", None, None)),
        ('{"accountId":"a","amountCents":" 12 "}', ("bad_amount", None, None)),
        ('{"accountId":"a","amountCents":"12\\n"}', ("bad_amount", None, None)),
        ('{"accountid":"a","amountCents":"x"}', ("bad_account", None, None)),
        ('{"accountId":"a","amountCents":012}', ("bad_body", None, None)),
        ('{"accountId":"a","amountCents":1} x', ("bad_body", None, None)),
        (
            '{"accountId":"a","amountCents":5},{"end_marker":true}]} junk',
            ("bad_body", None, None),
        ),
        ('{}],"frame":[{"accountId":"a","amountCents":5}', ("bad_body", None, None)),
        (
            '{"note":"1 \\" 2","accountId":12345678901234567.5,"amountCents":1}',
            ("valid", "12345678901234567.5", 1),
        ),
        ('{"accountId":1.50,"amountCents":1}', ("valid", "1.50", 1)),
        ('{"ok":true,"accountId":-1e999,"amountCents":1}', ("valid", "-1e999", 1)),
    ]
    data_dir = append_rows(
        tmp_path,
        REQUESTS,
        2
        * [
            (request_id, None, body, at()) for request_id, (body, _) in enumerate(cases)
        ],
    )
    expected = [(request_id, *verdict) for request_id, (_, verdict) in enumerate(cases)]
    assert rows(posting.validate_requests(spark, data_dir)) == expected


def test_second_batch_resumes_from_saved_state_without_duplicates(spark, tmp_path, out):
    first_batch = [
        request(1, "a", 500),
        request(2, "b", -250),
        request(3, "a", -200),
        request(4, "a", 0),
    ]
    data_dir = ledger(tmp_path, {REQUESTS: [*first_batch, request(5, "", 1)]})
    columns = ("request_id", "event_seq", "balance_after")
    posted = rows(posting.post_requests(spark, data_dir, out), *columns)
    assert posted == [(1, 1, 500), (2, 1, -250), (3, 2, 300), (4, 3, 300)]
    append_rows(tmp_path, REQUESTS, [request(6, "b", 1000)])
    assert rows(posting.post_requests(spark, data_dir, out), *columns) == [(6, 2, 750)]

    store = TableStore(spark, out)
    assert rows(store.read(RUNNING_STATE)) == [("a", 300, 3), ("b", 750, 2)]
    assert rows(store.read(REJECTED_REQUESTS), "request_id", "verdict") == [
        (5, "bad_account")
    ]
    lines = rows(store.read(JOURNAL), "id", "tx_id", "created_at")
    assert [line_id for line_id, _, _ in lines] == [1, 2, 3, 4, 5]
    assert all(
        UUID(tx_id).version == 8 and created_at.microsecond % 1000 == 0
        for _, tx_id, created_at in lines
    )


def test_journal_ids_are_contiguous_for_sparse_request_ids(spark, tmp_path, out):
    requests = [
        request(-MAX_CENTS, "a", 1),
        request(0, "a", 1),
        request(MAX_CENTS, "a", 1),
    ]
    tables = {
        REQUESTS: requests,
        JOURNAL: [(40, "a", "old", 9, 1, 9, at())],
        RUNNING_STATE: [("a", 9, 1)],
    }
    posting.post_requests(spark, ledger(tmp_path, tables), out)
    assert rows(TableStore(spark, out).read(JOURNAL), "id", "balance_after") == [
        (40, 9),
        (41, 10),
        (42, 11),
        (43, 12),
    ]


@pytest.mark.parametrize(
    "batches", [[(10, 13, 19), (1000,)], [(10, 13, 19, 1000)], [(10,), (13, 19, 1000)]]
)
def test_journal_ids_do_not_depend_on_batching(spark, tmp_path, out, batches):
    data_dir = ledger(tmp_path, {})
    for request_ids in batches:
        posting.post_requests(
            spark,
            append_rows(
                data_dir,
                REQUESTS,
                [request(request_id, "a", 1) for request_id in request_ids],
            ),
            out,
        )
    assert rows(TableStore(spark, out).read(POSTED_JOURNAL), "request_id", "id") == [
        (10, 1),
        (13, 2),
        (19, 3),
        (1000, 4),
    ]


def test_stream_deduplicates_against_batch_postings_between_runs(spark, tmp_path, out):
    data_dir = ledger(tmp_path, {REQUESTS: [request(1, "a", 1, "t1")]})
    posting.post_requests_stream(spark, data_dir, out)
    posting.post_requests(
        spark, append_rows(data_dir, REQUESTS, [request(2, "a", 10, "t2")]), out
    )
    append_rows(
        data_dir, REQUESTS, [request(3, "a", 100, "t2"), request(4, "a", 1000, "t3")]
    )
    assert rows(
        posting.post_requests_stream(spark, data_dir, out, feed=StreamConfig())
    ) == [("a", 3, 1011, 3)]


def test_balances_support_64_bit_range_and_overflow_aborts_commit(spark, tmp_path, out):
    requests = [request(1, "a", MAX_CENTS), request(2, "a", MAX_CENTS)]
    data_dir = ledger(
        tmp_path, {REQUESTS: requests, RUNNING_STATE: [("a", -MAX_CENTS, 0)]}
    )
    assert rows(posting.post_requests(spark, data_dir, out), "balance_after") == [
        (0,),
        (MAX_CENTS,),
    ]
    append_rows(
        tmp_path,
        REQUESTS,
        [request(3, "b", 1), request(4, "a", 1), request(5, "a", -1)],
    )
    with pytest.raises(Exception, match="balance overflow"):
        posting.post_requests(spark, data_dir, out)
    assert rows(TableStore(spark, out).read(RUNNING_STATE)) == [("a", MAX_CENTS, 2)]
    assert TableStore(spark, out).read(JOURNAL).count() == 2


def test_micro_batches_produce_consistent_journal(spark, tmp_path, out):
    requests = [request(i, f"a{i % 3}", i - 10, f"t{i % 25}") for i in range(30)]
    data_dir = ledger(tmp_path, {REQUESTS: requests})
    result = rows(
        posting.post_requests_stream(spark, data_dir, out, feed=StreamConfig(batches=2))
    )
    store = TableStore(spark, out)
    journal_df = store.read(JOURNAL)
    assert store.version == 2
    assert journal_df.select("id").distinct().count() == journal_df.count() == 25
    assert (
        audits.audit_journal_chain(spark, out).count()
        == audits.reconcile_running_state(spark, out).count()
        == 0
    )
    assert (
        rows(
            posting.post_requests_stream(
                spark, data_dir, out, feed=StreamConfig(batches=2)
            )
        )
        == result
    )


def test_retry_returns_original_receipt_as_json(spark, tmp_path, out):
    data_dir = ledger(
        tmp_path, {REQUESTS: [request(1, "a", 5, "t"), request(2, "b", 9, "t")]}
    )
    posting.posting_receipts(spark, data_dir, out)
    receipts = [
        json.loads(line)
        for file in Path(out).glob("receipts/*.json")
        for line in file.read_text().splitlines()
    ]
    original_receipt = {
        "txId": "t",
        "accountId": "a",
        "eventSeq": 1,
        "balanceAfterCents": 5,
    }
    assert sorted(receipts, key=lambda receipt: receipt["requestId"]) == [
        {"requestId": 1, "status": "posted", **original_receipt},
        {"requestId": 2, "status": "retried", **original_receipt},
    ]


def test_pipeline_resumes_and_detects_projection_drift(spark, tmp_path, out):
    data_dir = ledger(
        tmp_path, {REQUESTS: [request(1, "a", 5)], RUNNING_STATE: [("a", 100, 7)]}
    )
    assert rows(posting.requests_to_balances(spark, data_dir, out)) == [
        ("a", 1, 5, 105, 8)
    ]
    append_rows(tmp_path, REQUESTS, [request(2, "a", -1)])
    assert rows(posting.requests_to_balances(spark, data_dir, out)) == [
        ("a", 2, 4, 104, 9)
    ]
    TableStore(spark, f"{out}/balances").commit(
        {PROJECTION: make_dataframe(spark, PROJECTION, [("a", 0, 9, None, at())])}
    )
    with pytest.raises(RuntimeError, match="does not equal the running state"):
        posting.requests_to_balances(spark, data_dir, out)


def test_every_posting_is_traced_through_all_stages_across_restarts(
    spark, hostile_ledger, out
):
    trace_df = posting.run_ledger_continuously(spark, hostile_ledger, out)
    assert_results_equal(
        trace_df.drop("partition_id", "msg_offset"),
        query(hostile_ledger, posting_sql.PROJECTED_POSTINGS),
    )
    by_sequence = rows(
        trace_df, "account_id", "event_seq", "partition_id", "msg_offset"
    )
    assert by_sequence == sorted(by_sequence, key=lambda row: (row[0], row[3]))
    assert len({row[2:] for row in by_sequence}) == len(by_sequence)
    assert len({(row[0], row[2]) for row in by_sequence}) == len(
        {row[0] for row in by_sequence}
    )
    assert TableStore(spark, f"{out}/balances").version == 3


def test_postings_update_balances_while_pipeline_is_running(spark, tmp_path, out):
    data_dir = ledger(tmp_path, {RUNNING_STATE: [("a", 100, 7)]})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            posting.run_ledger_continuously,
            spark,
            data_dir,
            out,
            feed=StreamConfig(interval="200 milliseconds"),
        )
        try:
            for request_id, expected_balance in ((1, 105), (2, 110)):
                append_rows(data_dir, REQUESTS, [request(request_id, "a", 5)])
                deadline = time.monotonic() + 120
                while rows(
                    TableStore(spark, f"{out}/balances").read(PROJECTION),
                    "balance_cents",
                ) != [(expected_balance,)]:
                    assert not future.done() and time.monotonic() < deadline
            assert len(spark.streams.active) == 4
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert rows(future.result(), "request_id", "balance_after", "projected_cents") == [
        (1, 105, 110),
        (2, 110, 110),
    ]
