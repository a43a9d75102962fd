"""The balance consumer, which maintains each account's current balance despite duplicate or out-of-order deliveries."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.money import to_wide_decimal
from tallybook.functions.times import now
from tallybook.operators import projection
from tallybook.operators.decoding import (
    accepted,
    get_rejected_messages,
    classify_events,
)
from tallybook.operators.offsets import advance_offsets, is_consumed, is_unconsumed
from tallybook.operators.skew import narrowed
from tallybook.operators.topic import even_stops
from tallybook.schemas import (
    ARRIVAL_ORDER,
    PROCESSED,
    PROJECTION,
    REJECTED_MESSAGES,
    table,
)
from tallybook.sources.store import Changes, CommitMetadata, TableStore
from tallybook.sources.tables import read_rows
from tallybook.sources.workspace import cached, row_count
from tallybook.streaming.consumer import GROUP_OFFSETS, commit_consumed, resume
from tallybook.streaming.memory import first_ever, own_rows, stored_ids, with_tallies
from tallybook.streaming.runner import (
    CHECKPOINT_RESET_METADATA,
    StreamConfig,
    start_idempotent_stream,
)

DEFAULT_GROUP = "projection"

ALERTS = table(
    "overdraft_alerts",
    account_id="string",
    event_seq="bigint",
    tx_id="string",
    previous_cents="bigint",
    balance_cents="bigint",
    alert="string",
)

CATCH_UP_REPORT = table(
    "catch_up_report",
    round_no="int",
    messages="bigint",
    applied="bigint",
    stale="bigint",
    duplicates="bigint",
    accounts_opened="bigint",
    cents_moved="decimal(38, 0)",
)

Observer = Callable[[DataFrame], Changes]
"""A callback that derives additional tables from a batch's new events, each paired with its account's previous version."""


def triage(messages: DataFrame) -> DataFrame:
    """Classify messages, decoding only the fields this consumer needs. The amount is not one of them."""
    return classify_events(messages, "event_seq", "balance_after")


def apply_batch(
    store: TableStore,
    triaged: DataFrame,
    group: str,
    metadata: CommitMetadata,
    observer: Observer | None = None,
) -> None:
    """Merge cached, classified messages into the projection and the processed set, in one commit with the offsets.

    Deduplication scans the processed set, so this is best suited to large backlog batches.
    """
    events_df = accepted(triaged)
    processed_df = narrowed(
        store.read(PROCESSED), events_df.select("tx_id"), row_count(triaged)
    )
    _merge_and_commit(
        store,
        triaged,
        projection.get_unprocessed_events(events_df, processed_df),
        group,
        metadata,
        observer,
    )


def start_projection(
    store: TableStore,
    feed: StreamConfig,
    group: str = DEFAULT_GROUP,
    observer: Observer | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the projection up to date, resuming from the stored offsets of ``group``.

    The processed set is read once to initialize the streaming deduplication state, then only appended to.
    """

    def process_backlog_block(block_df: DataFrame, metadata: CommitMetadata) -> None:
        apply_batch(store, block_df, group, metadata, observer)

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        triaged = own_rows(batch_df)
        _merge_and_commit(
            store,
            triaged,
            first_ever(accepted(triaged), batch_df, ARRIVAL_ORDER),
            group,
            metadata,
            observer,
        )

    stream_df, feed = resume(store, feed, group, triage, process_backlog_block)
    stateful_df = with_tallies(
        stream_df, ARRIVAL_ORDER, accepted, stored_ids(store, feed, PROCESSED)
    )
    return start_idempotent_stream(
        stateful_df, feed, store, process_batch, mode="update"
    )


def rebuild_projection(store: TableStore, messages: DataFrame, group: str) -> None:
    """Overwrite all of the consumer's tables by replaying ``messages`` from empty state.

    The store must be new or unchanged since its last rebuild, so that live state is never lost.
    """
    if store.version != store.marks.get("rebuilt_in", 0):
        raise ValueError(
            f"{store.root} holds the live state of another job; rebuild somewhere else"
        )
    commit_ts = now()
    with (
        cached(triage(messages)) as triaged,
        cached(projection.get_first_deliveries(accepted(triaged))) as deduplicated_df,
    ):
        tables = {
            PROJECTION: projection.newest_balances(deduplicated_df).withColumn(
                "updated_at", commit_ts
            ),
            PROCESSED: deduplicated_df.withColumn("applied_at", commit_ts),
            REJECTED_MESSAGES: get_rejected_messages(triaged),
            GROUP_OFFSETS: advance_offsets(
                read_rows(store.spark, GROUP_OFFSETS), triaged, group, commit_ts
            ),
        }
        store.commit(replace=tables, marks={"rebuilt_in": store.version + 1})


def start_overdraft_alerts(store: TableStore, feed: StreamConfig) -> StreamingQuery:
    """Start a projection that also commits an alert whenever a balance crosses zero."""
    return start_projection(
        store,
        feed,
        ALERTS.name,
        lambda versions: {ALERTS: projection.find_overdraft_transitions(versions)},
    )


def catch_up(
    store: TableStore, messages: DataFrame, num_rounds: int, group: str = DEFAULT_GROUP
) -> None:
    """Apply a backlog in ``num_rounds`` commits, each covering an equal share of every partition, and report on each.

    The offset boundaries are saved first, so an interrupted run resumes with the same ones.
    """
    if "stops" not in store.marks:
        store.commit(
            marks={
                "stops": [
                    list(end_offsets.items())
                    for end_offsets in even_stops(messages, num_rounds)
                ],
                "parts_done": 0,
            }
        )
    boundaries = [{}, *map(dict, store.marks["stops"])]
    backlog_df = triage(messages)
    for round_no in range(store.marks["parts_done"] + 1, len(boundaries)):
        with cached(
            backlog_df.filter(
                is_unconsumed(boundaries[round_no - 1])
                & is_consumed(boundaries[round_no])
            )
        ) as triaged:
            metadata = {**CHECKPOINT_RESET_METADATA, "parts_done": round_no}
            apply_batch(
                store,
                triaged,
                group,
                metadata,
                partial(_build_catch_up_report, round_no, triaged),
            )


def _merge_and_commit(
    store: TableStore,
    triaged: DataFrame,
    unprocessed_df: DataFrame,
    group: str,
    metadata: CommitMetadata,
    observer: Observer | None,
) -> None:
    commit_ts = now()
    # An observer makes several more passes over the stored balances. Without caching, each would rebroadcast the accounts.
    maybe_cached = cached if observer else nullcontext
    with (
        cached(unprocessed_df) as new_events_df,
        maybe_cached(
            narrowed(
                store.read(PROJECTION),
                new_events_df.select("account_id"),
                row_count(new_events_df),
            )
        ) as stored_df,
    ):
        actions_df = projection.compute_merge_actions(
            projection.newest_balances(new_events_df), stored_df
        )
        changes = {
            PROJECTION: projection.get_changed_rows(actions_df, commit_ts),
            PROCESSED: new_events_df.select("tx_id", commit_ts.alias("applied_at")),
        }
        if observer:
            changes.update(
                observer(projection.with_previous_version(new_events_df, stored_df))
            )
        commit_consumed(store, triaged, group, changes, commit_ts, metadata)


def _build_catch_up_report(
    number: int, triaged: DataFrame, versions: DataFrame
) -> Changes:
    is_applied = projection.is_applied()
    balance_delta = when(
        is_applied, to_wide_decimal("balance_after") - zeroifnull("previous_cents")
    )
    report_df = versions.agg(
        lit(number).alias("round_no"),
        lit(row_count(triaged)).alias("messages"),
        count_if(is_applied).alias("applied"),
        count_if(~is_applied).alias("stale"),
        count_if(col("previous_seq").isNull()).alias("accounts_opened"),
        zeroifnull(F.sum(balance_delta)).alias("cents_moved"),
    )
    accepted_count = triaged.agg(count_if("accepted")).scalar()
    return {
        CATCH_UP_REPORT: report_df.withColumn(
            "duplicates", accepted_count - col("applied") - col("stale")
        )
    }
