"""Release each account's events in strict sequence order.

Out-of-order events are buffered in a table, one row per event, rather than in a per-account buffer. One missing
event can block all later events of the busiest account, which would be too many for a single task to hold.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tallybook.operators import decoding
from tallybook.operators.ordered import row_number, with_window_measures
from tallybook.operators.picks import first_per_key
from tallybook.operators.skew import skew_aware_join, narrowed
from tallybook.schemas import (
    ARRIVAL_ORDER,
    JOURNAL,
    LINE_FIELDS,
    MESSAGES,
    NUMERIC_FIELDS,
    REJECTED_MESSAGES,
    table,
)
from tallybook.sources.store import DELETED, CommitMetadata, TableStore
from tallybook.sources.workspace import cached, row_count
from tallybook.streaming.runner import StreamConfig, start_idempotent_stream

_SEQUENCE_KEYS = ["account_id", "event_seq"]

RELEASED_EVENTS = table(
    "released_events",
    order=tuple(_SEQUENCE_KEYS),
    **{field: JOURNAL.types[field] for field in LINE_FIELDS},
)
BUFFERED_EVENTS = table(
    "held_events", key=tuple(_SEQUENCE_KEYS), **RELEASED_EVENTS.types
)
CURSORS = table(
    "cursors",
    key=("account_id",),
    account_id="string",
    released_seq="bigint",
    balance_cents="bigint",
)


def start_resequencing(store: TableStore, feed: StreamConfig) -> StreamingQuery:
    """Append each event to ``RELEASED_EVENTS`` once all lower sequence numbers of its account have arrived, with no timeout."""
    triaged = decoding.classify_events(
        feed.follow(store.spark, MESSAGES), *NUMERIC_FIELDS
    )
    return start_idempotent_stream(triaged, feed, store, partial(_release_batch, store))


def get_resequencing_progress(store: TableStore) -> DataFrame:
    """Return each account's last released sequence number and balance, and its buffered event count as ``waiting``."""
    buffered_counts_df = (
        store.read(BUFFERED_EVENTS)
        .groupBy("account_id")
        .agg(count("*").alias("waiting"))
    )
    return (
        store.read(CURSORS)
        .join(buffered_counts_df, "account_id", "left")
        .fillna(0, ["waiting"])
    )


def _release_batch(
    store: TableStore, triaged: DataFrame, marks: CommitMetadata
) -> None:
    buffered_df = store.read(BUFFERED_EVENTS)
    with (
        cached(
            _get_new_events(triaged, store.read(CURSORS), buffered_df)
        ) as new_events_df,
        cached(_union_unblocked_events(new_events_df, buffered_df)) as pending_df,
        cached(
            with_window_measures(
                pending_df, ["account_id"], ["event_seq"], place=row_number()
            )
        ) as ranked_df,
    ):
        is_releasable = col("event_seq") == col("released_seq") + col("place")
        last_released = F.max(when(is_releasable, struct("event_seq", "balance_after")))
        advanced_or_new_accounts = ranked_df.filter(
            is_releasable | (col("released_seq") == 0)
        ).groupBy("account_id")
        changes = {
            RELEASED_EVENTS: ranked_df.filter(is_releasable).orderBy(*_SEQUENCE_KEYS),
            BUFFERED_EVENTS: ranked_df.filter(
                is_releasable == col("was_held")
            ).withColumn(DELETED, is_releasable),
            CURSORS: advanced_or_new_accounts.agg(
                zeroifnull(last_released["event_seq"]).alias("released_seq"),
                last_released["balance_after"].alias("balance_cents"),
            ),
            REJECTED_MESSAGES: decoding.get_rejected_messages(triaged),
        }
        store.commit(changes, marks=marks)


def _get_new_events(
    triaged: DataFrame, cursors_df: DataFrame, buffered_df: DataFrame
) -> DataFrame:
    """Return the first event for each sequence number not yet released or buffered, with its account's ``released_seq``."""
    events_df = decoding.accepted(triaged)
    message_count = row_count(triaged)
    batch_cursors_df = narrowed(
        cursors_df.drop("balance_cents"), events_df.select("account_id"), message_count
    )
    joined_df = skew_aware_join(
        events_df, batch_cursors_df, ["account_id"], ARRIVAL_ORDER
    ).fillna(0, ["released_seq"])
    deduplicated_df = first_per_key(
        joined_df.filter("event_seq > released_seq"), _SEQUENCE_KEYS, ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)
    return deduplicated_df.join(
        narrowed(buffered_df, events_df.select(*_SEQUENCE_KEYS), message_count),
        _SEQUENCE_KEYS,
        "left_anti",
    )


def _union_unblocked_events(
    new_events_df: DataFrame, buffered_df: DataFrame
) -> DataFrame:
    """Add the buffered events of accounts whose next sequence number has arrived. Those of blocked accounts are skipped."""
    unblocked_accounts_df = new_events_df.filter("event_seq = released_seq + 1").select(
        "account_id", "released_seq"
    )
    unblocked_events_df = skew_aware_join(
        buffered_df, unblocked_accounts_df, ["account_id"], ["event_seq"], "inner"
    )
    return new_events_df.withColumn("was_held", lit(False)).unionByName(
        unblocked_events_df.withColumn("was_held", lit(True))
    )
