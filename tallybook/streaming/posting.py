"""The ledger writer, which turns posting requests into journal lines and running state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.times import now
from tallybook.operators import posting
from tallybook.operators.requests import (
    with_validation_verdict,
    refused_requests,
    valid_requests,
)
from tallybook.operators.skew import narrowed
from tallybook.schemas import JOURNAL, REJECTED_REQUESTS, REQUESTS, RUNNING_STATE
from tallybook.sources.store import CommitMetadata, TableStore
from tallybook.sources.workspace import cached, row_count
from tallybook.streaming.memory import first_ever, own_rows, stored_ids, with_tallies
from tallybook.streaming.runner import (
    CHECKPOINT_RESET_METADATA,
    StreamConfig,
    resolve_checkpoint,
    start_idempotent_stream,
)

POSTED_JOURNAL = JOURNAL.extended(request_id="bigint")


def post_batch(store: TableStore, requests_df: DataFrame) -> None:
    """Append valid requests to the journal, update the running state and quarantine invalid requests, in one commit."""
    with cached(with_validation_verdict(requests_df)) as validated_df:
        valid_df = _get_valid_requests_with_ids(validated_df)
        posted_df = narrowed(
            store.read(JOURNAL), valid_df.select("tx_id"), row_count(validated_df)
        )
        _commit_postings(
            store,
            validated_df,
            posting.filter_unposted_requests(valid_df, posted_df),
            CHECKPOINT_RESET_METADATA,
        )


def start_posting(store: TableStore, feed: StreamConfig) -> StreamingQuery:
    """Start a stream that posts requests in batch order, and in ``request_id`` order within each batch.

    The journal's transaction ids are read once to initialize the streaming deduplication state.
    """

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        validated_df = own_rows(batch_df)
        _commit_postings(
            store,
            validated_df,
            first_ever(
                _get_valid_requests_with_ids(validated_df).drop("received_at"),
                batch_df,
                ["request_id"],
            ),
            metadata,
        )

    feed = resolve_checkpoint(store, feed)
    validated_df = with_validation_verdict(feed.follow(store.spark, REQUESTS))
    stateful_df = with_tallies(
        validated_df,
        ["request_id"],
        _get_valid_requests_with_ids,
        stored_ids(store, feed, JOURNAL),
    )
    return start_idempotent_stream(
        stateful_df, feed, store, process_batch, mode="update"
    )


def _get_valid_requests_with_ids(judged: DataFrame) -> DataFrame:
    return posting.with_transaction_ids(valid_requests(judged))


def _commit_postings(
    store: TableStore,
    judged: DataFrame,
    unposted_df: DataFrame,
    metadata: CommitMetadata,
) -> None:
    last_id = (
        store.marks.get("last_id")
        or store.read(JOURNAL).agg(F.max("id")).first()[0]
        or 0
    )
    with cached(unposted_df) as postings_df, cached(
        posting.with_seq_and_balance(postings_df, store.read(RUNNING_STATE))
    ) as sequenced_df:
        lines_df, last_id = posting.with_line_ids(sequenced_df, last_id)
        changes = {
            POSTED_JOURNAL: lines_df.withColumn("created_at", now()),
            RUNNING_STATE: posting.compute_closing_state(sequenced_df),
            REJECTED_REQUESTS: refused_requests(judged),
        }
        store.commit(changes, marks={**metadata, "last_id": last_id})
