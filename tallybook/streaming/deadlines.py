"""Monitor the journal and the topic for postings whose event misses its delivery deadline.

This is a time-bounded stream-stream anti join. Spark's built-in stream join would keep every
redelivery of a transaction in one task and does not expose rows still in its state, so the state
is stored in two small tables instead: pending lines and recent deliveries.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.times import SECOND, floor_divide
from tallybook.operators import decoding
from tallybook.schemas import JOURNAL, MESSAGES, table
from tallybook.sources.store import CommitMetadata, TableStore
from tallybook.sources.workspace import cached
from tallybook.streaming.runner import StreamConfig, start_idempotent_stream

OVERDUE_LINES = table(
    "overdue_lines",
    id="bigint",
    tx_id="string",
    account_id="string",
    created_at="timestamp",
)
WAITING_LINES = OVERDUE_LINES.renamed("waiting_lines")
RECENT_DELIVERIES = table(
    "recent_sightings", tx_id="string", earliest="bigint", latest="bigint"
)


def start_deadline_monitor(
    store: TableStore, feed: StreamConfig, journal_source: str, limit_seconds: float
) -> StreamingQuery:
    """Append unmatched lines to ``OVERDUE_LINES`` once the topic's event time passes their deadline.

    Each source must arrive in event-time order; how the two interleave does not matter.
    """
    lines_df = (
        replace(feed, source=journal_source)
        .follow(store.spark, JOURNAL)
        .select(*OVERDUE_LINES.columns)
    )
    events_df = decoding.decode_events(
        feed.follow(store.spark, MESSAGES), carry=["msg_ts"]
    )
    combined_df = lines_df.unionByName(
        events_df.select("tx_id", unix_micros("msg_ts").alias("seen")),
        allowMissingColumns=True,
    )
    return start_idempotent_stream(
        combined_df,
        feed,
        store,
        partial(_check_batch_deadlines, store, round(limit_seconds * SECOND)),
    )


def _check_batch_deadlines(
    store: TableStore, limit: int, batch: DataFrame, marks: CommitMetadata
) -> None:
    posted_micros = unix_micros("created_at")
    watermarks = batch.agg(
        greatest(F.max(posted_micros), lit(store.marks.get("journal_clock"))).alias(
            "journal_clock"
        ),
        greatest(F.max("seen"), lit(store.marks.get("topic_clock"))).alias(
            "topic_clock"
        ),
    ).first()

    # Time buckets are as wide as a line's match window, so if any delivery in a bucket matches, its earliest or latest does.
    time_buckets = batch.filter(col("seen").isNotNull()).groupBy(
        "tx_id", floor_divide(col("seen"), 2 * limit + 1)
    )
    new_deliveries_df = time_buckets.agg(
        F.min("seen").alias("earliest"), F.max("seen").alias("latest")
    )
    deliveries_df = store.read(RECENT_DELIVERIES).unionByName(
        new_deliveries_df.select(*RECENT_DELIVERIES.columns)
    )
    lines_df = store.read(WAITING_LINES).unionByName(
        batch.filter(col("seen").isNull()).select(*WAITING_LINES.columns)
    )

    is_on_time = (col("earliest") <= posted_micros + limit) & (
        col("latest") >= posted_micros - limit
    )
    lookup_df = deliveries_df.withColumnRenamed("tx_id", "seen_id")
    with cached(
        lines_df.join(
            lookup_df, (col("tx_id") == col("seen_id")) & is_on_time, "left_anti"
        )
    ) as unmatched_df:
        is_overdue = coalesce(
            posted_micros + limit < lit(watermarks.topic_clock), lit(False)
        )
        should_retain = coalesce(
            col("latest") + limit >= lit(watermarks.journal_clock), lit(True)
        )
        state_tables = {
            WAITING_LINES: unmatched_df.filter(~is_overdue),
            RECENT_DELIVERIES: deliveries_df.filter(should_retain),
        }
        store.commit(
            {OVERDUE_LINES: unmatched_df.filter(is_overdue)},
            state_tables,
            {**marks, **watermarks.asDict()},
        )
