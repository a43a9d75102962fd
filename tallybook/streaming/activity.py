"""Account activity over sliding windows of posting time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.money import debit
from tallybook.schemas import JOURNAL, table
from tallybook.sources.store import CommitMetadata, TableStore
from tallybook.streaming.runner import StreamConfig, start_idempotent_stream

ACTIVITY = table(
    "account_activity",
    key=("account_id", "window_start"),
    account_id="string",
    window_start="timestamp",
    lines="bigint",
    debit_cents="bigint",
    lowest_cents="bigint",
)


def aggregate_sliding_activity(
    lines_df: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Compute line count, total debits and minimum balance per account and window, aligned to midnight UTC."""
    activity_df = lines_df.groupBy(
        "account_id", window("created_at", window_duration, slide_duration)
    ).agg(
        count("*").alias("lines"),
        F.sum(debit()).alias("debit_cents"),
        F.min("balance_after").alias("lowest_cents"),
    )
    return activity_df.withColumn("window_start", col("window.start")).select(
        *ACTIVITY.columns
    )


def start_sliding_activity(
    store: TableStore,
    feed: StreamConfig,
    window_duration: str,
    slide_duration: str,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the window aggregates updated by incoming journal lines.

    By default there is no watermark, so late data is always accepted and state grows without bound.
    With ``watermark_delay``, old windows are evicted from state and lines beyond the delay are dropped.
    """

    def upsert(activity_df: DataFrame, metadata: CommitMetadata) -> None:
        store.commit({ACTIVITY: activity_df}, marks=metadata)

    lines_df = feed.follow(store.spark, JOURNAL)
    if watermark_delay:
        lines_df = lines_df.withWatermark("created_at", watermark_delay)
    return start_idempotent_stream(
        aggregate_sliding_activity(lines_df, window_duration, slide_duration),
        feed,
        store,
        upsert,
        mode="update",
    )
