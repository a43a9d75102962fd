"""Streaming dashboards and alerts."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.locations import open_store, iter_run_feeds
from tallybook.schemas import JOURNAL, OFFSETS
from tallybook.sources.folders import get_table_path
from tallybook.streaming import (
    activity,
    deadlines,
    deduplication,
    monitoring,
    projection,
    resequencing,
)
from tallybook.streaming.runner import StreamConfig


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Aggregate postings, credits and debits by hour of posting time, handling late and duplicate events."""
    store = open_store(spark, data_dir, output_dir)
    for run_feed in iter_run_feeds(spark, feed, data_dir, store.root):
        deduplication.start_hourly_volume(store, run_feed).awaitTermination()
    return store.read(deduplication.HOURLY_VOLUME)


def stream_sliding_account_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    length: str = "24 hours",
    slide: str = "6 hours",
    lateness: str | None = None,
    feed: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Track each account's postings, debits and minimum balance over sliding windows as journal lines arrive."""
    store = open_store(spark, data_dir, output_dir)
    for run_feed in iter_run_feeds(spark, feed, data_dir, store.root, JOURNAL, "id"):
        activity.start_sliding_activity(
            store, run_feed, length, slide, lateness
        ).awaitTermination()
    return store.read(activity.ACTIVITY)


def stream_resequence_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Emit each account's events in strict sequence order, and report which accounts are blocked by a sequence gap."""
    store = open_store(spark, data_dir, output_dir)
    for run_feed in iter_run_feeds(spark, feed, data_dir, store.root):
        resequencing.start_resequencing(store, run_feed).awaitTermination()
    return resequencing.get_resequencing_progress(store)


def stream_overdraft_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Emit an alert when a live balance turns negative or recovers. Late and duplicate events do not trigger alerts."""
    store = open_store(spark, data_dir, output_dir)
    for run_feed in iter_run_feeds(spark, feed, data_dir, store.root):
        projection.start_overdraft_alerts(store, run_feed).awaitTermination()
    return store.read(projection.ALERTS)


def stream_delivery_deadline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit_seconds: float = 300,
    journal_source: str | None = None,
    feed: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Report postings whose change event missed the delivery deadline or is still pending."""
    store = open_store(spark, data_dir, output_dir)
    topic_runs = iter_run_feeds(spark, feed, data_dir, store.root, order_by="msg_ts")
    journal_runs = iter_run_feeds(
        spark,
        replace(feed, source=journal_source),
        data_dir,
        store.root,
        JOURNAL,
        "created_at",
    )
    topic_feed = journal_feed = feed
    for topic_run, journal_run in zip_longest(topic_runs, journal_runs):
        topic_feed = topic_run or topic_feed
        journal_feed = journal_run or journal_feed
        deadlines.start_deadline_monitor(
            store, topic_feed, journal_feed.source, limit_seconds
        ).awaitTermination()
    return store.read(deadlines.OVERDUE_LINES).unionByName(
        store.read(deadlines.WAITING_LINES)
    )


def stream_freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_delay_seconds: float = 900,
    max_backlog: int = 100_000,
    feed: StreamConfig = StreamConfig(batches=3),
) -> DataFrame:
    """Record each consumer group's throughput, backlog and end-to-end latency, and warn when it falls behind.

    A multi-batch feed with no interval replays history using message timestamps. Other feeds use wall-clock time.
    """
    clock = (
        None if feed.batches > 1 and not feed.interval else partial(datetime.now, UTC)
    )
    store = open_store(spark, data_dir, output_dir)
    limits = monitoring.FreshnessLimits(max_delay_seconds, max_backlog)
    for run_feed in iter_run_feeds(
        spark, feed, data_dir, store.root, order_by="msg_ts"
    ):
        monitoring.start_freshness_monitor(
            store, run_feed, get_table_path(data_dir, OFFSETS), limits, clock
        ).awaitTermination()
    return store.read(monitoring.FRESHNESS)
