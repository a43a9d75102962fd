"""A monitor that records the output freshness of each consumer group."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.times import (
    HOUR,
    SECOND,
    timestamp_lit_from_micros,
    epoch_micros,
)
from tallybook.operators.decoding import decode_field, parse_envelopes
from tallybook.operators.offsets import join_group_offsets
from tallybook.operators.skew import skew_aware_join
from tallybook.schemas import MESSAGES, OFFSETS, table
from tallybook.sources.store import CommitMetadata, TableStore
from tallybook.sources.tables import read_rows
from tallybook.sources.workspace import cached
from tallybook.streaming.projection import DEFAULT_GROUP
from tallybook.streaming.runner import StreamConfig, start_idempotent_stream

_log = logging.getLogger(__name__)

FRESHNESS = table(
    "consumer_freshness",
    observation="int",
    observed_at="timestamp",
    group_id="string",
    arrived_messages="bigint",
    read_messages="bigint",
    read_per_hour="double",
    backlog_messages="bigint",
    unclaimed_messages="bigint",
    delay_seconds="double",
    warning="string",
)
UNREAD_MESSAGES = table(
    "unread_messages", partition_id="bigint", msg_offset="bigint", posted_at="timestamp"
)
SEEN_OFFSETS = table(
    "seen_offsets", group_id="string", partition_id="bigint", next_offset="bigint"
)

_GROUP_PARTITION_KEYS = ["group_id", "partition_id"]


@dataclass(frozen=True)
class FreshnessLimits:
    """Warning thresholds. A consumer group is lagging when it exceeds either one."""

    delay_seconds: float
    backlog_messages: int


class _ObservationInterval(NamedTuple):
    """The interval between two observations, in epoch microseconds, and the number of messages that arrived in it."""

    start: int
    end: int
    arrived: int


def start_freshness_monitor(
    store: TableStore,
    feed: StreamConfig,
    offsets_path: str,
    limits: FreshnessLimits,
    clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Read the committed offsets and append one ``FRESHNESS`` row per group on every trigger, even if the topic is idle.

    The observation time comes from ``clock``, or from the topic's latest ``msg_ts`` when replaying history.
    Later commits are ignored, so a group is reported only from its first commit onwards.
    ``read_messages`` counts the messages it committed since the previous observation. The delay is the age
    of its oldest unread posting, which is the end-to-end staleness of its output. Partitions without a
    committed offset would mask that delay, so they are reported separately as ``unclaimed_messages``.
    Message offsets are retained only until every group has read them.
    """

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        new_messages_df = batch_df.filter(col("tick").isNull()).drop("tick")
        sent_micros = unix_micros("msg_ts")
        message_count, min_micros, max_micros = new_messages_df.agg(
            count("*"), F.min(sent_micros), F.max(sent_micros)
        ).first()
        end_micros = epoch_micros(clock()) if clock else max_micros
        if end_micros is not None:
            start_micros = store.marks.get(
                "clock", min_micros if message_count else end_micros
            )
            _record_freshness(
                store,
                offsets_path,
                limits,
                new_messages_df,
                _ObservationInterval(
                    start_micros, max(start_micros, end_micros), message_count
                ),
                metadata,
            )

    parsed_df = parse_envelopes(feed.follow(store.spark, MESSAGES), ["created_at"])
    # Snapshots and updates use the message timestamp, regardless of when their journal line was created.
    posted_at = coalesce(when(col("op") == "c", decode_field("created_at")), "msg_ts")
    positions_df = parsed_df.select(
        "partition_id", "msg_offset", posted_at.alias("posted_at"), "msg_ts"
    )
    heartbeat_df = (
        store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    stream_df = positions_df.unionByName(
        heartbeat_df.selectExpr("value AS tick"), allowMissingColumns=True
    )
    return start_idempotent_stream(stream_df, feed, store, process_batch)


def _record_freshness(
    store: TableStore,
    offsets_path: str,
    limits: FreshnessLimits,
    new_messages_df: DataFrame,
    interval: _ObservationInterval,
    metadata: CommitMetadata,
) -> None:
    with cached(_get_offsets_as_of(store, offsets_path, interval.end)) as offsets_df:
        offset_changed = ~col("next_offset").eqNullSafe(col("earlier_offset"))
        committed_count, changed_count = offsets_df.agg(
            count("next_offset"), count_if(offset_changed)
        ).first()
        if not committed_count:
            # There is nothing to report, but the messages are backlog for any group that appears later.
            store.commit(
                {UNREAD_MESSAGES: new_messages_df},
                marks={**metadata, "clock": interval.start},
            )
            return
        backlog_df = store.read(UNREAD_MESSAGES).withColumn("is_new", lit(False))
        messages_df = backlog_df.unionByName(
            new_messages_df.drop("msg_ts").withColumn("is_new", lit(True))
        )
        observation = store.marks.get("observation", 0) + 1
        report_df = _build_freshness_report(
            _compute_group_lag(messages_df, offsets_df), interval, limits
        ).withColumn("observation", lit(observation))
        metadata = {**metadata, "clock": interval.end, "observation": observation}
        if changed_count:
            store.commit(
                {FRESHNESS: report_df},
                {
                    UNREAD_MESSAGES: _filter_unread_messages(messages_df, offsets_df),
                    SEEN_OFFSETS: offsets_df,
                },
                metadata,
            )
        else:
            store.commit(
                {
                    FRESHNESS: report_df,
                    UNREAD_MESSAGES: _filter_unread_messages(
                        new_messages_df, offsets_df
                    ),
                },
                marks=metadata,
            )
    warnings_df = store.last_appended(FRESHNESS).filter(col("warning").isNotNull())
    for row in warnings_df.select(
        "group_id", "warning", "delay_seconds", "backlog_messages"
    ).take(committed_count):
        _log.warning("%s: %s, with a delay of %.0f s and a backlog of %d", *row)


def _get_offsets_as_of(
    store: TableStore, offsets_path: str, as_of_micros: int
) -> DataFrame:
    """Return the latest ``next_offset`` as of the given time and the previously observed one, per group and partition."""
    commit = when(
        col("committed_at") <= timestamp_lit_from_micros(as_of_micros),
        struct("committed_at", "next_offset"),
    )
    latest_df = (
        read_rows(store.spark, OFFSETS, offsets_path)
        .groupBy(*_GROUP_PARTITION_KEYS)
        .agg(F.max(commit).alias("commit"))
    )
    return latest_df.join(
        store.read(SEEN_OFFSETS), _GROUP_PARTITION_KEYS, "left"
    ).selectExpr(
        *_GROUP_PARTITION_KEYS,
        "next_offset AS earlier_offset",
        "coalesce(commit.next_offset, next_offset) AS next_offset",
    )


def _compute_group_lag(messages_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    is_unread = col("unread")
    has_offset = col("next_offset").isNotNull()
    is_newly_read = ~is_unread & expr(
        "is_new OR coalesce(msg_offset >= earlier_offset, true)"
    )
    lag_df = (
        join_group_offsets(messages_df, offsets_df)
        .groupBy("group_id")
        .agg(
            count_if(is_newly_read).alias("read_messages"),
            count_if(is_unread).alias("backlog_messages"),
            count_if(~has_offset).alias("unclaimed_messages"),
            F.min(when(has_offset & is_unread, col("posted_at"))).alias(
                "oldest_unread"
            ),
            F.min(when(~has_offset, col("posted_at"))).alias("oldest_unclaimed"),
        )
    )
    groups_df = offsets_df.filter(has_offset).select("group_id").distinct()
    return groups_df.join(lag_df, "group_id", "left").fillna(0)


def _build_freshness_report(
    lag_df: DataFrame, interval: _ObservationInterval, limits: FreshnessLimits
) -> DataFrame:
    def age_seconds(column: str) -> Column:
        return greatest(interval.end - unix_micros(column), lit(0)) / SECOND

    is_lagging = (age_seconds("oldest_unread") > limits.delay_seconds) | (
        col("backlog_messages") > limits.backlog_messages
    )
    warning = (
        when(is_lagging & (col("group_id") == DEFAULT_GROUP), "balances_behind")
        .when(is_lagging, "facts_behind")
        .when(
            age_seconds("oldest_unclaimed") > limits.delay_seconds,
            "unclaimed_partitions",
        )
    )
    return lag_df.withColumns(
        {
            "observed_at": timestamp_lit_from_micros(interval.end),
            "arrived_messages": lit(interval.arrived),
            "read_per_hour": try_divide(
                "read_messages", lit((interval.end - interval.start) / HOUR)
            ),
            "delay_seconds": age_seconds("oldest_unread"),
            "warning": warning,
        }
    )


def _filter_unread_messages(messages_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return the messages that at least one consumer group has not read."""
    reader_count = count("next_offset").alias("readers")
    min_offsets_df = offsets_df.groupBy("partition_id").agg(
        F.min("next_offset").alias("slowest"), reader_count
    )
    read_by_all_df = min_offsets_df.filter(
        col("readers") == offsets_df.agg(count_distinct("group_id")).scalar()
    )
    joined_df = skew_aware_join(
        messages_df, read_by_all_df, ["partition_id"], ["msg_offset"]
    )
    return joined_df.filter("coalesce(msg_offset >= slowest, true)")
