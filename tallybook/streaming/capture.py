"""Change data capture (CDC): publish table changes to one topic per table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.times import now
from tallybook.operators import encoding
from tallybook.schemas import (
    JOURNAL_SOURCE,
    MESSAGES,
    BINLOG_CHANGES,
    TOPIC_PREFIX,
    Table,
)
from tallybook.sources.store import CommitMetadata, TableStore
from tallybook.sources.tables import read_rows
from tallybook.sources.topic import send_to_broker
from tallybook.sources.workspace import persisted
from tallybook.streaming.runner import StreamConfig, start_idempotent_stream


@dataclass(frozen=True)
class ChangePublisher:
    """Writes changes from the allow-listed ``tables`` to a store, as topics keyed by account.

    If ``broker`` is set, messages are also sent to Kafka before each commit.
    """

    store: TableStore
    tables: Sequence[str] = (JOURNAL_SOURCE,)
    prefix: str = TOPIC_PREFIX
    partitions: int = 16
    broker: str | None = None

    def topic(self, table: str = JOURNAL_SOURCE) -> Table:
        return MESSAGES.renamed(f"{self.prefix}.{table}")

    def publish(self, changes_df: DataFrame, metadata: CommitMetadata) -> None:
        """Append changes to their topics and save each partition's end offset in the same commit."""
        messages_by_topic, end_offsets = {}, {}
        with persisted(encoding.addressed(changes_df, self.partitions)) as outgoing_df:
            counts = (
                outgoing_df.groupBy(encoding.topic_name(self.prefix), "partition_id")
                .count()
                .collect()
            )
            for table in self.tables:
                topic, table_changes_df = self.topic(table), outgoing_df.filter(
                    encoding.is_from(table)
                )
                offsets_key = f"end_offsets:{topic.name}"
                start_offsets = dict(
                    enumerate(self.store.marks.get(offsets_key, [0] * self.partitions))
                )
                if len(start_offsets) != self.partitions:
                    raise ValueError(
                        f"{topic.name} has {len(start_offsets)} partitions, not {self.partitions}"
                    )
                partition_counts = {
                    partition: count
                    for name, partition, count in counts
                    if name == topic.name
                }
                messages_by_topic[topic] = encoding.as_messages(
                    table_changes_df,
                    sum(partition_counts.values()),
                    table,
                    self.prefix,
                    start_offsets,
                    now(),
                )
                end_offsets[offsets_key] = [
                    offset + partition_counts.get(partition, 0)
                    for partition, offset in start_offsets.items()
                ]
                if self.broker:
                    send_to_broker(messages_by_topic[topic], self.broker)
            self.store.commit(messages_by_topic, marks={**metadata, **end_offsets})

    def publish_lines(
        self, lines_df: DataFrame, op: str, metadata: CommitMetadata
    ) -> None:
        self.publish(encoding.lines_as_changes(lines_df, op, now()), metadata)

    def publish_above_mark(
        self, journal_df: DataFrame, high_water_mark: int | None
    ) -> DataFrame:
        """Publish lines with an id above ``high_water_mark`` as inserts, save the new mark and return the lines.

        Lines can be missed unless they become visible in id order.
        """
        unpublished_df = (
            journal_df
            if high_water_mark is None
            else journal_df.filter(col("id") > high_water_mark)
        )
        max_id = unpublished_df.agg(F.max("id")).first()[0]
        lines_df = unpublished_df.filter(col("id") <= lit(max_id))
        self.publish_lines(
            lines_df, "c", {"high_water": high_water_mark if max_id is None else max_id}
        )
        return lines_df


def start_capture(
    publisher: ChangePublisher,
    journal_df: DataFrame,
    binlog_path: str,
    feed: StreamConfig,
) -> StreamingQuery:
    """Publish an initial journal snapshot if none has been taken, then stream changes from the binlog.

    The snapshot excludes lines whose insert is in the binlog at ``binlog_path``, so each line's
    initial event is published only once.
    """
    store = publisher.store
    if JOURNAL_SOURCE in publisher.tables and not store.marks.get("snapshot_taken"):
        inserts_df = encoding.row_changes(
            read_rows(store.spark, BINLOG_CHANGES, binlog_path)
        ).filter("op = 'c'")
        snapshot_df = journal_df.join(
            inserts_df.select(col("row_id").alias("id")).distinct(), "id", "left_anti"
        )
        publisher.publish_lines(snapshot_df, "r", {"snapshot_taken": True})
    changes_df = encoding.row_changes(
        feed.follow(store.spark, BINLOG_CHANGES), publisher.tables
    )
    return start_idempotent_stream(changes_df, feed, store, publisher.publish)
