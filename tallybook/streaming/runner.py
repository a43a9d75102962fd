"""Helpers for starting streaming queries with exactly-once batch semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallybook.schemas import Table
from tallybook.settings import is_local_mode, session_defaults, get_shuffle_parallelism
from tallybook.sources.files import HadoopFileSystem
from tallybook.sources.store import CommitMetadata, TableStore
from tallybook.sources.tables import read_row_stream
from tallybook.sources.topic import read_broker_stream, is_broker
from tallybook.sources.workspace import cached

MESSAGES_PER_BLOCK = 1_048_576

CHECKPOINT_RESET_METADATA = {"checkpoint": None}
"""Metadata for a commit that changes offsets or known ids outside a stream; see :func:`resolve_checkpoint`."""

# State grows with the ledger, so keep it on disk. Changelog checkpointing uploads only each batch's
# changes, and disabling row count tracking avoids an extra read per write.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Source, checkpoint, trigger and batch size settings for a streaming job."""

    source: str | None = None
    """A Parquet file, directory or glob, or a ``kafka://`` address for messages."""
    checkpoint_dir: str | None = None
    """The checkpoint location. Restarting with the same directory resumes the job."""
    interval: str | None = None
    """The trigger interval, such as ``10 seconds``. If unset, the job stops once it has caught up."""
    batches: int = 1
    """Without an interval, stored files are replayed in this many ordered batches, with a restart after each."""
    files_per_batch: int | None = None
    """The maximum number of files per batch, oldest first. Order-dependent jobs need files that were written in order."""
    block_messages: int | None = None
    """The maximum number of messages per batch from a broker, or per consumer group commit from a backlog."""

    def block_size(self, spark: SparkSession) -> int:
        """Return ``block_messages``, defaulting to ``MESSAGES_PER_BLOCK`` for each parallel task in the cluster."""
        return self.block_messages or MESSAGES_PER_BLOCK * get_shuffle_parallelism(
            spark
        )

    def follow(
        self,
        spark: SparkSession,
        table: Table,
        starting_offsets: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Read the source as a stream with the table's schema. A broker is read from ``starting_offsets``."""
        if is_broker(self.source):
            return read_broker_stream(
                spark, self.source, starting_offsets or {}, self.block_size(spark)
            ).select(*table.columns)
        return read_row_stream(spark, table, self.source, self.files_per_batch)


def has_checkpoint(store: TableStore, feed: StreamConfig) -> bool:
    """Return whether the store's offsets or known ids were last updated by a stream using ``feed.checkpoint_dir``."""
    return (store.marks.get("checkpoint") or "").rpartition("/")[
        0
    ] == feed.checkpoint_dir


def resolve_checkpoint(store: TableStore, feed: StreamConfig) -> StreamConfig:
    """Return a copy of ``feed`` that points to a checkpoint subdirectory consistent with the store.

    A checkpoint mirrors the store's offsets and ids. If another job or stream has changed those, a
    new checkpoint is started from the store's current state.
    """
    if has_checkpoint(store, feed):
        return replace(feed, checkpoint_dir=store.marks["checkpoint"])
    return replace(
        feed, checkpoint_dir=f"{feed.checkpoint_dir}/from-commit-{store.version}"
    )


def get_or_init_checkpoint_value(
    spark: SparkSession, feed: StreamConfig, name: str, compute: Callable[[], Any]
) -> Any:
    """Return a small value that is computed once per checkpoint and persisted across restarts."""
    fs = HadoopFileSystem(spark, feed.checkpoint_dir)
    path = f"{feed.checkpoint_dir}/starting_{name}.json"
    if not fs.exists(path):
        fs.write_json(path, compute())
    return fs.read_json(path)


def start(
    spark: SparkSession, writer: DataStreamWriter, feed: StreamConfig
) -> StreamingQuery:
    """Start a query with the configured trigger, using the RocksDB state store unless the session overrides it."""
    trigger_options = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition gets its own state store, and a single process gains nothing from the default 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_defaults(spark, defaults):
        return (
            writer.option("checkpointLocation", feed.checkpoint_dir)
            .trigger(**trigger_options)
            .start()
        )


def start_idempotent_stream(
    stream_df: DataFrame,
    feed: StreamConfig,
    store: TableStore,
    process_batch: Callable[[DataFrame, CommitMetadata], object],
    mode: str = "append",
) -> StreamingQuery:
    """Pass each cached batch to ``process_batch``, which must commit to ``store`` once with the given metadata.

    The metadata identifies the batch. If the job fails after that commit but before Spark updates its
    checkpoint, the replayed batch is detected and not applied again.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = HadoopFileSystem(store.spark, feed.checkpoint_dir).read_json(
            f"{feed.checkpoint_dir}/metadata"
        )["id"]
        last_batch_key = f"last_batch:{query_id}"
        # A replayed batch is still materialized, because stateful operators save their state during execution.
        with cached(batch_df) as cached_df:
            if batch_id > store.marks.get(last_batch_key, -1):
                process_batch(
                    cached_df,
                    {last_batch_key: batch_id, "checkpoint": feed.checkpoint_dir},
                )

    return start(
        store.spark,
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch_once),
        feed,
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for independent queries to terminate. A failure is raised only afterwards, so it does not interrupt the others."""
    failures = []
    for query in list(queries):
        try:
            query.awaitTermination()
        except StreamingQueryException as failure:
            failures.append(failure)
    if failures:
        raise failures[0]
