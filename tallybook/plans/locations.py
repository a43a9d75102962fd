"""Default input and output locations for jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import SparkSession

from tallybook.schemas import MESSAGES, Table
from tallybook.settings import default_if_blank
from tallybook.sources.folders import get_table_path
from tallybook.sources.replay import replay_in_order
from tallybook.sources.store import TableStore
from tallybook.sources.topic import is_broker
from tallybook.sources.workspace import new_workspace_path
from tallybook.streaming.runner import StreamConfig

_log = logging.getLogger(__name__)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new path in the shared workspace if it is blank."""
    resolved_dir = default_if_blank(output_dir, None) or new_workspace_path(
        spark, "output"
    )
    _log.info("writing to %s", resolved_dir)
    return resolved_dir


def open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, *seed_tables: Table
) -> TableStore:
    """Open the table store in a job's output directory. A new store initializes ``seed_tables`` from ``data_dir``."""
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    return store.start_from(
        {table: get_table_path(data_dir, table) for table in seed_tables}
    )


def iter_run_feeds(
    spark: SparkSession,
    feed: StreamConfig,
    data_dir: str,
    output_dir: str,
    table: Table = MESSAGES,
    order_by: str = "msg_offset",
) -> Iterator[StreamConfig]:
    """Yield a stream config for each run of a job writing to ``output_dir``, applying source and checkpoint defaults."""
    source = default_if_blank(feed.source, get_table_path(data_dir, table))
    feed = replace(
        feed,
        source=source,
        checkpoint_dir=default_if_blank(
            feed.checkpoint_dir, f"{output_dir}/checkpoint"
        ),
    )
    if feed.batches <= 1 or feed.interval or is_broker(source):
        yield feed
        return
    for landing_path in replay_in_order(
        spark,
        table,
        source,
        order_by,
        feed.batches,
        f"{output_dir}/replay/{table.name}",
    ):
        yield replace(feed, source=landing_path, files_per_batch=None)
