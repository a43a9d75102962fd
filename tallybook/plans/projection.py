"""Jobs that build, repair and serve the balance projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallybook.functions.money import to_cents
from tallybook.functions.times import now
from tallybook.operators import decoding, journal, projection
from tallybook.operators.offsets import is_unconsumed, get_group_positions
from tallybook.operators.projection import BALANCE_COLUMNS
from tallybook.operators.requests import count_requests_per_account
from tallybook.plans.locations import open_store, resolve_output_dir, iter_run_feeds
from tallybook.schemas import (
    JOURNAL,
    MESSAGES,
    OFFSETS,
    PROCESSED,
    PROJECTION,
    REQUESTS,
    table,
)
from tallybook.settings import default_if_blank
from tallybook.sources.folders import read_table, get_table_path
from tallybook.sources.store import TableStore
from tallybook.sources.tables import write_rows
from tallybook.sources.topic import read_topic
from tallybook.sources.workspace import cached, materialize
from tallybook.streaming import projection as consumer
from tallybook.streaming.projection import DEFAULT_GROUP
from tallybook.streaming.runner import CHECKPOINT_RESET_METADATA, StreamConfig

_BALANCE_TYPES = {column: PROJECTION.types[column] for column in BALANCE_COLUMNS}

MERGE_REPORT = table(
    "merge_report",
    account_id="string",
    merge_action="string",
    old_seq="bigint",
    **_BALANCE_TYPES,
)
REPAIR_REPORT = table(
    "repair_report", account_id="string", merge_action="string", **_BALANCE_TYPES
)
TRACED_IDS = PROCESSED.extended(
    partition_id="bigint", msg_offset="bigint", account_id="string", deliveries="bigint"
)
KEPT_IDS = PROCESSED.extended(reason="string")


def current_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's latest balance directly from the topic, without persisting state."""
    events = decoding.decode_events(
        read_table(spark, data_dir, MESSAGES), "event_seq", "balance_after"
    )
    return projection.newest_balances(projection.get_first_deliveries(events))


def project_balances_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = DEFAULT_GROUP,
    feed: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Resume the balance consumer from its stored projection, processed IDs and offsets, and return the projection."""
    store = _open_consumer_store(spark, data_dir, output_dir)
    for run_feed in iter_run_feeds(spark, feed, data_dir, store.root):
        consumer.start_projection(store, run_feed, group).awaitTermination()
    return store.read(PROJECTION).drop("updated_at")


def replay_rebuild_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = "projection-rebuild",
    source: str | None = None,
) -> DataFrame:
    """Rebuild the projection and processed IDs from the whole topic, using a new consumer group and output directory.

    The end offsets are also saved, so :func:`project_balances_stream` can resume from them
    given the same output directory and group. A directory written by any other job is rejected.
    """
    store = open_store(spark, data_dir, output_dir)
    consumer.rebuild_projection(
        store,
        read_topic(spark, default_if_blank(source, get_table_path(data_dir, MESSAGES))),
        group,
    )
    return store.read(PROJECTION).drop("updated_at")


def drain_backlog_rounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, parts: int = 8
) -> DataFrame:
    """Backfill an empty projection from the topic in ``parts`` bounded batches, and return per-batch metrics.

    Each batch commits separately, so a rerun into the same output directory resumes at the first uncommitted batch.
    """
    store = open_store(spark, data_dir, output_dir)
    consumer.catch_up(store, read_table(spark, data_dir, MESSAGES), parts)
    cumulative_window = Window.orderBy("round_no")
    running_totals = {
        "accounts": F.sum("accounts_opened").over(cumulative_window),
        "total_cents": to_cents(F.sum("cents_moved").over(cumulative_window)),
    }
    return (
        store.read(consumer.CATCH_UP_REPORT)
        .withColumns(running_totals)
        .drop("accounts_opened", "cents_moved")
    )


def merge_projection_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Merge a consumer group's backlog into the projection in one batch, and report each account's merge action."""
    store = _open_consumer_store(spark, data_dir, output_dir)
    target = store.read(PROJECTION)
    events = decoding.decode_events(
        _read_backlog(store, data_dir, group), "event_seq", "balance_after"
    )
    unprocessed = projection.get_unprocessed_events(events, store.read(PROCESSED))
    with cached(
        projection.compute_merge_actions(
            projection.newest_balances(unprocessed), target
        )
    ) as actions:
        store.commit(
            replace={
                PROJECTION: projection.apply_actions(target, actions, now()),
                MERGE_REPORT: actions,
            }
        )
    return store.read(MERGE_REPORT)


def repair_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the projection to the latest journal balances when the topic cannot be replayed, and report the changes."""
    store = _open_consumer_store(spark, data_dir, output_dir)
    target = store.read(PROJECTION)
    balances = journal.get_latest_balances(read_table(spark, data_dir, JOURNAL))
    with cached(projection.compute_repair_actions(balances, target)) as actions:
        store.commit(
            replace={
                PROJECTION: projection.apply_actions(target, actions, now()),
                REPAIR_REPORT: actions,
            }
        )
    return store.read(REPAIR_REPORT)


def record_processed_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Mark new transaction IDs in a consumer group's backlog as processed, and return each with its first delivery.

    Their balances are merged in the same commit, since the consumer will skip these IDs afterwards.
    """
    store = _open_consumer_store(spark, data_dir, output_dir)
    applied_at = now()
    events = decoding.decode_events(
        _read_backlog(store, data_dir, group), "event_seq", "balance_after"
    )
    with cached(
        projection.get_unprocessed_events(
            events, store.read(PROCESSED), deliveries=count("*")
        )
    ) as unprocessed:
        actions = projection.compute_merge_actions(
            projection.newest_balances(unprocessed), store.read(PROJECTION)
        )
        processed = unprocessed.withColumn("applied_at", applied_at)
        balances = projection.get_changed_rows(actions, applied_at)
        store.commit(
            {TRACED_IDS: processed, PROJECTION: balances},
            marks=CHECKPOINT_RESET_METADATA,
        )
    return store.last_appended(TRACED_IDS).drop("applied_at")


def prune_processed_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    recent_hours: float = 168,
) -> DataFrame:
    """Prune old processed IDs whose redelivery would be rejected as stale anyway, and return the retained IDs."""
    store = _open_consumer_store(spark, data_dir, output_dir)
    lines = read_table(spark, data_dir, JOURNAL)
    balances = store.read(PROJECTION)
    retained_ids = journal.get_ids_to_retain(
        store.read(PROCESSED), lines, balances, recent_hours
    )
    store.commit(replace={KEPT_IDS: retained_ids}, marks=CHECKPOINT_RESET_METADATA)
    return store.read(KEPT_IDS)


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as applied, stale or duplicate for a consumer starting from empty state."""
    events = decoding.decode_events(read_table(spark, data_dir, MESSAGES), "event_seq")
    return projection.with_delivery_outcomes(materialize(events)).select(
        *events.columns, "previous_seq", "outcome"
    )


def balance_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each account's projected balance with its validity interval (SCD Type 2)."""
    events = decoding.decode_events(
        read_table(spark, data_dir, MESSAGES),
        "event_seq",
        "balance_after",
        carry=["msg_ts"],
    )
    with cached(projection.get_first_deliveries(events)) as first_deliveries:
        history = projection.build_version_history(
            projection.with_previous_version(first_deliveries)
        )
        return write_rows(
            history, f"{resolve_output_dir(spark, output_dir)}/balance_versions"
        )


def account_lookup(
    spark: SparkSession, data_dir: str, *, account_id: str = "house-clearing"
) -> DataFrame:
    """Return one account's projection row. The ID must match exactly."""
    return read_table(spark, data_dir, PROJECTION).filter(
        col("account_id") == account_id
    )


def bulk_account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the projection row of every account referenced by a pending request."""
    request_counts = count_requests_per_account(read_table(spark, data_dir, REQUESTS))
    joined = request_counts.join(
        read_table(spark, data_dir, PROJECTION), "account_id", "left"
    )
    return joined.selectExpr(
        "account_id",
        "requests",
        "updated_at IS NOT NULL AS found",
        *BALANCE_COLUMNS,
        "updated_at",
    )


def _open_consumer_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TableStore:
    """Open a store with all three consumer tables, so the balance consumer and its maintenance jobs can share it."""
    return open_store(spark, data_dir, output_dir, PROJECTION, PROCESSED, OFFSETS)


def _read_backlog(store: TableStore, data_dir: str, group: str) -> DataFrame:
    positions = get_group_positions(store.read(OFFSETS), group)
    return read_table(store.spark, data_dir, MESSAGES).filter(is_unconsumed(positions))
