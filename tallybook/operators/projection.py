"""The balance consumer's rules, implemented as set-based operations on deliveries.

A delivery is a *duplicate* if its transaction id was already seen, regardless of account or content.
Otherwise it is *stale* if its account already has that sequence number or a higher one. Otherwise
it is *applied*, and its balance is copied. Nothing is summed, so gaps and reordering are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallybook.operators.decoding import EDIT_OPS
from tallybook.operators.ordered import max_preceding, with_window_measures
from tallybook.operators.picks import first_per_key, descending_key
from tallybook.operators.skew import skew_aware_join
from tallybook.schemas import ARRIVAL_ORDER, PROJECTION
from tallybook.sources.workspace import materialize, row_count

# Projection columns taken from an account's last applied event.
BALANCE_COLUMNS = ("balance_cents", "last_event_seq", "last_tx_id")


def get_first_deliveries(events: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each transaction's first delivery, with aggregates over all its deliveries."""
    return first_per_key(events, ["tx_id"], ARRIVAL_ORDER, **aggregates)


def get_unprocessed_events(
    events: DataFrame, processed: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return the first delivery of each transaction that is not in ``processed``."""
    return get_first_deliveries(events, **aggregates).join(
        processed, "tx_id", "left_anti"
    )


def with_duplicate_flag(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``repeat`` flag to materialized events, true if an event with the same ``keys`` arrived earlier.

    Only duplicated keys are joined back, which avoids shuffling the events when there are few such keys.
    """
    key_stats = events.groupBy(*keys).agg(
        F.min(struct(*ARRIVAL_ORDER)).alias("first"), count("*").alias("times")
    )
    joined = skew_aware_join(
        events,
        materialize(key_stats.filter("times > 1").drop("times")),
        keys,
        ARRIVAL_ORDER,
    )
    return joined.withColumn(
        "repeat", coalesce(struct(*ARRIVAL_ORDER) > col("first"), lit(False))
    ).drop("first")


def select_balance_columns(lines: DataFrame) -> DataFrame:
    """Map ``lines``, one per account, to the projection's column names."""
    return lines.selectExpr(
        "account_id",
        "balance_after AS balance_cents",
        "event_seq AS last_event_seq",
        "tx_id AS last_tx_id",
    )


def newest_balances(first_deliveries: DataFrame) -> DataFrame:
    """Return each account's balance at its highest sequence number, breaking ties by earliest delivery."""
    events = first_deliveries.select(
        "account_id", "event_seq", "balance_after", "tx_id", *ARRIVAL_ORDER
    )
    return select_balance_columns(
        first_per_key(
            events, ["account_id"], [descending_key("event_seq"), *ARRIVAL_ORDER]
        )
    )


def compute_merge_actions(balances: DataFrame, projection: DataFrame) -> DataFrame:
    """Return each balance's merge action (``inserted``, ``updated`` or ``stale``) and the resulting row."""
    stored = projection.select("account_id", struct(*BALANCE_COLUMNS).alias("stored"))
    is_stale = col("last_event_seq") <= col("stored.last_event_seq")
    action = (
        when(col("stored").isNull(), "inserted")
        .when(is_stale, "stale")
        .otherwise("updated")
    )
    return balances.join(stored, "account_id", "left").select(
        "account_id",
        action.alias("merge_action"),
        col("stored.last_event_seq").alias("old_seq"),
        *(
            when(is_stale, col(f"stored.{name}")).otherwise(col(name)).alias(name)
            for name in BALANCE_COLUMNS
        ),
    )


def compute_repair_actions(balances: DataFrame, projection: DataFrame) -> DataFrame:
    """Return the rows to be ``inserted``, ``updated`` or ``deleted`` so that the projection matches ``balances``."""
    stored = projection.select("account_id", struct(*BALANCE_COLUMNS).alias("stored"))
    expected = balances.select("account_id", struct(*BALANCE_COLUMNS).alias("wanted"))
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("wanted").isNull(), "deleted")
        .otherwise("updated")
    )
    mismatches = expected.join(stored, "account_id", "full").filter(
        ~col("wanted").eqNullSafe(col("stored"))
    )
    return mismatches.select("account_id", action.alias("merge_action"), "wanted.*")


def get_changed_rows(actions: DataFrame, updated_at: Column) -> DataFrame:
    """Return the projection rows to upsert for the given merge or repair actions."""
    upserts = actions.filter(col("merge_action").isin("inserted", "updated"))
    return upserts.withColumn("updated_at", updated_at).select(*PROJECTION.columns)


def apply_actions(
    projection: DataFrame, actions: DataFrame, updated_at: Column
) -> DataFrame:
    """Return the full projection after merge or repair actions. Unchanged rows keep their ``updated_at``."""
    changed = actions.filter(col("merge_action") != "stale")
    return projection.join(changed, "account_id", "left_anti").unionByName(
        get_changed_rows(actions, updated_at)
    )


def with_previous_version(
    first_deliveries: DataFrame, projection: DataFrame | None = None
) -> DataFrame:
    """Add ``previous_seq`` and ``previous_cents``, the account's state before each first delivery.

    Both are null for an account's first event. Stored projection rows sort before all deliveries.
    """
    events = first_deliveries
    if projection is not None:
        stored = projection.selectExpr(
            "account_id",
            "last_event_seq AS event_seq",
            "balance_cents AS balance_after",
        )
        events = events.unionByName(stored, allowMissingColumns=True)
    # When two versions share a sequence number, the earlier one was applied, so it must compare higher.
    version = struct(
        "event_seq",
        col("msg_offset").isNull().alias("stored"),
        *(descending_key(column).alias(column) for column in ARRIVAL_ORDER),
        "balance_after",
    )
    with_previous = with_window_measures(
        events,
        ["account_id"],
        ARRIVAL_ORDER,
        row_count(first_deliveries),
        previous=max_preceding(version),
    )
    previous_columns = {
        "previous_seq": col("previous.event_seq"),
        "previous_cents": col("previous.balance_after"),
    }
    return (
        with_previous.filter(col("msg_offset").isNotNull())
        .withColumns(previous_columns)
        .drop("previous")
    )


def is_applied() -> Column:
    """Return whether a first delivery is newer than its account's previous version."""
    return col("previous_seq").isNull() | (col("event_seq") > col("previous_seq"))


def with_delivery_outcomes(events: DataFrame) -> DataFrame:
    """Add ``previous_seq`` and ``outcome`` to all deliveries, which should be materialized."""
    flagged = with_duplicate_flag(events, ["tx_id"])
    first_delivery_seq = when(~col("repeat"), col("event_seq"))
    with_previous = with_window_measures(
        flagged,
        ["account_id"],
        ARRIVAL_ORDER,
        row_count(events),
        previous_seq=max_preceding(first_delivery_seq),
    )
    outcome = (
        when(col("repeat"), "duplicate")
        .when(is_applied(), "applied")
        .otherwise("stale")
    )
    return with_previous.withColumn("outcome", outcome).drop("repeat")


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the applied events of :func:`with_previous_version`.

    Each version is valid from its ``msg_ts`` until the next one's. An event emits one row that opens
    its version and one that closes the previous version. Grouping these by version avoids a second
    window pass.
    """
    is_opening = col("opens")
    boundaries = versions.filter(is_applied()).withColumn(
        "opens", explode(lit([True, False]))
    )
    version = when(is_opening, col("event_seq")).otherwise(col("previous_seq"))
    periods = boundaries.groupBy("account_id", version.alias("event_seq")).agg(
        F.max(when(is_opening, col("tx_id"))).alias("tx_id"),
        F.max(when(is_opening, col("balance_after"))).alias("balance_cents"),
        F.max(when(is_opening, col("msg_ts"))).alias("valid_from"),
        F.max(when(~is_opening, col("msg_ts"))).alias("valid_to"),
    )
    return periods.filter(col("event_seq").isNotNull())


def find_overdraft_transitions(versions: DataFrame) -> DataFrame:
    """Return the applied events of :func:`with_previous_version` that move an account into or out of overdraft."""
    previous_balance = zeroifnull("previous_cents")
    is_overdrawn = col("balance_after") < 0
    return versions.filter(
        is_applied() & ((previous_balance < 0) != is_overdrawn)
    ).select(
        "account_id",
        "event_seq",
        "tx_id",
        previous_balance.alias("previous_cents"),
        col("balance_after").alias("balance_cents"),
        when(is_overdrawn, "overdrawn").otherwise("recovered").alias("alert"),
    )


def get_effective_changes(changes: DataFrame) -> DataFrame:
    """Return each transaction's last update or delete, falling back to its first insert.

    The result does not depend on how the changes are batched, and a late or duplicate insert never
    overwrites an edit.
    """
    is_edit = col("op").isin(*EDIT_OPS)
    arrival_keys = (
        when(is_edit, descending_key(column)).otherwise(col(column))
        for column in ARRIVAL_ORDER
    )
    return first_per_key(changes, ["tx_id"], [~is_edit, *arrival_keys])
