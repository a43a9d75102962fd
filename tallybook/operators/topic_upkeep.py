"""Backfill the change topic from the journal and compact it for replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallybook.operators import decoding
from tallybook.operators.encoding import account_partition
from tallybook.operators.picks import first_per_key, descending_key
from tallybook.operators.projection import get_first_deliveries
from tallybook.operators.skew import skew_aware_join
from tallybook.schemas import ARRIVAL_ORDER
from tallybook.sources.workspace import cached, materialize


def find_lines_missing_events(journal: DataFrame, events: DataFrame) -> DataFrame:
    """Return journal lines that have no event and are no newer than the latest line that has one.

    Lines without a ``tx_id`` or an ``account_id`` are excluded.
    """
    delivered_ids = events.selectExpr("tx_id", "true AS arrived").distinct()
    high_watermark = (
        journal.join(delivered_ids, "tx_id", "left_semi")
        .agg(F.max("created_at"))
        .scalar()
    )
    unmatched = journal.filter("tx_id != '' AND account_id != ''").join(
        delivered_ids, "tx_id", "left_anti"
    )
    return unmatched.filter(col("created_at") <= high_watermark)


def get_dominant_partitions(
    accounts: DataFrame, events: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the partition with the most events for each account, breaking ties by lowest partition id.

    Accounts without events fall back to the partition derived from their key.
    """
    counts = events.groupBy("account_id", "partition_id").count()
    dominant = first_per_key(
        counts, ["account_id"], [descending_key("count"), "partition_id"]
    )
    partition_id = coalesce(
        "partition_id", account_partition(col("account_id"), num_partitions)
    )
    return (
        accounts.distinct()
        .join(dominant, "account_id", "left")
        .select("account_id", partition_id.alias("partition_id"))
    )


def compact_for_replay(messages: DataFrame, cutoff: Column) -> DataFrame:
    """Return the messages a replay needs to rebuild the same balances, each with a retention ``reason``.

    Messages at or after the cutoff are ``recent``. An older one is retained if it holds an account's
    ``balance``, or is the ``original`` of a recent redelivery that would otherwise count as the first delivery.
    """
    is_recent = col("msg_ts") >= cutoff
    events = decoding.decode_events(messages, "event_seq", carry=["msg_ts"])
    with cached(
        get_first_deliveries(events, recently=F.max(is_recent)).drop("tx_id")
    ) as first_deliveries:
        balances = first_per_key(
            first_deliveries,
            ["account_id"],
            [descending_key("event_seq"), *ARRIVAL_ORDER],
        )
        reasons = balances.withColumn("reason", lit("balance")).unionByName(
            first_deliveries.filter("recently").withColumn("reason", lit("original"))
        )
        retained_offsets = materialize(
            reasons.filter(~is_recent)
            .groupBy(*ARRIVAL_ORDER)
            .agg(F.min("reason").alias("reason"))
        )
    compacted = skew_aware_join(
        messages.filter(~is_recent),
        retained_offsets,
        ARRIVAL_ORDER,
        ARRIVAL_ORDER,
        "inner",
    )
    return (
        messages.filter(is_recent)
        .withColumn("reason", lit("recent"))
        .unionByName(compacted)
    )
