"""Track consumer group offsets.

There is one position per group and partition, regardless of topic size. A consumer's positions are
converted to simple predicates that can be pushed down to Parquet to skip files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from tallybook.operators.ordered import row_number, with_window_measures
from tallybook.operators.skew import skew_aware_join
from tallybook.schemas import ARRIVAL_ORDER

Positions = Mapping[int, int]
"""The next offset to read, by partition. Omitted partitions are read from the beginning."""


def get_group_positions(offsets: DataFrame, group_id: str) -> dict[int, int]:
    return dict(
        sorted(
            offsets.filter(col("group_id") == group_id)
            .select("partition_id", "next_offset")
            .collect()
        )
    )


def is_consumed(positions: Positions) -> Column:
    """Return whether a message's offset is below its partition's position."""
    return expr(
        _below_position_sql(sorted(positions.items())) if positions else "false"
    )


def _below_position_sql(positions: list[tuple[int, int]]) -> str:
    """Build a binary-search predicate, so each message needs few comparisons even with thousands of partitions."""
    middle = len(positions) // 2
    partition, offset = positions[middle]
    if not middle:
        return f"(partition_id = {partition:d} AND msg_offset < {offset:d})"
    lower = _below_position_sql(positions[:middle])
    upper = _below_position_sql(positions[middle:])
    return f"(partition_id < {partition:d} AND {lower} OR partition_id >= {partition:d} AND {upper})"


def is_unconsumed(positions: Positions) -> Column:
    return ~is_consumed(positions)


def advance_offsets(
    offsets: DataFrame, messages: DataFrame, group_id: str, committed_at: Column
) -> DataFrame:
    """Advance a group's offsets past ``messages``, regardless of their content, and update ``messages_read``."""
    current_offsets = offsets.filter(col("group_id") == group_id).select(
        "partition_id", "next_offset", "messages_read"
    )
    consumed_offsets = messages.selectExpr(
        "partition_id", "msg_offset + 1 AS next_offset", "1L AS messages_read"
    )
    return (
        current_offsets.unionByName(consumed_offsets)
        .groupBy("partition_id")
        .agg(
            F.max("next_offset").alias("next_offset"),
            F.sum(zeroifnull("messages_read")).alias("messages_read"),
        )
        .withColumns({"group_id": lit(group_id), "committed_at": committed_at})
    )


def offsets_for_timestamp(messages: DataFrame, timestamp: Column) -> DataFrame:
    """Return each partition's ``next_offset`` for reading all messages at or after ``timestamp``.

    Timestamps may be out of order, so some older messages may also follow that offset.
    """
    first_matching_offset = F.min(when(col("msg_ts") >= timestamp, col("msg_offset")))
    return messages.groupBy("partition_id").agg(
        coalesce(first_matching_offset, F.max("msg_offset") + 1).alias("next_offset")
    )


def join_group_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return one row per message and consumer group, with the matching ``offsets`` row and an ``unread`` flag."""
    group_ids = offsets.agg(collect_set("group_id")).scalar()
    messages_per_group = messages.withColumn("group_id", group_ids).withColumn(
        "group_id", explode("group_id")
    )
    joined = skew_aware_join(
        messages_per_group, offsets, ["group_id", "partition_id"], ["msg_offset"]
    )
    return joined.withColumn(
        "unread", expr("coalesce(msg_offset >= next_offset, true)")
    )


def lag_by_partition(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute consumer lag per group and partition in a single pass over the topic.

    Offsets have gaps, so unread messages are counted instead of subtracting offsets.
    """
    return (
        join_group_offsets(messages, offsets.drop("committed_at"))
        .groupBy("group_id", "partition_id", "next_offset")
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            count_if("unread").alias("unread_messages"),
            F.min(when(col("unread"), col("msg_ts"))).alias("oldest_unread_at"),
        )
    )


def blocks(
    messages: DataFrame, message_count: int, block_size: int
) -> list[tuple[DataFrame, tuple[int, int] | None]]:
    """Split messages into blocks of up to ``block_size`` in arrival order.

    Each block is paired with the ``(offset, partition)`` where the next one starts, or ``None`` for the last block.
    """
    result, remaining = [], messages
    if message_count > block_size:
        numbered = with_window_measures(
            messages.select(lit(0).alias("topic"), *ARRIVAL_ORDER),
            ["topic"],
            ARRIVAL_ORDER,
            message_count,
            place=row_number(),
        )
        boundaries = numbered.filter(
            f"place > 1 AND (place - 1) % {block_size:d} = 0"
        ).select(*ARRIVAL_ORDER)
        for boundary in sorted(map(tuple, boundaries.collect())):
            result.append((remaining.filter(arrives_before(*boundary)), boundary))
            remaining = messages.filter(~arrives_before(*boundary))
    return [*result, (remaining, None)]


def arrives_before(offset: int, partition: int) -> Column:
    return expr(
        f"msg_offset < {offset:d} OR msg_offset = {offset:d} AND partition_id < {partition:d}"
    )
