"""Tests that chunked windows and salted joins match their native Spark equivalents and split hot keys."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, spark_partition_id, when

from tallybook.operators.ordered import (
    max_preceding,
    partition_sum,
    row_number,
    previous_row,
    with_window_measures,
    cumulative_sum,
)
from tallybook.operators.picks import first_per_key, get_latest_per_key, descending_key
from tallybook.operators.skew import (
    skew_aware_join,
    fits_broadcast,
    narrowed,
    sample_keys,
)
from tallybook.settings import BROADCAST_BYTES
from tests.support import MAX_CENTS, assert_results_equal, rows, session_settings

# SQL expressions for different sort key distributions over the 6,000 test rows.
DISTRIBUTIONS = {
    "dense": "id",
    "sparse": "xxhash64(id)",
    "bunched": "IF(id % 10 = 0, id, 7)",
    "with_nulls": "nullif(id % 5, 0)",
}


def make_skewed_df(spark, order_expr: str = "id") -> DataFrame:
    """Build a skewed DataFrame where 50% of rows have the key ``hot`` and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 301) END AS key"
    return spark.range(6_000).selectExpr(
        "id", key_expr, f"{order_expr} AS place", "pmod(hash(id), 200) - 100 AS amount"
    )


def largest_task_share(spark, df: DataFrame) -> float:
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = [
            partition_id
            for partition_id, *_ in rows(df.select(spark_partition_id(), "*"))
        ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("spread", DISTRIBUTIONS)
def test_chunked_window_matches_native_window(spark, as_if_large, spread):
    source_df = make_skewed_df(spark, DISTRIBUTIONS[spread])
    amount = col("amount")
    high_amount_id = when(amount > 97, col("id"))
    window = Window.partitionBy("key").orderBy("place", "id")
    expected_df = source_df.withColumns(
        {
            "number": F.row_number().over(window).cast("bigint"),
            "balance": F.sum(amount).over(window),
            "total": F.sum(amount).over(Window.partitionBy("key")),
            "record": F.max(high_amount_id).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "before": lag("id").over(window),
        }
    )
    result_df = with_window_measures(
        source_df,
        ["key"],
        ["place", "id"],
        number=row_number(),
        balance=cumulative_sum(amount),
        total=partition_sum(amount),
        record=max_preceding(high_amount_id),
        before=previous_row("id"),
    )
    assert_results_equal(
        result_df.withColumn("before", col("before.id")), expected_df.toArrow()
    )


@pytest.mark.parametrize("spread", DISTRIBUTIONS)
def test_chunked_window_distributes_hot_key_across_partitions(
    spark, as_if_large, spread
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        result_df = with_window_measures(
            make_skewed_df(spark, DISTRIBUTIONS[spread]),
            ["key"],
            ["place", "id"],
            number=row_number(),
        )
        assert largest_task_share(spark, result_df) < 0.1


def test_chunked_window_plans_quickly_with_many_shuffle_partitions(spark, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        result_df = with_window_measures(
            make_skewed_df(spark), ["key"], ["id"], number=row_number()
        ).filter("key = 'hot'")
        start_time = time.monotonic()
        result_df.explain()
        assert time.monotonic() - start_time < 10
    assert rows(result_df.agg(F.sum("number"))) == [(3_000 * 3_001 // 2,)]


def test_sample_is_bounded_and_deterministic_with_inaccurate_row_count(spark):
    def collect_sample(df: DataFrame) -> list[tuple]:
        return rows(sample_keys(df, 10, 128, ["key"], ["id"]).select("_identity.id"))

    assert len(collect_sample(make_skewed_df(spark))) == 128
    assert collect_sample(make_skewed_df(spark)) == collect_sample(
        make_skewed_df(spark).repartition(3)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, as_if_large, how):
    lookup_df = spark.createDataFrame(
        list(enumerate(["hot", "hot", "3", None, "unused"])), "extra int, key string"
    )
    joined_df = skew_aware_join(make_skewed_df(spark), lookup_df, ["key"], ["id"], how)
    assert_results_equal(
        joined_df, make_skewed_df(spark).join(lookup_df, "key", how).toArrow()
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_large
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        lookup_df = make_skewed_df(spark).groupBy("key").count()
        assert (
            largest_task_share(
                spark,
                skew_aware_join(make_skewed_df(spark), lookup_df, ["key"], ["id"]),
            )
            < 0.1
        )


def test_broadcast_check_measures_bytes_rather_than_rows(spark):
    with session_settings(spark, {BROADCAST_BYTES: "10000"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(2).selectExpr("repeat('x', 6000) AS text")
        )


def test_prefilter_keeps_all_matches_and_is_skipped_for_large_key_sets(spark):
    source_df = spark.range(1_000)
    keys_df = spark.range(0, 1_000, 100)
    assert rows(narrowed(source_df, keys_df, 10)) == rows(keys_df)
    assert narrowed(source_df, keys_df, 10**9) is source_df


def test_first_and_latest_per_key_handle_full_bigint_range(spark):
    source_df = spark.createDataFrame(
        [("a", -MAX_CENTS - 1), ("a", 0), ("a", MAX_CENTS)], "key string, number bigint"
    )
    assert rows(
        first_per_key(source_df, ["key"], [descending_key("number")], copies=count("*"))
    ) == [("a", MAX_CENTS, 3)]
    assert rows(get_latest_per_key(source_df, ["key"], [descending_key("number")])) == [
        ("a", -MAX_CENTS - 1)
    ]
