"""Approximate jobs that accept a small, bounded error in exchange for compact or constant-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import decoding, sketches
from tallybook.plans.locations import open_store, resolve_output_dir
from tallybook.schemas import FACTS, JOURNAL, MESSAGES, PROCESSED
from tallybook.sources.folders import read_table
from tallybook.sources.tables import write_rows


def approx_distinct_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct accounts and transactions per ingest path and day, typically within 1 percent."""
    return sketches.estimate_daily_distinct_counts(read_table(spark, data_dir, FACTS))


def approx_weekly_active_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, days: int = 7
) -> DataFrame:
    """Write daily sketches of active accounts and merge them to estimate the count for each trailing week."""
    daily_sketches_df = sketches.daily_account_sketches(
        read_table(spark, data_dir, FACTS)
    )
    written_df = write_rows(
        daily_sketches_df,
        f"{resolve_output_dir(spark, output_dir)}/daily_account_sketches",
    )
    return sketches.estimate_trailing_active_accounts(written_df, days)


def approx_top_accounts(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Estimate the top accounts by fact count, to detect hot keys without counting every account."""
    return sketches.estimate_top_accounts(read_table(spark, data_dir, FACTS), places)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of credit and debit amounts per day."""
    return sketches.estimate_amount_quantiles(read_table(spark, data_dir, JOURNAL))


def approx_processed_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the processed transaction ids and probe it with the topic's ids.

    Only ids flagged as ``maybe_processed`` need an exact lookup.
    """
    store = open_store(spark, data_dir, output_dir)
    processed_df = read_table(spark, data_dir, PROCESSED)
    num_blocks = sketches.compute_bloom_block_count(processed_df.count())
    store.commit(
        replace={
            sketches.ID_BLOOM_FILTER: sketches.build_bloom_filter(
                processed_df, num_blocks
            )
        },
        marks={"blocks": num_blocks},
    )
    incoming_ids_df = (
        decoding.decode_events(read_table(spark, data_dir, MESSAGES))
        .select("tx_id")
        .distinct()
    )
    return sketches.probe_bloom_filter(
        incoming_ids_df, store.read(sketches.ID_BLOOM_FILTER), store.marks["blocks"]
    )
