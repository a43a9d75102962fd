"""Approximate aggregations and membership tests using small, mergeable sketches."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    nullif,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallybook.functions.times import utc_day
from tallybook.operators.ordered import partition_sum, row_number, with_window_measures
from tallybook.schemas import table

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# Keeps a sketch's count error below 0.05 percent of its input rows.
_MAX_TRACKED_ACCOUNTS = 4_000
_ACCOUNT_BUCKETS = 32
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)
# The quantile sketch holds doubles, which are exact only below this.
_EXACT_DOUBLE_LIMIT = 2**53

# A Bloom filter block has four 64-bit words, and an id sets two bits in each. With 16 ids per
# block, the false positive rate is about 0.2 percent, at no more than 2.5 stored bytes per id.
_IDS_PER_BLOCK = 16
_WORD_COLUMNS = [f"word_{i}" for i in range(4)]

ID_BLOOM_FILTER = table(
    "processed_id_filter", block="bigint", **dict.fromkeys(_WORD_COLUMNS, "bigint")
)


def _build_hll_sketch(column: str) -> Column:
    return hll_sketch_agg(nullif(column, lit("")), _HLL_LG_CONFIG_K)


def estimate_daily_distinct_counts(facts: DataFrame) -> DataFrame:
    """Estimate distinct accounts and transactions per source and day. Empty ids are not counted."""
    return facts.groupBy("source", utc_day("ingested_at").alias("ingest_day")).agg(
        count("*").alias("facts"),
        hll_sketch_estimate(_build_hll_sketch("account_id")).alias("approx_accounts"),
        hll_sketch_estimate(_build_hll_sketch("tx_id")).alias("approx_transactions"),
    )


def daily_account_sketches(facts: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the active ``accounts`` per day."""
    by_day = facts.filter("account_id != ''").groupBy(
        utc_day("ingested_at").alias("ingest_day")
    )
    return by_day.agg(_build_hll_sketch("account_id").alias("accounts"))


def estimate_trailing_active_accounts(
    sketches: DataFrame, window_days: int
) -> DataFrame:
    """Estimate active accounts over the ``window_days`` days ending on each day that has a sketch."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    periods = exploded.groupBy(date_add("ingest_day", "age").alias("ingest_day")).agg(
        count("*").alias("days_with_facts"),
        hll_sketch_estimate(hll_union_agg("accounts")).alias("approx_accounts"),
        F.min("age").alias("youngest"),
    )
    return periods.filter("youngest = 0").drop("youngest")


def estimate_top_accounts(facts: DataFrame, n: int) -> DataFrame:
    """Estimate the top ``n`` accounts by fact count, with an error of at most 0.1 percent of all facts.

    Accounts are hashed into buckets, each with a frequent-items sketch. A sketch reports only accounts
    above its error bound, so each bucket also adds its lowest account id with a count of 1. This pads the
    result when too few are reported, and is within the error bound for any unreported account.
    """
    bucket = pmod(xxhash64("account_id"), lit(max(_ACCOUNT_BUCKETS, n)))
    top_items = expr(
        f"approx_top_k(account_id, {n:d}, {max(_MAX_TRACKED_ACCOUNTS, n):d})"
    )
    sketches = (
        facts.filter("account_id != ''")
        .groupBy(bucket)
        .agg(top_items.alias("top"), F.min("account_id").alias("item"))
    )
    candidates = sketches.selectExpr(
        "inline(array_append(top, struct(item, 1L AS count))) AS (account_id, facts)"
    )
    counts = candidates.groupBy("account_id").agg(F.max("facts").alias("approx_facts"))
    order = [desc("approx_facts"), "account_id"]
    top_accounts = counts.orderBy(*order).limit(n)
    return top_accounts.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"),
        "account_id",
        "approx_facts",
    )


def estimate_amount_quantiles(journal: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of each day's absolute credit and debit amounts.

    Every estimate is an observed amount. The sketch would round amounts of 2^53 or more. These are
    rare and the largest of their day, so they are ranked exactly, and a quantile that falls among
    them uses the exact value.
    """
    group_keys = ["posting_day", "side"]

    def select_absolute_amounts(lines: DataFrame) -> DataFrame:
        side = when(col("amount_cents") > 0, "credit").otherwise("debit")
        abs_amount = F.abs("amount_cents")
        return lines.select(
            "id",
            utc_day("created_at").alias("posting_day"),
            side.alias("side"),
            abs_amount.alias("size"),
        )

    double_safe_amount = when(col("size") < _EXACT_DOUBLE_LIMIT, col("size"))
    estimates = (
        select_absolute_amounts(journal.filter("amount_cents != 0"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("lines"),
            percentile_approx(
                "size",
                [percentile / 100 for percentile in _PERCENTILES],
                _QUANTILE_ACCURACY,
            ).alias("estimates"),
            F.max(double_safe_amount).alias("largest_ordinary"),
        )
    )
    large_amounts = select_absolute_amounts(
        journal.filter(
            ~col("amount_cents").between(
                1 - _EXACT_DOUBLE_LIMIT, _EXACT_DOUBLE_LIMIT - 1
            )
        )
    )
    ranked = with_window_measures(
        large_amounts,
        group_keys,
        ["size", "id"],
        rank=row_number(),
        peers=partition_sum(lit(1)),
    )
    exact_amounts = ranked.select(
        *group_keys, (col("peers") - col("rank")).alias("lines_above"), "size"
    )

    per_percentile = estimates.select(
        "*", posexplode(lit(list(_PERCENTILES))).alias("index", "percent")
    )
    joined = per_percentile.withColumn(
        "lines_above", expr("lines * (100 - percent) DIV 100")
    ).join(exact_amounts, [*group_keys, "lines_above"], "left")
    quantile = coalesce("size", least(get("estimates", "index"), "largest_ordinary"))
    return joined.groupBy(*group_keys, "lines").agg(
        *(
            F.max(when(col("percent") == percentile, quantile)).alias(
                f"p{percentile}_cents"
            )
            for percentile in _PERCENTILES
        )
    )


def compute_bloom_block_count(num_ids: int) -> int:
    """Return the number of Bloom filter blocks needed for ``num_ids`` ids."""
    return num_ids // _IDS_PER_BLOCK + 1


def build_bloom_filter(processed: DataFrame, num_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter over ``tx_id`` with one row per block.

    The filter is a table built and probed with ordinary shuffles, so it never has to fit on one machine.
    """
    return (
        _with_bloom_masks(processed, num_blocks)
        .groupBy("block")
        .agg(*(bit_or(word).alias(word) for word in _WORD_COLUMNS))
    )


def probe_bloom_filter(
    ids: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Flag distinct ids with ``maybe_processed``. False positives are possible; false negatives are not."""
    stored = bloom_filter.select("block", struct(*_WORD_COLUMNS).alias("stored"))
    all_bits_set = reduce(
        and_, (expr(f"stored.{word} & {word} = {word}") for word in _WORD_COLUMNS)
    )
    probed = _with_bloom_masks(ids, num_blocks).join(stored, "block", "left")
    return probed.select(
        "tx_id", coalesce(all_bits_set, lit(False)).alias("maybe_processed")
    )


def _with_bloom_masks(ids: DataFrame, num_blocks: int) -> DataFrame:
    """Compute each id's block and bitmasks. Each bit position comes from six bits of a second hash."""
    hashed = ids.selectExpr(
        "tx_id",
        f"pmod(xxhash64(tx_id), {num_blocks:d}) AS block",
        "xxhash64(1, tx_id) AS bits",
    )
    masks = [
        f"(1L << int((bits >> {12 * i}) & 63)) | (1L << int((bits >> {12 * i + 6}) & 63)) AS {word}"
        for i, word in enumerate(_WORD_COLUMNS)
    ]
    return hashed.selectExpr("tx_id", "block", *masks)
