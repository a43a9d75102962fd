"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

These functions run actions to size their inputs, so pass table scans or cached or materialized DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallybook.settings import get_broadcast_threshold, get_shuffle_parallelism
from tallybook.sources.workspace import row_count

_SPLITS_PER_TASK = 8
_MAX_SPLITS = 100_000
_BYTES_PER_VALUE = 16
# The Bloom filter's false positive rate is 40 percent at this load, and 5 percent at a quarter of it.
_KEYS_PER_FILTER_WORD = 32


def get_sample_limit(spark: SparkSession) -> int:
    """Return a ``limit`` for :func:`sample_keys` that yields a few rows per task, regardless of data size."""
    return 2 * min(_SPLITS_PER_TASK * get_shuffle_parallelism(spark), _MAX_SPLITS)


def sample_keys(
    df: DataFrame,
    num_rows: int,
    limit: int,
    keys: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Sample about ``limit / 2`` rows, and at most ``limit``, as ``_key`` and ``_identity`` structs.

    Keys appear in proportion to their row counts. Sampling is hash-based, so it is deterministic
    across evaluations and executors.
    """
    stride = 2 * num_rows // limit + 1
    row_hash = xxhash64("_key", "_identity")
    keyed = df.select(
        struct(*keys).alias("_key"), struct(*id_columns).alias("_identity")
    )
    return (
        keyed.filter(pmod(row_hash, lit(stride)) == 0)
        .orderBy(row_hash, "_key", "_identity")
        .limit(limit)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is below ``spark.tallybook.broadcastBytes``. Runs a Spark job."""
    row_bytes = lit(_BYTES_PER_VALUE * len(df.columns))
    for column, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += coalesce(octet_length(col(column).cast("string")), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) < get_broadcast_threshold(
        df.sparkSession
    )


def narrowed(df: DataFrame, keys_df: DataFrame, num_keys: int) -> DataFrame:
    """Prefilter ``df`` by ``keys_df``, keeping every matching row and possibly some false positives.

    ``num_keys`` is an upper bound on the number of key rows. Distinct key hashes are broadcast if they fit
    the threshold. Otherwise a Bloom filter of that size is broadcast, with each key setting two bits of
    one 64-bit word. If there are too many keys for it to reject most rows, ``df`` is returned unfiltered.
    This lets a batch be joined to large stored state without shuffling that state.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    key_hash = xxhash64(*keys_df.columns)
    if num_keys * _BYTES_PER_VALUE < threshold:
        distinct_hashes = broadcast(
            keys_df.select(key_hash.alias("_fingerprint")).distinct()
        )
        return df.join(distinct_hashes, key_hash == col("_fingerprint"), "left_semi")
    num_words = threshold // (2 * _BYTES_PER_VALUE)
    if num_keys >= num_words * _KEYS_PER_FILTER_WORD:
        return df
    word_index = shiftrightunsigned(key_hash, 12) % num_words
    mask = _hash_to_bitmask(key_hash).bitwiseOR(
        _hash_to_bitmask(shiftright(key_hash, 6))
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return df.join(
        bloom_filter,
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    id_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per key.

    A small lookup is broadcast. Otherwise each hot key is salted by a hash of ``id_columns``, with
    a salt count proportional to its frequency, and its lookup rows are replicated once per salt.
    ``how`` must be an inner, left, semi or anti join.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    sample = sample_keys(
        df, row_count(df), get_sample_limit(df.sparkSession), join_keys, id_columns
    )
    hot_keys = broadcast(sample.groupBy("_key").agg(count("*").alias("_salts")))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            hot_keys, struct(*join_keys) == col("_key"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    salted = with_salt(df, pmod(xxhash64(*id_columns), num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def _hash_to_bitmask(hash_value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the hash's lowest six bits."""
    return call_function(
        "shiftleft", lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
    )
