"""Test the vectorized helpers for tokenizing, hashing and batching texts."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tallybook.llm.batches import slice_by_bytes, map_text_batches
from tallybook.llm.words import shingle_hashes

TEXTS = st.lists(
    st.text("abAÉé\0 \t\n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, size):
    pairs = set()
    for text, hashes in zip(texts, shingle_hashes(pa.array(texts), size), strict=True):
        words = text.encode().lower().split()
        shingles = [
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        ]
        pairs.update(zip(shingles, hashes.tolist(), strict=True))
    assert (
        len(pairs) == len(dict(pairs)) == len({hash_value for _, hash_value in pairs})
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 60))
def test_slice_by_bytes_bounds_batch_size_without_splitting_texts(texts, batch_bytes):
    batches = [
        batch.to_pylist() for batch in slice_by_bytes(pa.array(texts), batch_bytes)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[1:]).encode()) <= batch_bytes for batch in batches)


def test_map_text_batches_overwrites_conflicting_columns_and_handles_invalid_utf8(
    spark,
):
    df = spark.range(1).select(
        unhex(lit("61ff")).cast("string").alias("text"), lit("old").alias("SIZE")
    )
    df = df.withColumn("odd.`name", lit(1))
    result = map_text_batches(
        df,
        "text",
        lambda texts: ([len(text) for text in texts.to_pylist()],),
        "size int",
    )
    assert result.first().asDict() | {"text": None} == {
        "text": None,
        "odd.`name": 1,
        "size": 2,
    }
