"""Test spaced-seed decontamination against a brute-force window comparison. The benchmark is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tallybook.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contamination,
)
from tallybook.settings import BROADCAST_BYTES
from tests.llm.corpus import documents, sort_by_id, generate_random_words, mutate_words
from tests.support import session_settings

BENCHMARK_SCHEMA = "item_id long, text string"


def overlaps(words, item):
    width = min(len(item), 13)
    max_mismatches = 2 * (len(item) >= 13)
    if len(item) < 8 or len(words) < width:
        return False
    doc_windows, item_windows = (
        sliding_window_view(np.array(list(map(hash, seq))), width)
        for seq in (words, item)
    )
    return bool(
        ((doc_windows[:, None] != item_windows).sum(axis=2) <= max_mismatches).any()
    )


def assert_matches_brute_force(spark):
    rng = random.Random(12)
    shared_prefix = generate_random_words(rng, 9)
    items = [generate_random_words(rng, size) for size in (7, 8, 12, 13, 14, 30, 60)]
    items += [shared_prefix + generate_random_words(rng, 10) for _ in range(3)]
    texts = []
    for _ in range(500):
        words = []
        for item in rng.choices(items, k=rng.randint(0, 2)):
            excerpt = item[rng.choice([0, 0, 3]) :][: rng.choice([12, 13, 15, 60])]
            edit_positions = rng.sample(range(len(excerpt)), rng.randint(0, 4))
            words += mutate_words(rng, excerpt, edit_positions) + generate_random_words(
                rng, rng.choice([0, 1, 20])
            )
        texts.append(words)
    benchmark = spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], BENCHMARK_SCHEMA
    )
    flagged = sort_by_id(
        flag_contamination(documents(spark, map(" ".join, texts)), benchmark)
    )
    expected = [sum(overlaps(words, item) for item in items) for words in texts]
    assert [(row.n_items, row.contaminated) for row in flagged] == [
        (count, count > 0) for count in expected
    ]
    assert 100 < sum(map(bool, expected)) < 400


def test_overlaps_match_brute_force(spark):
    assert_matches_brute_force(spark)


def test_overlaps_match_brute_force_when_benchmark_is_too_large_to_broadcast(
    spark, as_if_large
):
    assert_matches_brute_force(spark)


def test_overlaps_match_brute_force_with_benchmark_prefilter(spark):
    with session_settings(spark, {BROADCAST_BYTES: "2048"}):
        assert_matches_brute_force(spark)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap of 13 words"):
        OverlapRule(masks=("1111111",))


def test_decontamination_handles_edge_cases(spark):
    rng = random.Random(13)
    item = generate_random_words(rng, 20)
    passage = " ".join(item)
    noisy_passage = ", ".join(mutate_words(rng, item, [6, 13])).upper()
    benchmark = spark.createDataFrame(
        [(7, passage), (7, passage), (9, passage), (1, None), (None, "")],
        BENCHMARK_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "so " * 300_000 + passage),
        (None, noisy_passage),
        (None, noisy_passage),
    ]
    schema = "doc_id long, text string, key string, n_items string"
    docs = spark.createDataFrame([(*row, "a", "b") for row in rows], schema)
    flagged = flag_contamination(docs, benchmark).drop("text")
    assert flagged.columns[:4] == ["doc_id", "key", "contaminated", "n_items"]
    assert sort_by_id(flagged) == [
        *((clean_id, "a", False, 0, None, None, None, None) for clean_id in (1, 2)),
        (3, "a", True, 2, 7, 300_000, 300_020, 20),
        *[(None, "a", True, 2, 7, 0, 20, 18)] * 2,
    ]
    assert sort_by_id(drop_contaminated(docs, benchmark)) == [
        (1, None, "a", "b"),
        (2, "", "a", "b"),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert flag_contamination(docs.limit(0), benchmark).collect() == []
