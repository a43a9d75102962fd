"""Tests that prefiltering a table by key keeps all matching rows, whichever filter the broadcast limit allows."""

from __future__ import annotations

import re

import pytest

from tallybook.operators.skew import narrowed
from tallybook.settings import BROADCAST_BYTES
from tests.support import session_settings

ROWS, STRIDE = 40_000, 20
KEYS = ROWS // STRIDE


@pytest.mark.parametrize(
    ("bytes_per_key", "foreign_share"),
    [(17, 0), (16, 0.02), (4, 0.08), (2, 0.2), (1, 1), (0, 1)],
)
def test_prefilter_keeps_all_matches_and_bounds_false_positives(
    spark, bytes_per_key, foreign_share
):
    source_df = spark.range(ROWS).selectExpr(
        "id", "concat('tx-', nullif(id, 0)) AS tx_id", "id % 7 AS part"
    )
    keys_df = source_df.filter(f"id % {STRIDE} = 0").drop("id")
    with session_settings(spark, {BROADCAST_BYTES: str(bytes_per_key * KEYS)}):
        filtered_df = narrowed(source_df.union(source_df), keys_df, KEYS)
    retained_ids = [row.id for row in filtered_df.collect()]
    assert filtered_df.columns == source_df.columns
    assert sorted(row_id for row_id in retained_ids if row_id % STRIDE == 0) == sorted(
        [*range(0, ROWS, STRIDE)] * 2
    )
    assert len(set(retained_ids)) - KEYS <= foreign_share * (ROWS - KEYS)


def test_prefilter_deduplicates_keys_before_broadcast(spark, capsys):
    filtered_df = narrowed(
        spark.range(100), spark.range(KEYS).selectExpr("id % 3 AS id"), KEYS
    )
    assert sorted(row.id for row in filtered_df.collect()) == [0, 1, 2]
    filtered_df.explain("formatted")
    assert re.findall(
        r"BroadcastQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    ) == ["3"]
