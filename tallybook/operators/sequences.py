"""Gap detection for sequence numbers that should be consecutive from 1.

Rows are grouped by both key and sequence number, so a long sequence is distributed over all tasks.
Missing numbers are never enumerated, so the cost does not depend on the size of a gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallybook.operators.ordered import previous_row, with_window_measures
from tallybook.sources.workspace import materialize


def find_run_boundaries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the start (``step`` 1) and exclusive end (``step`` -1) of each run of distinct ``event_seq`` values.

    Each number emits +1 for itself and -1 for its successor, so the deltas inside a run cancel out.
    """
    deltas = df.selectExpr(
        *keys,
        "inline(array(struct(event_seq, 1 AS step), struct(try_add(event_seq, 1) AS event_seq, -1 AS step)))",
    )
    boundaries = deltas.groupBy(*keys, "event_seq").agg(F.sum("step").alias("step"))
    return boundaries.filter("step != 0 AND event_seq IS NOT NULL")


def find_first_run_end(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last ``event_seq`` of each key's first consecutive run. Values must be distinct per key."""
    run_ends = find_run_boundaries(df, keys).filter("step < 0")
    return run_ends.groupBy(*keys).agg((F.min("event_seq") - 1).alias("event_seq"))


def find_sequence_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's gaps between 1 and its highest ``event_seq``. Values must be positive and distinct per key."""
    boundaries = with_window_measures(
        materialize(find_run_boundaries(df, keys)),
        keys,
        ["event_seq"],
        previous=previous_row("event_seq"),
    )
    first_missing = coalesce("previous.event_seq", lit(1))
    return boundaries.filter("step > 0 AND event_seq > 1").select(
        *keys,
        first_missing.alias("first_missing"),
        (col("event_seq") - 1).alias("last_missing"),
        (col("event_seq") - first_missing).alias("missing"),
    )
