"""Skew-resistant window functions, such as running totals and lag.

A plain window sends all of an account's rows to one task, and a clearing account can hold a third
of the ledger. :func:`with_window_measures` splits large keys into consecutive chunks at sampled
boundaries, so the chunks are balanced whether the order values are dense, sparse or clustered. It
aggregates each chunk, computes each chunk's carry-over from the others, and then runs the window
per chunk. The rows are shuffled once; everything else is bounded by the sample size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
)

from tallybook.functions.barrier import with_optimizer_barrier
from tallybook.operators.skew import sample_keys, get_sample_limit
from tallybook.settings import get_single_task_threshold
from tallybook.sources.workspace import row_count

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into steps that can be evaluated per chunk."""

    within: Callable[[WindowSpec], Column]
    """The window function evaluated over the row's chunk only."""
    summary: Callable[[Column], Column]
    """The partial aggregate a chunk contributes to other chunks, given the order columns as a struct."""
    inherited: Callable[[Column, WindowSpec], Column]
    """A chunk's carry-over, computed from the partial aggregates of its key."""
    combined: Callable[[Column, Column], Column]
    """The final value, combining the chunk-local value with the carry-over, which may be null."""


def cumulative_sum(value: Column) -> Measure:
    """Return the running sum up to and including the current row. ``value`` must not be null."""
    return Measure(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        summary=lambda order: F.sum(value),
        inherited=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_START, -1)
        ),
        combined=lambda local, carry_over: local + coalesce(carry_over, lit(0)),
    )


def row_number() -> Measure:
    """Return the 1-based row number within each key."""
    return cumulative_sum(lit(1))


def partition_sum(value: Column) -> Measure:
    """Return the sum over all rows of the key."""
    return Measure(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summary=lambda order: F.sum(value),
        inherited=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_START, _END)
        ),
        combined=lambda local, carry_over: coalesce(carry_over, local),
    )


def max_preceding(value: Column) -> Measure:
    """Return the maximum over the key's preceding rows, or null if none has a value."""
    return Measure(
        within=lambda window: F.max(value).over(window.rowsBetween(_START, -1)),
        summary=lambda order: F.max(value),
        inherited=lambda summary, window: F.max(summary).over(
            window.rowsBetween(_START, -1)
        ),
        combined=greatest,
    )


def previous_row(*columns: str) -> Measure:
    """Return the previous row's ``columns`` as a struct, or null for the key's first row."""
    row = struct(*columns)
    return Measure(
        within=lambda window: lag(row).over(window),
        summary=lambda order: max_by(row, order),
        inherited=lambda summary, window: lag(summary).over(window),
        combined=coalesce,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_rows: int | None = None,
    /,
    narrow_df: DataFrame | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order`` ascending.

    ``order`` should be unique within a key, since tied rows share a chunk. The input is read
    several times, so it should be a table scan, cached or materialized. ``num_rows`` is computed
    if omitted and may be approximate. To read a wide input only once, pass ``narrow_df``: the same
    rows with only the columns used by the keys, order and measures.
    """
    narrow_df = df if narrow_df is None else narrow_df
    num_rows = row_count(narrow_df) if num_rows is None else num_rows
    if num_rows <= get_single_task_threshold(df.sparkSession):
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {name: measure.within(key_window) for name, measure in measures.items()}
        )

    # Both broadcasts below have at most two rows per sampled row.
    limit = get_sample_limit(df.sparkSession)
    sample = sample_keys(narrow_df, num_rows, limit, keys, order)
    boundaries = broadcast(
        sample.groupBy("_key").agg(sort_array(collect_list("_identity")).alias("_cuts"))
    )
    keyed = df.withColumn("_key", struct(*keys))

    summaries = (
        _assign_chunks(
            narrow_df.withColumn("_key", struct(*keys)).join(boundaries, "_key"),
            order,
            limit,
        )
        .groupBy("_key", "_chunk")
        .agg(
            *(
                measure.summary(struct(*order)).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    summary_window = Window.partitionBy("_key").orderBy("_chunk")
    carry_over_struct = struct(
        *(
            measure.inherited(col(name), summary_window).alias(name)
            for name, measure in measures.items()
        )
    )
    carry_overs = broadcast(
        summaries.select("_key", "_chunk", carry_over_struct.alias("_inherited"))
    )

    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    chunked = _assign_chunks(keyed.join(boundaries, "_key", "left"), order, limit).join(
        carry_overs, ["_key", "_chunk"], "left"
    )
    measure_columns = {
        name: measure.combined(measure.within(chunk_window), col("_inherited")[name])
        for name, measure in measures.items()
    }
    return chunked.withColumns(measure_columns).drop("_key", "_chunk", "_inherited")


def _assign_chunks(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Replace ``_cuts`` with ``_chunk``, the number of boundaries at or before the row.

    The binary search is unrolled because a higher-order function would break whole-stage codegen,
    and the whole array would then be copied into every row.
    """
    sort_key = "struct(" + ", ".join(f"`{column}`" for column in order) + ")"
    df = df.withColumn("_chunk", lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        df = df.withColumn(
            "_chunk",
            expr(
                f"_chunk + IF(get(_cuts, _chunk + {step - 1}) <= {sort_key}, {step}, 0)"
            ),
        )
    # Each step references the previous one twice, so inlining would double the expression size per step.
    return with_optimizer_barrier(df.drop("_cuts"), "_chunk")
