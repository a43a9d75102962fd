"""First, latest and top-N rows per key. Rows are reduced map-side, so a hot key shuffles little data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, row_number, struct

Order = Sequence[str | Column]


def descending_key(column: str | Column) -> Column:
    """Return a sort key that reverses an integer column's order. Unlike negation, this cannot overflow."""
    return bitwise_not(column)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order``, with aggregates over all its rows. Other columns break ties."""
    return _select_row_per_key(F.min, df, keys, order, aggregates)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order``, with aggregates over all its rows. Other columns break ties."""
    return _select_row_per_key(F.max, df, keys, order, aggregates)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order``, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle when ``n`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    order_names = [term for term in order if isinstance(term, str)]
    sort_fields = [
        term if isinstance(term, str) else term.alias(f"_order_{i}")
        for i, term in enumerate(order)
    ]
    candidate = struct(
        *sort_fields, *(column for column in value_columns if column not in order_names)
    )
    selected = df.groupBy(*keys).agg(
        agg_func(candidate).alias("_picked"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return selected.select(
        *keys, *(f"_picked.{column}" for column in value_columns), *aggregates
    )
