"""Optimizer barrier that prevents Catalyst from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Wrap ``columns`` in a pass-through generator, moving them to the end of the schema.

    When pushing down a filter or tracing a join key to its source, Spark inlines a column's full
    expression at every reference. It cannot inline through a generator.
    """
    other_cols = (column for column in df.columns if column not in columns)
    return df.selectExpr(
        *(f"`{column}`" for column in other_cols),
        f"inline(array(struct({', '.join(columns)})))",
    )
