"""Join findings for a subset of documents back to the full corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tallybook.operators.skew import skew_aware_join


def join_findings(
    docs: DataFrame, join_key: Column, findings: DataFrame, id_column: str
) -> DataFrame:
    """Left join documents to ``findings`` on ``join_key``, nesting each document in a ``doc`` struct.

    The struct prevents column name collisions. A small ``findings`` table is broadcast to avoid
    shuffling text; otherwise hot keys are salted by document id.
    """
    keyed_docs = docs.select(
        struct("*").alias("doc"), join_key.alias("key"), col(id_column).alias("spread")
    )
    return skew_aware_join(keyed_docs, findings, ["key"], ["spread"]).drop(
        "key", "spread"
    )
