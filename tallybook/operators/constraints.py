"""Validate the ledger table constraints that a database enforces but Parquet does not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    zeroifnull,
)

from tallybook.schemas import (
    JOURNAL,
    MAX_ACCOUNT_ID_LENGTH,
    MAX_TX_ID_LENGTH,
    PROCESSED,
    PROJECTION,
    RUNNING_STATE,
    Table,
)

UNIQUE_COLUMNS = {
    JOURNAL: ("id", "tx_id"),
    RUNNING_STATE: ("account_id",),
    PROCESSED: ("tx_id",),
    PROJECTION: ("account_id",),
}

_ID_LENGTHS = {
    "account_id": MAX_ACCOUNT_ID_LENGTH,
    "tx_id": MAX_TX_ID_LENGTH,
    "last_tx_id": MAX_TX_ID_LENGTH,
}
_NULLABLE = ("last_tx_id",)


def violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the rows that violate each constraint, returning one row per column and ``rule``.

    The rules are ``not_null``, ``length`` (from 1 to the id's maximum length) and ``unique``.
    """
    checks = [
        (column, "not_null", col(column).isNull())
        for column in table.columns
        if column not in _NULLABLE
    ]
    checks += [
        (column, "length", ~length(column).between(1, max_length))
        for column, max_length in _ID_LENGTHS.items()
        if column in table.types
    ]
    counts = (
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            count_if(is_violation).alias("violations"),
        )
        for column, rule, is_violation in checks
    )
    results = df.agg(array(*counts).alias("counts")).select(inline("counts"))
    for column in UNIQUE_COLUMNS[table]:
        duplicates = (
            df.filter(col(column).isNotNull())
            .groupBy(column)
            .count()
            .filter("count > 1")
        )
        results = results.union(
            duplicates.agg(lit(column), lit("unique"), zeroifnull(F.sum("count")))
        )
    return results.select(lit(table.name).alias("table_name"), "*")
