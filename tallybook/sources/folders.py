"""Locate and read ledger tables by name in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.schemas import Table
from tallybook.sources.files import HadoopFileSystem
from tallybook.sources.store import TableStore
from tallybook.sources.tables import read_rows


def get_table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return TableStore(spark, data_dir).has(table) or HadoopFileSystem(
        spark, data_dir
    ).exists(get_table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the committed table if ``data_dir`` is another job's table store, falling back to plain Parquet."""
    store = TableStore(spark, data_dir)
    return (
        store.read(table)
        if store.has(table)
        else read_rows(spark, table, get_table_path(data_dir, table))
    )
