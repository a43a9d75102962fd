"""Batch and streaming I/O for Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallybook.schemas import Table
from tallybook.sources.files import HadoopFileSystem


def read_rows(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet files with the table's schema, or return an empty DataFrame if no paths are given."""
    if not paths:
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS `{column}`"
            for column, data_type in table.types.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")
    return spark.read.schema(table.ddl).parquet(*paths).select(*table.columns)


def to_literal_glob(path: str) -> str:
    """Return a glob that matches only ``path``, or nothing if the path no longer exists."""
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def read_row_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, directory or glob as a stream, including files that arrive later."""
    if HadoopFileSystem(spark, path).is_file(path):
        # The file stream source only accepts a single file when it is given as a glob.
        path = to_literal_glob(path)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(table.ddl)
        .options(**options)
        .parquet(path)
        .select(*table.columns)
    )


def write_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
