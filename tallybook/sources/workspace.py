"""Caching and materialization of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallybook.settings import is_local_mode, session_defaults
from tallybook.sources.files import HadoopFileSystem

_CACHE_SETTINGS = {
    # Let AQE coalesce shuffle partitions; otherwise a small batch writes one file per partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Transaction IDs are incompressible, and compression makes populating the cache several times slower.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_CACHED_COUNTS: dict[DataFrame, int] = {}


def get_workspace_dir(spark: SparkSession) -> str:
    """The library's folder under ``spark.checkpoint.dir``.

    Only a single-process session may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallybook-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tallybook"


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared workspace directory."""
    return f"{get_workspace_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to temporary Parquet files that are deleted when the application exits.

    This truncates lineage, and lets later actions count from Parquet footers and use column pruning.
    """
    spark = rows.sparkSession
    root = get_workspace_dir(spark)
    temp_dir = HadoopFileSystem(spark, root).make_scratch_folder(root)
    rows.write.mode("append").parquet(temp_dir)
    return spark.read.schema(rows.schema).parquet(temp_dir)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist a DataFrame and unpersist it on exit. Lost cache blocks are recomputed from lineage."""
    with session_defaults(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        _CACHED_COUNTS.pop(rows, None)
        rows.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and its row count for the duration of the context."""
    with persisted(rows):
        _CACHED_COUNTS[rows] = rows.count()
        yield rows


def row_count(rows: DataFrame) -> int:
    """Return the row count, reusing the count from :func:`cached` when available to avoid a Spark job."""
    return _CACHED_COUNTS[rows] if rows in _CACHED_COUNTS else rows.count()
