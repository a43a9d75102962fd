"""Spark configuration helpers and a session builder with recommended defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

SINGLE_TASK_ROWS = "spark.tallybook.singleTaskRows"
BROADCAST_BYTES = "spark.tallybook.broadcastBytes"
JDBC_URL = "spark.tallybook.jdbc.url"

_SETTINGS_LOCK = RLock()


def default_if_blank(value: str | None, default: str | None) -> str | None:
    """Return ``value``, or ``default`` if it is None or blank."""
    return value if value and value.strip() else default


def get_single_task_threshold(spark: SparkSession) -> int:
    """Return the maximum row count to process in a single task, regardless of key skew."""
    return int(spark.conf.get(SINGLE_TASK_ROWS, "25000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which one side of a join is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys. Intended for short calls that copy the session config."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def create_session_builder(app_name: str = "tallybook") -> SparkSession.Builder:
    """Return a session builder with recommended settings, none of which is required for correctness.

    Configure the master, memory and shuffle partitions through ``spark-submit``.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        # Spark's default Parquet timestamp type has no statistics for data skipping.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # Consumers build the same plan for every micro-batch. Cache the generated code, and avoid
        # sending each expression's Python call site to the JVM.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
