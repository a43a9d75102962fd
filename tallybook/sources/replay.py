"""Replay a stored table as ordered batches.

The file stream source processes files in arrival order, regardless of row order. A stored table
must therefore be consumed in a single batch or be range-partitioned into segments first.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, size

from tallybook.schemas import Table
from tallybook.sources.files import HadoopFileSystem
from tallybook.sources.tables import read_rows


def replay_in_order(
    spark: SparkSession,
    table: Table,
    source: str,
    order_by: str,
    num_batches: int,
    replay_dir: str,
) -> Iterator[str]:
    """Replay a table in roughly equal segments by ascending ``order_by``, yielding the landing glob after each.

    The caller must consume the landed files before advancing. Rows that tie stay in the same segment.
    Rerunning with the same ``replay_dir`` resumes from the last landed segment, and then replays
    any files added to the source table since the previous run.
    """
    fs = HadoopFileSystem(spark, replay_dir)
    manifests = fs.matches(f"{replay_dir}/waiting/*/_sources.json")
    known_files = {path for manifest in manifests for path in fs.read_json(manifest)}
    new_files = sorted(set(read_rows(spark, table, source).inputFiles()) - known_files)
    if new_files:
        staging_dir = f"{replay_dir}/drafts/{uuid4().hex}"
        df = read_rows(spark, table, *map(unquote, new_files))
        _with_segment(df, order_by, num_batches).write.partitionBy("segment").parquet(
            staging_dir
        )
        fs.write_json(f"{staging_dir}/_sources.json", new_files)
        fs.rename(staging_dir, f"{replay_dir}/waiting/{len(manifests):06d}")

    landing_dir = f"{replay_dir}/landed"
    segments = fs.matches(f"{replay_dir}/waiting/*/segment=*")
    if fs.exists(landing_dir) or not segments:
        yield f"{landing_dir}/*"
    for segment in segments:
        fs.rename(segment, f"{landing_dir}/{uuid4().hex}")
        yield f"{landing_dir}/*"


def _with_segment(df: DataFrame, order_by: str, num_batches: int) -> DataFrame:
    sort_key = col(order_by).cast("double")
    probabilities = [segment / num_batches for segment in range(1, num_batches)]
    boundaries = df.select(sort_key.alias("place")).approxQuantile(
        "place", probabilities, 0.001
    )
    segment_id = size(
        F.filter(
            lit(boundaries).cast("array<double>"), lambda boundary: sort_key > boundary
        )
    )
    return df.withColumn("segment", lpad(segment_id.cast("string"), 6, "0"))
