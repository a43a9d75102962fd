"""Five-stage pipeline that turns raw documents into packed training sequences.

spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallybook.llm import stages
from tallybook.settings import create_session_builder
from tallybook.sources.tables import write_rows
from tallybook.sources.workspace import materialize

STAGES = [
    ("quality", stages.keep_good_documents),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_overlaps),
    ("personal_data", stages.redact_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the packed sequence layout.

    Each stage's output is written as Parquet and read back by the next, so losing an executor never
    recomputes an earlier stage. If ``output_dir`` is set, each table is saved there under its stage name,
    and ``personal_data`` contains the training text. Otherwise the tables last until the application ends.
    """
    docs = stages.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        docs = (
            write_rows(result, f"{output_dir}/{name}.parquet")
            if output_dir
            else materialize(result)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="where to write one table per stage")
    arguments = parser.parse_args()
    run(
        create_session_builder("corpus").getOrCreate(),
        arguments.data_dir,
        arguments.output_dir,
    )
