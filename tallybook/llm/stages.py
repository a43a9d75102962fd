"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the Spark session, the documents from the previous stage and the directory of auxiliary
tables. All stages except :func:`pack_sequences` preserve the input columns, including any extra ones.
Empty input produces empty output.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tallybook.llm.batches import map_text_batches
from tallybook.llm.decontamination import drop_contaminated
from tallybook.llm.jaccard import cluster_by_jaccard, deduplicate_by_cluster
from tallybook.llm.packing import pack_documents
from tallybook.llm.personal_data import mask_personal_data
from tallybook.llm.quality import fit_grade_model, grade_documents
from tallybook.llm.token_counts import (
    TRIE_BYTES,
    Vocabulary,
    build_vocabulary,
    read_pieces,
    token_totals,
)
from tallybook.llm.words import shingle_hashes

_TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file, defaulting to the model in ``$TOKENIZER_DIR``."""
    return build_vocabulary(
        read_pieces(
            tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
        )
    )


def fit_and_grade_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str, min_grade: float = 1
) -> DataFrame:
    """Fit a quality model on the labelled documents in ``data_dir`` and use it to grade ``docs``."""
    training_docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return grade_documents(
        docs, fit_grade_model(training_docs, labels, grade_column="quality"), min_grade
    )


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str, min_grade: float = 1
) -> DataFrame:
    """Drop documents whose grade is likely below ``min_grade``. Documents without text get the lowest grade.

    Each row is graded independently, using only its text. If ``data_dir`` has no ratings, all rows are kept.
    """
    nested_docs = docs.select(struct("*").alias("doc"), "text")
    return (
        fit_and_grade_documents(spark, nested_docs, data_dir, min_grade)
        .filter("selected")
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with a null id or no words are not clustered."""
    return deduplicate_by_cluster(docs, cluster_by_jaccard(docs, count_links=False))


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark, based only on their text. Rows without text are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. All rows are kept; null and PII-free texts are unchanged."""
    masked_docs = mask_personal_data(docs.select(struct("*").alias("doc"), "text"))
    redacted = col("doc").withField("text", coalesce("masked_text", "text"))
    redacted = redacted.withField(
        "n_chars", coalesce(length("masked_text"), "doc.n_chars")
    )
    return masked_docs.select(redacted.alias("doc")).select("doc.*")


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count tokens per document and return the bin assignments from :func:`pack_documents`.

    Duplicate clusters are keyed by minimum shingle hash (MinHash). Exact duplicates always share a key,
    and near duplicates do so with probability equal to their Jaccard similarity. Null and empty texts
    produce a row with a null bin.
    """
    vocabulary = default_vocabulary(tokenizer_file)

    def count_tokens_and_minhash(texts: pa.Array) -> tuple:
        clusters = [
            hashes.view(np.int64).min() if len(hashes) else None
            for hashes in shingle_hashes(texts, 5)
        ]
        return token_totals(texts, vocabulary).n_tokens, clusters

    schema = "n_tokens long, cluster long"
    return pack_documents(
        map_text_batches(docs, "text", count_tokens_and_minhash, schema, TRIE_BYTES),
        capacity,
    )
