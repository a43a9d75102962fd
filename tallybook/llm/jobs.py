"""Jobs that run the corpus operators on a data directory, where each table is stored as ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, crc32, length

from tallybook.llm import personal_data, secret_scan
from tallybook.llm.decontamination import flag_contamination
from tallybook.llm.embeddings import cluster_by_cosine
from tallybook.llm.jaccard import cluster_by_jaccard
from tallybook.llm.main_text import extract_main_text, fit_block_classifier
from tallybook.llm.spans import span_summary_columns
from tallybook.llm.stages import (
    default_vocabulary,
    fit_and_grade_documents,
    pack_sequences,
    read_table,
)
from tallybook.llm.token_counts import count_tokens
from tallybook.llm.toxicity import fit_toxicity_model, score_toxicity


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's expected quality grade and flag whether it is selected for training."""
    docs = fit_and_grade_documents(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    return docs.select("doc_id", "expected_grade", "tail_probability", "selected")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, with no repeated source or duplicate text within a sequence."""
    return pack_sequences(spark, read_table(spark, data_dir, "documents"), data_dir)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data (PII) in every document."""
    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return findings.select(
        "doc_id", *span_summary_columns("spans", personal_data.BASE_KINDS)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with a cosine similarity of at least 0.93, and mark one per cluster as kept."""
    return cluster_by_cosine(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_block_classifier(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document, learning their formats from rule-based matches."""
    docs = read_table(spark, data_dir, "documents")
    result = secret_scan.find_secrets(
        docs, secret_scan.learn_formats(secret_scan.credentials_by_rule(docs), docs)
    )
    top_score = array_max(col("spans")["score"])
    return result.select(
        "doc_id",
        *span_summary_columns("spans", secret_scan.BASE_KINDS),
        top_score.alias("top_score"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the tokens in every document using a SentencePiece vocabulary."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), default_vocabulary(tokenizer_file)
    )
    return counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_likelihood")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark text in every document, including near matches with a few words changed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )
