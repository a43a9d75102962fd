"""Test the pipeline stages individually and end to end on a synthetic corpus with injected data quality issues."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tallybook.llm import jobs, jobs_sql, stages
from tests.llm.corpus import DOCUMENT_SCHEMA, sort_by_id, generate_random_words

CLEAN_DOC_IDS = range(60)
JUNK_DOC_IDS = range(60, 90)
COPY, NEAR_COPY, LEAK, PRIVATE, BLANK = range(90, 95)
CONFLICTING_COLUMNS = "doc key selected n_items masked_text n_tokens cluster id item label stays _key _salt".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(14)
    words = generate_random_words(rng, 400)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    *texts, passage, leak_prefix, pii_prefix = (
        " ".join(rng.choices(words, k=120)) for _ in range(93)
    )
    texts = [
        text.upper().replace(" ", "!! ") if doc_id in JUNK_DOC_IDS else text
        for doc_id, text in enumerate(texts)
    ]
    texts += [
        texts[1],
        f"{texts[2]} and more",
        f"{leak_prefix} {passage[:150]}",
        f"{pii_prefix} jo@example.com",
        None,
    ]
    rows = [
        (doc_id, text, "en", f"s{doc_id % 7}", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": (rows, DOCUMENT_SCHEMA),
        "labels": (
            [(doc_id, int(doc_id in CLEAN_DOC_IDS)) for doc_id in range(0, 90, 2)],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, passage)], "item_id long, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{corpus_dir}/{name}.parquet")
    return corpus_dir


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, corpus, out):
    packed = corpus_pipeline.run(spark, corpus, out)
    remaining_ids = {
        *CLEAN_DOC_IDS,
        *JUNK_DOC_IDS,
        COPY,
        NEAR_COPY,
        LEAK,
        PRIVATE,
        BLANK,
    }
    for (name, _), dropped in zip(
        corpus_pipeline.STAGES,
        [{*JUNK_DOC_IDS, BLANK}, {COPY, NEAR_COPY}, {LEAK}, set()],
    ):
        docs = spark.read.parquet(f"{out}/{name}.parquet")
        remaining_ids -= dropped
        assert docs.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
        assert [row.doc_id for row in sort_by_id(docs)] == sorted(remaining_ids)
    (changed,) = docs.exceptAll(
        spark.read.parquet(f"{corpus}/documents.parquet")
    ).collect()
    assert (
        changed.doc_id == PRIVATE
        and changed.text.endswith(" [EMAIL]")
        and changed.n_chars == len(changed.text)
    )
    assert {row.doc_id for row in packed.collect()} == remaining_ids


def test_quality_stage_filters_new_documents_using_corpus_labels(spark, corpus):
    unlabelled = spark.read.parquet(f"{corpus}/documents.parquet").filter(
        col("doc_id") < COPY
    )
    filtered = stages.keep_good_documents(
        spark, unlabelled.withColumn("doc_id", col("doc_id") + 1000), corpus
    )
    assert [row.doc_id - 1000 for row in sort_by_id(filtered)] == list(CLEAN_DOC_IDS)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("personal_data", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(spark, corpus, name, expected):
    stage = dict(corpus_pipeline.STAGES)[name]
    clean_text, other_text = (
        row.text
        for row in sort_by_id(spark.read.parquet(f"{corpus}/documents.parquet"))[:2]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (4, f"{other_text} " * 2000),
        (None, clean_text),
    ]
    if name == "quality":
        rows.append((JUNK_DOC_IDS[0], clean_text.upper().replace(" ", "!! ")))
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs = docs.withColumns({column: lit("mine") for column in CONFLICTING_COLUMNS})
    result = stage(spark, docs, corpus)
    if name == "packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert [row.doc_id for row in sort_by_id(result)] == expected
    assert stage(spark, docs.limit(0), corpus).collect() == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_documents, jobs_sql.NEAR_DUPLICATE_DOCUMENTS),
        (jobs.near_duplicate_embeddings, jobs_sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["documents", "embeddings"],
)
def test_near_duplicate_jobs_match_reference_sql_on_sample_corpus(
    spark, sample_ledger, job, statement
):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_ledger}/{table}.parquet").create_view(table)
        assert sort_by_id(job(spark, sample_ledger)) == sorted(
            conn.sql(statement).fetchall()
        )


@pytest.mark.parametrize("name", ["quality", "personal_data"])
def test_row_wise_stages_use_one_arrow_eval_and_no_shuffle(spark, corpus, name):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{corpus}/documents.parquet"), corpus
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
