"""Gradient checks and held-out evaluation for the quality and toxicity models. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallybook.llm import jobs
from tallybook.llm.fitting import count_matrix, labelled_sample
from tallybook.llm.quality import fit_grade_model, grade_documents, ordinal_loss
from tallybook.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    logistic_loss,
    score_toxicity,
)
from tests.llm.corpus import documents, sort_by_id, generate_random_words


def numeric_gradient(loss_fn, params):
    return np.array(
        [
            (loss_fn(params + step) - loss_fn(params - step)) / 2e-6
            for step in 1e-6 * np.eye(len(params))
        ]
    )


@pytest.fixture(scope="module")
def rated(spark):
    """Return texts, their grades (1-5, higher means less uppercase noise) and a model trained on the first 400."""
    rng = random.Random(1)
    words = generate_random_words(rng, 300)
    grades = [rng.randint(1, 5) for _ in range(600)]
    texts = [
        " ".join(
            word.upper() + "!!" if rng.random() > grade / 5 else word
            for word in rng.choices(words, k=200)
        )
        for grade in grades
    ]
    ratings = spark.createDataFrame(
        list(enumerate(grades[:400])), "doc_id long, grade int"
    )
    return texts, grades, fit_grade_model(documents(spark, texts), ratings)


def test_ordinal_loss_gradient_matches_numeric_gradient():
    rng = np.random.default_rng(0)
    levels = rng.integers(0, 4, 12)
    params = rng.normal(size=15)
    expected = numeric_gradient(
        lambda x: ordinal_loss(x[:12], levels, x[12:])[0], params
    )
    assert np.concatenate(
        ordinal_loss(params[:12], levels, params[12:])[1:]
    ) == pytest.approx(expected, abs=1e-6)


def test_grade_model_predicts_five_grades_on_held_out_texts(spark, rated):
    texts, grades, model = rated
    assert (
        list(model.grades) == [1, 2, 3, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )
    held_out = sort_by_id(grade_documents(documents(spark, texts[400:]), model, 4))
    assert (
        np.mean(
            [
                abs(row.expected_grade - grade)
                for row, grade in zip(held_out, grades[400:])
            ]
        )
        < 0.25
    )
    assert (
        np.mean(
            [row.selected == (grade >= 4) for row, grade in zip(held_out, grades[400:])]
        )
        > 0.95
    )


def test_tail_probabilities_decrease_with_grade_and_sum_to_expected_grade(spark, rated):
    texts, _, model = rated
    by_grade = [
        grade_documents(documents(spark, texts[-1:]), model, grade).first()
        for grade in range(1, 7)
    ]
    tail_probs = [row.tail_probability for row in by_grade]
    assert tail_probs == sorted(tail_probs, reverse=True) and (
        tail_probs[0],
        tail_probs[-1],
    ) == (1, 0)
    assert sum(tail_probs) == pytest.approx(by_grade[0].expected_grade)


def test_grading_handles_edge_cases(spark, rated):
    texts, grades, model = rated
    good = texts[grades.index(5)]
    bad = texts[grades.index(1)]
    rows = [
        (1, None),
        (2, " \n"),
        (3, good),
        (3, good),
        (4, good + f" {bad}" * 2000),
        (None, good),
    ]
    docs = spark.createDataFrame(
        [(*row, "mine") for row in rows], "doc_id long, text string, selected string"
    )
    result = sort_by_id(grade_documents(docs, model, 4))
    assert [row.selected for row in result] == [False, False, True, True, False, True]
    assert result[0].expected_grade == result[1].expected_grade == 1
    assert grade_documents(docs.limit(0), model, 4).collect() == []


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, 1, True)),
        ([(None, 3), (0, None)], (None, 1, True)),
        ([(0, 2), (0, 2)], (2, 0, False)),
    ],
)
def test_grading_with_fewer_than_two_distinct_training_grades(spark, ratings, expected):
    docs = documents(spark, ["some text"])
    model = fit_grade_model(
        docs, spark.createDataFrame(ratings, "doc_id long, grade int")
    )
    assert grade_documents(docs, model, 3).first()[2:] == expected


def test_training_sample_respects_row_and_size_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [f"{doc_id:010}" for doc_id in range(50)])
    labels = spark.range(50).selectExpr("id AS doc_id", "id AS label")

    def sample_labels(df, max_rows, max_size):
        texts, sampled_labels = labelled_sample(
            df, labels, "label", "doc_id", "text", max_rows, max_size
        )
        assert [int(text) for text in texts.to_pylist()] == list(sampled_labels)
        return list(sampled_labels)

    assert len(row_limited := sample_labels(docs, 20, 1000)) == 20
    assert sample_labels(docs.union(docs).repartition(3), 20, 75) == row_limited[:7]


def test_quality_accuracy_on_held_out_sample_corpus(spark, large_ledger):
    docs, labels = (
        spark.read.parquet(f"{large_ledger}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_grade_model(
        docs, labels.filter("doc_id % 3 != 0"), grade_column="quality"
    )
    predictions = grade_documents(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), model, 1
    )
    assert (
        predictions.selectExpr("avg(int(int(selected) = quality))").first()[0] > 0.995
    )


def test_factorization_machine_loss_and_gradient_match_reference():
    rng = np.random.default_rng(0)
    dense = rng.integers(0, 3, (9, 5))
    toxic = rng.random(9) < 0.5
    params = rng.normal(size=16)
    features = count_matrix(*np.nonzero(dense), 9)._replace(values=dense[dense > 0])

    def evaluate(x):
        return logistic_loss(
            ToxicityModel(np.arange(5), x[0], x[1:6], x[6:].reshape(5, 2)),
            features,
            toxic,
        )

    loss, *gradient = evaluate(params)
    interactions = np.triu(params[6:].reshape(5, 2) @ params[6:].reshape(5, 2).T, 1)
    log_odds = np.array(
        [params[0] + row @ params[1:6] + row @ interactions @ row for row in dense]
    )
    assert loss == pytest.approx((np.logaddexp(0, log_odds) - toxic * log_odds).sum())
    expected = numeric_gradient(lambda x: evaluate(x)[0], params)
    assert np.concatenate([np.ravel(part) for part in gradient]) == pytest.approx(
        expected, abs=1e-6
    )


def test_toxicity_model_learns_word_interactions_that_linear_model_cannot(spark):
    # XOR labels: "vermin" is toxic with "people" but not with "gardens", and the reverse holds for "weeds".
    rng = random.Random(2)
    filler = generate_random_words(rng, 100)
    cases = [
        (rng.choice(["vermin", "weeds"]), rng.choice(["people", "gardens"]))
        for _ in range(900)
    ]
    toxic = [case in (("vermin", "people"), ("weeds", "gardens")) for case in cases]
    docs = documents(
        spark, [" ".join([*case, *rng.sample(filler, 4)]) for case in cases]
    )
    labels = spark.createDataFrame(
        list(enumerate(toxic[:700])), "doc_id long, toxic boolean"
    )

    def compute_accuracy(rank):
        scored = sort_by_id(
            score_toxicity(docs, fit_toxicity_model(docs, labels, rank=rank))
        )
        return np.mean(
            [
                (row.score >= 0.5) == label
                for row, label in zip(scored[700:], toxic[700:])
            ]
        )

    assert compute_accuracy(rank=4) > 0.98 and compute_accuracy(rank=0) < 0.65


def test_toxicity_scoring_handles_edge_cases(spark):
    rng = random.Random(3)
    filler = generate_random_words(rng, 50)
    train = documents(
        spark,
        [
            " ".join(rng.sample(filler, 8)) + " Nitwit!" * (n % 4 == 0)
            for n in range(200)
        ],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [(None, 1), (1, None), (0, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity_model(train, labels)
    long_text = " ".join(rng.choices(filler, k=300_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " nitwits"),
        (None, "NITWIT"),
        (None, "NITWIT"),
    ]
    docs = spark.createDataFrame(
        [(*row, "mine") for row in rows], "doc_id long, text string, score string"
    )
    assert [row.score >= 0.7 for row in sort_by_id(score_toxicity(docs, model))] == [
        False
    ] * 3 + [True] * 3
    assert score_toxicity(docs.limit(0), model).collect() == []
    assert {
        row.score
        for row in score_toxicity(
            docs, fit_toxicity_model(docs.limit(0), labels)
        ).collect()
    } == {0.5}


def test_toxicity_precision_and_recall_on_held_out_sample_corpus(spark, large_ledger):
    labels = spark.read.parquet(f"{large_ledger}/labels.parquet")
    scored = (
        jobs.toxicity_scores(spark, large_ledger)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    true_positives, flagged, toxic = scored.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / flagged > 0.95 and true_positives / toxic > 0.8
