"""Synthetic text generators and helpers for the corpus tests."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def mutate_words(
    rng: random.Random, words: list[str], indices: Iterable[int]
) -> list[str]:
    mutated = list(words)
    for index in indices:
        mutated[index] = generate_random_words(rng, 1)[0] + "x"
    return mutated


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def sort_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def brute_force_components(ids: list[int], has_edge) -> list[tuple[int, int, int]]:
    """Return each id with its connected component and degree. ``has_edge(i, j)`` tests adjacency by row index."""
    indices = range(len(ids))
    neighbours = [[j for j in indices if j != i and has_edge(i, j)] for i in indices]
    labels = list(ids)
    while (
        new_labels := [
            min(labels[j] for j in [i, *adjacent])
            for i, adjacent in enumerate(neighbours)
        ]
    ) != labels:
        labels = new_labels
    return sorted(zip(ids, labels, map(len, neighbours)))
