"""Grade document quality using ordinal regression on hashed text features.

Implements the cumulative-link model from McCullagh, "Regression Models for Ordinal Data" (1980). All
grades share one weight vector for scoring text and are separated by increasing thresholds:

    P(grade > grades[k]) = sigmoid(score - threshold[k])

This keeps the cumulative probabilities monotonic and lets rare grades share statistical strength
with common ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallybook.llm.batches import slice_by_bytes, map_text_batches
from tallybook.llm.fitting import (
    SparseRows,
    count_matrix,
    labelled_sample,
    minimize,
    sigmoid,
)
from tallybook.llm.words import LETTER_OR_DIGIT, Words, mix64, split_words, word_hashes

_MAX_ITERATIONS = 80
_LONG_WORD = 12


def _byte_shape(byte: int) -> int:
    character = bytes([byte])
    if character.islower() or byte >= 0x80:
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint64)


class GradeModel(NamedTuple):
    """Fitted ordinal model: training grades in ascending order, their thresholds, and one weight per hash bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    grade_column: str = "grade",
    id_column: str = "doc_id",
    text_column: str = "text",
    num_buckets: int = 1 << 17,
    l2_penalty: float = 0.05,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
) -> GradeModel:
    """Fit an ordinal regression model to numeric ratings, using only their order.

    The training sample is capped at ``max_examples`` rated documents and ``max_bytes`` of text, so
    memory use is bounded regardless of corpus size. ``l2_penalty`` sets the regularization strength
    relative to the sample's total log-likelihood. Ratings with a null id or grade are ignored.
    """
    texts, labels = labelled_sample(
        docs, ratings, grade_column, id_column, text_column, max_examples, max_bytes
    )
    grades, levels, counts = np.unique(labels, return_inverse=True, return_counts=True)
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(0), np.zeros(num_buckets))
    feature_batches = [
        _extract_features(batch, num_buckets) for batch in slice_by_bytes(texts)
    ]
    batch_ends = np.cumsum([len(batch.sizes) for batch in feature_batches])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_buckets]
        spacing = params[num_buckets:]
        scores = np.concatenate([batch.times(weights) for batch in feature_batches])
        loss, grad_scores, grad_spacing = ordinal_loss(scores, levels, spacing)
        grad_weights = l2_penalty * weights
        for batch, grad_batch in zip(
            feature_batches, np.split(grad_scores, batch_ends)
        ):
            grad_weights += batch.transposed_times(grad_batch, num_buckets)
        return loss + l2_penalty / 2 * (weights @ weights), np.concatenate(
            [grad_weights, grad_spacing]
        )

    cumulative_probs = np.cumsum(counts)[:-1] / len(labels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [
            np.zeros(num_buckets),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    fitted_params = minimize(objective, initial_params, _MAX_ITERATIONS)
    return GradeModel(
        grades, _thresholds(fitted_params[num_buckets:]), fitted_params[:num_buckets]
    )


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    min_grade: float,
    *,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``selected`` columns.

    ``tail_probability`` is P(grade >= ``min_grade``), and a row is selected when it is at least
    ``min_probability``. Texts are never truncated, and identical texts get identical results. Null or
    blank texts get the lowest grade with probability 1. A model trained without ratings returns a null
    expected grade and selects every row. Existing columns with these three names are replaced; all
    other columns are preserved.
    """

    def grade_batch(texts: pa.Array) -> tuple:
        if not len(model.grades):
            return [None] * len(texts), np.ones(len(texts)), np.ones(len(texts), bool)
        features = _extract_features(texts, len(model.weights))
        scores = np.where(features.sizes > 0, features.times(model.weights), -np.inf)
        prob_above = sigmoid(scores[:, None] - model.thresholds)
        prob_at_least = np.column_stack(
            [np.ones(len(texts)), prob_above, np.zeros(len(texts))]
        )
        tail_prob = prob_at_least[:, np.searchsorted(model.grades, min_grade)]
        return (
            model.grades[0] + (prob_above * np.diff(model.grades)).sum(axis=1),
            tail_prob,
            tail_prob >= min_probability,
        )

    schema = "expected_grade double, tail_probability double, selected boolean"
    return map_text_batches(docs, text_column, grade_batch, schema)


def ordinal_loss(
    scores: np.ndarray, levels: np.ndarray, spacing: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of zero-based ``levels`` and its gradients w.r.t. ``scores`` and ``spacing``."""
    bounds = np.concatenate([[-np.inf], _thresholds(spacing), [np.inf]])
    lower = bounds[levels] - scores
    upper = bounds[levels + 1] - scores
    gap_factor = -np.expm1(lower - upper)
    loss = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
    grad_gap = (1 - gap_factor) / gap_factor
    grad_lower = sigmoid(lower) + grad_gap
    grad_upper = -sigmoid(-upper) - grad_gap
    grad_bounds = np.bincount(levels, grad_lower, len(bounds)) + np.bincount(
        levels + 1, grad_upper, len(bounds)
    )
    grad_increments = np.cumsum(grad_bounds[-2:0:-1])[::-1]
    return (
        loss.sum(),
        -grad_lower - grad_upper,
        grad_increments * np.concatenate([[1], np.exp(spacing[1:])]),
    )


def _thresholds(spacing: np.ndarray) -> np.ndarray:
    """Compute thresholds from the first threshold and the log gaps, which guarantees ascending order."""
    return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))


def _extract_features(texts: pa.Array, num_buckets: int) -> SparseRows:
    """Return the square root of the relative frequency of each hashed word and word shape per text."""
    words = split_words(pc.utf8_lower(texts), LETTER_OR_DIGIT)
    raw_words = split_words(texts)
    hashes = np.concatenate([word_hashes(words), _shape_hashes(raw_words)])
    counts = count_matrix(
        np.concatenate([words.rows, raw_words.rows]), hashes % num_buckets, len(texts)
    )
    totals = np.repeat(counts.row_sums(counts.values), counts.sizes)
    return counts._replace(values=np.sqrt(counts.values / totals).astype(np.float32))


def _shape_hashes(words: Words) -> np.ndarray:
    """Hash language-independent word shapes: first and last byte class, length, and a consecutive-repeat flag."""
    hashes = word_hashes(words)
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    first = _BYTE_SHAPES[words.data[words.starts]]
    last = _BYTE_SHAPES[words.data[words.starts + words.lengths - 1]]
    length_bucket = (np.minimum(words.lengths, _LONG_WORD) // 3).astype(np.uint64)
    return mix64(first << 24 | last << 16 | length_bucket << 8 | is_repeat)
