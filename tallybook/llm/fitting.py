"""Shared classifier training utilities: bounded sampling of labelled texts, sparse features and an optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tallybook.llm.batches import sanitize_text
from tallybook.llm.words import value_counts
from tallybook.sources.workspace import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_CONVERGENCE_TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """CSR-like sparse matrix: per-row entry counts, plus column indices and values in row order."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which holds one scalar or vector per stored entry, by row."""
        sums = np.zeros((len(self.sizes), *entry_values.shape[1:]))
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            entry_values, (np.cumsum(self.sizes) - self.sizes)[non_empty]
        )
        return sums

    def raised(self, power: int) -> SparseRows:
        """Return the matrix with each stored entry raised to ``power``."""
        return self._replace(values=self.values**power)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights[self.columns] * self.values)

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_weights, self.sizes) * self.values, num_columns
        )


def count_matrix(rows: np.ndarray, columns: np.ndarray, num_rows: int) -> SparseRows:
    """Build a sparse matrix of (row, column) occurrence counts. Indices must fit in 31 bits."""
    keys, counts = value_counts(rows << 32 | columns.astype(np.int64))
    return SparseRows(
        np.bincount(keys >> 32, minlength=num_rows),
        keys.astype(np.int32),
        counts.astype(np.float32),
    )


def stack_matrices(matrices: Iterable[SparseRows]) -> SparseRows:
    return SparseRows(*map(np.concatenate, zip(*matrices)))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str,
    text_column: str,
    max_rows: int,
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    """Collect the texts and labels of up to ``max_rows`` labelled documents, totalling at most ``max_bytes``.

    Documents are sampled by ID hash, so the result is independent of partitioning. Texts are never
    truncated. Duplicate IDs are resolved by taking the minimum label and text. Rows with a null ID or
    label are dropped.
    """
    sampled_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("double").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .withColumn("draw", xxhash64("id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    ).join(broadcast(sampled_labels), "id")
    examples = texts.groupBy("draw", "label").agg(
        F.min(sanitize_text("text")).alias("text")
    )
    examples = materialize(
        examples.withColumn("bytes", octet_length("text")).filter(
            col("bytes") <= max_bytes
        )
    )

    sizes = examples.select("draw", "bytes").toArrow().sort_by("draw")
    hashes_over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy(), dtype=np.int64) > max_bytes
    ]
    if len(hashes_over_limit):
        examples = examples.filter(col("draw") < int(hashes_over_limit[0]))
    sample = examples.toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def minimize(objective: Objective, params: np.ndarray, max_steps: int) -> np.ndarray:
    """Find a local minimum starting from ``params``, using L-BFGS with backtracking line search.

    ``objective`` must return the loss and its gradient.
    """
    loss, gradient = objective(params)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            if not np.abs(step).max() > _CONVERGENCE_TOLERANCE:
                return params
            new_loss, new_gradient = objective(params + step)
        gradient_delta = new_gradient - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta, step @ gradient_delta))
        params = params + step
        gradient = new_gradient
        improvement = loss - new_loss
        loss = new_loss
        if improvement <= _CONVERGENCE_TOLERANCE * abs(loss):
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / (gradient_delta @ gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - gradient_delta @ direction / curvature) * step
    return direction
