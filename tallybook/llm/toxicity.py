"""Score toxicity with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the dot
product of their vectors (Rendle, "Factorization Machines", 2010). This lets the model learn that an
insult and the name of a group are toxic together, even though each is common in non-toxic text.

A term's feature value is the square root of its capped count. Features are not normalized by document
length, so a few slurs are not diluted by a long surrounding text.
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
    stack_matrices,
)
from tallybook.llm.words import (
    LETTER_OR_DIGIT,
    leading_bytes,
    mix64,
    split_words,
    word_hashes,
)

_HASH_BITS = 23
# Byte prefixes approximate a word's stem, so that inflected forms share features.
_STEM_BYTES = (3, 4, 5, 6, 7, 8)
_SATURATING_COUNT = 4
_MAX_ITERATIONS = 150
_FACTOR_INIT_SCALE = 0.05
_MIN_WEIGHT_SCALE = 0.3


class ToxicityModel(NamedTuple):
    """Hashed terms in ascending order, each with a weight and a row of latent factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    rank: int = 4,
    max_terms: int = 2048,
    weight_penalty: float = 0.2,
    factor_penalty: float = 2.0,
    max_examples: int = 20_000,
    max_bytes: int = 40 << 20,
) -> ToxicityModel:
    """Train a toxicity model, where a label of 1 or true marks a toxic document.

    Training samples at most ``max_examples`` labelled documents and ``max_bytes`` of text, and uses
    the ``max_terms`` most informative terms. ``rank`` is the latent dimension; 0 gives plain logistic
    regression. The penalties apply L2 regularization to the weights and factors. Labels with a missing
    id or value are ignored; if there are no labels, all texts score 0.5.
    """
    texts, targets = labelled_sample(
        docs, labels, label_column, id_column, text_column, max_examples, max_bytes
    )
    is_toxic = targets > 0
    prior_log_odds = np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 1))
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            np.zeros(0, np.int32), prior_log_odds, np.zeros(0), np.zeros((0, rank))
        )
    terms = _select_informative_terms(texts, is_toxic, max_terms)
    features = stack_matrices(
        _term_frequencies(batch, terms) for batch in slice_by_bytes(texts)
    )
    weight_scales = _weight_scales(features, is_toxic, len(terms))
    penalties = np.repeat(
        [0, weight_penalty, factor_penalty], [1, len(terms), len(terms) * rank]
    )

    def unpack_model(params: np.ndarray) -> ToxicityModel:
        weights = params[1 : len(terms) + 1]
        factors = params[len(terms) + 1 :]
        return ToxicityModel(
            terms, params[0], weight_scales * weights, factors.reshape(len(terms), rank)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, bias_grad, weight_grad, factor_grad = logistic_loss(
            unpack_model(params), features, is_toxic
        )
        gradient = np.concatenate(
            [[bias_grad], weight_scales * weight_grad, factor_grad.ravel()]
        )
        return loss + penalties @ params**2 / 2, gradient + penalties * params

    init_factors = np.random.default_rng(0).normal(
        0, _FACTOR_INIT_SCALE, len(terms) * rank
    )
    return unpack_model(
        minimize(
            objective,
            np.concatenate([[prior_log_odds], np.zeros(len(terms)), init_factors]),
            _MAX_ITERATIONS,
        )
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, to every row.

    The score depends only on the row's full text, so duplicate rows get identical scores. Null or empty
    texts score the same as texts with no known terms. An existing ``score`` column is replaced; all
    others are preserved.
    """

    def score_batch(texts: pa.Array) -> tuple:
        log_odds, _ = _log_odds(model, _term_frequencies(texts, model.terms))
        return (sigmoid(log_odds),)

    return map_text_batches(docs, text_column, score_batch, "score double")


def logistic_loss(
    model: ToxicityModel, features: SparseRows, is_toxic: np.ndarray
) -> tuple:
    """Return the negative log-likelihood and its gradients with respect to the bias, weights and factors."""
    log_odds, factor_sums = _log_odds(model, features)
    errors = sigmoid(log_odds) - is_toxic
    weight_grad = features.transposed_times(errors, len(model.terms))
    factor_grad = (
        -features.raised(2).transposed_times(errors, len(model.terms))[:, None]
        * model.factors
    )
    for dim, sums in enumerate(factor_sums.T):
        factor_grad[:, dim] += features.transposed_times(
            errors * sums, len(model.terms)
        )
    return (
        (np.logaddexp(0, log_odds) - is_toxic * log_odds).sum(),
        errors.sum(),
        weight_grad,
        factor_grad,
    )


def _log_odds(
    model: ToxicityModel, features: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log-odds and factor sums. Squaring the sums gives all pairwise interactions in linear time."""
    factor_sums = features.row_sums(
        model.factors[features.columns] * features.values[:, None]
    )
    diagonal = features.raised(2).times((model.factors**2).sum(axis=1))
    return (
        model.bias
        + features.times(model.weights)
        + ((factor_sums**2).sum(axis=1) - diagonal) / 2,
        factor_sums,
    )


def _hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every lowercased word and stem."""
    words = split_words(pc.utf8_lower(texts), LETTER_OR_DIGIT)
    rows, hashes = [words.rows], [word_hashes(words)]
    for stem_length in _STEM_BYTES:
        long_enough = words.lengths >= stem_length
        rows.append(words.rows[long_enough])
        hashes.append(
            mix64(leading_bytes(words.data, words.starts[long_enough], stem_length))
        )
    return np.concatenate(rows), (np.concatenate(hashes) >> 64 - _HASH_BITS).astype(
        np.int32
    )


def _term_frequencies(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Return the square root of the capped count of each of ``terms`` in each text."""
    rows, buckets = _hashed_terms(texts)
    in_vocabulary = np.isin(buckets, terms, kind="table")
    counts = count_matrix(
        rows[in_vocabulary], np.searchsorted(terms, buckets[in_vocabulary]), len(texts)
    )
    return counts._replace(values=np.sqrt(np.minimum(counts.values, _SATURATING_COUNT)))


def _weight_scales(
    features: SparseRows, is_toxic: np.ndarray, num_terms: int
) -> np.ndarray:
    """Compute each term's weight scale from the squared positive part of its naive Bayes log-count ratio.

    On small samples, this prevents overfitting to harmless words that happen to co-occur with
    insults (Wang and Manning, "Baselines and Bigrams", 2012).
    """
    binarized = features.raised(0)
    toxic_freq, clean_freq = (
        1 + binarized.transposed_times(mask, num_terms) / mask.mean()
        for mask in (is_toxic, ~is_toxic)
    )
    return np.maximum(
        np.log(toxic_freq / clean_freq).clip(min=0) ** 2, _MIN_WEIGHT_SCALE
    )


def _select_informative_terms(
    texts: pa.Array, is_toxic: np.ndarray, limit: int
) -> np.ndarray:
    """Select the top ``limit`` terms by information gain, among those occurring in at least two texts."""
    doc_freqs = np.zeros((2, 1 << _HASH_BITS), np.int32)
    remaining_labels = is_toxic.astype(np.intp)
    for batch in slice_by_bytes(texts):
        counts = count_matrix(*_hashed_terms(batch), len(batch))
        np.add.at(
            doc_freqs,
            (np.repeat(remaining_labels[: len(batch)], counts.sizes), counts.columns),
            1,
        )
        remaining_labels = remaining_labels[len(batch) :]
    terms = np.flatnonzero(doc_freqs[0] + doc_freqs[1] > 1)
    candidate_freqs = doc_freqs[:, terms]
    conditional_entropy = _entropy(candidate_freqs) + _entropy(
        np.bincount(is_toxic)[:, None] - candidate_freqs
    )
    return np.sort(
        terms[np.argsort(conditional_entropy, kind="stable")[:limit]]
    ).astype(np.int32)


def _entropy(counts: np.ndarray) -> np.ndarray:
    """Return the entropy of each column of label counts, weighted by the column total."""
    return (
        counts * np.log(np.maximum(counts.sum(axis=0), 1) / np.maximum(counts, 1))
    ).sum(axis=0)
