"""Count unigram tokenizer tokens without tokenizing every word.

A unigram tokenizer (Kudo, "Subword Regularization", 2018) segments a text into the pieces with the
highest total score. No piece spans a word and the space after it, so a text's token count is the sum
over its pre-tokens, and the best score of a prefix depends only on that prefix. Each task therefore
builds a trie of the distinct pre-tokens in a few megabytes of text, computes the forward scores once
per node, and reads the counts from the terminal nodes.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tallybook.llm.batches import map_text_batches
from tallybook.llm.words import text_bytes

MAX_PRE_TOKEN_BYTES = 1024
TRIE_BYTES = 2 << 20

_NO_STATE = -1
# Byte fallback penalty relative to the lowest-scoring piece, as in SentencePiece.
_FALLBACK_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """Vocabulary pieces stored as a byte trie. State 0 is the root, and edge ``n`` leads to state ``n + 1``."""

    edges: np.ndarray
    """``256 * state + byte`` for every edge, in ascending order."""
    scores: np.ndarray
    """The log-probability of the piece ending at each state, or negative infinity if there is none."""

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        edge_keys = 256 * states + next_bytes
        edge_idx = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        return np.where(self.edges[edge_idx] == edge_keys, edge_idx + 1, _NO_STATE)


class TokenTotals(NamedTuple):
    n_pre_tokens: np.ndarray
    n_tokens: np.ndarray
    log_likelihood: np.ndarray


class _ForwardScores(NamedTuple):
    """Per-prefix Viterbi score and token count, plus the log-sum-exp over all segmentations."""

    best: np.ndarray
    tokens: np.ndarray
    total: np.ndarray


def build_vocabulary(pieces: Mapping[str, float]) -> Vocabulary:
    """Build a vocabulary from pieces and their log-probabilities, with a low-probability byte fallback."""
    fallback = min(pieces.values(), default=0.0) - _FALLBACK_PENALTY
    scores = {bytes([byte]): fallback for byte in range(256)} | {
        text.encode(): score for text, score in pieces.items()
    }
    prefixes = {piece[:length] for piece in scores for length in range(len(piece) + 1)}
    states = {
        prefix: state
        for state, prefix in enumerate(
            sorted(prefixes, key=lambda text: (len(text), text))
        )
    }
    edges = [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix]
    return Vocabulary(
        np.array(edges), np.array([scores.get(prefix, -np.inf) for prefix in states])
    )


def read_pieces(model_file: str) -> dict[str, float]:
    """Read the pieces and their log-probabilities from a SentencePiece model file.

    A unigram model stores log-probabilities directly. A BPE model stores only integer merge ranks, which
    are converted to probabilities using Zipf's law, so counts only approximate that tokenizer's output.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(zipf_weights / zipf_weights.sum())
    return {
        model.id_to_piece(piece_id).replace("▁", " "): float(score)
        for piece_id, score in zip(ids, scores)
    }


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and ``log_likelihood`` (marginalized over all segmentations) to every row.

    Each text is prefixed with one space. A pre-token is a word with its leading spaces; pre-tokens over
    1,024 bytes are split at character boundaries into chunks of about that size. Null or empty texts
    have no tokens. Counts depend only on the row's text, so duplicate rows get identical counts.
    Existing columns with these three names are replaced; all others are preserved.
    """
    schema = "n_pre_tokens long, n_tokens long, log_likelihood double"
    return map_text_batches(
        docs,
        text_column,
        lambda texts: token_totals(texts, vocabulary),
        schema,
        TRIE_BYTES,
    )


def token_totals(texts: pa.Array, vocabulary: Vocabulary) -> TokenTotals:
    """Compute the :func:`count_tokens` columns for a batch of texts using one shared trie."""
    data, text_offsets = text_bytes(texts, before=" ")
    offsets = _pre_token_bounds(data, text_offsets)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    terminals = _terminal_scores(encoded.dictionary, vocabulary)
    indices = encoded.indices.to_numpy()
    row_offsets = np.searchsorted(offsets, text_offsets)
    sums = (
        np.add.reduceat(values[indices], row_offsets[:-1])
        for values in (terminals.tokens, terminals.total)
    )
    has_text = pc.binary_length(texts).to_numpy() > 0
    return TokenTotals(
        *(np.where(has_text, values, 0) for values in (np.diff(row_offsets), *sums))
    )


def _pre_token_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each pre-token, followed by the end offset of the last one."""
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    for oversized_idx in np.flatnonzero(np.diff(offsets) > MAX_PRE_TOKEN_BYTES):
        for split_offset in range(
            offsets[oversized_idx], offsets[oversized_idx + 1], MAX_PRE_TOKEN_BYTES
        ):
            while data[split_offset] & 0xC0 == 0x80:
                split_offset -= 1
            is_boundary[split_offset] = True
    return np.flatnonzero(is_boundary)


def _terminal_scores(pre_tokens: pa.Array, vocabulary: Vocabulary) -> _ForwardScores:
    """Build the trie of distinct pre-tokens level by level and return the scores of its terminal nodes."""
    _, offset_buf, data_buf = pre_tokens.buffers()
    offsets = np.frombuffer(offset_buf, np.int64, len(pre_tokens) + 1)
    data = np.frombuffer(data_buf, np.uint8)
    terminals = _init_forward_scores(len(pre_tokens))
    level = _ForwardScores(np.zeros(1), np.zeros(1, np.int64), np.zeros(1))
    active = np.arange(len(pre_tokens))
    cursor = offsets[:-1]
    node = np.zeros(len(pre_tokens), np.int64)
    partial_matches: list[tuple] = []
    while len(active):
        edges, node = np.unique(256 * node + data[cursor], return_inverse=True)
        num_nodes = len(level.best)
        partial_matches.append(
            (level, np.arange(num_nodes), np.zeros(num_nodes, np.int64))
        )
        level, partial_matches = _score_next_level(
            partial_matches, *np.divmod(edges, 256), vocabulary
        )
        is_terminal = cursor + 1 == offsets[active + 1]
        for output, values in zip(terminals, level):
            output[active[is_terminal]] = values[node[is_terminal]]
        active = active[~is_terminal]
        cursor = cursor[~is_terminal] + 1
        node = node[~is_terminal]
    return terminals


def _score_next_level(
    partial_matches: list[tuple],
    parents: np.ndarray,
    next_bytes: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[_ForwardScores, list[tuple]]:
    """Score each node of a trie level over all pieces ending there. Ties go to the longest final piece.

    ``partial_matches`` has one entry per level at which a piece may have started: that level's scores,
    each parent's ancestor at that level, and the vocabulary state for the bytes consumed since.
    """
    level = _init_forward_scores(len(parents))
    remaining_matches = []
    for start_level, ancestors, states in partial_matches:
        ancestors = ancestors[parents]
        states = states[parents]
        active = np.flatnonzero(states != _NO_STATE)
        states[active] = vocabulary.step(states[active], next_bytes[active])
        active = active[states[active] != _NO_STATE]
        if len(active):
            remaining_matches.append((start_level, ancestors, states))
            start_nodes = ancestors[active]
            piece_scores = vocabulary.scores[states[active]]
            level.total[active] = np.logaddexp(
                level.total[active], start_level.total[start_nodes] + piece_scores
            )
            candidate_scores = start_level.best[start_nodes] + piece_scores
            is_better = candidate_scores > level.best[active]
            level.best[active[is_better]] = candidate_scores[is_better]
            level.tokens[active[is_better]] = (
                start_level.tokens[start_nodes[is_better]] + 1
            )
    return level, remaining_matches


def _init_forward_scores(count: int) -> _ForwardScores:
    return _ForwardScores(
        np.full(count, -np.inf), np.zeros(count, np.int64), np.full(count, -np.inf)
    )
