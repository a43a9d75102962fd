"""Probabilistic automata over the characters of credentials, and their inference from examples.

Inference uses ALERGIA, from Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a
State Merging Method" (1994).
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Characters in the same class are treated as interchangeable when training data is sparse.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
ALPHABET = "".join(_CHAR_CLASSES)
END = len(ALPHABET)
SYMBOLS = END + 1
SYMBOL_OF_BYTE = bytes(
    ALPHABET.index(chr(byte)) if chr(byte) in ALPHABET else END for byte in range(256)
)

_CLASS_OF_SYMBOL = np.array(
    [class_id for class_id, chars in enumerate([*_CHAR_CLASSES, "$"]) for _ in chars]
)
_PSEUDOCOUNT = 0.01


class Automaton(NamedTuple):
    """Symbol log-probabilities and transitions, indexed by state and symbol. State 0 is the start state."""

    log_probabilities: list[list[float]]
    successors: list[list[int]]

    def log_likelihood(self, symbols: bytes) -> float:
        state, total = 0, 0.0
        for symbol in symbols:
            total += self.log_probabilities[state][symbol]
            state = self.successors[state][symbol]
        return total


class _State:
    """A prefix tree node with per-symbol counts and transitions."""

    def __init__(self) -> None:
        self.counts: Counter[int] = Counter()
        self.children: dict[int, _State] = {}


def encode_symbols(value: str) -> bytes:
    """Encode a string as symbol ids, terminated by ``END``."""
    return value.encode().translate(SYMBOL_OF_BYTE) + bytes([END])


def markov_chain(bigram_counts: np.ndarray) -> Automaton:
    """Build a first-order Markov chain from bigram counts, using the ``END`` row as the start state."""
    counts = np.roll(bigram_counts, 1, axis=0) + 1
    next_states = [(symbol + 1) % SYMBOLS for symbol in range(SYMBOLS)]
    return Automaton(
        np.log(counts / counts.sum(axis=1, keepdims=True)).tolist(),
        [next_states] * SYMBOLS,
    )


def infer_automaton(examples: Iterable[str], significance: float) -> Automaton:
    """Build a prefix tree from the examples and merge statistically indistinguishable states.

    Candidates are processed most frequent first. Each is merged into the most similar compatible red
    (finalized) state, or promoted to a new red state. A lower ``significance`` merges more states.
    """
    margin = math.sqrt(math.log(2 / significance) / 2)
    red = {_build_prefix_tree(examples): 0}
    while edges := [
        (state, symbol)
        for state in red
        for symbol, child in state.children.items()
        if child not in red
    ]:
        parent, symbol = max(edges, key=lambda edge: edge[0].counts[edge[1]])
        candidate = parent.children[symbol]
        compatible = [
            state for state in red if _are_compatible(state, candidate, margin)
        ]
        if compatible:
            parent.children[symbol] = max(
                compatible, key=lambda state: _overlap_score(state, candidate)
            )
            _merge_states(parent.children[symbol], candidate)
        else:
            red[candidate] = len(red)
    return _build_smoothed_automaton(red)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in encode_symbols(example)[:-1]:
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts[END] += 1
    return root


def _are_compatible(state: _State, candidate: _State, margin: float) -> bool:
    """Check that symbol frequencies agree within Hoeffding's bound, in these states and along all shared paths."""
    stack = [(state, candidate)]
    while stack:
        left, right = stack.pop()
        n_left, n_right = left.counts.total(), right.counts.total()
        bound = margin * (n_left**-0.5 + n_right**-0.5)
        symbols = left.counts.keys() | right.counts.keys()
        if any(
            abs(left.counts[symbol] / n_left - right.counts[symbol] / n_right) > bound
            for symbol in symbols
        ):
            return False
        if n_right > margin**2:
            stack += [
                (left.children[sym], child)
                for sym, child in right.children.items()
                if sym in left.children
            ]
    return True


def _overlap_score(state: _State, candidate: _State) -> float:
    """Sum the counts of the candidate and its children over the symbols also observed in ``state``."""
    lookahead_counts = sum(
        (child.counts for child in candidate.children.values()), candidate.counts
    )
    return sum(
        count for symbol, count in lookahead_counts.items() if symbol in state.counts
    )


def _merge_states(state: _State, candidate: _State) -> None:
    """Merge the candidate's subtree into ``state``, summing counts along matching transitions."""
    stack = [(state, candidate)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child


def _build_smoothed_automaton(state_ids: dict[_State, int]) -> Automaton:
    """Convert counts to probabilities with Witten-Bell smoothing.

    The probability mass reserved for unseen symbols follows the character class distribution over all
    examples. Unseen symbols use the state's most frequent transition.
    """
    counts = np.array(
        [[state.counts[symbol] for symbol in range(SYMBOLS)] for state in state_ids],
        float,
    )
    class_counts = np.bincount(_CLASS_OF_SYMBOL, counts.sum(axis=0) + _PSEUDOCOUNT)
    backoff_probs = (class_counts / class_counts.sum() / np.bincount(_CLASS_OF_SYMBOL))[
        _CLASS_OF_SYMBOL
    ]
    counts += np.count_nonzero(counts, axis=1, keepdims=True) * backoff_probs
    successors = []
    for state in state_ids:
        default_successor = state.children.get(
            max(state.children, key=state.counts.get, default=None), state
        )
        successors.append(
            [
                state_ids[state.children.get(symbol, default_successor)]
                for symbol in range(SYMBOLS)
            ]
        )
    return Automaton(
        np.log(counts / counts.sum(axis=1, keepdims=True)).tolist(), successors
    )
