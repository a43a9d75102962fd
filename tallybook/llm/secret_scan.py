"""Detect secrets using regex rules and credential formats learned from examples.

Rules match secrets by context or by a well-known format. :func:`learn_formats` infers one probabilistic
automaton per kind from labelled credentials, which can come from the rule matches themselves. Each
long token is then scored by its log-likelihood ratio against a background model of ordinary text,
which detects similar credentials even without a nearby keyword.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, xxhash64

from tallybook.llm.batches import slice_by_bytes, sanitize_text, map_text_batches
from tallybook.llm.grammars import (
    SYMBOL_OF_BYTE,
    SYMBOLS,
    Automaton,
    infer_automaton,
    markov_chain,
    encode_symbols,
)
from tallybook.llm.spans import mask_spans
from tallybook.llm.words import text_bytes

BASE_KINDS = ("assign", "access", "hex")

_CHARACTER = "[A-Za-z0-9+/_.=-]"
_MIN_CANDIDATE_LENGTH = 16
_MAX_EXAMPLE_LENGTH = 256
_LETTER = re.compile("[A-Za-z]")
# Exclude "=" and ".": they can pad or follow a token but must not join two tokens.
_CANDIDATE = re.compile(f"[A-Za-z0-9+/_-]{{{_MIN_CANDIDATE_LENGTH},}}")


class _Rule(NamedTuple):
    kind: str
    pattern: re.Pattern
    """Regex with a single capture group for the credential."""
    shortest: int


_RULES = (
    _Rule(
        "assign",
        re.compile(
            f"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?({_CHARACTER}+)""",
            re.ASCII,
        ),
        6,
    ),
    _Rule("access", re.compile("(AKIA[A-Z0-9]{16,})"), 20),
    _Rule("hex", re.compile("([0-9a-f]{24,})"), 24),
)


class CredentialFormats(NamedTuple):
    """One automaton per credential kind, plus a background model for ordinary text tokens."""

    credentials: dict[str, Automaton]
    ordinary: Automaton

    def likeliest(self, value: str) -> tuple[str | None, float | None]:
        """Return the most likely kind and its log-likelihood ratio against the better of the background and uniform models."""
        if not self.credentials:
            return None, None
        symbols = encode_symbols(value)
        log_likelihood, kind = max(
            (automaton.log_likelihood(symbols), kind)
            for kind, automaton in self.credentials.items()
        )
        return kind, log_likelihood - max(
            self.ordinary.log_likelihood(symbols), -len(symbols) * math.log(SYMBOLS)
        )


def credentials_by_rule(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Return the ``kind`` and ``value`` of every rule match, for use as training examples."""

    def extract_batch(texts: pa.Array) -> tuple:
        candidate_texts = _prefilter_texts(texts, [rule.pattern for rule in _RULES])
        return (
            [
                [(kind, match[1]) for kind, match in _rule_matches(text)]
                for text in candidate_texts
            ],
        )

    schema = "found array<struct<kind: string, value: string>>"
    return map_text_batches(
        docs.select(text_column), text_column, extract_batch, schema
    ).select(inline("found"))


def learn_formats(
    credentials: DataFrame,
    docs: DataFrame,
    *,
    text_column: str = "text",
    significance: float = 0.05,
    max_examples: int = 2000,
) -> CredentialFormats:
    """Learn formats from ``credentials`` (columns ``kind`` and ``value``) and a background model from ``docs``.

    The automata are fitted on a hash-based sample of at most ``max_examples`` distinct credentials. Only
    values of up to 256 letters, digits and ``+/_.=-`` are eligible. The background model uses the full
    text of every document.
    """
    eligible = credentials.select("kind", "value").dropna()
    eligible = eligible.filter(
        col("value").rlike(rf"\A{_CHARACTER}{{1,{_MAX_EXAMPLE_LENGTH}}}\z")
    ).distinct()
    examples = defaultdict(list)
    for kind, value in (
        eligible.orderBy(xxhash64("kind", "value")).limit(max_examples).collect()
    ):
        examples[kind].append(value)

    partition_counts = docs.select(sanitize_text(text_column)).mapInArrow(
        _count_symbol_pairs, "pair long, times long"
    )
    pair_counts = np.zeros(SYMBOLS * SYMBOLS)
    for pair, count in partition_counts.groupBy("pair").sum("times").collect():
        pair_counts[pair] = count
    automata = {
        kind: infer_automaton(values, significance) for kind, values in examples.items()
    }
    return CredentialFormats(
        automata, markov_chain(pair_counts.reshape(SYMBOLS, SYMBOLS))
    )


def find_secrets(
    docs: DataFrame,
    formats: CredentialFormats,
    *,
    min_score: float = 10.0,
    text_column: str = "text",
) -> DataFrame:
    """Add ``spans`` and ``masked_text`` columns; ``masked_text`` is null when no secrets are found.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, the most likely ``format`` and
    its ``score`` in nats. Spans are sorted by start. Base-kind spans cover the full rule match and are
    reported regardless of score. Any other token of 16 or more characters that contains a letter is
    reported as kind ``learned`` if it scores at least ``min_score``.

    Texts are never truncated; null or empty texts have no spans. Rows are scanned independently,
    including duplicates. Without learned formats, only the rules apply and scores are null. Existing
    ``spans`` and ``masked_text`` columns are replaced; all other columns are preserved.
    """

    def scan_batch(texts: pa.Array) -> tuple:
        candidate_texts = _prefilter_texts(
            texts, [_CANDIDATE, *(rule.pattern for rule in _RULES)]
        )
        batch_spans = [_scan(text, formats, min_score) for text in candidate_texts]
        return batch_spans, [
            mask_spans(text, spans) if spans else None
            for text, spans in zip(candidate_texts, batch_spans)
        ]

    span_type = (
        "struct<kind: string, start: int, end: int, format: string, score: double>"
    )
    return map_text_batches(
        docs, text_column, scan_batch, f"spans array<{span_type}>, masked_text string"
    )


def _prefilter_texts(texts: pa.Array, patterns: list[re.Pattern]) -> list[str]:
    """Replace texts that match no pattern with empty strings. This check is much faster in Arrow than in Python."""
    combined_pattern = "|".join(pattern.pattern for pattern in patterns)
    return pc.if_else(
        pc.match_substring_regex(texts, combined_pattern), texts, ""
    ).to_pylist()


def _rule_matches(text: str) -> list[tuple[str, re.Match]]:
    matches = (
        (rule, match) for rule in _RULES for match in rule.pattern.finditer(text)
    )
    return [
        (rule.kind, match) for rule, match in matches if len(match[1]) >= rule.shortest
    ]


def _scan(text: str, formats: CredentialFormats, min_score: float) -> list[tuple]:
    spans = []
    unmatched_mask = bytearray(b"\1") * len(text)
    for kind, match in _rule_matches(text):
        spans.append((kind, *match.span(), *formats.likeliest(match[1])))
        unmatched_mask[match.start() : match.end()] = bytes(len(match[0]))
    for match in _CANDIDATE.finditer(text):
        if _LETTER.search(match[0]) and any(
            unmatched_mask[match.start() : match.end()]
        ):
            best_format, score = formats.likeliest(match[0])
            if score is not None and score >= min_score:
                spans.append(("learned", *match.span(), best_format, score))
    return sorted(spans, key=lambda span: span[1])


def _count_symbol_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count symbol bigrams in a partition. Characters outside the alphabet act as token delimiters."""
    byte_to_symbol = np.frombuffer(SYMBOL_OF_BYTE, np.uint8).astype(np.uint16)
    counts = np.zeros(SYMBOLS * SYMBOLS, np.int64)
    for batch in batches:
        for texts in slice_by_bytes(batch.column(0)):
            symbols = byte_to_symbol[text_bytes(texts, " ", " ")[0]]
            counts += np.bincount(
                symbols[:-1] * SYMBOLS + symbols[1:], minlength=len(counts)
            )
    observed_pairs = np.flatnonzero(counts[:-1])
    yield pa.record_batch({"pair": observed_pairs, "times": counts[observed_pairs]})
