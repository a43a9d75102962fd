"""Helpers for masking text spans and summarizing them in reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform


def mask_spans(text: str, spans: Iterable[tuple]) -> str:
    """Replace each ``(kind, start, end)`` span with a ``[KIND]`` placeholder.

    Spans must be sorted by start. Overlapping spans are merged into one placeholder.
    """
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def span_summary_columns(spans_column: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return columns that summarize spans without exposing the matched text.

    ``n_<kind>`` counts the spans of each base kind, ``base_sha256`` is a checksum of the base-kind spans
    for comparing scans, and ``spans`` lists the spans of all kinds as ``kind:start:end``.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_column, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col(spans_column)).alias("spans"),
    ]
