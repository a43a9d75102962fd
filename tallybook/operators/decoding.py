"""Decode change data capture (CDC) messages.

A message's value is a JSON envelope with ``op``, ``before`` and ``after``, either bare or wrapped
under ``payload``. All transformations here are narrow and parse a well-formed value only once, so
they work in both batch and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    call_function,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    octet_length,
    struct,
    when,
)

from tallybook.functions.barrier import with_optimizer_barrier
from tallybook.functions.strict_json import (
    preserve_numeric_id,
    extract_exact_text,
    parse_truncated_long,
    parse_long,
    with_json_object,
)
from tallybook.functions.times import parse_iso
from tallybook.schemas import ID_FIELDS, LINE_FIELDS, REJECTED_MESSAGES

# Operations that add a journal line: insert and snapshot read.
INSERT_OPS = ("c", "r")
# Operations that modify an existing line: update and delete.
EDIT_OPS = ("u", "d")


@dataclass(frozen=True)
class Dialect:
    """A consumer's rules for decoding malformed row images. All dialects agree on well-formed messages."""

    keeps_missing_image: bool
    """Emit a row for an insert even if its ``after`` is null or absent."""
    fills_defaults: bool
    """Default unparseable ids to an empty string and unparseable numbers to 0, instead of null."""
    truncates_fractions: bool
    """Truncate fractional numbers (12.7 becomes 12) instead of treating them as unparseable."""


GUARDED = Dialect(
    keeps_missing_image=False, fills_defaults=True, truncates_fractions=True
)
UNGUARDED = Dialect(
    keeps_missing_image=True, fills_defaults=True, truncates_fractions=False
)
NULLABLE = Dialect(
    keeps_missing_image=True, fills_defaults=False, truncates_fractions=True
)

# The tags that the three ingest paths write to the fact table's source column, and their dialects.
VIEW_PATH = "clickhouse_kafka"
BUFFERED_PATH = "flink"
DATABASE_PATH = "spark"
INGEST_PATHS = {VIEW_PATH: UNGUARDED, BUFFERED_PATH: GUARDED, DATABASE_PATH: NULLABLE}


def get_dialect(path: str) -> Dialect:
    if path not in INGEST_PATHS:
        raise ValueError(
            f"unknown ingest path {path!r}; choose from {', '.join(INGEST_PATHS)}"
        )
    return INGEST_PATHS[path]


def parse_envelopes(
    messages: DataFrame, fields: Sequence[str] = (), images: Sequence[str] = ("after",)
) -> DataFrame:
    """Add each message's ``form``, its ``op`` and one struct per row image with ``fields`` as strings.

    ``form`` is ``tombstone``, ``empty``, ``invalid``, ``wrapped`` or ``bare``. An image is null
    unless it is a JSON object. If ``fields`` is empty, the whole image is parsed as a map of variants.
    """
    image_schema = (
        "struct<" + ", ".join(f"{field}: string" for field in fields) + ">"
        if fields
        else "map<string, variant>"
    )
    envelope_schema = ", ".join(
        ["op: string", *(f"{name}: {image_schema}" for name in images)]
    )
    parsed = with_json_object(
        messages,
        "msg_value",
        f"{envelope_schema}, payload: struct<{envelope_schema}>",
        "value",
    )
    form = expr("""CASE WHEN value.payload IS NOT NULL THEN 'wrapped'
                WHEN value IS NOT NULL THEN 'bare'
                WHEN msg_value IS NULL THEN 'tombstone'
                WHEN octet_length(msg_value) = 0 THEN 'empty'
                ELSE 'invalid' END""")
    envelope_columns = {
        name: expr(f"IF(value.payload IS NULL, value.{name}, value.payload.{name})")
        for name in ("op", *images)
    }
    return parsed.withColumns(
        {"form": form, "after_path": _image_json_path("after"), **envelope_columns}
    )


def use_before_image_for_deletes(envelopes: DataFrame) -> DataFrame:
    """Replace ``after`` with ``before`` for deletes. Requires envelopes parsed with both images."""
    is_delete = expr("op = 'd'")
    return envelopes.withColumns(
        {
            "after": when(is_delete, col("before")).otherwise(col("after")),
            "after_path": when(is_delete, _image_json_path("before")).otherwise(
                col("after_path")
            ),
        }
    )


def with_key_account(messages: DataFrame) -> DataFrame:
    """Add ``key_account``: the message key's ``account_id``, or null if the key is not a JSON object."""
    parsed = with_json_object(messages, "msg_key", "account_id: string", "key")
    return parsed.withColumn("key_account", col("key.account_id")).drop("key")


def value_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 for a tombstone."""
    return coalesce(octet_length("msg_value"), lit(0)).cast("bigint")


def decode_field(field: str, dialect: Dialect = GUARDED) -> Column:
    """Decode one field of a parsed ``after`` image to its type in the journal schema."""
    text = col(f"after.{field}")
    path = f"after_path || '.{field}'"
    if field == "created_at":
        return parse_iso(text)
    if field in ID_FIELDS:
        original_id = preserve_numeric_id(
            text,
            "msg_value",
            lambda value: call_function("get_json_object", value, expr(path)),
        )
        value, default = original_id, ""
    elif dialect.truncates_fractions:
        truncated = parse_truncated_long(extract_exact_text("msg_value", path))
        value, default = (
            when(text.isNotNull(), coalesce(text.try_cast("bigint"), truncated)),
            0,
        )
    else:
        value, default = parse_long(text), 0
    return coalesce(value, lit(default)) if dialect.fills_defaults else value


def is_insert() -> Column:
    return expr(f"coalesce(op IN {INSERT_OPS}, false)")


def malformed_reason() -> Column:
    """Return the rejection reason for a parsed message that no consumer can decode, otherwise null."""
    has_non_object_after = (
        is_insert()
        & col("after").isNull()
        & extract_exact_text("msg_value", "after_path").isNotNull()
    )
    return when(col("form") == "invalid", "not_json_object").when(
        has_non_object_after, "after_not_object"
    )


def triage_facts(messages: DataFrame, path: str) -> DataFrame:
    """Classify messages for an ingest path, keeping duplicates. See :func:`accepted` and :func:`get_rejected_messages`."""
    dialect = get_dialect(path)
    image_filter = (
        lit(True) if dialect.keeps_missing_image else col("after").isNotNull()
    )
    columns = {
        "source": lit(path),
        **{field: decode_field(field, dialect) for field in LINE_FIELDS},
    }
    return _classify_messages(
        parse_envelopes(messages, LINE_FIELDS),
        malformed_reason(),
        is_insert() & image_filter,
        columns,
    )


def classify_events(
    messages: DataFrame, *fields: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Classify messages for the balance consumer, which also rejects inserts with a missing id.

    Accepted rows contain both ids, the requested journal ``fields``, and the message columns
    (or ``op``) listed in ``carry``.
    """
    fields = (*ID_FIELDS, *fields)
    is_insert_with_image = is_insert() & col("after").isNotNull()
    reason = (
        malformed_reason()
        .when(is_insert_with_image & _is_missing("tx_id"), "no_tx_id")
        .when(is_insert_with_image & _is_missing("account_id"), "no_account_id")
    )
    columns = {
        **{field: decode_field(field) for field in fields},
        **{column: col(column) for column in carry},
    }
    return _classify_messages(
        parse_envelopes(messages, fields), reason, is_insert_with_image, columns
    )


def classify_row_changes(messages: DataFrame) -> DataFrame:
    """Classify messages for a replica, which also accepts updates and deletes."""
    columns = {"op": col("op"), **{field: decode_field(field) for field in LINE_FIELDS}}
    is_eligible = (
        col("op").isin(*INSERT_OPS, *EDIT_OPS)
        & ~_is_missing("tx_id")
        & ~_is_missing("account_id")
    )
    envelopes = parse_envelopes(messages, LINE_FIELDS, images=("before", "after"))
    return _classify_messages(
        use_before_image_for_deletes(envelopes),
        malformed_reason(),
        is_eligible,
        columns,
    )


def accepted(triaged: DataFrame) -> DataFrame:
    """Return the accepted rows, each with its ``partition_id`` and ``msg_offset``."""
    return triaged.filter("accepted").drop("accepted", "rejection")


def get_rejected_messages(triaged: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with their rejection reason and raw bytes.

    Messages that are neither accepted nor rejected are dropped by design.
    """
    rejected = triaged.filter(col("rejection").isNotNull())
    return rejected.select("partition_id", "msg_offset", "rejection.*").select(
        *REJECTED_MESSAGES.columns
    )


def fail_on_rejects(triaged: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing the job when a rejected message is encountered."""
    error_message = format_string(
        "unusable message at partition %d, offset %d: %s",
        "partition_id",
        "msg_offset",
        "rejection.reason",
    )
    return triaged.filter(
        assert_true(col("rejection").isNull(), error_message).isNull()
    )


def decode_events(
    messages: DataFrame, *fields: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Decode the inserted journal lines that have both ids, returning one row per delivery."""
    return accepted(classify_events(messages, *fields, carry=carry))


def _is_missing(field: str) -> Column:
    return expr(f"coalesce(after.{field}, '') = ''")


def _image_json_path(image: str) -> Column:
    return expr(f"IF(value.payload IS NULL, '$.{image}', '$.payload.{image}')")


def _classify_messages(
    envelopes: DataFrame,
    reason: Column,
    is_eligible: Column,
    columns: Mapping[str, Column],
) -> DataFrame:
    is_rejected = col("reason").isNotNull()
    triaged = envelopes.withColumn("reason", reason).select(
        "partition_id",
        "msg_offset",
        *(column.alias(name) for name, column in columns.items()),
        (is_eligible & ~is_rejected).alias("accepted"),
        when(is_rejected, struct("reason", "msg_key", "msg_value")).alias("rejection"),
    )
    return with_optimizer_barrier(triaged, "accepted", "rejection")
