"""Strict JSON parsing on the JVM.

``from_json`` is the fastest way to extract fields, but on its own it is unsafe for financial data.
It accepts trailing content after the closing brace, reports type mismatches as malformed JSON,
and converts fractional numbers through a double. The few affected records are parsed a second time.
"""

from __future__ import annotations

from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_element_at,
    when,
)

from tallybook.functions.barrier import with_optimizer_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}
# Matches the parser's output for numbers that it may have rounded or reformatted.
_NORMALIZED_NUMBER_PATTERN = r'\A(?:-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"?-?Infinity"?|0)\z'
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9.eE+-]+)'


def with_json_object(
    df: DataFrame, column: str, fields_ddl: str, output_column: str
) -> DataFrame:
    """Parse a string or UTF-8 binary column into the struct ``output_column``.

    The struct is null unless the input is exactly one JSON object. ``fields_ddl`` has the form
    ``op: string, after: struct<...>``. String fields capture any JSON value as text. Struct fields
    are null unless the value is an object.
    """
    # The parser stops after the first value. To detect trailing content, wrap the input in an array followed
    # by a sentinel, which must then be the second element. Both keys are random so producers cannot spoof them.
    wrapper = f"f{token_hex(8)}"
    sentinel = f"m{token_hex(8)}"
    text = f"string(`{column}`)"
    wrapped = expr(
        f"""IF(is_valid_utf8({text}), '{{"{wrapper}":[' || {text} || ',{{"{sentinel}":true}}]}}', NULL)"""
    )
    schema = f"struct<{wrapper}: array<struct<{fields_ddl}, {sentinel}: boolean>>, doubtful: string>"
    # A record flagged as corrupt may only have a type mismatch. Reparse, skipping all fields, to check syntax alone.
    syntax_check = from_json(
        wrapped, f"struct<{sentinel}: boolean, doubtful: string>", _STRICT_JSON_OPTIONS
    )
    well_formed = (
        expr(f"{output_column}.doubtful IS NULL") | syntax_check["doubtful"].isNull()
    )
    payload = when(
        expr(f"get({output_column}.{wrapper}, 1).{sentinel}") & well_formed,
        expr(f"get({output_column}.{wrapper}, 0)"),
    )
    parsed = df.withColumn(
        output_column, from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    ).withColumn(output_column, payload)
    return with_optimizer_barrier(parsed, output_column)


def extract_exact_text(column: str, path: str) -> Column:
    """Extract a field as a string without losing precision, at the cost of an extra parse.

    ``path`` is a SQL expression that evaluates to a JSON path.
    """
    text = f"string(`{column}`)"
    # Variants preserve every digit, but reject JSON with duplicate keys.
    return expr(
        f"nvl(try_variant_get(try_parse_json({text}), {path}, 'string'), get_json_object({text}, {path}))"
    )


def preserve_numeric_id(
    parsed_id: Column, column: str, extract_id: Callable[[Column], Column]
) -> Column:
    """Return ``parsed_id``, preserving the producer's original digits if it was a JSON number.

    If the parser may have altered it, ``extract_id`` rereads it from a copy of the JSON with all numbers quoted.
    """
    numbers_quoted = regexp_replace(
        col(column).cast("string"), _NEXT_NUMBER_PATTERN, '$1"$2"'
    )
    return when(
        parsed_id.rlike(_NORMALIZED_NUMBER_PATTERN), extract_id(numbers_quoted)
    ).otherwise(parsed_id)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    variant_type = coalesce(
        substring_index(schema_of_variant(value), "<", 1), lit("VOID")
    )
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
        "VOID": "null",
    }
    lookup = map_from_arrays(lit(list(type_names)), lit(list(type_names.values())))
    return coalesce(try_element_at(lookup, variant_type), lit("number"))


def parse_long(text: Column) -> Column:
    """Parse an optionally signed digit string as a bigint. Return null for other input or on overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_truncated_long(text: Column) -> Column:
    """Parse a numeric string as a bigint, truncating toward zero. Return null for other input or on overflow."""
    return (
        regexp_replace(text, r"(?<=[0-9])\.[0-9]*\z", "")
        .try_cast("decimal(38, 18)")
        .try_cast("bigint")
    )
