"""Detect personal data (PII) by matching and expanding anchors.

A single Aho-Corasick pass finds every at-sign, digit, URL scheme and identifier keyword. Small parsers
then expand each anchor to a full value and validate it, so ordinary text is scanned only once
regardless of the number of PII kinds.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.llm.batches import map_text_batches
from tallybook.llm.spans import mask_spans

BASE_KINDS = ("email", "ip", "card", "phone")

Expander = Callable[[str, int, int, int], tuple[int, int] | None]

_EMAIL_LOCAL_CHARS = string.ascii_lowercase + string.digits + "._%+-"
_IPV6_CHARS = string.digits + "abcdef:"
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
_STREET_WORDS = (" street", " avenue", " road", " boulevard", " lane")
_STREET_PREFIX_PATTERN = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[a-z]?(?: [^\W\d]{2,20}){1,3}\Z"
)
_MAX_STREET_PREFIX_LENGTH = 70
_KEYWORD_GAP_PATTERN = r"(?: (?:number|no\.?|nr\.?|id))?(?: is)?[ :#=]{1,4}"


class _Parser(NamedTuple):
    kind: str
    anchors: tuple[str, ...]
    expand: Expander
    """Return a value's span, given the lowercased text, the anchor's span and the end of this parser's last match."""
    is_valid: Callable[[str], bool] = bool


def _expand_around_anchor(prefix_chars: str, suffix_regex: str) -> Expander:
    """Build an expander that matches one or more ``prefix_chars`` before the anchor and ``suffix_regex`` after it."""
    allowed_chars = frozenset(prefix_chars)
    suffix_pattern = re.compile(suffix_regex)

    def expand(text: str, start: int, end: int, floor: int) -> tuple[int, int] | None:
        value_start = start
        while value_start > floor and text[value_start - 1] in allowed_chars:
            value_start -= 1
        match = suffix_pattern.match(text, end) if value_start < start else None
        return match and (value_start, match.end())

    return expand


def _expand_from_anchor(value: str) -> Expander:
    """Build an expander that matches the ``value`` regex starting at the anchor."""
    pattern = re.compile(value)

    def expand(text: str, start: int, end: int, floor: int) -> tuple[int, int] | None:
        match = pattern.match(text, start)
        return match and match.span()

    return expand


def _expand_after_keyword(value: str, gap: str = _KEYWORD_GAP_PATTERN) -> Expander:
    """Build an expander that matches the ``value`` regex after a keyword starting at a word boundary."""
    pattern = re.compile(rf"{gap}({value})(?!\w)")

    def expand(text: str, start: int, end: int, floor: int) -> tuple[int, int] | None:
        match = (
            None if start and text[start - 1].isalnum() else pattern.match(text, end)
        )
        return match and match.span(1)

    return expand


def _expand_street_address(
    text: str, start: int, end: int, floor: int
) -> tuple[int, int] | None:
    """Expand a suffix such as "street" to include the preceding house number and street name."""
    if text[end : end + 1].isalnum():
        return None
    match = _STREET_PREFIX_PATTERN.search(
        text, max(floor, start - _MAX_STREET_PREFIX_LENGTH), start
    )
    return match and (match.start(), end)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (
            sum(digits[::2])
            + sum(_LUHN_DOUBLED_DIGITS[digit] for digit in digits[1::2])
        )
        % 10
        == 0
    )


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = re.split("[ -]", value)
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def _has_capitalized_name(value: str) -> bool:
    return all(word[0].isupper() for word in value.split()[1:-1])


_DIGITS = tuple(string.digits)
_PARSERS = (
    _Parser(
        "email",
        ("@",),
        _expand_around_anchor(_EMAIL_LOCAL_CHARS, r"[a-z0-9-]++(?:\.[a-z0-9-]++)++"),
    ),
    _Parser(
        "ip",
        _DIGITS,
        _expand_from_anchor(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
    ),
    _Parser("card", _DIGITS, _expand_from_anchor(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    _Parser(
        "phone",
        ("+",),
        _expand_from_anchor(r"\+[0-9][ ().0-9-]+[0-9]"),
        _digit_count_validator(10, 15),
    ),
    # Adjacent numbers match as a single digit sequence that is too long for the card and phone parsers above.
    _Parser(
        "adjoining_card",
        _DIGITS,
        _expand_from_anchor(
            r"(?<![\w.])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)"
        ),
        _is_card,
    ),
    _Parser(
        "adjoining_phone",
        ("+",),
        _expand_from_anchor(r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}?(?= [0-9])"),
    ),
    _Parser(
        "local_phone",
        ("tel", "telephone", "phone", "mobile", "fax"),
        _expand_after_keyword(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}"),
    ),
    _Parser(
        "spelled_email",
        ("[at]", " [at] ", "(at)", " (at) "),
        _expand_around_anchor(
            _EMAIL_LOCAL_CHARS, r"[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
        ),
    ),
    _Parser(
        "login",
        ("http://", "https://", "ftp://", "sftp://", "ssh://"),
        _expand_after_keyword(r"[^\s/@?#]++(?=@)", gap=""),
    ),
    _Parser(
        "ipv6",
        ("ip", "ipv6", "address"),
        _expand_after_keyword(f"[{_IPV6_CHARS}]{{6,39}}"),
        _is_ipv6,
    ),
    _Parser("street", _STREET_WORDS, _expand_street_address, _has_capitalized_name),
    _Parser(
        "iban",
        ("iban", "account"),
        _expand_after_keyword(
            r"[a-z]{2}[0-9]{2} ?[a-z0-9]{4}(?: ?(?=[a-z]{0,3}[0-9])[a-z0-9]{1,4}+){2,7}"
        ),
        _is_iban,
    ),
    _Parser(
        "account",
        ("account", "acct", "routing"),
        _expand_after_keyword(r"[0-9](?:[ -]?[0-9]){5,19}"),
    ),
    _Parser(
        "national_id",
        ("ssn", "social security"),
        _expand_after_keyword(r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"),
        _is_social_security_number,
    ),
    _Parser(
        "passport",
        ("passport",),
        _expand_after_keyword(r"[a-z0-9]{6,9}"),
        _digit_count_validator(5, 9),
    ),
)


def find_personal_data(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match, sorted by start.

    Offsets are in code points. The base kinds are email addresses, IPv4 addresses, Luhn-valid card
    numbers and international phone numbers. Matches are leftmost and non-overlapping within each kind,
    and substrings of a match that fails validation are not retried. Additional kinds are reported only
    when not covered by a base match.

    Texts are never truncated; null or empty texts have no spans. Rows are scanned independently,
    including duplicates. An existing ``spans`` column is replaced; all other columns are preserved.
    """
    automaton = _build_anchor_automaton()

    def scan_batch(texts: pa.Array) -> tuple:
        return ([_scan(text, automaton) for text in texts.to_pylist()],)

    return map_text_batches(
        docs,
        text_column,
        scan_batch,
        "spans array<struct<kind: string, start: int, end: int>>",
    )


def mask_personal_data(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add ``masked_text``, replacing each :func:`find_personal_data` match with a placeholder such as ``[EMAIL]``.

    The column is null for rows without matches, to avoid copying unchanged text back from Python.
    """
    automaton = _build_anchor_automaton()

    def mask_batch(texts: pa.Array) -> tuple:
        scanned = ((text, _scan(text, automaton)) for text in texts.to_pylist())
        return (
            [mask_spans(text, spans) if spans else None for text, spans in scanned],
        )

    return map_text_batches(docs, text_column, mask_batch, "masked_text string")


def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and parser indices."""
    automaton = ahocorasick.Automaton()
    for anchor in sorted({anchor for parser in _PARSERS for anchor in parser.anchors}):
        parser_indices = [
            index for index, parser in enumerate(_PARSERS) if anchor in parser.anchors
        ]
        automaton.add_word(anchor, (len(anchor), parser_indices))
    automaton.make_automaton()
    return automaton


def _scan(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    # Lowercase only ASCII letters to preserve character offsets.
    lowercased = text.encode().lower().decode()
    match_ends = [0] * len(_PARSERS)
    matches = []
    for last_pos, (length, parser_indices) in automaton.iter(lowercased):
        start = last_pos + 1 - length
        for index in parser_indices:
            parser = _PARSERS[index]
            if start >= match_ends[index] and (
                bounds := parser.expand(
                    lowercased, start, last_pos + 1, match_ends[index]
                )
            ):
                value_start, match_ends[index] = bounds
                if parser.is_valid(text[value_start : match_ends[index]]):
                    matches.append((value_start, index, match_ends[index]))

    spans, covered_end = [], 0
    for start, index, end in sorted(matches):
        kind = _PARSERS[index].kind
        if kind in BASE_KINDS or end > covered_end:
            spans.append((kind, start, end))
            covered_end = max(covered_end, end)
    return spans
