"""Test the PII and secret scanners. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string

import pytest

from tallybook.llm import jobs, personal_data, secret_scan
from tallybook.llm.grammars import infer_automaton, encode_symbols
from tallybook.llm.personal_data import find_personal_data, mask_personal_data
from tallybook.llm.secret_scan import credentials_by_rule, find_secrets, learn_formats
from tests.llm.corpus import documents, sort_by_id, generate_random_words


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(digits):
    return (
        sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(reversed(digits)))
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def scan_with_regex(text, patterns):
    matches = [
        (kind, match)
        for kind, (pattern, _) in patterns.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if patterns[kind][1](match)],
        key=lambda s: s[1],
    )


def generate_fuzz_texts(fragments):
    rng = random.Random(4)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(6000)]


def test_base_pii_spans_match_reference_regexes(spark):
    fragments = [
        *"@@...+-() \n1290aZİ😀٣%",
        "255",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 (555) 010",
        "a@b.c",
    ]
    kinds = set()
    for row in find_personal_data(
        documents(spark, generate_fuzz_texts(fragments))
    ).collect():
        base_spans = [
            tuple(span) for span in row.spans if span.kind in personal_data.BASE_KINDS
        ]
        assert base_spans == scan_with_regex(row.text, PII_PATTERNS)
        kinds.update(kind for kind, *_ in base_spans)
    assert kinds == set(personal_data.BASE_KINDS)


def test_masks_contextual_and_adjacent_pii_without_false_positives(spark):
    cases = {
        "😀 Mail Jo.Doe@example.com, or 192.0.2.7.": "😀 Mail [EMAIL], or [IP].",
        "+1 (555) 010-3296 4111111111111111 ok": "[ADJOINING_PHONE] [ADJOINING_CARD] ok",
        "4111-1111-1111-1111 4111111111111112": "[ADJOINING_CARD] 4111111111111112",
        "+44 20 7946 0958.": "[PHONE].",
        "Tel: (555) 010-3296.": "Tel: [LOCAL_PHONE].",
        "jo [at] example [dot] org": "[SPELLED_EMAIL]",
        "https://jo:hunter2@localhost/x": "https://[LOGIN]@localhost/x",
        "IP 2001:db8::1 here": "IP [IPV6] here",
        "at 12 Old Mill Road, left": "at [STREET], left",
        "IBAN: GB82 WEST 1234 5698 7654 32 and": "IBAN: [IBAN] and",
        "Account no. 12345678": "Account no. [ACCOUNT]",
        "SSN 123-45-6789, passport X1234567": "SSN [NATIONAL_ID], passport [PASSPORT]",
        "IBAN GB83 WEST 1234 5698 7654 32, SSN 000-45-6789, hotel 5550103296": None,
        "version 2.0, 3 miles of road, passport control, @jo, 1.2.3.256": None,
    }
    assert {
        row.text: row.masked_text
        for row in mask_personal_data(documents(spark, cases)).collect()
    } == cases


def test_pii_scan_handles_edge_cases(spark):
    long_text = (
        "1" * 300_000
        + ".1.1.1 "
        + "a" * 1_000_000
        + " "
        + "@+" * 100_000
        + " jo@example.com"
    )
    rows = [(1, None), (2, ""), (3, long_text), (None, "a@b.c"), (None, "a@b.c")]
    docs = spark.createDataFrame(
        [(*row, 1) for row in rows], "doc_id long, text string, spans int"
    )
    spans = [
        [tuple(span) for span in row.spans]
        for row in sort_by_id(find_personal_data(docs))
    ]
    assert spans == [
        [],
        [],
        [("email", len(long_text) - 14, len(long_text))],
        [("email", 0, 5)],
        [("email", 0, 5)],
    ]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_base_secret_spans_match_reference_regexes(spark):
    fragments = [*"=:\"' \n😀", "Token", "api_KEY=", "ſecret", "to\N{KELVIN SIGN}en"]
    fragments += ["AKIA", "0123456789", "abcdef12", "Q"]
    docs = documents(spark, generate_fuzz_texts(fragments))
    kinds = set()
    for row in find_secrets(
        docs, learn_formats(credentials_by_rule(docs), docs)
    ).collect():
        base_spans = [
            span[:3] for span in row.spans if span.kind in secret_scan.BASE_KINDS
        ]
        assert base_spans == scan_with_regex(row.text, SECRET_PATTERNS)
        kinds.update(kind for kind, *_ in base_spans)
    assert kinds == set(secret_scan.BASE_KINDS)


def generate_api_key(rng):
    return "zz_live_" + "".join(rng.choices(string.ascii_letters + string.digits, k=24))


def test_state_merging_preserves_fixed_prefix_and_generalizes_random_suffix():
    rng = random.Random(5)
    automaton = infer_automaton([generate_api_key(rng) for _ in range(300)], 0.05)
    assert len("zz_live_") < len(automaton.successors) < 14
    assert all(
        sum(map(math.exp, state)) == pytest.approx(1)
        for state in automaton.log_probabilities
    )
    unseen = generate_api_key(rng)
    assert (
        automaton.log_likelihood(encode_symbols(unseen))
        > automaton.log_likelihood(encode_symbols(unseen[::-1])) + 30
    )


def test_detects_learned_credential_formats_without_context_keywords(spark):
    rng = random.Random(6)
    examples = [("shop", generate_api_key(rng)) for _ in range(200)] + [
        ("digest", rng.randbytes(10).hex()) for _ in range(200)
    ]
    examples += [(None, "abc"), ("shop", None), ("shop", "not a key")]
    prose = [" ".join(generate_random_words(rng, 200)) for _ in range(50)]
    unseen = [("shop", generate_api_key(rng)) for _ in range(50)] + [
        ("digest", rng.randbytes(10).hex()) for _ in range(50)
    ]
    non_secrets = [
        "counterrevolutionaries",
        "4111111111111112",
        "some_long_variable_name",
        "/usr/local/share/doc",
    ]
    docs = documents(
        spark, [f"see {value}." for _, value in unseen] + non_secrets + prose
    )
    formats = learn_formats(
        spark.createDataFrame(examples, "kind string, value string"), docs
    )
    result = sort_by_id(find_secrets(docs, formats))
    assert [[span[:4] for span in row.spans] for row in result[:100]] == [
        [("learned", 4, 4 + len(value), kind)] for kind, value in unseen
    ]
    assert result[0].masked_text == "see [LEARNED]."
    assert not any(row.spans or row.masked_text for row in result[100:])


def test_secret_scan_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "word " * 400_000 + "f" * 100_000),
        (None, "token=abcdef"),
        (None, "token=abcdef"),
    ]
    docs = spark.createDataFrame(
        [(*row, 1, 2) for row in rows], "doc_id long, text string, spans int, found int"
    )
    expected = [
        [],
        [],
        [("hex", 2_000_000, 2_100_000)],
        [("assign", 0, 12)],
        [("assign", 0, 12)],
    ]
    for train_docs in (docs, docs.limit(0)):
        formats = learn_formats(credentials_by_rule(train_docs), train_docs)
        assert [
            [span[:3] for span in row.spans]
            for row in sort_by_id(find_secrets(docs, formats))
        ] == expected
    assert find_secrets(docs.limit(0), formats).collect() == []


@pytest.mark.parametrize(
    ("job", "patterns"),
    [(jobs.personal_data_report, PII_PATTERNS), (jobs.secret_report, SECRET_PATTERNS)],
)
def test_reports_match_reference_regexes_on_sample_corpus(
    spark, sample_ledger, job, patterns
):
    docs = spark.read.parquet(f"{sample_ledger}/documents.parquet")
    for row in job(spark, sample_ledger).join(docs, "doc_id", "right").collect():
        spans = scan_with_regex(row.text, patterns)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in patterns] == [
            [s[0] for s in spans].count(kind) for kind in patterns
        ]
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in patterns
        ] == serialized_spans
