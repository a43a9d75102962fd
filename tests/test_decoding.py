"""Tests for decoding individual messages. All payloads, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col

from tallybook.functions.times import parse_iso, utc_day, utc_hour
from tallybook.operators import decoding
from tallybook.schemas import LINE_FIELDS, MESSAGES
from tests.support import (
    MAX_CENTS,
    at,
    make_dataframe,
    make_insert_event,
    make_message,
    rows,
)

DROPPED = None
PATHS = (decoding.BUFFERED_PATH, decoding.VIEW_PATH, decoding.DATABASE_PATH)


def make_payload_with_amount(amount_json: str) -> str:
    return f'{{"op":"c","after":{{"tx_id":"t","amount_cents":{amount_json}}}}}'


# Each case is an envelope followed by the expected (tx_id, amount_cents) for each ingest path in PATHS.
DECODING_CASES = [
    (make_payload_with_amount("500"), ("t", 500), ("t", 500), ("t", 500)),
    (make_payload_with_amount('"500"'), ("t", 500), ("t", 500), ("t", 500)),
    (
        make_payload_with_amount(str(MAX_CENTS)),
        ("t", MAX_CENTS),
        ("t", MAX_CENTS),
        ("t", MAX_CENTS),
    ),
    (make_payload_with_amount(str(MAX_CENTS + 1)), ("t", 0), ("t", 0), ("t", None)),
    (make_payload_with_amount("-12.7"), ("t", -12), ("t", 0), ("t", -12)),
    (make_payload_with_amount("12.0"), ("t", 12), ("t", 0), ("t", 12)),
    (
        make_payload_with_amount("12.0").replace("{", '{"payload":1,', 1),
        ("t", 12),
        ("t", 0),
        ("t", 12),
    ),
    (
        make_payload_with_amount("12345678.5"),
        ("t", 12345678),
        ("t", 0),
        ("t", 12345678),
    ),
    (
        make_payload_with_amount("9007199254740993.75"),
        ("t", 9007199254740993),
        ("t", 0),
        ("t", 9007199254740993),
    ),
    (make_payload_with_amount("0.99999999999999999999"), ("t", 0), ("t", 0), ("t", 0)),
    (make_payload_with_amount("1e3"), ("t", 1000), ("t", 0), ("t", 1000)),
    (make_payload_with_amount('"4859,00"'), ("t", 0), ("t", 0), ("t", None)),
    (make_payload_with_amount("true"), ("t", 0), ("t", 0), ("t", None)),
    ('{"op":"r","after":{"tx_id":"old","tx_id":"t"}}', ("t", 0), ("t", 0), ("t", None)),
    ('{"op":"c","after":{}}', ("", 0), ("", 0), (None, None)),
    ('{"op":"c","after":null}', DROPPED, ("", 0), (None, None)),
    ('{"op":"c"}', DROPPED, ("", 0), (None, None)),
    ('{"op":"C","after":{}}', DROPPED, DROPPED, DROPPED),
    ('{"op":"u","after":7}', DROPPED, DROPPED, DROPPED),
    ('{"after":{}}', DROPPED, DROPPED, DROPPED),
]

REJECTION_REASON_CASES = [
    (None, None),
    ("", None),
    (' {"op":"d"}\n', None),
    (" ", "not_json_object"),
    ("null", "not_json_object"),
    ('{"op":"c"', "not_json_object"),
    ("{'op':'c'}", "not_json_object"),
    ('[{"op":"c"}]', "not_json_object"),
    ('{"op":"c"} and more', "not_json_object"),
    ('{"op":"c"}}', "not_json_object"),
    ('{"op":"c"}{"op":"c"}', "not_json_object"),
    ('{"op":"c"},"more":1', "not_json_object"),
    ('{"op":"c",}', "not_json_object"),
    ('{"op":"c","unused":NaN}', "not_json_object"),
    ('{"op":"c","unused":[1,,2]}', "not_json_object"),
    (b'{"op":"c","unused":"\xff"}', "not_json_object"),
    ('{"op":"c","after":7}', "after_not_object"),
    ('{"op":"c","after":""}', "after_not_object"),
    ('{"op":"c","after":[]}', "after_not_object"),
    ('{"payload":{"after":"{\\"tx_id\\":\\"t\\"}","op":"r"}}', "after_not_object"),
    ('{"op":"c","after":{"account_id":"a"}}', "no_tx_id"),
    ('{"payload":"x","op":"c","after":{"tx_id":"t","account_id":""}}', "no_account_id"),
]


@pytest.mark.parametrize(
    "form", ["%s", '{"schema":null,"payload":%s}'], ids=["bare", "wrapped"]
)
@pytest.mark.parametrize("path", PATHS)
def test_decodes_malformed_row_images_per_ingest_path(spark, path, form):
    messages_df = make_dataframe(
        spark,
        MESSAGES,
        [
            make_message(offset, form % case[0])
            for offset, case in enumerate(DECODING_CASES)
        ],
    )
    classified_df = decoding.triage_facts(messages_df, path)
    expected_values = [case[1 + PATHS.index(path)] for case in DECODING_CASES]
    expected = [
        (offset, *values)
        for offset, values in enumerate(expected_values)
        if values is not DROPPED
    ]
    assert (
        rows(decoding.accepted(classified_df), "msg_offset", "tx_id", "amount_cents")
        == expected
    )
    assert decoding.get_rejected_messages(classified_df).count() == 0


def test_rejected_messages_include_first_reason_and_raw_bytes(spark):
    messages = [
        make_message(offset, value, key=b"key")
        for offset, (value, _) in enumerate(REJECTION_REASON_CASES)
    ]
    rejected_df = decoding.get_rejected_messages(
        decoding.classify_events(make_dataframe(spark, MESSAGES, messages))
    )
    expected = [
        (0, message[0], reason, b"key", message[4])
        for message, (_, reason) in zip(messages, REJECTION_REASON_CASES)
        if reason
    ]
    assert rows(rejected_df) == expected


def test_json_object_validation_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    valid_payload = json.dumps(
        {
            "payload": {
                **make_insert_event("t", 'a"', 1, 5),
                "before": [1.5, {"x": None}],
            },
            "after": 7,
        }
    )
    payloads = []
    for _ in range(20_000):
        payload = valid_payload
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice([*'{}[]",:\\ 0-.e', ""])
                + payload[pos + rng.choice([0, 1, 1, 9]) :]
            )
        payloads.append(payload)

    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    messages_df = make_dataframe(
        spark,
        MESSAGES,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    forms = rows(
        decoding.parse_envelopes(messages_df, LINE_FIELDS).select("msg_offset", "form")
    )
    assert [
        payload
        for payload, (_, form) in zip(payloads, forms, strict=True)
        if is_json_object(payload) != (form != "invalid")
    ] == []


def test_timestamps_use_utc_regardless_of_session_timezone(spark):
    raw_timestamps = [
        "2025-03-01T01:00:00.250Z",
        "2025-03-01T03:00:00+02:00",
        "2025-03-01T01:00:00",
        "2025-03-01",
    ]
    raw_timestamps += ["12:30", "now"]
    parsed_df = spark.createDataFrame(
        list(enumerate(raw_timestamps)), "number int, text string"
    ).withColumn("moment", parse_iso(col("text")))
    expected_timestamps = [
        at(hours=1, milliseconds=250),
        at(hours=1),
        at(hours=1),
        at(),
        None,
        None,
    ]
    expected = [
        (i, ts, ts and ts.date(), ts and ts.hour)
        for i, ts in enumerate(expected_timestamps)
    ]
    assert (
        rows(
            parsed_df.select("number", "moment", utc_day("moment"), utc_hour("moment"))
        )
        == expected
    )
