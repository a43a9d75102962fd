"""Tests for Kafka ingest options and record conversion. All messages are synthetic."""

from __future__ import annotations

import pytest
from tallybook.schemas import FACTS, MESSAGES, OFFSETS
from tallybook.sources import topic
from tests.support import (
    assert_results_equal,
    at,
    make_dataframe,
    make_insert_event,
    make_message,
    query,
    rows,
)


def test_stream_options_limit_batch_size_and_resume_from_group_offsets(
    spark, monkeypatch
):
    monkeypatch.setattr(topic, "partition_count", lambda session, options: 3)
    options = topic.get_stream_options(spark, "kafka://one:9092/books", {1: 41}, 1000)
    assert options["startingOffsets"] == '{"books": {"0": -2, "1": 41, "2": -2}}'
    assert options["maxOffsetsPerTrigger"] == "1000"


def test_parses_kafka_url_into_connector_options():
    assert topic.get_broker_options(
        "kafka://one:9092,two:9092/books?maxOffsetsPerTrigger=5"
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "books",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.get_broker_options("kafka://")["subscribe"] == topic.JOURNAL_TOPIC


def test_kafka_records_preserve_offset_order_and_round_trip(spark):
    messages_df = make_dataframe(
        spark,
        MESSAGES,
        [make_message(offset, str(offset), 3, b"key") for offset in (2, 0, 1)],
    )
    records_df = topic.to_broker_records(messages_df)
    assert [bytes(record.value) for record in records_df.collect()] == [
        b"0",
        b"1",
        b"2",
    ]
    timestamp_expr = f"timestamp_seconds({at().timestamp()} + offset) AS timestamp"
    received_df = records_df.selectExpr(
        "*", "bigint(string(value)) AS offset", timestamp_expr
    )
    assert_results_equal(topic.from_broker_records(received_df), messages_df.toArrow())
