"""I/O for the CDC topic, backed by Kafka or by Parquet files containing its messages.

A broker address has the form ``kafka://host:port[,host:port]/topic[?option=value&...]``. Options are
passed to Spark's Kafka connector, which must be on the classpath. Any other address is a file path.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.schemas import JOURNAL_SOURCE, MESSAGES, TOPIC_PREFIX
from tallybook.settings import default_if_blank, get_shuffle_parallelism
from tallybook.sources.tables import read_rows

JOURNAL_TOPIC = f"{TOPIC_PREFIX}.{JOURNAL_SOURCE}"
DEFAULT_BROKERS = "localhost:9092"

_EARLIEST = -2


def is_broker(address: str) -> bool:
    return address.startswith("kafka://")


def get_broker_options(address: str) -> dict[str, str]:
    """Parse a broker address into Kafka connector options, defaulting to the earliest offsets."""
    url = urlsplit(address)
    return {
        "kafka.bootstrap.servers": default_if_blank(url.netloc, DEFAULT_BROKERS),
        "subscribe": default_if_blank(url.path.strip("/"), JOURNAL_TOPIC),
        "startingOffsets": "earliest",
        **dict(parse_qsl(url.query)),
    }


def from_broker_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``MESSAGES`` schema."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_id"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("msg_ts"),
    )


def to_broker_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. Each partition must be sent by a single task to preserve order."""
    return (
        messages.repartition("topic", "partition_id")
        .sortWithinPartitions("topic", "partition_id", "msg_offset")
        .selectExpr(
            "topic",
            "int(partition_id) AS partition",
            "msg_key AS key",
            "msg_value AS value",
        )
    )


def send_to_broker(messages: DataFrame, address: str) -> None:
    """Send messages to their topics and partitions with at-least-once delivery. The broker assigns new offsets."""
    options = {
        key: value
        for key, value in get_broker_options(address).items()
        if key.startswith("kafka.")
    }
    to_broker_records(messages).write.format("kafka").options(**options).save()


def read_topic(spark: SparkSession, address: str) -> DataFrame:
    """Read all messages currently in the topic as a batch."""
    if is_broker(address):
        return from_broker_records(
            spark.read.format("kafka")
            .options(**_get_read_options(spark, address))
            .load()
        )
    return read_rows(spark, MESSAGES, address)


def read_broker_stream(
    spark: SparkSession, address: str, positions: Mapping[int, int], block_size: int
) -> DataFrame:
    """Read the Kafka topic at ``address`` as a stream."""
    options = get_stream_options(spark, address, positions, block_size)
    return from_broker_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def get_stream_options(
    spark: SparkSession, address: str, positions: Mapping[int, int], block_size: int
) -> dict[str, str]:
    """Return Kafka source options that read up to ``block_size`` offsets per micro-batch.

    Each partition starts at its offset in ``positions``, or at the earliest offset if it has none.
    """
    options = {
        "maxOffsetsPerTrigger": str(block_size),
        **_get_read_options(spark, address),
    }
    if positions:
        # The connector requires starting offsets for either all partitions or none.
        start_offsets = {
            partition: positions.get(partition, _EARLIEST)
            for partition in range(partition_count(spark, options))
        }
        options["startingOffsets"] = json.dumps({options["subscribe"]: start_offsets})
    return options


def partition_count(spark: SparkSession, options: Mapping[str, str]) -> int:
    """Fetch the subscribed topic's partition count from the broker."""
    admin_config = {
        key.removeprefix("kafka."): value
        for key, value in options.items()
        if key.startswith("kafka.")
    }
    topic = options["subscribe"]
    with closing(
        getattr(spark._jvm, "org.apache.kafka.clients.admin.AdminClient").create(
            admin_config
        )
    ) as admin:
        return len(
            admin.describeTopics([topic]).allTopicNames().get()[topic].partitions()
        )


def _get_read_options(spark: SparkSession, address: str) -> dict[str, str]:
    """Return read options with a default ``minPartitions``, so a skewed partition is decoded by multiple tasks."""
    return {
        "minPartitions": str(get_shuffle_parallelism(spark)),
        **get_broker_options(address),
    }
