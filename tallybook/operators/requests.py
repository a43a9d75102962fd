"""Validation of raw posting requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, from_json, length, when

from tallybook.functions.strict_json import (
    preserve_numeric_id,
    parse_long,
    with_json_object,
)
from tallybook.schemas import MAX_ACCOUNT_ID_LENGTH, MAX_TX_ID_LENGTH, REJECTED_REQUESTS

VALID = "valid"


def with_validation_verdict(requests: DataFrame) -> DataFrame:
    """Add a ``verdict`` column holding the first failed check, or ``valid``. Duplicate rows are preserved.

    Valid requests keep their ``account_id`` and ``amount_cents``; invalid ones keep their raw ``body``.
    Nothing is trimmed or rounded, because an ambiguous request must not move money.
    """
    parsed = with_json_object(
        requests, "body", "accountId: string, amountCents: string", "request"
    )
    typed = parsed.withColumns(
        {
            "account_id": _parse_account_id(),
            "amount_cents": parse_long(col("request.amountCents")),
        }
    )
    verdict = (
        when(col("request").isNull(), "bad_body")
        .when(
            col("account_id").isNull()
            | ~length("account_id").between(1, MAX_ACCOUNT_ID_LENGTH),
            "bad_account",
        )
        .when(col("amount_cents").isNull(), "bad_amount")
        .when(~length("tx_id").between(1, MAX_TX_ID_LENGTH), "bad_tx_id")
        .otherwise(VALID)
    )
    is_valid = col("verdict") == VALID
    return typed.withColumn("verdict", verdict).select(
        "request_id",
        "verdict",
        "tx_id",
        when(is_valid, col("account_id")).alias("account_id"),
        when(is_valid, col("amount_cents")).alias("amount_cents"),
        "received_at",
        when(~is_valid, col("body")).alias("body"),
    )


def valid_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(col("verdict") == VALID).drop("verdict", "body")


def refused_requests(validated: DataFrame) -> DataFrame:
    return (
        validated.filter(col("verdict") != VALID)
        .select(*REJECTED_REQUESTS.columns)
        .distinct()
    )


def count_requests_per_account(requests: DataFrame) -> DataFrame:
    """Count distinct requests per account, including invalid requests whose body can be parsed."""
    parsed = with_json_object(requests, "body", "accountId: string", "request")
    account_requests = parsed.select(
        "request_id", _parse_account_id().alias("account_id")
    ).filter("account_id != ''")
    return account_requests.groupBy("account_id").agg(
        count_distinct("request_id").alias("requests")
    )


def _parse_account_id() -> Column:
    return preserve_numeric_id(
        col("request.accountId"),
        "body",
        lambda body: from_json(body, "accountId string").accountId,
    )
