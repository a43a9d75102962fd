"""Convert valid requests into journal lines with sequence numbers and running balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    unix_micros,
    when,
)

from tallybook.functions.money import to_cents, to_wide_decimal
from tallybook.operators.ordered import row_number, with_window_measures, cumulative_sum
from tallybook.operators.picks import first_per_key, get_latest_per_key
from tallybook.operators.skew import skew_aware_join, narrowed
from tallybook.sources.workspace import row_count


def with_transaction_ids(requests: DataFrame) -> DataFrame:
    """Fill each missing ``tx_id`` with a deterministic version 8 UUID derived from the request's content.

    A random id would differ on a rerun or a task retry, and the request would be posted again.
    """
    content = concat_ws(
        "|", "request_id", unix_micros("received_at"), "amount_cents", "account_id"
    )
    uuid = regexp_replace(
        sha2(content, 256), "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
    return requests.withColumn("tx_id", coalesce("tx_id", uuid))


def filter_unposted_requests(requests: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the first request for each transaction id that is not yet in the journal."""
    deduplicated = first_per_key(
        requests.drop("received_at"), ["tx_id"], ["request_id"]
    )
    return deduplicated.join(journal, "tx_id", "left_anti")


def with_seq_and_balance(postings: DataFrame, running_state: DataFrame) -> DataFrame:
    """Add ``event_seq`` and ``balance_after`` in ``request_id`` order, continuing from the running state.

    An account's state is unioned in as a row that sorts before its postings, which avoids a join on
    the account. Accounts without state start at zero. A balance that overflows 64 bits fails the job.
    """
    num_postings = row_count(postings)
    opening_balances = narrowed(
        running_state, postings.select("account_id"), num_postings
    ).select(
        "account_id",
        col("balance_cents").alias("amount_cents"),
        col("next_seq").alias("numbers_taken"),
    )
    increments = postings.withColumn("numbers_taken", lit(1)).unionByName(
        opening_balances, allowMissingColumns=True
    )
    lines = with_window_measures(
        increments,
        ["account_id"],
        ["request_id"],
        num_postings,
        event_seq=cumulative_sum(col("numbers_taken")),
        balance_after=cumulative_sum(to_wide_decimal("amount_cents")),
    )
    return (
        lines.filter(col("request_id").isNotNull())
        .withColumn("balance_after", to_cents(col("balance_after")))
        .drop("numbers_taken")
    )


def with_line_ids(lines: DataFrame, last_id: int) -> tuple[DataFrame, int]:
    """Assign sequential ids after ``last_id`` in ``request_id`` order; return the lines and the highest id.

    There are no gaps, so the ids are the same however the requests are batched.
    """
    num_lines = row_count(lines)
    numbered = with_window_measures(
        lines.withColumn("_ledger", lit(0)),
        ["_ledger"],
        ["request_id"],
        num_lines,
        id=row_number(),
    )
    return (
        numbered.drop("_ledger").withColumn("id", col("id") + last_id),
        last_id + num_lines,
    )


def compute_closing_state(lines: DataFrame) -> DataFrame:
    """Return each account's running state after ``lines``, which must be consecutively numbered."""
    latest = get_latest_per_key(
        lines.select("account_id", "event_seq", "balance_after"),
        ["account_id"],
        ["event_seq"],
    )
    return latest.selectExpr(
        "account_id", "balance_after AS balance_cents", "event_seq AS next_seq"
    )


def lookup_receipt_lines(
    requests: DataFrame, journal: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Return the line for each requested ``tx_id``. ``posted_by`` is its request id, or null for an existing line."""
    columns = ["tx_id", "account_id", "event_seq", "balance_after"]
    existing = journal.join(
        requests.select("tx_id").distinct(), "tx_id", "left_semi"
    ).select("id", *columns)
    newly_posted = new_lines.select(*columns, col("request_id").alias("posted_by"))
    return (
        first_per_key(existing, ["tx_id"], ["id"])
        .drop("id")
        .unionByName(newly_posted, allowMissingColumns=True)
    )


def build_receipts(requests: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Build each request's receipt from :func:`lookup_receipt_lines`. Retries get the original posting's values."""
    joined = skew_aware_join(
        requests.select("request_id", "tx_id"),
        receipt_lines,
        ["tx_id"],
        ["request_id"],
        "inner",
    )
    status = (
        when(col("posted_by").isNull(), "in_journal")
        .when(col("posted_by") == col("request_id"), "posted")
        .otherwise("retried")
    )
    return joined.select(
        "request_id",
        status.alias("status"),
        "tx_id",
        "account_id",
        "event_seq",
        col("balance_after").alias("balance_after_cents"),
    )
