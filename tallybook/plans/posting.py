"""Jobs that process posting requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallybook.functions.money import net_sum
from tallybook.operators import posting
from tallybook.operators.requests import (
    VALID,
    with_validation_verdict,
    refused_requests,
    valid_requests,
)
from tallybook.operators.skew import skew_aware_join
from tallybook.plans.locations import open_store, resolve_output_dir, iter_run_feeds
from tallybook.schemas import (
    FACTS,
    JOURNAL,
    LINE_FIELDS,
    NUMERIC_FIELDS,
    PROJECTION,
    REQUESTS,
    RUNNING_STATE,
)
from tallybook.settings import default_if_blank
from tallybook.sources.folders import read_table, get_table_path
from tallybook.sources.tables import read_rows, write_rows
from tallybook.sources.workspace import cached, materialize
from tallybook.streaming.ingest import TRACED_FACTS
from tallybook.streaming.ledger import LedgerPipeline
from tallybook.streaming.posting import POSTED_JOURNAL, post_batch, start_posting
from tallybook.streaming.runner import StreamConfig

# Maps receipt columns to the JSON field names that callers expect.
_RECEIPT_MEMBERS = {
    "request_id": "requestId",
    "tx_id": "txId",
    "account_id": "accountId",
    "event_seq": "eventSeq",
    "balance_after_cents": "balanceAfterCents",
}


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's validation result (valid or a rejection reason) without posting anything.

    Valid requests are written as typed rows, and invalid ones are quarantined with their raw body.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    with cached(
        with_validation_verdict(read_table(spark, data_dir, REQUESTS))
    ) as validated:
        valid = write_rows(
            valid_requests(validated).distinct(), f"{resolved_dir}/valid_requests"
        )
        rejected = write_rows(
            refused_requests(validated), f"{resolved_dir}/refused_requests"
        )
    results = valid.withColumn("verdict", lit(VALID)).unionByName(
        rejected, allowMissingColumns=True
    )
    return results.select("request_id", "verdict", "account_id", "amount_cents")


def post_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests_path: str | None = None,
) -> DataFrame:
    """Post a batch of requests against the existing journal and running state, and return the new journal lines.

    The journal, running state and quarantine are updated in one commit. Reruns into the same output
    directory are idempotent because transactions already in the journal are skipped.
    """
    store = open_store(spark, data_dir, output_dir, JOURNAL, RUNNING_STATE)
    post_batch(
        store,
        read_rows(
            spark,
            REQUESTS,
            default_if_blank(requests_path, get_table_path(data_dir, REQUESTS)),
        ),
    )
    return store.last_appended(POSTED_JOURNAL).select("request_id", *LINE_FIELDS)


def post_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamConfig = StreamConfig(batches=3),
) -> DataFrame:
    """Post requests in micro-batches, and return the running state with each account's count of new lines."""
    store = open_store(spark, data_dir, output_dir, JOURNAL, RUNNING_STATE)
    for run_feed in iter_run_feeds(
        spark, feed, data_dir, store.root, REQUESTS, "request_id"
    ):
        start_posting(store, run_feed).awaitTermination()
    posted_counts = (
        store.appended(JOURNAL)
        .groupBy("account_id")
        .agg(count("*").alias("posted_lines"))
    )
    accounts = (
        store.read(RUNNING_STATE)
        .join(posted_counts, "account_id", "left")
        .fillna(0, ["posted_lines"])
    )
    return accounts.select("account_id", "posted_lines", "balance_cents", "next_seq")


def posting_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON receipt for every valid request. A retried transaction ID gets its original posting's receipt."""
    journal = read_table(spark, data_dir, JOURNAL)
    running_state = read_table(spark, data_dir, RUNNING_STATE)
    valid = valid_requests(
        with_validation_verdict(read_table(spark, data_dir, REQUESTS))
    ).distinct()
    path = f"{resolve_output_dir(spark, output_dir)}/receipts"
    with (
        cached(posting.with_transaction_ids(valid)) as requests,
        cached(posting.filter_unposted_requests(requests, journal)) as postings,
        cached(
            posting.lookup_receipt_lines(
                requests, journal, posting.with_seq_and_balance(postings, running_state)
            )
        ) as receipt_lines,
    ):
        receipts = posting.build_receipts(requests, receipt_lines)
        documents = receipts.withColumnsRenamed(_RECEIPT_MEMBERS)
        documents.write.json(path)
    return spark.read.schema(documents.schema).json(path).toDF(*receipts.columns)


def requests_to_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Run the pipeline end to end: post requests, publish the new lines, and consume them into facts and balances.

    Each stage checkpoints its own progress, so a rerun completes any remaining work. The job fails unless
    the final projection matches the running state for the accounts that received postings.
    """
    ledger = _run_ledger(spark, data_dir, output_dir, feed)
    totals = ledger.facts.read(FACTS).groupBy("account_id")
    totals = totals.agg(
        count("*").alias("facts"), net_sum("amount_cents").alias("net_cents")
    )
    balances = ledger.balances.read(PROJECTION).select(
        "account_id", "balance_cents", "last_event_seq"
    )
    return totals.join(balances, "account_id")


def run_ledger_continuously(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamConfig = StreamConfig(batches=3),
) -> DataFrame:
    """Run posting, publishing and both consumers as requests arrive, and trace each posting through the stages.

    With a trigger interval, the four stages run concurrently until one is stopped. Otherwise each batch of
    requests reaches facts and balances before the next arrives, and every stage restarts between batches.
    """
    ledger = _run_ledger(spark, data_dir, output_dir, feed)
    requests = ledger.journal.appended(POSTED_JOURNAL).select("tx_id", "request_id")
    balances = ledger.balances.read(PROJECTION).selectExpr(
        "account_id",
        "last_event_seq AS projected_seq",
        "balance_cents AS projected_cents",
    )
    facts = skew_aware_join(
        ledger.facts.read(TRACED_FACTS),
        materialize(balances),
        ["account_id"],
        ["tx_id"],
    )
    return facts.join(requests, "tx_id").select(
        "request_id",
        "account_id",
        *NUMERIC_FIELDS,
        "partition_id",
        "msg_offset",
        "projected_seq",
        "projected_cents",
    )


def _run_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: StreamConfig
) -> LedgerPipeline:
    resolved_dir = resolve_output_dir(spark, output_dir)
    ledger = LedgerPipeline(
        open_store(spark, data_dir, f"{resolved_dir}/ledger", JOURNAL, RUNNING_STATE),
        resolved_dir,
    )
    for run_feed in iter_run_feeds(
        spark, feed, data_dir, ledger.journal.root, REQUESTS, "request_id"
    ):
        ledger.run(run_feed)
        if run_feed.interval:
            # Drain postings that were in flight when the stages stopped.
            ledger.run(replace(run_feed, interval=None))
    ledger.require_in_step()
    return ledger
