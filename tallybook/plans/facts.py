"""Maintenance and reporting jobs for the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, size

from tallybook.functions.times import now
from tallybook.operators import fact_checks, facts
from tallybook.plans.locations import open_store, resolve_output_dir
from tallybook.schemas import FACTS, JOURNAL
from tallybook.sources.folders import has_table, read_table, get_table_path
from tallybook.sources.tables import write_rows

BACKFILLED_FACTS = FACTS.extended(reason="string")


def cluster_fact_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: int | None = None,
) -> DataFrame:
    """Rewrite the facts sorted by account, sequence and id, and return each row with its file and row number.

    Single-account reads can then use file statistics for data skipping. Spark chooses the
    number of files from the size of the data, unless ``files`` is given.
    """
    clustered_df = _write_sorted(
        read_table(spark, data_dir, FACTS), resolve_output_dir(spark, output_dir), files
    )
    return facts.with_file_positions(clustered_df).select(
        *FACTS.columns, "file_no", "row_no"
    )


def account_fact_range(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    *,
    account_id: str = "house-clearing",
    first_seq: int = 20,
    last_seq: int = 400,
) -> DataFrame:
    """Read one account's facts for a range of sequence numbers from the sorted table, using data skipping.

    ``table_dir`` is the output directory of :func:`cluster_fact_table` or ``maintain_sorted_facts``. If it
    has no fact table yet, the facts in ``data_dir`` are sorted and written there first.
    """
    folder = resolve_output_dir(spark, table_dir)
    if not has_table(spark, folder, FACTS):
        _write_sorted(read_table(spark, data_dir, FACTS), folder)
    predicate = (col("account_id") == account_id) & col("event_seq").between(
        first_seq, last_seq
    )
    return read_table(spark, folder, FACTS).filter(predicate)


def deduplicate_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the earliest fact per transaction across all ingest paths, and quarantine facts with an empty id."""
    folder = resolve_output_dir(spark, output_dir)
    facts_df = read_table(spark, data_dir, FACTS)
    write_rows(facts_df.filter(~facts.has_ids()), f"{folder}/facts_without_ids")
    deduplicated_df = facts.first_copies(
        facts_df, copies=F.count("*"), paths=size(collect_set("source")).cast("bigint")
    )
    return write_rows(deduplicated_df, get_table_path(folder, FACTS))


def backfill_missing_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the fact table with journal lines that no ingest path stored correctly, and return the appended rows."""
    store = open_store(spark, data_dir, output_dir, FACTS)
    unmatched_df = fact_checks.find_unmatched_lines(
        read_table(spark, data_dir, JOURNAL), store.read(FACTS)
    )
    store.commit(
        {
            BACKFILLED_FACTS: unmatched_df.withColumns(
                {"source": lit("backfill"), "ingested_at": now()}
            )
        }
    )
    return store.last_appended(BACKFILLED_FACTS).drop("ingested_at")


def latest_facts(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the most recently ingested facts and their ingest paths, as an ingestion health check."""
    return facts.latest(read_table(spark, data_dir, FACTS), count)


def fact_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the raw facts by ingest path, day and hour, with subtotals, for a dashboard."""
    return facts.volume_rollup(read_table(spark, data_dir, FACTS))


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated facts per account and reconcile their net amount with the latest balance."""
    return facts.account_summaries(read_table(spark, data_dir, FACTS))


def top_accounts_daily(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank the top accounts by turnover for each day."""
    return facts.top_accounts_by_day(read_table(spark, data_dir, FACTS), places)


def ingest_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from posting to fact table ingestion, per ingest path and day."""
    return facts.daily_latency(
        read_table(spark, data_dir, FACTS), read_table(spark, data_dir, JOURNAL)
    )


def fact_staleness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that were already stale at ingestion time, per ingest path and day."""
    return facts.daily_staleness(
        read_table(spark, data_dir, FACTS), read_table(spark, data_dir, JOURNAL)
    )


def _write_sorted(
    facts_df: DataFrame, folder: str, files: int | None = None
) -> DataFrame:
    written_df = write_rows(
        facts.clustered(facts_df, files), get_table_path(folder, FACTS)
    )
    input_count = facts_df.count()
    output_count = written_df.count()
    if input_count != output_count:
        raise RuntimeError(
            f"the sorted table has {output_count} rows instead of {input_count}"
        )
    return written_df
