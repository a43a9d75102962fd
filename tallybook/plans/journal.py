"""Jobs that report on the journal or write a corrected or point-in-time version of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from tallybook.functions.money import net_sum
from tallybook.functions.times import epoch_micros, timestamp_lit
from tallybook.operators import balances, journal, transfers
from tallybook.operators.picks import get_top_n_per_key
from tallybook.operators.posting import compute_closing_state
from tallybook.plans.locations import resolve_output_dir
from tallybook.schemas import (
    FACTS,
    JOURNAL,
    LINE_ORDER,
    NUMERIC_FIELDS,
    BINLOG_CHANGES,
    RUNNING_STATE,
)
from tallybook.sources.folders import read_table, get_table_path
from tallybook.sources.tables import write_rows


def restate_journal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute sequence numbers and balances, write the journal and running state, and return the corrected lines."""
    folder = resolve_output_dir(spark, output_dir)
    restated_df = write_rows(
        journal.recompute_journal(read_table(spark, data_dir, JOURNAL)),
        get_table_path(folder, JOURNAL),
    )
    write_rows(
        compute_closing_state(restated_df), get_table_path(folder, RUNNING_STATE)
    )
    return restated_df.filter(
        "event_seq != old_seq OR balance_after != old_balance"
    ).selectExpr(
        "id",
        "account_id",
        "old_seq",
        "event_seq AS new_seq",
        "old_balance",
        "balance_after AS new_balance",
    )


def unify_account_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the journal and facts with the running state's canonical account ids, and return totals per account.

    The database ignores case, accents and trailing spaces in ids, but all jobs here compare them exactly
    and would treat each variant as a separate account. The id mapping is written to ``account_spellings``.
    """
    folder = resolve_output_dir(spark, output_dir)
    table_dfs = {
        table: read_table(spark, data_dir, table) for table in (JOURNAL, FACTS)
    }
    account_ids_df = (
        table_dfs[JOURNAL]
        .select("account_id")
        .union(table_dfs[FACTS].select("account_id"))
    )
    mapping_df = journal.build_account_id_mapping(
        account_ids_df, read_table(spark, data_dir, RUNNING_STATE)
    )
    mapping_df = write_rows(mapping_df, f"{folder}/account_spellings")
    journal_totals_df, fact_totals_df = (
        write_rows(
            journal.remap_account_ids(df, mapping_df), get_table_path(folder, table)
        )
        .groupBy(lit(table.name).alias("table_name"), "account_id")
        .agg(
            count("*").alias("row_count"),
            count("former_account_id").alias("respelled_rows"),
            net_sum("amount_cents").alias("net_cents"),
        )
        for table, df in table_dfs.items()
    )
    return journal_totals_df.union(fact_totals_df)


def rewind_journal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    to: str = "2025-03-27T00:00Z",
) -> DataFrame:
    """Write a point-in-time snapshot of the journal by rolling back the binlog changes since ``to``."""
    snapshot_df = journal.get_journal_as_of(
        read_table(spark, data_dir, JOURNAL),
        read_table(spark, data_dir, BINLOG_CHANGES),
        timestamp_lit(to),
    )
    return write_rows(
        snapshot_df, get_table_path(resolve_output_dir(spark, output_dir), JOURNAL)
    )


def balances_as_of(
    spark: SparkSession, data_dir: str, *, at: str = "2025-02-15T00:00Z"
) -> DataFrame:
    """Return each account's recorded balance as of ``at``. ``created_at`` is used for filtering, not ordering."""
    return journal.get_latest_balances(
        read_table(spark, data_dir, JOURNAL).filter(
            col("created_at") <= timestamp_lit(at)
        )
    )


def daily_closing_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each account's daily closing balance, forward-filled over days without postings."""
    closing_balances_df = balances.daily_closings(read_table(spark, data_dir, JOURNAL))
    return write_rows(
        closing_balances_df, f"{resolve_output_dir(spark, output_dir)}/daily_balances"
    )


def monthly_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write account statements with opening balance, credits, debits and closing balance, partitioned by month."""
    statements_df = balances.statements(read_table(spark, data_dir, JOURNAL))
    return write_rows(
        statements_df,
        f"{resolve_output_dir(spark, output_dir)}/statements",
        partition_by=["month_start"],
    )


def daily_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger-wide daily control totals: net movement and the end-of-day amounts held and owed."""
    return balances.trial_balances(read_table(spark, data_dir, JOURNAL))


def time_weighted_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2025-03-01T00:00Z",
    end: str = "2025-04-01T00:00Z",
) -> DataFrame:
    """Compute each account's time-weighted average balance over a period."""
    return balances.period_averages(
        read_table(spark, data_dir, JOURNAL), epoch_micros(start), epoch_micros(end)
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every period in which an account's balance stayed negative. Posting does not prevent overdrafts."""
    return balances.overdrafts(read_table(spark, data_dir, JOURNAL))


def recent_lines_per_account(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Return each account's latest journal lines, for display alongside its balance."""
    newest_first = [desc(column) for column in LINE_ORDER]
    recent_lines_df = get_top_n_per_key(
        read_table(spark, data_dir, JOURNAL), ["account_id"], newest_first, places
    )
    return recent_lines_df.select(
        "account_id", "place", "tx_id", *NUMERIC_FIELDS, "created_at"
    )


def trailing_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with its account's activity over a trailing 24-hour window, for velocity checks."""
    return balances.trailing_activity(read_table(spark, data_dir, JOURNAL))


def match_transfer_legs(
    spark: SparkSession, data_dir: str, *, within_seconds: float = 2
) -> DataFrame:
    """Match the debit and credit legs of each transfer. Lines with multiple candidates stay unmatched."""
    return transfers.find_transfer_pairs(
        read_table(spark, data_dir, JOURNAL), within_seconds
    )


def transfer_account_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: float = 2,
    min_transfers: int = 2,
) -> DataFrame:
    """Find the connected components of the graph of accounts linked by repeated transfers."""
    transfer_pairs_df = match_transfer_legs(
        spark, data_dir, within_seconds=within_seconds
    )
    return transfers.find_connected_components(
        transfers.build_account_edges(transfer_pairs_df, min_transfers)
    )
