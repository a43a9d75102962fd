"""Jobs that validate the ledger's invariants and reconcile its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import chains, constraints, fact_checks, journal
from tallybook.schemas import FACTS, JOURNAL, PROJECTION, BINLOG_CHANGES, RUNNING_STATE
from tallybook.sources.folders import read_table


def audit_journal_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journal lines with a non-consecutive sequence number or an incorrect running balance for their account."""
    return journal.find_chain_breaks(read_table(spark, data_dir, JOURNAL))


def audit_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the journal and state tables that violate a not-null, length or unique constraint."""
    violation_dfs = (
        constraints.violations(read_table(spark, data_dir, table), table)
        for table in constraints.UNIQUE_COLUMNS
    )
    return reduce(DataFrame.unionByName, violation_dfs)


def audit_account_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account id variants that are equal under the database collation but distinct in the topic and fact table."""
    return journal.find_account_id_variants(read_table(spark, data_dir, JOURNAL))


def audit_commit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check in the binlog that every journal insert was committed together with its state update."""
    return journal.find_unmatched_changes(read_table(spark, data_dir, BINLOG_CHANGES))


def audit_journal_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report updates and deletes that violate the journal's append-only rule, with the stale fact count for each."""
    binlog_df = read_table(spark, data_dir, BINLOG_CHANGES)
    facts_df = read_table(spark, data_dir, FACTS)
    return fact_checks.edits_with_stale_facts(binlog_df, facts_df)


def audit_fact_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing sequence number ranges per ingest path and account."""
    return fact_checks.sequence_gaps(read_table(spark, data_dir, FACTS))


def audit_tx_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids with conflicting values in the fact table, where deduplication would lose information."""
    return fact_checks.conflicting_ids(read_table(spark, data_dir, FACTS))


def find_double_posts(
    spark: SparkSession, data_dir: str, *, within_seconds: float = 60
) -> DataFrame:
    """Find likely duplicate postings caused by a request being retried under a different transaction id."""
    return journal.find_duplicate_postings(
        read_table(spark, data_dir, JOURNAL), within_seconds
    )


def reconcile_running_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose running state differs from their last journal line, before new postings inherit the error."""
    return journal.find_running_state_mismatches(
        read_table(spark, data_dir, RUNNING_STATE), read_table(spark, data_dir, JOURNAL)
    )


def reconcile_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the projection with the running state, distinguishing normal lag from divergence."""
    return journal.projection_status(
        read_table(spark, data_dir, PROJECTION),
        read_table(spark, data_dir, RUNNING_STATE),
    )


def reconcile_facts_with_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ingest path's lost, unknown, altered and repeated transactions."""
    return fact_checks.journal_mismatches(
        read_table(spark, data_dir, FACTS), read_table(spark, data_dir, JOURNAL)
    )


def compare_ingest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared, exclusive and mismatched transactions for each pair of ingest paths in the fact table."""
    return fact_checks.path_overlap(read_table(spark, data_dir, FACTS))


def verify_fact_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest balance that can be verified from a zero opening balance using only the facts."""
    return chains.verified_balances(read_table(spark, data_dir, FACTS))
