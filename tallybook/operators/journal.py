"""Validate and repair the journal and the state tables derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    lit,
    rtrim,
    struct,
    try_add,
    unix_micros,
    when,
    zeroifnull,
)

from tallybook.functions.money import to_cents, to_wide_decimal
from tallybook.functions.times import HOUR, MILLISECOND, SECOND, floor_divide
from tallybook.operators.encoding import is_from, row_changes
from tallybook.operators.ordered import (
    row_number,
    previous_row,
    with_window_measures,
    cumulative_sum,
)
from tallybook.operators.picks import first_per_key, get_latest_per_key, descending_key
from tallybook.operators.projection import select_balance_columns
from tallybook.operators.skew import skew_aware_join
from tallybook.schemas import JOURNAL, JOURNAL_SOURCE, LINE_ORDER, RUNNING_SOURCE
from tallybook.sources.workspace import materialize


def get_latest_balances(journal: DataFrame) -> DataFrame:
    """Return each account's latest journal line, using the projection's column names."""
    lines = journal.select("account_id", *LINE_ORDER, "balance_after", "tx_id")
    return select_balance_columns(get_latest_per_key(lines, ["account_id"], LINE_ORDER))


def find_chain_breaks(journal: DataFrame) -> DataFrame:
    """Find lines whose sequence number or balance is inconsistent with the previous line.

    Each line is checked against the previous line's stored values, so one error does not flag all later lines.
    """
    lines = with_window_measures(
        journal,
        ["account_id"],
        LINE_ORDER,
        previous=previous_row("event_seq", "balance_after"),
    )
    with_expected = lines.select(
        "id",
        "account_id",
        "event_seq",
        (zeroifnull("previous.event_seq") + 1).alias("expected_seq"),
        "balance_after",
        try_add(zeroifnull("previous.balance_after"), "amount_cents").alias(
            "expected_balance"
        ),
    )
    seq_mismatch = col("event_seq") != col("expected_seq")
    balance_mismatch = ~col("balance_after").eqNullSafe(col("expected_balance"))
    problem = (
        when(seq_mismatch & balance_mismatch, "both")
        .when(seq_mismatch, "sequence")
        .otherwise("balance")
    )
    return with_expected.filter(seq_mismatch | balance_mismatch).withColumn(
        "problem", problem
    )


def recompute_journal(journal: DataFrame) -> DataFrame:
    """Recompute sequence numbers and balances, keeping the stored values as ``old_seq`` and ``old_balance``."""
    lines = with_window_measures(
        journal,
        ["account_id"],
        LINE_ORDER,
        new_seq=row_number(),
        total=cumulative_sum(to_wide_decimal("amount_cents")),
    )
    renamed = lines.withColumnsRenamed(
        {"event_seq": "old_seq", "balance_after": "old_balance"}
    )
    recomputed = renamed.withColumns(
        {"event_seq": col("new_seq"), "balance_after": to_cents(col("total"))}
    )
    return recomputed.select(*JOURNAL.columns, "old_seq", "old_balance")


def get_journal_as_of(
    journal: DataFrame, change_log: DataFrame, as_of: Column
) -> DataFrame:
    """Reconstruct the journal as it was just before ``as_of``.

    Lines updated or deleted since then use the before image of their first change and are flagged ``restored``.
    """
    later_changes = row_changes(change_log).filter(
        (col("committed_at") >= as_of) & col("row_id").isNotNull()
    )
    changed = later_changes.select(
        col("row_id").alias("id"), "log_pos", "op", "before_row"
    )
    before_columns = [
        f"before_row.{column}" for column in JOURNAL.columns if column != "id"
    ]
    restored = (
        first_per_key(changed, ["id"], ["log_pos"])
        .filter("op != 'c'")
        .select("id", *before_columns)
    )
    unchanged = journal.join(changed.select("id").distinct(), "id", "left_anti")
    return unchanged.withColumn("restored", lit(False)).unionByName(
        restored.withColumn("restored", lit(True))
    )


def find_duplicate_postings(journal: DataFrame, within_seconds: float) -> DataFrame:
    """Find lines with the same account and non-zero amount as a line created up to ``within_seconds`` earlier."""
    lines = journal.filter("amount_cents != 0")
    order_by = ["created_at", "id"]
    with_previous = with_window_measures(
        lines,
        ["account_id", "amount_cents"],
        order_by,
        previous=previous_row(*order_by),
    )
    gap_micros = unix_micros("created_at") - unix_micros("previous.created_at")
    return with_previous.filter(gap_micros <= round(within_seconds * SECOND)).select(
        "id",
        "account_id",
        "amount_cents",
        col("previous.id").alias("previous_id"),
        floor_divide(gap_micros, MILLISECOND).alias("gap_ms"),
    )


def find_account_id_variants(journal: DataFrame) -> DataFrame:
    """Find account ids that differ only in case, accents or trailing spaces, each with its most frequent variant."""
    accounts = materialize(journal.groupBy("account_id").agg(count("*").alias("lines")))
    normalized = accounts.withColumn("folded", _normalized_account_id())
    groups = first_per_key(
        normalized,
        ["folded"],
        [descending_key("lines"), "account_id"],
        spellings=count("*"),
    )
    collisions = groups.filter("spellings > 1").selectExpr(
        "folded", "account_id AS main_account_id", "spellings"
    )
    variants = skew_aware_join(
        normalized, collisions, ["folded"], ["account_id"], "inner"
    )
    return variants.select("account_id", "main_account_id", "lines", "spellings")


def build_account_id_mapping(
    accounts: DataFrame, running_state: DataFrame
) -> DataFrame:
    """Map each id missing from the running state (``spelling``) to the lowest equivalent ``account_id`` in it."""
    unmatched = accounts.distinct().join(running_state, "account_id", "left_anti")
    canonical_ids = running_state.groupBy(_normalized_account_id().alias("folded")).agg(
        F.min("account_id").alias("account_id")
    )
    variants = unmatched.select(
        col("account_id").alias("spelling"), _normalized_account_id().alias("folded")
    )
    return variants.join(canonical_ids, "folded").drop("folded")


def remap_account_ids(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply a mapping from :func:`build_account_id_mapping`, setting ``former_account_id`` where the id changed."""
    joined = skew_aware_join(
        df.withColumnRenamed("account_id", "spelling"),
        mapping,
        ["spelling"],
        ["tx_id", "event_seq"],
    )
    former_id = when(col("account_id").isNotNull(), col("spelling"))
    remapped = joined.withColumns(
        {
            "account_id": coalesce("account_id", "spelling"),
            "former_account_id": former_id,
        }
    )
    return remapped.select(*df.columns, "former_account_id")


def _normalized_account_id() -> Column:
    """Normalize the account id to match the database collation, ignoring case, accents and trailing spaces."""
    return collate(rtrim("account_id"), "UNICODE_CI_AI")


def find_unmatched_changes(change_log: DataFrame) -> DataFrame:
    """Find journal inserts and running-state updates that have no counterpart in the same commit."""
    is_journal_insert = is_from(JOURNAL_SOURCE) & (col("op") == "c")
    is_state_update = is_from(RUNNING_SOURCE) & (col("op") == "u")
    after_row = col("after_row")
    posting = struct(
        "commit_id",
        "after_row.account_id",
        when(is_journal_insert, after_row["event_seq"])
        .otherwise(after_row["next_seq"])
        .alias("event_seq"),
        when(is_journal_insert, after_row["balance_after"])
        .otherwise(after_row["balance_cents"])
        .alias("balance_cents"),
    )
    problem = when(is_journal_insert, "line_without_state").otherwise(
        "state_without_line"
    )
    changes = change_log.filter(is_journal_insert | is_state_update).select(
        "log_pos", posting.alias("posting"), problem.alias("problem")
    )
    is_line = col("problem") == "line_without_state"
    match_flags = changes.groupBy("posting").agg(
        (F.min(is_line) != F.max(is_line)).alias("both_sides")
    )
    has_null_key = "posting.account_id IS NULL OR posting.event_seq IS NULL OR posting.balance_cents IS NULL"
    unmatched = materialize(
        match_flags.filter(f"NOT both_sides OR {has_null_key}").select("posting")
    )
    return skew_aware_join(
        changes, unmatched, ["posting"], ["log_pos"], "left_semi"
    ).select("log_pos", "posting.*", "problem")


def find_running_state_mismatches(
    running_state: DataFrame, journal: DataFrame
) -> DataFrame:
    """Find accounts whose running state does not match their latest journal line."""
    latest_lines = get_latest_per_key(
        journal.select("account_id", *LINE_ORDER, "balance_after"),
        ["account_id"],
        LINE_ORDER,
    )
    problem = (
        when(col("next_seq").isNull(), "no_state")
        .when(
            col("event_seq").isNull()
            & ((col("next_seq") != 0) | (col("balance_cents") != 0)),
            "no_lines",
        )
        .when(col("next_seq") < col("event_seq"), "state_behind")
        .when(col("next_seq") > col("event_seq"), "state_ahead")
        .when(col("balance_cents") != col("balance_after"), "balance_differs")
    )
    compared = latest_lines.join(running_state, "account_id", "full").select(
        "account_id",
        problem.alias("problem"),
        col("event_seq").alias("journal_seq"),
        col("balance_after").alias("journal_balance"),
        "next_seq",
        "balance_cents",
    )
    return compared.filter(col("problem").isNotNull())


def projection_status(projection: DataFrame, running_state: DataFrame) -> DataFrame:
    """Compare each account's projection with its running state.

    Different balances at the same sequence number indicate divergence rather than lag.
    """
    projected = projection.selectExpr(
        "account_id", "last_event_seq", "balance_cents AS projected_cents"
    )
    seq_lag = zeroifnull("next_seq") - zeroifnull("last_event_seq")
    balance_gap = zeroifnull("balance_cents") - zeroifnull("projected_cents")
    status = (
        when(col("last_event_seq").isNull(), "not_projected")
        .when(col("next_seq").isNull(), "no_state")
        .when(seq_lag > 0, "behind")
        .when(seq_lag < 0, "ahead")
        .when(balance_gap != 0, "diverged")
        .otherwise("in_sync")
    )
    return projected.join(running_state, "account_id", "full").select(
        "account_id",
        status.alias("status"),
        seq_lag.alias("seq_lag"),
        balance_gap.alias("balance_gap"),
    )


def get_ids_to_retain(
    processed: DataFrame, journal: DataFrame, projection: DataFrame, recent_hours: float
) -> DataFrame:
    """Return processed ids that are recent or might pass the sequence guard if redelivered, with the ``reason``."""
    lines = journal.select("id", "tx_id", "account_id", "event_seq")
    with_last_seq = skew_aware_join(
        lines, projection.select("account_id", "last_event_seq"), ["account_id"], ["id"]
    )
    is_covered_by_guard = coalesce(
        col("last_event_seq") >= col("event_seq"), lit(False)
    )
    coverage = with_last_seq.groupBy("tx_id").agg(
        F.max(is_covered_by_guard).alias("covered")
    )
    max_applied_micros = processed.agg(F.max(unix_micros("applied_at"))).scalar()
    with_recency = processed.withColumn(
        "recent",
        max_applied_micros - unix_micros("applied_at") <= round(recent_hours * HOUR),
    )
    reason = (
        when(col("recent"), "recent")
        .when(col("covered").isNull(), "unknown_line")
        .when(~col("covered"), "not_covered")
    )
    classified = with_recency.join(coverage, "tx_id", "left").select(
        "tx_id", "applied_at", reason.alias("reason")
    )
    return classified.filter(col("reason").isNotNull())
