"""Check the fact table for internal consistency and reconcile it with the journal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    flatten,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tallybook.operators.decoding import EDIT_OPS
from tallybook.operators.encoding import row_changes
from tallybook.operators.sequences import find_sequence_gaps
from tallybook.operators.skew import skew_aware_join, narrowed
from tallybook.schemas import LINE_FIELDS, NUMERIC_FIELDS
from tallybook.sources.workspace import materialize

# Columns that should match across all copies of a transaction.
CONTENT_COLUMNS = ("account_id", *NUMERIC_FIELDS)


def has_sequence_number() -> Column:
    """Return whether a fact has a non-empty account id and a positive sequence number."""
    return (col("account_id") != "") & (col("event_seq") >= 1)


def sequence_gaps(facts: DataFrame) -> DataFrame:
    """Find ranges of missing sequence numbers per ingest path and account, below the highest one ingested."""
    keys = ["source", "account_id"]
    return find_sequence_gaps(
        facts.filter(has_sequence_number()).select(*keys, "event_seq").distinct(), keys
    )


def conflicting_ids(facts: DataFrame) -> DataFrame:
    """Find transactions stored with conflicting content.

    A single shuffle finds the ids, so detailed statistics are computed only for that small subset.
    """
    content = struct(*CONTENT_COLUMNS)
    conflict_flags = facts.groupBy("tx_id").agg(
        (F.min(content) != F.max(content)).alias("conflicting")
    )
    conflicts = materialize(conflict_flags.filter("conflicting").select("tx_id"))
    source_version_count = F.sum(size("sources"))
    source_count = size(array_distinct(flatten(collect_set("sources"))))
    conflict_stats = (
        _distinct_versions(narrowed(facts, conflicts, conflicts.count()))
        .groupBy("tx_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            count_distinct("account_id").alias("accounts"),
            F.min("amount_cents").alias("lowest_amount"),
            F.max("amount_cents").alias("highest_amount"),
            (source_version_count > source_count).alias("within_one_path"),
        )
    )
    return conflict_stats.filter("versions > 1")


def path_overlap(facts: DataFrame) -> DataFrame:
    """Count the shared, exclusive and conflicting transactions for each pair of ingest paths.

    Each transaction is reduced to a pattern: the set of paths that store each of its versions.
    There are few paths and therefore few patterns, so the pairs are built from the pattern counts.
    """
    patterns = (
        _distinct_versions(facts)
        .groupBy("tx_id")
        .agg(sort_array(collect_set("sources")).alias("pattern"))
    )
    paths = (
        facts.filter("tx_id != ''")
        .select("source")
        .distinct()
        .agg(collect_set("source"))
        .scalar()
    )
    pairs = (
        patterns.groupBy("pattern")
        .count()
        .withColumn("paths", paths)
        .withColumn("source_a", explode("paths"))
        .withColumn("source_b", explode("paths"))
        .filter("source_a < source_b")
    )
    a, b = col("source_a"), col("source_b")
    in_a = array_contains(flatten("pattern"), a)
    in_b = array_contains(flatten("pattern"), b)
    versions_differ = exists(
        "pattern",
        lambda sources: array_contains(sources, a) != array_contains(sources, b),
    )
    in_both = in_a & in_b
    conditions = {
        "in_both": in_both,
        "only_a": in_a & ~in_b,
        "only_b": ~in_a & in_b,
        "differing": in_both & versions_differ,
    }
    return pairs.groupBy("source_a", "source_b").agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )


def journal_mismatches(facts: DataFrame, journal: DataFrame) -> DataFrame:
    """Find each ingest path's ``unknown``, ``lost``, ``altered`` or ``repeated`` transactions.

    A missing line counts as lost only once the path has ingested a higher sequence number for the
    same account; until then it is pending.
    """
    content = struct(*CONTENT_COLUMNS)
    copy_stats = struct(
        count("*").alias("copies"),
        F.min(content).alias("lowest"),
        F.max(content).alias("highest"),
    )
    high_water_marks = materialize(
        _aggregate_by_source(facts, "account_id", F.max("event_seq"), "reached")
    )
    lines = skew_aware_join(journal, high_water_marks, ["account_id"], ["id"]).select(
        "tx_id", "id", content.alias("line"), "reached"
    )
    joined = _aggregate_by_source(facts, "tx_id", copy_stats, "held").join(
        lines, "tx_id", "full"
    )

    expected_sources = map_filter(
        "reached", lambda source, max_seq: max_seq > col("line.event_seq")
    )
    sources_to_check = array_union(
        *(
            coalesce(map_keys(by_source), array())
            for by_source in (col("held"), expected_sources)
        )
    )
    source_stats = try_element_at("held", col("source"))
    problem = (
        when(col("id").isNull(), "unknown")
        .when(source_stats.isNull(), "lost")
        .when(
            (source_stats["lowest"] != col("line"))
            | (source_stats["highest"] != col("line")),
            "altered",
        )
        .when(source_stats["copies"] > 1, "repeated")
    )
    classified = joined.withColumn("source", explode(sources_to_check)).select(
        "source",
        "tx_id",
        problem.alias("problem"),
        zeroifnull(source_stats["copies"]).alias("copies"),
        col("id").alias("line_id"),
    )
    return classified.filter(col("problem").isNotNull())


def find_unmatched_lines(journal: DataFrame, facts: DataFrame) -> DataFrame:
    """Find journal lines with no identical fact.

    ``reason`` is ``damaged`` if a fact with the same ``tx_id`` exists, otherwise ``missing``.
    """
    unmatched = journal.join(
        facts.select(*LINE_FIELDS).distinct(), list(LINE_FIELDS), "left_anti"
    )
    ingested_ids = facts.select("tx_id").distinct().withColumn("reason", lit("damaged"))
    return (
        unmatched.join(ingested_ids, "tx_id", "left")
        .select(*LINE_FIELDS, "reason")
        .fillna("missing", ["reason"])
    )


def edits_with_stale_facts(change_log: DataFrame, facts: DataFrame) -> DataFrame:
    """Return logged journal updates and deletes, each with the number of facts that do not match its new amount."""
    edits = row_changes(change_log).filter(col("op").isin(*EDIT_OPS))
    edits = edits.select(
        "log_pos",
        "committed_at",
        "op",
        "before_row.tx_id",
        col("before_row.amount_cents").alias("old_amount"),
        when(col("op") == "u", col("after_row.amount_cents")).alias("new_amount"),
    )
    affected_facts = narrowed(facts, edits.select("tx_id"), edits.count())
    by_amount = affected_facts.groupBy("tx_id", col("amount_cents").alias("new_amount"))
    amount_counts = materialize(by_amount.agg(count("*").alias("current")))
    tx_counts = amount_counts.groupBy("tx_id").agg(F.sum("current").alias("copies"))
    joined = skew_aware_join(
        skew_aware_join(edits, tx_counts, ["tx_id"], ["log_pos"]),
        amount_counts,
        ["tx_id", "new_amount"],
        ["log_pos"],
    )
    return joined.select(
        *edits.columns,
        (zeroifnull("copies") - zeroifnull("current")).alias("outdated_facts"),
    )


def _aggregate_by_source(
    facts: DataFrame, key: str, agg_expr: Column, output_column: str
) -> DataFrame:
    """Return one row per key, with ``output_column`` mapping each of the few ingest paths to its aggregate."""
    aggregated = facts.groupBy(key, "source").agg(agg_expr.alias("total"))
    return aggregated.groupBy(key).agg(
        map_from_entries(collect_list(struct("source", "total"))).alias(output_column)
    )


def _distinct_versions(facts: DataFrame) -> DataFrame:
    """Return one row per distinct version of a transaction, with its number of ``copies`` and their ``sources``."""
    return (
        facts.filter("tx_id != ''")
        .groupBy("tx_id", *CONTENT_COLUMNS)
        .agg(
            count("*").alias("copies"),
            sort_array(collect_set("source")).alias("sources"),
        )
    )
