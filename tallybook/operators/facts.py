"""Compaction and reports for the append-only fact table, which contains duplicates of most journal lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_set,
    desc,
    expr,
    get,
    greatest,
    grouping_id,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sort_array,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from tallybook.functions.money import credit, debit, to_cents, to_wide_decimal
from tallybook.functions.times import utc_day, utc_hour
from tallybook.operators.ordered import (
    max_preceding,
    partition_sum,
    with_window_measures,
    cumulative_sum,
)
from tallybook.operators.picks import first_per_key, descending_key, get_top_n_per_key
from tallybook.operators.skew import skew_aware_join
from tallybook.schemas import FACTS, LINE_FIELDS
from tallybook.sources.workspace import materialize

# Storage sort order, which colocates each account's rows.
SORT_KEY = ("account_id", "event_seq", "tx_id")
# Deduplication keeps the earliest copy of a transaction; the other columns break ties.
_DEDUP_ORDER = (
    "ingested_at",
    "source",
    "account_id",
    "event_seq",
    "amount_cents",
    "balance_after",
)
_GRAINS = ["hour", "day", "path", "total"]
_SLOT_SCHEMA = "struct<source: string, ingest_day: date, ingest_hour: int>"


def has_ids() -> Column:
    return (col("tx_id") != "") & (col("account_id") != "")


def first_copies(facts: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate facts by transaction, adding ``aggregates`` over its copies. Facts with an empty id are dropped."""
    return first_per_key(
        facts.filter(has_ids()), ["tx_id"], _DEDUP_ORDER, **aggregates
    ).select(*FACTS.columns, *aggregates)


def clustered(
    facts: DataFrame, files: int | None = None, tie_breaker: Column | None = None
) -> DataFrame:
    """Sort facts by ``SORT_KEY``, within and across partitions.

    Range partitioning uses the full sort key followed by ``tie_breaker``, so neither a large account
    nor a large group of duplicates ends up in a single file. Facts read directly from files need no
    tie-breaker: their scan position is used, which is stable across task retries.
    """
    with_tie_breaker = facts.withColumn(
        "_tie", monotonically_increasing_id() if tie_breaker is None else tie_breaker
    )
    range_keys = [*SORT_KEY, "_tie"]
    partitioned = (
        with_tie_breaker.repartitionByRange(files, *range_keys)
        if files
        else with_tie_breaker.repartitionByRange(*range_keys)
    )
    return partitioned.sortWithinPartitions(*SORT_KEY).drop("_tie")


def with_file_positions(df: DataFrame) -> DataFrame:
    """Add zero-based positions to rows read from a single output directory.

    ``file_no`` is the file index, ``row_no`` the row index within the file and ``place`` the overall row index.
    """
    rows = df.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS row_no"
    )
    # Spark file names contain the number of the writing task, followed by a per-task file counter.
    file_order = [
        regexp_extract("file", pattern, 1).cast("bigint")
        for pattern in (r"^part-(\d+)", r"-c(\d+)\.")
    ]
    preceding_files = Window.orderBy(*file_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = [
        F.count("*").over(preceding_files).alias("file_no"),
        zeroifnull(F.sum("count").over(preceding_files)).alias("place"),
    ]
    file_offsets = materialize(
        rows.groupBy("file").count().select("file", *offset_columns)
    )
    return skew_aware_join(rows, file_offsets, ["file"], ["row_no"]).withColumn(
        "place", col("place") + col("row_no")
    )


def latest(facts: DataFrame, limit: int) -> DataFrame:
    """Return the most recently ingested facts."""
    columns = ["source", *LINE_FIELDS]
    return facts.orderBy(desc("ingested_at"), *columns).limit(limit).select(*columns)


def volume_rollup(facts: DataFrame) -> DataFrame:
    """Roll up row counts, distinct ids and amounts by ingest path, day and hour, with a subtotal at every ``grain``.

    The hourly slots of each id are collected once. At each grain, the id is counted only in its
    first slot within the group, so distinct counts can be rolled up as plain sums.
    """
    facts_with_slot = facts.withColumn(
        "slot",
        struct("source", utc_day("ingested_at"), utc_hour("ingested_at")).cast(
            _SLOT_SCHEMA
        ),
    )
    measures = {"facts": lit(1), "credit_cents": credit(), "debit_cents": debit()}
    hourly = facts_with_slot.groupBy("slot").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    for column, name in (("tx_id", "transactions"), ("account_id", "accounts")):
        hourly = hourly.unionByName(
            _count_first_occurrences(facts_with_slot, column, name),
            allowMissingColumns=True,
        )

    grain_index = bit_count(grouping_id())

    def distinct_count(name: str) -> Column:
        by_grain = array(
            *(
                F.sum(when(col("new_up_to") >= level, col(name)))
                for level in range(len(_GRAINS))
            )
        )
        return zeroifnull(get(by_grain, grain_index)).alias(name)

    totals = hourly.select("slot.*", "*").rollup("source", "ingest_day", "ingest_hour")
    totals = totals.agg(
        get(lit(_GRAINS), grain_index).alias("grain"),
        F.sum("facts").alias("facts"),
        distinct_count("transactions"),
        distinct_count("accounts"),
        F.sum("credit_cents").alias("credit_cents"),
        F.sum("debit_cents").alias("debit_cents"),
    )
    return totals.select(
        "grain", *(column for column in totals.columns if column != "grain")
    )


def _count_first_occurrences(
    facts_with_slot: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Count ids by slot and ``new_up_to``, the coarsest grain at which that slot is the id's first occurrence."""
    slots = (
        facts_with_slot.filter(col(id_column) != "")
        .groupBy(id_column)
        .agg(sort_array(collect_set("slot")).alias("slots"))
    )
    occurrences = slots.selectExpr(
        "inline(arrays_zip(slots, array_prepend(slots, NULL))) AS (slot, last)"
    )
    new_up_to = """CASE WHEN last IS NULL THEN 3
                        WHEN NOT last.source <=> slot.source THEN 2
                        WHEN NOT last.ingest_day <=> slot.ingest_day THEN 1
                        ELSE 0 END AS new_up_to"""
    return (
        occurrences.filter("slot IS NOT NULL")
        .groupBy("slot", expr(new_up_to))
        .agg(F.count("*").alias(output_column))
    )


def account_summaries(facts: DataFrame) -> DataFrame:
    """Summarize each account's turnover, latest balance and the part of that balance its facts do not explain."""
    accounts = first_per_key(
        first_copies(facts).drop("source"),
        ["account_id"],
        [descending_key("event_seq"), "ingested_at", "tx_id"],
        transactions=F.count("*"),
        credit_cents=F.sum(credit()),
        debit_cents=F.sum(debit()),
    )
    unexplained = (
        to_wide_decimal("balance_after") - col("credit_cents") + col("debit_cents")
    )
    return accounts.select(
        "account_id",
        "transactions",
        "credit_cents",
        "debit_cents",
        col("event_seq").alias("last_event_seq"),
        col("balance_after").alias("balance_cents"),
        to_cents(unexplained).alias("unexplained_cents"),
    )


def top_accounts_by_day(facts: DataFrame, top_n: int) -> DataFrame:
    """Return each day's top accounts by turnover, counting every transaction once."""
    turnover = (
        first_copies(facts)
        .groupBy(utc_day("ingested_at").alias("ingest_day"), "account_id")
        .agg(
            F.sum(F.abs("amount_cents")).alias("turnover_cents"),
            F.count("*").alias("transactions"),
        )
    )
    top_accounts = get_top_n_per_key(
        turnover, ["ingest_day"], [desc("turnover_cents"), "account_id"], top_n
    )
    return top_accounts.select(
        "ingest_day", "place", "account_id", "turnover_cents", "transactions"
    )


def daily_latency(facts: DataFrame, journal: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from posting to first ingestion, per ingest path and posting day.

    Percentiles are derived from a cumulative count over the latency histogram, because Spark's
    exact percentile would hold a whole day's values in one task.
    """
    first_ingestions = facts.groupBy("tx_id", "source").agg(
        F.min("ingested_at").alias("ingested_at")
    )
    latency = unix_millis("ingested_at") - unix_millis("created_at")
    histogram = (
        first_ingestions.join(journal, "tx_id")
        .groupBy(
            "source",
            utc_day("created_at").alias("posting_day"),
            latency.alias("latency_ms"),
        )
        .count()
    )
    group_keys = ["source", "posting_day"]
    count = col("count")
    cumulative = with_window_measures(
        materialize(histogram),
        group_keys,
        ["latency_ms"],
        reached=cumulative_sum(count),
        lines=partition_sum(count),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("lines") * percent, col("latency_ms"))
        )

    return cumulative.groupBy(*group_keys).agg(
        F.max("lines").alias("lines"),
        percentile(50).alias("p50_ms"),
        percentile(99).alias("p99_ms"),
        F.max("latency_ms").alias("max_ms"),
    )


def daily_staleness(facts: DataFrame, journal: DataFrame) -> DataFrame:
    """Measure how far facts lagged their account's journal sequence at ingestion time, per ingest path and day.

    Facts and journal lines are unioned into one timeline per account to avoid joining each fact to
    all earlier lines. Duplicate facts are pre-aggregated, because no sort order could split them.
    """
    ingested = (
        facts.filter("event_seq >= 1")
        .groupBy(
            "account_id", col("ingested_at").alias("moment"), "source", "event_seq"
        )
        .agg(F.count("*").alias("copies"))
    )
    # Journal lines have a null source, so they sort before facts with the same timestamp.
    posted = journal.select(
        "account_id", col("created_at").alias("moment"), "event_seq", "id"
    )
    timeline = materialize(ingested).unionByName(posted, allowMissingColumns=True)
    journal_seq = max_preceding(when(col("source").isNull(), col("event_seq")))
    with_journal_seq = with_window_measures(
        timeline,
        ["account_id"],
        ["moment", "source", "event_seq", "id"],
        journal_seq=journal_seq,
    )
    lag = greatest("journal_seq", "event_seq") - col("event_seq")
    return (
        with_journal_seq.filter(col("source").isNotNull())
        .groupBy("source", utc_day("moment").alias("ingest_day"))
        .agg(
            F.sum("copies").alias("facts"),
            F.sum(when(lag > 0, col("copies")).otherwise(0)).alias("outdated_facts"),
            F.max(lag).alias("max_lag"),
        )
    )
