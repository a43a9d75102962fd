"""Match transfers, which the journal stores as two unlinked lines, and group the accounts they connect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, explode, greatest, least, lit, unix_micros

from tallybook.functions.times import SECOND, period_number
from tallybook.operators.components import connected_components
from tallybook.operators.picks import get_top_n_per_key
from tallybook.operators.skew import skew_aware_join
from tallybook.sources.workspace import materialize

_BUCKET_KEYS = ["amount_cents", "slot"]
# Pruning keeps at most this many lines per bucket, so smaller buckets are skipped.
_BUCKET_CAPACITY = 8


def find_transfer_pairs(journal: DataFrame, within_seconds: float) -> DataFrame:
    """Return debit and credit pairs that are each other's only candidate match.

    Candidates have opposite amounts and different accounts, and the credit follows within
    ``within_seconds``. Timestamps are bucketed by that interval, so a debit is only joined to
    credits in its own bucket and the next.
    """
    max_delay_micros = round(within_seconds * SECOND)
    lines = journal.filter("amount_cents != 0").select(
        "id",
        "account_id",
        "amount_cents",
        unix_micros("created_at").alias("moment"),
        period_number("created_at", max_delay_micros + 1).alias("slot"),
    )
    lines = _prune_dense_buckets(lines)
    debits = lines.filter("amount_cents < 0").selectExpr(
        "id AS debit_id",
        "account_id AS from_account",
        "moment AS sent",
        "try_subtract(0, amount_cents) AS amount_cents",
        "explode(array(slot, slot + 1)) AS slot",
    )
    credits = lines.filter("amount_cents > 0").withColumnsRenamed(
        {"id": "credit_id", "account_id": "to_account"}
    )
    candidates = debits.join(credits, _BUCKET_KEYS).filter(
        (col("from_account") != col("to_account"))
        & (col("moment") - col("sent")).between(0, max_delay_micros)
    )
    candidate_count = greatest(
        *(count("*").over(Window.partitionBy(leg)) for leg in ("debit_id", "credit_id"))
    )
    unique_matches = candidates.withColumn("candidates", candidate_count).filter(
        "candidates = 1"
    )
    return unique_matches.select(
        "debit_id", "credit_id", "from_account", "to_account", "amount_cents"
    )


def _prune_dense_buckets(lines: DataFrame) -> DataFrame:
    """Drop lines that cannot affect the result from dense buckets, such as midnight standing orders.

    A line's candidates in a bucket are always that bucket's earliest or latest lines from other
    accounts, and it only matters whether there are zero, one or more. The first four and last four
    lines, with at most two per account at each end, determine that for every line. A dropped line is
    therefore never another line's only candidate, so the matched pairs are unchanged.
    """
    dense_buckets = materialize(
        lines.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(col("count") > _BUCKET_CAPACITY)
        .drop("count")
    )
    if dense_buckets.isEmpty():
        return lines
    order = [col("moment") * col("end"), "id"]
    both_directions = skew_aware_join(
        lines, dense_buckets, _BUCKET_KEYS, ["id"], "left_semi"
    ).withColumn("end", explode(lit([1, -1])))
    per_account = get_top_n_per_key(
        both_directions, [*_BUCKET_KEYS, "end", "account_id"], order, 2
    )
    boundary_lines = get_top_n_per_key(
        per_account, [*_BUCKET_KEYS, "end"], order, _BUCKET_CAPACITY // 2
    )
    return skew_aware_join(
        lines, dense_buckets, _BUCKET_KEYS, ["id"], "left_anti"
    ).unionByName(boundary_lines.select(*lines.columns).distinct())


def build_account_edges(transfers: DataFrame, min_transfers: int) -> DataFrame:
    """Return (``high``, ``low``) edges between accounts with at least ``min_transfers``, counting both directions."""
    endpoints = ("from_account", "to_account")
    pairs = transfers.groupBy(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    ).count()
    return pairs.filter(col("count") >= min_transfers).drop("count")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each account in ``edges`` with its connected component's lowest account id and size."""
    star_edges = connected_components(edges)
    component_sizes = star_edges.groupBy("low").agg(
        (count("*") + 1).alias("group_size")
    )
    members = skew_aware_join(
        star_edges, component_sizes, ["low"], ["high"]
    ).unionByName(component_sizes.withColumn("high", col("low")))
    return members.selectExpr("high AS account_id", "low AS group_id", "group_size")
