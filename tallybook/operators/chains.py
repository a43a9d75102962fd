"""Verify balances by tracing them back to zero through potentially conflicting facts.

A fact links the state ``(event_seq - 1, balance_after - amount_cents)`` to the state
``(event_seq, balance_after)``, and a state is verified if it is reachable from ``(0, 0)``.
A naive traversal takes one iteration per account line. Two optimizations avoid that:

* If all facts for a sequence number agree on the balance, every chain must pass through that state.
  It is an *anchor*, and later states can be checked as if it were verified. The chain is then valid up
  to the first sequence number with no *supported* state, that is, none reachable from the previous anchor.
* Ranges without an anchor use pointer jumping, which doubles the span of each link per iteration.
  A state never has more links than there are conflicting balances at the sequence number they point to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallybook.operators.fact_checks import has_sequence_number
from tallybook.operators.sequences import find_first_run_end
from tallybook.operators.skew import skew_aware_join, narrowed
from tallybook.sources.workspace import materialize

_STATE = ["account_id", "event_seq", "balance_after"]
_ORIGIN = ["account_id", "from_seq", "from_cents"]


def verified_balances(facts: DataFrame) -> DataFrame:
    """Return each account's ``highest_seq``, highest verified sequence number and its lowest verified balance."""
    transitions = materialize(
        facts.filter(has_sequence_number())
        .selectExpr(
            *_STATE,
            "event_seq - 1 AS from_seq",
            "try_subtract(balance_after, amount_cents) AS from_cents",
        )
        .distinct()
    )
    accounts = transitions.groupBy("account_id").agg(
        F.max("event_seq").alias("highest_seq")
    )
    supported = _supported_states(transitions).groupBy("account_id", "event_seq")
    balances = supported.agg(F.min("balance_after").alias("verified_cents"))
    initial_states = accounts.selectExpr("account_id", "0L AS event_seq")
    run_ends = find_first_run_end(
        balances.drop("verified_cents").unionByName(initial_states), ["account_id"]
    )
    verified = run_ends.join(
        balances, ["account_id", "event_seq"], "left"
    ).withColumnRenamed("event_seq", "verified_seq")
    return accounts.join(verified, "account_id")


def _supported_states(transitions: DataFrame) -> DataFrame:
    balances = transitions.groupBy(
        "account_id", col("event_seq").alias("from_seq")
    ).agg(
        F.min("balance_after").alias("from_cents"),
        (F.min("balance_after") == F.max("balance_after")).alias("anchor"),
    )
    starts_at_anchor = expr("coalesce(anchor, from_seq = 0 AND from_cents = 0)")
    valid_transitions = transitions.filter(col("from_cents").isNotNull())
    with_anchors = skew_aware_join(
        valid_transitions,
        materialize(balances.filter("anchor")),
        _ORIGIN,
        ["balance_after"],
    )
    links = materialize(
        with_anchors.select(*transitions.columns, starts_at_anchor.alias("supported"))
    )
    supported = links.filter("supported").select(*_STATE)
    while not links.filter("NOT supported").isEmpty():
        links = materialize(
            _extended(links.filter("NOT supported").drop("supported"), supported)
        )
        supported = supported.unionByName(links.filter("supported").select(*_STATE))
    return supported


def _extended(links: DataFrame, supported: DataFrame) -> DataFrame:
    """Mark each unresolved link as supported or extend it to an earlier origin. Drop links with unreachable origins."""
    origin_exprs = [
        "account_id",
        "event_seq AS from_seq",
        "balance_after AS from_cents",
    ]
    resolved = narrowed(
        supported.selectExpr(*origin_exprs, "true AS supported"),
        links.select(*_ORIGIN),
        links.count(),
    )
    states = links.selectExpr(*origin_exprs, "false AS supported").unionByName(resolved)
    origins = materialize(
        states.groupBy(*_ORIGIN).agg(F.max("supported").alias("supported"))
    )
    active = materialize(
        skew_aware_join(
            links, origins, _ORIGIN, ["event_seq", "balance_after"], "inner"
        )
    )
    hops = active.selectExpr(
        *origin_exprs, "struct(from_seq, from_cents, supported) AS next"
    )
    extended = skew_aware_join(
        active.filter("NOT supported"),
        hops,
        _ORIGIN,
        ["event_seq", "balance_after"],
        "inner",
    )
    return active.filter("supported").unionByName(
        extended.select(*_STATE, "next.*").distinct()
    )
