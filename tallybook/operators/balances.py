"""Compute balances over time from the journal.

The daily and monthly reports pre-aggregate lines by account and period, so subsequent window
functions process one row per account and period, regardless of the account's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
    unix_micros,
    when,
)

from tallybook.functions.money import credit, debit, to_cents, to_wide_decimal
from tallybook.functions.times import DAY, timestamp_lit_from_micros, utc_day
from tallybook.operators.ordered import with_window_measures, cumulative_sum
from tallybook.schemas import LINE_ORDER
from tallybook.sources.workspace import materialize


def daily_closings(journal: DataFrame) -> DataFrame:
    """Return each account's recorded daily closing balance, forward-filled from its first posting to its last."""
    daily = journal.groupBy("account_id", utc_day("created_at").alias("day")).agg(
        count("*").alias("lines"),
        F.max(struct(*LINE_ORDER, "balance_after")).alias("last"),
    )
    window = Window.partitionBy("account_id").orderBy("day")
    intervals = daily.withColumns(
        {
            "last": F.max("last").over(window),
            "stands_for": coalesce(datediff(lead("day").over(window), "day"), lit(1)),
        }
    )
    return intervals.withColumn(
        "later", explode(sequence(lit(0), col("stands_for") - 1))
    ).select(
        "account_id",
        date_add("day", "later").alias("balance_day"),
        when(col("later") == 0, col("lines")).otherwise(0).alias("lines"),
        col("last.event_seq").alias("closing_seq"),
        col("last.balance_after").alias("closing_cents"),
    )


def statements(journal: DataFrame) -> DataFrame:
    """Build monthly statements for each account, from its first posting through the journal's last month."""
    month = trunc(utc_day("created_at"), "month")
    monthly = journal.groupBy("account_id", month.alias("month")).agg(
        count("*").alias("lines"),
        F.sum(credit()).alias("credit_cents"),
        F.sum(debit()).alias("debit_cents"),
    )
    window = Window.partitionBy("account_id").orderBy("month")
    net = to_wide_decimal("credit_cents") - col("debit_cents")
    balances = monthly.withColumns(
        {"closing": F.sum(net).over(window), "next": lead("month").over(window)}
    )
    end_month = journal.agg(add_months(F.max(month), 1)).scalar()
    intervals = balances.withColumn(
        "stands_for", months_between(coalesce("next", end_month), "month").cast("int")
    )
    is_active = col("later") == 0
    return intervals.withColumn(
        "later", explode(sequence(lit(0), col("stands_for") - 1))
    ).select(
        "account_id",
        add_months("month", "later").alias("month_start"),
        to_cents(col("closing") - when(is_active, net).otherwise(0)).alias(
            "opening_cents"
        ),
        *(
            when(is_active, col(name)).otherwise(0).alias(name)
            for name in ("lines", "credit_cents", "debit_cents")
        ),
        to_cents(col("closing")).alias("closing_cents"),
    )


def trial_balances(journal: DataFrame) -> DataFrame:
    """Compute each posting day's net movement and closing totals held in and owed by all accounts.

    Accounts contribute deltas only on their active days, so inactive accounts need no rows.
    The final, unpartitioned window processes one row per day.
    """
    daily = journal.groupBy(
        "account_id", utc_day("created_at").alias("posting_day")
    ).agg(
        count("*").alias("lines"), F.sum(to_wide_decimal("amount_cents")).alias("net")
    )
    balances = daily.withColumn(
        "closing",
        F.sum("net").over(Window.partitionBy("account_id").orderBy("posting_day")),
    )
    closing = col("closing")
    opening = col("closing") - col("net")
    deltas = balances.groupBy("posting_day").agg(
        F.sum("lines").alias("lines"),
        F.sum("net").alias("net"),
        F.sum(credit(closing) - credit(opening)).alias("held"),
        F.sum(debit(closing) - debit(opening)).alias("owed"),
        (count_if(closing < 0) - count_if(opening < 0)).alias("overdrawn"),
    )
    cumulative_window = Window.orderBy("posting_day")
    return deltas.select(
        "posting_day",
        "lines",
        to_cents(col("net")).alias("net_cents"),
        to_cents(F.sum("held").over(cumulative_window)).alias("held_cents"),
        to_cents(F.sum("owed").over(cumulative_window)).alias("owed_cents"),
        F.sum("overdrawn").over(cumulative_window).alias("overdrawn_accounts"),
    )


def period_averages(journal: DataFrame, start: int, end: int) -> DataFrame:
    """Compute each account's time-weighted mean, min and max balance over ``[start, end)``, in epoch microseconds."""
    if end <= start:
        raise ValueError("the period must end after it starts")
    # Clamp earlier lines to the period start. Each amount is weighted by the time remaining in the period.
    effective_time = greatest(unix_micros("created_at"), lit(start))
    deltas = (
        journal.filter(col("created_at") < timestamp_lit_from_micros(end))
        .groupBy("account_id", effective_time.alias("moment"))
        .agg(F.sum(to_wide_decimal("amount_cents")).alias("step"))
    )
    balances = with_window_measures(
        materialize(deltas),
        ["account_id"],
        ["moment"],
        balance=cumulative_sum(col("step")),
    )
    zero_at_start = when(F.min("moment") > start, 0)
    return balances.groupBy("account_id").agg(
        (
            F.sum(col("step") * (end - col("moment"))).cast("double") / (end - start)
        ).alias("average_cents"),
        to_cents(least(F.min("balance"), zero_at_start)).alias("lowest_cents"),
        to_cents(greatest(F.max("balance"), zero_at_start)).alias("highest_cents"),
    )


def overdrafts(journal: DataFrame) -> DataFrame:
    """Return one row per maximal run of an account's lines with a negative balance."""
    is_overdrawn = col("balance_after") < 0
    non_negative_flag = (~is_overdrawn).cast("int")
    lines = with_window_measures(
        journal,
        ["account_id"],
        LINE_ORDER,
        covered_so_far=cumulative_sum(non_negative_flag),
    )
    # Gaps and islands: a run and its recovery line share the same count of preceding non-negative balances.
    runs = lines.groupBy("account_id", col("covered_so_far") - non_negative_flag).agg(
        F.min(struct(*LINE_ORDER, "created_at")).alias("first"),
        F.max(when(~is_overdrawn, col("created_at"))).alias("recovered_at"),
        count_if(is_overdrawn).alias("lines"),
        F.min("balance_after").alias("lowest_cents"),
    )
    return runs.filter("lines > 0").selectExpr(
        "first.id AS first_id",
        "account_id",
        "first.created_at AS started_at",
        "recovered_at",
        "lines",
        "lowest_cents",
    )


def trailing_activity(journal: DataFrame) -> DataFrame:
    """Compute the account's trailing 24-hour line count, credits and debits as of each line's timestamp, inclusive.

    A sliding window frame would re-aggregate a high-volume account's whole day for every line. Instead,
    each line is added to a running total at its timestamp and subtracted a day later, and the total is
    read after all changes at that timestamp are applied.
    """
    event_time = unix_micros("created_at")
    events = array(
        *(
            struct(
                timestamp.alias("moment"),
                lit(weight).alias("weight"),
                lit(weight == 0).alias("reading"),
            )
            for timestamp, weight in (
                (event_time, 1),
                (event_time + DAY, -1),
                (event_time, 0),
            )
        )
    )
    weight = col("weight")
    totals = with_window_measures(
        journal.select("id", "account_id", "amount_cents", inline(events)),
        ["account_id"],
        ["moment", "reading", "id"],
        lines=cumulative_sum(weight),
        credits=cumulative_sum(to_wide_decimal(credit() * weight)),
        debits=cumulative_sum(to_wide_decimal(debit() * weight)),
    )
    return totals.filter("reading").select(
        "id",
        "account_id",
        col("lines").alias("lines_24h"),
        to_cents(col("credits")).alias("credit_cents_24h"),
        to_cents(col("debits")).alias("debit_cents_24h"),
    )
