"""Per-account anomaly scoring of postings by amount and time of day.

The score is the sum of two surprisal terms, each the negative log-likelihood of the posting relative
to the most likely one. Account statistics are shrunk toward a ledger-wide prior, which dominates for
accounts with few lines and has little effect on high-volume accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    expm1,
    get,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tallybook.functions.money import log_magnitude
from tallybook.functions.times import utc_hour
from tallybook.operators.skew import skew_aware_join

_HOURS_PER_PERIOD = 3
_PERIODS = 24 // _HOURS_PER_PERIOD
# Weight of the ledger-wide prior, as a pseudo-count of account lines.
_PRIOR_LINES_FOR_CENTRE = 1
_PRIOR_LINES_FOR_SPREAD = 10
_PRIOR_LINES_FOR_TIMING = 10
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Prevents infinite scores for new amounts on an account that always posts the same amount.
_MIN_STDDEV = 0.25
_QUARTILE_ACCURACY = 200


def fit(journal: DataFrame) -> DataFrame:
    """Fit a profile per account: the centre and spread of its log amounts, and its share of lines per 3-hour period.

    Centre and spread are estimated from quartiles, so they are robust to the outliers being detected.
    """
    log_amount = when(col("amount_cents") != 0, log_magnitude())
    stats = struct(
        count(log_amount).alias("amounts"),
        count("*").alias("lines"),
        percentile_approx(log_amount, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY).alias(
            "quartiles"
        ),
        array(
            *(count_if(_period_of_day() == period) for period in range(_PERIODS))
        ).alias("timing"),
    )
    accounts = (
        journal.groupBy("account_id")
        .agg(stats.alias("own"))
        .withColumn("ledger", journal.agg(stats).scalar())
    )
    account, ledger = col("own"), col("ledger")
    stddev = _shrink_to_prior(
        _robust_stddev(account), _robust_stddev(ledger), _PRIOR_LINES_FOR_SPREAD
    )

    def smooth_share(account_lines: Column, ledger_lines: Column) -> Column:
        prior = _PRIOR_LINES_FOR_TIMING
        return (
            account_lines + prior * (ledger_lines + 1) / (ledger["lines"] + _PERIODS)
        ) / (account["lines"] + prior)

    return accounts.select(
        "account_id",
        _shrink_to_prior(
            account["quartiles"][1], ledger["quartiles"][1], _PRIOR_LINES_FOR_CENTRE
        ).alias("centre"),
        greatest(stddev, lit(_MIN_STDDEV)).alias("spread"),
        zip_with(account["timing"], ledger["timing"], smooth_share).alias("timing"),
    )


def score_anomalies(
    journal: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Compute a ``score`` for each line of a profiled account, with the main ``reason`` if it reaches ``threshold``."""
    z_score = when(
        col("amount_cents") != 0, (log_magnitude() - col("centre")) / col("spread")
    )
    lines = skew_aware_join(journal, profiles, ["account_id"], ["id"], "inner").select(
        "id",
        "account_id",
        "amount_cents",
        "created_at",
        F.round(expm1("centre")).try_cast("bigint").alias("usual_cents"),
        zeroifnull(z_score**2 / 2).alias("amount_surprise"),
        log(array_max("timing") / get("timing", _period_of_day())).alias(
            "timing_surprise"
        ),
    )
    score = col("amount_surprise") + col("timing_surprise")
    reason = (
        when(col("timing_surprise") > col("amount_surprise"), "odd_hour")
        .when(log_magnitude() > log_magnitude("usual_cents"), "large_amount")
        .otherwise("small_amount")
    )
    return lines.withColumns(
        {"score": score, "reason": when(score >= threshold, reason)}
    )


def _period_of_day() -> Column:
    return (utc_hour("created_at") / _HOURS_PER_PERIOD).cast("int")


def _robust_stddev(stats: Column) -> Column:
    return (stats["quartiles"][2] - stats["quartiles"][0]) / _IQR_PER_STDDEV


def _shrink_to_prior(estimate: Column, prior: Column, prior_weight: int) -> Column:
    sample_size = col("own.amounts")
    return (sample_size * zeroifnull(estimate) + prior_weight * prior) / (
        sample_size + prior_weight
    )
