"""Forecast hourly posting volume.

The forecast is the current level multiplied by hour-of-day and day-of-week seasonal factors.
All three are exponentially weighted averages; the level has the shortest half-life.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from tallybook.functions.times import HOUR, floor_divide

WEEK_HOURS = 168

_SEASON_HALF_LIFE = 8 * WEEK_HOURS
_LEVEL_HALF_LIFE = WEEK_HOURS // 2
# Cap hourly counts at this multiple of the upper quartile for that hour of day, plus a small allowance.
_BURST_FACTOR, _BURST_ALLOWANCE = 2, 5


def hourly_counts(journal: DataFrame, cutoff: int) -> DataFrame:
    """Count ``lines`` per non-empty ``hour``. Hours are numbered relative to ``cutoff`` (in epoch microseconds)."""
    hour = floor_divide(unix_micros("created_at") - cutoff, HOUR)
    return journal.groupBy(hour.alias("hour")).agg(count("*").alias("lines"))


def fit(counts: DataFrame, cutoff: int) -> DataFrame:
    """Fit the model on the hours before the cutoff and return one row per hour of the following week.

    Intermediate data has one row per hour of history, regardless of the number of journal lines.
    """
    past = counts.filter("hour < 0")
    time_spine = past.agg(F.min("hour").alias("first")).select(
        explode(sequence("first", lit(-1))).alias("hour")
    )
    history = _with_seasonal_features(
        time_spine.join(past, "hour", "left").fillna(0, ["lines"])
    )
    recent_counts = when(col("hour") >= -_SEASON_HALF_LIFE, col("lines"))
    cap = (
        _BURST_FACTOR
        * percentile(recent_counts, 0.75).over(Window.partitionBy("time_of_day"))
        + _BURST_ALLOWANCE
    )
    history = history.withColumn("lines", least("lines", cap))

    history = history.withColumn(
        "hour_factor", _seasonal_factor(lit(1), _SEASON_HALF_LIFE, "time_of_day")
    )
    history = history.withColumn(
        "day_factor", _seasonal_factor(col("hour_factor"), _SEASON_HALF_LIFE, "weekday")
    )
    history = history.withColumn(
        "level",
        _seasonal_factor(col("hour_factor") * col("day_factor"), _LEVEL_HALF_LIFE),
    )
    params = history.agg(
        F.max("level").alias("level"),
        map_from_entries(collect_set(struct("time_of_day", "hour_factor"))).alias(
            "hour_factors"
        ),
        map_from_entries(collect_set(struct("weekday", "day_factor"))).alias(
            "day_factors"
        ),
    )
    week = _with_seasonal_features(
        params.withColumn("hour", explode(sequence(lit(0), lit(WEEK_HOURS - 1))))
    )
    return week.select(
        col("hour").cast("bigint"),
        timestamp_micros(col("hour").cast("bigint") * HOUR + cutoff).alias(
            "hour_start"
        ),
        coalesce("level", lit(1.0)).alias("level"),
        coalesce(try_element_at("hour_factors", col("time_of_day")), lit(0.0)).alias(
            "hour_factor"
        ),
        coalesce(try_element_at("day_factors", col("weekday")), lit(1.0)).alias(
            "day_factor"
        ),
    )


def forecast(model: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the week's hourly ``forecast_lines`` with the ``actual_lines`` observed so far."""
    return model.join(counts, "hour", "left").select(
        "hour_start",
        zeroifnull("lines").alias("actual_lines"),
        (col("level") * col("hour_factor") * col("day_factor")).alias("forecast_lines"),
    )


def _with_seasonal_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "time_of_day": pmod("hour", lit(24)),
            "weekday": pmod(floor_divide(col("hour"), 24), lit(7)),
        }
    )


def _seasonal_factor(expected: Column, half_life: int, *season_columns: str) -> Column:
    """Compute the ratio of actual to expected lines per season, with weights that halve every ``half_life`` hours."""
    weight = F.pow(2, col("hour") / half_life)
    window = Window.partitionBy(*season_columns)
    return try_divide(
        F.sum(weight * col("lines")).over(window), F.sum(weight * expected).over(window)
    )
