"""Arithmetic on signed integer cents. Credits are positive and debits negative."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    log1p,
    raise_error,
    when,
)


def _to_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount


def to_wide_decimal(amount: Column | str) -> Column:
    """Cast an amount to decimal so that intermediate sums can exceed 64 bits without overflowing."""
    return _to_column(amount).cast("decimal(19, 0)")


def to_cents(total: Column) -> Column:
    """Cast a decimal total to bigint cents. Overflow fails the job, whether or not ANSI mode is on."""
    overflow = raise_error(
        concat(lit("balance overflow: "), total.cast("string"), lit(" cents"))
    )
    return coalesce(total.try_cast("bigint"), when(total.isNotNull(), overflow))


def net_sum(amount: Column | str) -> Column:
    """Return the exact sum of signed amounts."""
    return to_cents(F.sum(to_wide_decimal(amount)))


def credit(amount: Column | str = "amount_cents") -> Column:
    """Return the amount if it is positive, otherwise 0."""
    return greatest(_to_column(amount), lit(0))


def debit(amount: Column | str = "amount_cents") -> Column:
    """Return the absolute value of the amount if it is negative, otherwise 0."""
    return -least(_to_column(amount), lit(0))


def log_magnitude(amount: Column | str = "amount_cents") -> Column:
    """Return ``ln(1 + abs(amount))``, used to compare amounts on a log scale."""
    return log1p(F.abs(_to_column(amount).cast("double")))
