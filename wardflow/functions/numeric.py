"""Rounding and ratio helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GUARD_DIGITS = 7


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimal places, with ties to even (banker's rounding).

    A mean or ratio that is mathematically a tie can carry floating-point error. Rounding to more
    digits first removes that error, so summation order never affects the last digit.
    """
    return F.bround(F.bround(value, digits + _GUARD_DIGITS), digits)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))
