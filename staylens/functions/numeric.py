"""Exact decimal rounding for report metrics.

Averages, ratios and products of aggregates are rounded half away from zero on
their exact value. The quotient is never formed as a float: the rounded result
is the integer division ``(2 * |num| * 10^s + |den|) div (2 * |den|)``, which
is exact for decimals and integers of any size Spark can hold.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(num: Column, den: Column) -> Column:
    return F.call_function("div", num, den)


def round_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as a double.

    NULL when either side is NULL or the denominator is zero.
    """
    factor = 10 ** scale
    magnitude = _int_div(F.abs(num) * (2 * factor) + F.abs(den), F.abs(den) * 2)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (num != 0), -magnitude).otherwise(magnitude)
    return F.when(den != 0, signed.cast("double") / F.lit(float(factor)))


def round_value(value: Column, scale: int = 2) -> Column:
    """An exact decimal rounded half away from zero, as a double."""
    return round_ratio(value, F.lit(1), scale)


def floor_percent(part: Column, total: Column) -> Column:
    """``floor(100 * part / total)`` as an int, NULL when total is zero."""
    return F.when(total != 0, _int_div(part * 100, total).cast("int"))


def exact_decimal(value: float) -> Column:
    """A parameter as an exact decimal literal (0.7 stays 0.7, not a binary float)."""
    return F.lit(Decimal(str(value)))
