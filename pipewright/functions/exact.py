"""Exact rounding of ratios, half away from zero, done once.

Spark's ``avg`` of integers and ``int / int`` are doubles, and decimal
division is itself rounded to a fixed scale, so a ratio rounded afterwards
can be rounded twice. Here every ratio is written as two integral values
``p / q`` and rounded with integer arithmetic on ``decimal(38,0)``:

    |p/q| rounded to s places = (2*|p|*10^s + |q|) div (2*|q|)

then signed and scaled back. ``div`` on decimals is exact integral division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def wide(c: Column) -> Column:
    return c.cast(WIDE)


def integral(c: Column, scale: int = 0) -> Column:
    """``c * 10^scale`` as ``decimal(38,0)``; exact when ``c`` has at most ``scale`` places."""
    if scale == 0:
        return c.cast(WIDE)
    return (c * F.lit(10**scale).cast(WIDE)).cast(WIDE)


def ratio(p: Column, q: Column, places: int, precision: int = 20) -> Column:
    """``p / q`` rounded half away from zero to ``places``, as ``decimal(precision, places)``.

    ``p`` and ``q`` must hold integral values. NULL when either is NULL or ``q`` is 0.
    """
    pw = p.cast(WIDE)
    qw = q.cast(WIDE)
    magnitude = F.abs(pw) * F.lit(2 * 10**places).cast(WIDE) + F.abs(qw)
    quotient = F.call_function("div", magnitude, F.abs(qw) * F.lit(2).cast(WIDE)).cast(WIDE)
    negative = (pw < 0) != (qw < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    if places:
        signed = signed * F.lit(Decimal(1).scaleb(-places))
    return F.when(qw != 0, signed.cast(f"decimal({precision},{places})"))


def percent(p: Column, q: Column, places: int = 1, precision: int = 4) -> Column:
    """``100 * p / q`` rounded half away from zero; NULL when ``q`` is 0."""
    return ratio(wide(p) * F.lit(100).cast(WIDE), q, places, precision)


def mean(total: Column, count: Column, scale: int, places: int, precision: int = 20) -> Column:
    """Exact mean of values with ``scale`` decimal places, from their sum and count."""
    return ratio(integral(total, scale), wide(count) * F.lit(10**scale).cast(WIDE), places, precision)


def fraction_or_zero(p: Column, q: Column, places: int = 6) -> Column:
    """``p / q`` rounded to ``places``; 0 when ``q`` is 0 or NULL, as a dashboard DIVIDE does."""
    return F.coalesce(ratio(p, q, places), F.lit(0).cast(f"decimal(20,{places})"))
