"""Money helpers. Amounts are exact decimals with two places.

Rounding is half away from zero, which is what ``round`` does on decimals.
Sums are carried in a wider decimal and narrowed to ``decimal(10,2)`` only at
the end, where an amount that does not fit becomes NULL instead of failing
the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
WIDE_MONEY = "decimal(20,2)"


def cents(c: Column) -> Column:
    """Round to cents, half away from zero, kept as an exact decimal."""
    return F.round(c, 2)


def to_money(c: Column) -> Column:
    """Narrow to ``decimal(10,2)``; out-of-range amounts become NULL."""
    return c.try_cast(MONEY)


def double_to_money(c: Column) -> Column:
    """A double price rounded to cents, half away from zero, as money.

    The double is first read as a decimal with six places so that a value
    such as 20.004 is rounded from its decimal reading, not its binary one.
    """
    return to_money(F.round(c.try_cast("decimal(24,6)"), 2))


def rounded_ratio(total: Column, count: Column) -> Column:
    """``total / count`` rounded to cents, half away from zero, exactly.

    Works on non-negative integers with integer arithmetic only:
    ``floor((200 * total + count) / (2 * count)) / 100``.
    """
    num = F.lit(200) * total.cast("long") + count.cast("long")
    den = F.lit(2) * count.cast("long")
    exact = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return (exact.cast("decimal(30,0)") / F.lit(100)).cast(MONEY)
