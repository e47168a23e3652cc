"""What riders were billed, paid and owe, and which bills late trips have made wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.billing import Months

SUM = "decimal(20,2)"


def year_accounts(bills: DataFrame, year: int) -> DataFrame:
    """Per email with a bill of ``year``: bills, amounts billed, paid and outstanding, and the oldest unpaid month.

    Only the status ``paid`` counts as paid; a NULL amount counts as 0.
    """
    amount, paid = F.coalesce("total_amount", F.lit(0)), F.col("status").eqNullSafe("paid")
    unpaid_month = F.when(~paid, F.make_date("year", "month", F.lit(1)))
    return bills.where((F.col("year") == year) & F.col("email").isNotNull()).groupBy("email").agg(
        F.count("*").alias("bills"), F.sum(amount).cast(SUM).alias("billed"),
        F.sum(F.when(paid, amount).otherwise(0)).cast(SUM).alias("paid"),
        F.sum(F.when(paid, 0).otherwise(amount)).cast(SUM).alias("outstanding"),
        F.min(unpaid_month).alias("oldest_unpaid"))


def month_closes(journey: DataFrame, months: Months) -> DataFrame:
    """(year, month, closed_at) per month: the lowest ``seq`` of a trip that starts after the month, NULL if there is none.

    The feed comes in order of ``seq``, so the first trip of a later month marks
    the time at which a month can be billed.
    """
    def first_later(y: int, m: int):
        after = F.lit(f"{y + m // 12:04d}-{m % 12 + 1:02d}-01").cast("timestamp_ntz")
        return F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"),
                        F.min(F.when(F.col("time_start") >= after, F.col("seq"))).alias("closed_at"))

    return journey.agg(F.array(*[first_later(y, m) for y, m in months]).alias("closes")).select(F.inline("closes"))


def mark_late_trips(trips: DataFrame, closes: DataFrame) -> DataFrame:
    """The ``trips`` (with year and month) of the months in ``closes``, with ``late``: arrived after the month was closed."""
    return trips.join(F.broadcast(closes), ["year", "month"]).withColumn(
        "late", F.coalesce(F.col("seq") >= F.col("closed_at"), F.lit(False))).drop("closed_at")


def bill_corrections(billed: DataFrame, owed: DataFrame, affected: DataFrame) -> DataFrame:
    """Where the amounts in ``billed`` and ``owed`` differ among the ``affected`` rider-months.

    Both hold (email, year, month, total_amount); a missing row means 0.00. Two
    NULL amounts are equal.
    """
    key = ["email", "year", "month"]

    def amounts(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, F.struct("total_amount").alias(name))

    def amount(name: str):
        return F.when(F.col(name).isNull(), F.lit(0)).otherwise(F.col(f"{name}.total_amount")).cast("decimal(10,2)").alias(name)

    both = affected.select(*key).distinct().join(amounts(billed, "billed"), key, "left").join(amounts(owed, "owed"), key, "left")
    return both.select(*key, amount("billed"), amount("owed")).where(~F.col("billed").eqNullSafe(F.col("owed"))).withColumn(
        "correction", (F.col("owed") - F.col("billed")).cast("decimal(10,2)"))
