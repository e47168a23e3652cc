"""The subscription table over time: sign-ups replayed with their later changes, and how long subscribers stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.spread import join_spread
from farebox.operators.updates import STATUSES


def _open_periods(signups: DataFrame) -> DataFrame:
    """(email, periods): when each email would have an open subscription, were it a rider's.

    A sign-up is taken when none is open; it is open from then on, or until its
    change to a closed status. Of the sign-ups of one day only the first can be
    taken, so an email keeps at most one row a day, however often it signs up.
    """
    closes = F.col("code").isNotNull() & F.coalesce(F.col("status") == "Registered", F.lit(True))
    first = signups.groupBy("email", "date_sub").agg(F.min(F.struct("num", F.when(closes, F.col("changed")).alias("until"))).alias("s"))
    period = "struct<day: date, num: bigint, until: date>"
    days = F.array_sort(F.collect_list(F.struct(F.col("date_sub").alias("day"), "s.num", "s.until")))
    return first.groupBy("email").agg(F.aggregate(
        days, F.array().cast(f"array<{period}>"),
        lambda taken, s: F.when(F.size(taken) == 0, F.array(s)).when(
            F.element_at(taken, -1)["until"] <= s["day"], F.concat(taken, F.array(s))).otherwise(taken),
    ).alias("periods"))


def replay_subscriptions(subscription: DataFrame, rider: DataFrame, offer: DataFrame,
                         days_to_change: int = 30) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rebuild the table from its sign-ups and the status changes that followed.

    Every dated row signs up on ``date_sub`` and asks for its status
    ``days_to_change`` days later. Requests apply by day, on one day changes
    first, then by number, to a table that starts empty. A sign-up is refused
    as ``open_subscription`` (the email has one that is pending or incomplete),
    ``unknown_rider`` or ``unknown_offer``; a change as ``bad_status``,
    ``unknown_subscription`` or ``unloggable`` (it would change the status of a
    subscription without an offer code).

    Returns (a verdict per request, the rebuilt table, the status history).
    """
    codes = offer.select("code", F.lit(True).alias("_offered")).distinct()
    asked = subscription.where("date_sub is not null").join(F.broadcast(codes), "code", "left").select(
        "num", "email", "code", "date_sub", "status", (F.col("code").isNull() | F.col("_offered").isNotNull()).alias("offered"),
        F.date_add("date_sub", days_to_change).alias("changed"))
    known = rider.select("email").where("email is not null").distinct()
    people = known.join(_open_periods(asked.where("offered and email is not null")), "email", "left").withColumn(
        "rider", F.lit(True))
    is_open = F.exists("periods", lambda p: (
        (F.struct(p["day"], p["num"]) < F.struct(F.col("date_sub"), F.col("num")))
        & F.coalesce(p["until"] > F.col("date_sub"), F.lit(True))))
    refused = (
        F.when(F.coalesce(is_open, F.lit(False)), "open_subscription")
        .when(F.col("rider").isNull(), "unknown_rider").when(~F.col("offered"), "unknown_offer"))
    differs = ~F.col("status").eqNullSafe("Incomplete")
    unchanged = (
        F.when(~F.col("status").isin(*STATUSES), "bad_status").when(F.col("refused").isNotNull(), "unknown_subscription")
        .when(F.col("code").isNull() & differs, "unloggable"))
    stored = F.when(F.col("refused").isNull(), "Incomplete")
    judged = join_spread(asked, people, "email").withColumn("refused", refused).withColumn("unchanged", unchanged).withColumn(
        "final", F.when(F.col("unchanged").isNull(), F.col("status")).otherwise(stored))

    def verdict(action: str, reason: str, status: Column) -> Column:
        return F.struct(F.lit(action).alias("action"), F.col(reason).isNull().alias("ok"), F.col(reason).alias("reason"),
                        status.alias("status"))

    both = F.array(verdict("signup", "refused", stored), verdict("change", "unchanged", F.col("final")))
    table = judged.where("refused is null").select("num", "email", "code", "date_sub", F.col("final").alias("status"))
    history = judged.where(F.col("unchanged").isNull() & differs).select(
        F.col("email").alias("user_email"), F.col("code").alias("sub_code"), F.col("changed").cast("timestamp").alias("modified_at"),
        F.lit("Incomplete").alias("old_status"), F.col("status").alias("new_status"))
    return judged.select("num", F.inline(both)), table, history


def subscriber_retention(subscription: DataFrame, offer: DataFrame, until: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """How many of the riders who first subscribed in one month (``cohort``) are subscribed in each month up to ``until``.

    A registered subscription runs for the months of its offer, and counts in
    every calendar month that holds one of its days. Months in which nobody of a
    cohort is left are listed with 0.
    """
    last = F.lit(until)
    month = lambda day: F.trunc(day, "month")
    runs = subscription.where("email is not null and status = 'Registered'").join(
        F.broadcast(offer.where("nb_month > 0").select("code", "nb_month")), "code").where(month("date_sub") <= last)
    end = month(F.date_sub(F.add_months("date_sub", F.col("nb_month")), 1))
    every_month = lambda start, stop: F.sequence(start, stop, F.expr("interval 1 month"))
    held = runs.select("email", F.explode(every_month(month("date_sub"), F.least(end, last))).alias("month"))
    riders = held.groupBy("email").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    counts = riders.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("subscribed"))
    grid = counts.where("cohort = month").select(
        "cohort", F.explode(every_month(F.col("cohort"), last)).alias("month"), F.col("subscribed").alias("riders"))
    return grid.join(counts, ["cohort", "month"], "left").select(
        "cohort", "month", "riders", F.coalesce("subscribed", F.lit(0)).alias("subscribed"))


# Reference SQL (DuckDB) for subscriber_retention.
SUBSCRIBER_RETENTION_SQL = """
WITH held AS (
  SELECT DISTINCT email, CAST(unnest(generate_series(date_trunc('month', date_sub),
           least(date_trunc('month', date_sub + to_months(nb_month) - INTERVAL 1 DAY), TIMESTAMP '2024-12-01'),
           INTERVAL 1 MONTH)) AS DATE) AS month
  FROM subscription JOIN offer USING (code)
  WHERE email IS NOT NULL AND date_sub IS NOT NULL AND status = 'Registered' AND nb_month > 0),
first_month AS (SELECT email, min(month) AS cohort FROM held GROUP BY email),
cohorts AS (SELECT cohort, count(*) AS riders FROM first_month GROUP BY cohort),
months AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT c.cohort, m.month, c.riders,
       (SELECT count(*) FROM held h JOIN first_month f USING (email) WHERE f.cohort = c.cohort AND h.month = m.month) AS subscribed
FROM cohorts c JOIN months m ON m.month >= c.cohort
"""
