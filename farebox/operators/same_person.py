"""Riders who are in the tables several times, under spellings of one email.

Two emails are alike when they are equal in lower case without outer spaces.
NULL and blank emails are like none.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_email(email: str) -> Column:
    """The form in which alike emails are equal; NULL for a blank email."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def accounts(rider: DataFrame) -> DataFrame:
    """(plain, id, email, riders): for each email, however spelled, the rider row with the lowest id and the number of rows."""
    return rider.groupBy(plain_email("email").alias("plain")).agg(
        F.min("id").alias("id"), F.min_by("email", "id").alias("email"), F.count("*").alias("riders")
    ).where("plain is not null")


def merged_riders(rider: DataFrame, accounts: DataFrame) -> DataFrame:
    """The rider rows that stay, unchanged: the first of each account, and those without an email."""
    first = rider.join(accounts.select("id"), "id", "left_semi")
    return first.unionByName(rider.where(plain_email("email").isNull()))


def respelled(tables: list[DataFrame], accounts: DataFrame) -> DataFrame:
    """(orig, final): every email in ``tables`` that its account spells in another way, and that spelling.

    Emails are made distinct before the join, so one that fills a third of a table is a single row.
    """
    used = reduce(DataFrame.unionByName, [t.select(F.col("email").alias("orig")).distinct() for t in tables]).distinct()
    stored = accounts.select("plain", F.col("email").alias("final"))
    return used.withColumn("plain", plain_email("orig")).join(stored, "plain").where("orig <> final").select("orig", "final")


def merge_report(accounts: DataFrame, moved: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The accounts that took over rider rows or emails, with their admitted trips ``before`` and ``after``."""
    def per_email(trips: DataFrame, name: str) -> DataFrame:
        counts = trips.groupBy("email").agg(F.count("*").alias("n"))
        return counts.groupBy(plain_email("email").alias("plain")).agg(F.sum("n").alias(name))

    changed = moved.select(F.col("final").alias("email"), F.lit(True).alias("moved")).distinct()
    return (
        accounts.join(changed, "email", "left").where("riders > 1 or moved")
        .join(per_email(before, "trips_before"), "plain", "left")
        .join(per_email(after, "trips_after"), "plain", "left")
        .select("id", "email", "riders", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("trips_before", "trips_after")])
    )


def judge_erasures(t: dict[str, DataFrame], since: dt.date) -> DataFrame:
    """The rider table with ``kept_for``, and the trip requests and subscriptions under emails like the rider's.

    A rider is kept as ``staff``, for an ``unfinished`` subscription, for a
    ``recent`` one or a trip (on ``since`` or later), or as ``undated`` when
    nothing with a date is known. ``kept_for`` is NULL for those to erase. Replayed
    trip requests count once. Rows are added up per email before any join.
    """
    none, no_day = F.lit(0).cast("bigint"), F.lit(None).cast("date")
    trips = t["journey"].select("seq", "email", "time_start").dropDuplicates(["seq"]).groupBy("email").agg(
        F.count("*").alias("journeys"), F.max("time_start").cast("date").alias("last"))
    subscriptions = t["subscription"].groupBy("email").agg(
        F.count("*").alias("subscriptions"), F.max("date_sub").alias("last"),
        F.max(F.coalesce(F.col("status").isin("Pending", "Incomplete"), F.lit(False))).alias("unfinished"))
    staff = t["employee"].select("email").unionByName(t["contract"].select("email")).distinct()
    known = (
        trips.select("email", "journeys", none.alias("subscriptions"), "last", F.lit(False).alias("unfinished"), F.lit(False).alias("staff"))
        .unionAll(subscriptions.select("email", none, "subscriptions", "last", "unfinished", F.lit(False)))
        .unionAll(staff.select("email", none, none, no_day, F.lit(False), F.lit(True)))
    )
    persons = known.groupBy(plain_email("email").alias("plain")).agg(
        F.sum("journeys").alias("journeys"), F.sum("subscriptions").alias("subscriptions"), F.max("last").alias("last"),
        F.max("unfinished").alias("unfinished"), F.max("staff").alias("staff"))
    kept_for = (
        F.when(F.col("staff"), "staff").when(F.col("unfinished"), "unfinished").when(F.col("last") >= F.lit(since), "recent")
        .when(F.col("last").isNull(), "undated"))
    return t["rider"].withColumn("plain", plain_email("email")).join(persons, "plain", "left").select(
        *t["rider"].columns, kept_for.alias("kept_for"), "journeys", "subscriptions")


def pseudonyms(tables: list[DataFrame], judged: DataFrame) -> DataFrame:
    """(orig, final): a random name for every spelling of an erased rider's email in ``tables``.

    The names differ with every evaluation: checkpoint them before use.
    """
    erased = judged.where("kept_for is null").select(plain_email("email").alias("plain")).distinct()
    used = reduce(DataFrame.unionByName, [t.select(F.col("email").alias("orig")).distinct() for t in tables]).distinct()
    return used.withColumn("plain", plain_email("orig")).join(erased, "plain", "left_semi").select(
        "orig", F.concat(F.lit("erased-"), F.expr("uuid()")).alias("final"))
