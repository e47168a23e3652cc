"""Emails that match no rider, traced back to the rider meant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_emails(journey: DataFrame, subscription: DataFrame, employee: DataFrame, rider: DataFrame) -> DataFrame:
    """Every email of a trip request, subscription or employee that no rider has, with the rider who may be meant.

    Rows are counted per email before anything is joined, so one email with a
    large share of the feed is a single row in the joins. ``candidates`` counts
    the rider emails that are equal without case and outer spaces;
    ``rider_email`` is given where there is exactly one. Replayed trip requests
    (equal ``seq``) count once.
    """
    kinds = ("trips", "subscriptions", "employees")
    sources = (journey.select("seq", "email").dropDuplicates(["seq"]), subscription, employee)
    counts = None
    for kind, rows in zip(kinds, sources):
        each = rows.where("email is not null").groupBy("email").agg(F.count("*").alias("n")).select(
            "email", *[F.col("n").alias(k) if k == kind else F.lit(0).cast("bigint").alias(k) for k in kinds])
        counts = each if counts is None else counts.unionByName(each)
    used = counts.groupBy("email").agg(*[F.sum(k).alias(k) for k in kinds])
    known = rider.select("email").where("email is not null").distinct()
    plain = F.lower(F.trim("email")).alias("plain")
    meant = known.groupBy(plain).agg(F.count("*").alias("candidates"), F.min("email").alias("rider_email"))
    return used.join(known, "email", "left_anti").withColumn("plain", plain).join(meant, "plain", "left").select(
        "email", *kinds, F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("rider_email")).alias("rider_email"))
