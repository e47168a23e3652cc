"""The zone price rule.

A trip between two stations costs the sum of the prices of every fare zone
whose id lies between the two stations' zones, inclusive. Zone ids order the
zones; ids may have gaps, and a zone may have no price.

Rather than joining every trip to the zones it crosses, each zone *value*
that can bound a range (a station's zone, an offer's first or last zone) is
given four prefix figures once:

* ``le_sum`` / ``le_n``: sum and count of priced zones with ``id <= value``;
* ``lt_sum`` / ``lt_n``: the same with ``id < value``.

The price of ``[a, b]`` is then ``le_sum(b) - lt_sum(a)``, so pricing a trip
is arithmetic on columns attached by equi-joins. The prefix table has one
row per distinct zone value; it is built with a range join between two
dimension-sized inputs and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_COLS = ("le_sum", "le_n", "lt_sum", "lt_n")


def zone_prefixes(fare_zone: DataFrame, values: DataFrame) -> DataFrame:
    """Prefix sums of zone prices at every distinct value of ``values.z``."""
    points = values.select(F.col("z").cast("long").alias("z")).where(F.col("z").isNotNull()).distinct()
    priced = fare_zone.where(F.col("price").isNotNull()).select(F.col("id").alias("zid"), "price")
    joined = points.join(F.broadcast(priced), F.col("zid") <= F.col("z"), "left")
    return joined.groupBy("z").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("le_sum"),
        F.count("price").alias("le_n"),
        F.coalesce(F.sum(F.when(F.col("zid") < F.col("z"), F.col("price"))), F.lit(0)).cast("decimal(20,2)").alias("lt_sum"),
        F.count(F.when(F.col("zid") < F.col("z"), F.col("price"))).alias("lt_n"),
    )


def attach_prefix(df: DataFrame, prefixes: DataFrame, key: str, prefix: str) -> DataFrame:
    """Left-join the prefix figures of ``df[key]`` as ``{prefix}_le_sum`` etc."""
    p = prefixes.select(
        F.col("z").alias(f"_{prefix}_z"), *[F.col(c).alias(f"{prefix}_{c}") for c in PREFIX_COLS]
    )
    return df.join(F.broadcast(p), df[key] == p[f"_{prefix}_z"], "left").drop(f"_{prefix}_z")


def station_zone_pairs(trips: DataFrame, stations: DataFrame, start: str, end: str) -> DataFrame:
    """Attach ``lo`` / ``hi`` (least and greatest zone, NULL zones skipped).

    Adds ``start_known`` / ``end_known`` telling whether each station id exists.
    """
    s1 = stations.select(F.col("id").alias("_s1"), F.col("zone").alias("_z1"), F.lit(True).alias("start_known"))
    s2 = stations.select(F.col("id").alias("_s2"), F.col("zone").alias("_z2"), F.lit(True).alias("end_known"))
    out = (
        trips.join(F.broadcast(s1), F.col(start) == F.col("_s1"), "left")
        .join(F.broadcast(s2), F.col(end) == F.col("_s2"), "left")
        .withColumn("lo", F.least("_z1", "_z2"))
        .withColumn("hi", F.greatest("_z1", "_z2"))
        .withColumn("start_known", F.coalesce("start_known", F.lit(False)))
        .withColumn("end_known", F.coalesce("end_known", F.lit(False)))
    )
    return out.drop("_s1", "_s2", "_z1", "_z2")


def plain_fare(prefixed: DataFrame) -> Column:
    """Fare as a double without subscription, from ``lo``/``hi`` prefix columns.

    0 when a station is NULL or unknown; NULL when both zones are NULL or no
    priced zone lies in the range.
    """
    n = F.col("hi_le_n") - F.col("lo_lt_n")
    price = (F.col("hi_le_sum") - F.col("lo_lt_sum")).cast("double")
    return (
        F.when(~(F.col("start_known") & F.col("end_known")), F.lit(0.0))
        .when(F.col("lo").isNull(), F.lit(None).cast("double"))
        .when(n <= 0, F.lit(None).cast("double"))
        .otherwise(price)
    )
