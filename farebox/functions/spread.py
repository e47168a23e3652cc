"""Joins in which one value may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, values: DataFrame, key: str, parts: int = 16) -> DataFrame:
    """Left join of ``rows`` to ``values`` (one row per ``key``), with the rows of one value dealt over ``parts`` keys.

    Rows with a NULL key are dealt as well, and match nothing.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int"))
    repeated = values.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [key, "_part"], "left").drop("_part")
