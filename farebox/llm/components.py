"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import cut_lineage


def _fold(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("node", "root")), F.lit(0))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``links``; root is the smallest node linked to it.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones. The table never
    grows beyond the number of links, no group is gathered in one place, and
    a chain of n nodes takes about log n rounds. Rows with a NULL end are
    ignored; a row that links a node to itself yields that node alone.
    """
    known = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x is not null and y is not null")
    ends = known.select(F.greatest("x", "y").alias("node"), F.least("x", "y").alias("root"))
    stars = cut_lineage(ends.distinct())
    state = _fold(stars)
    while True:
        both = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
            stars.where("node = root").toDF("u", "v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("node"), F.col("m").alias("root"))
        stars = cut_lineage(small.unionAll(least.toDF("node", "root")).distinct())
        before, state = state, _fold(stars)
        if state == before:
            break
    return stars.unionAll(stars.select("root", "root")).toDF("node", "root").groupBy("node").agg(F.min("root").alias("root"))
