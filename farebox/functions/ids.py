"""Consecutive surrogate ids at scale.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task, and ``monotonically_increasing_id`` is neither consecutive nor
repeatable. Instead the rows are range-partitioned and sorted on the order key,
the place of each row in its range is materialised once (so recomputation
cannot move a row to another range), and every range is shifted by the number of
rows in the ranges before it. Only one row per range reaches the small offset
table, and the rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import cut_lineage


def consecutive_ids(
    df: DataFrame,
    order: list[Column | str],
    start: Column | int,
    id_col: str = "id",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start + 1, … in ``order`` (which must be total).

    ``start`` may be a column holding the same value on every row, e.g. a
    maximum joined in from another table.
    """
    spark = df.sparkSession
    n = ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Within a partition these ids are consecutive; the partition number stands above the lower 33 bits.
    place = F.monotonically_increasing_id()
    ranged = cut_lineage(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).withColumn("_place", place))
    ranged = ranged.withColumn("_range", F.shiftright("_place", 33)).withColumn(
        "_place", F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_place")).cast("long"))
        .drop("_range", "_offset", "_place")
    )
