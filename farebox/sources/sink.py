"""Parquet sink for the transit tables.

Tables are written to a new folder, never over the folder they were read
from. The journey feed is partitioned by the year and month of its trip
start, so monthly jobs read only their month; the other tables are small or
keyed by riders and are written whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import TABLES, table_path

MONTH_PARTITIONS = ("year", "month")


def with_start_month(journeys: DataFrame, ts: str = "time_start") -> DataFrame:
    """Add the ``year`` / ``month`` partition columns of a trip's start."""
    return journeys.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))


def _normalised(path: str) -> str:
    return path.replace("file:", "").rstrip("/")


def _same_folder(a: str, b: str) -> bool:
    return _normalised(a) == _normalised(b)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tables(tables: dict[str, DataFrame], out_dir: str, source_dir: str | None = None) -> None:
    """Write every table under ``out_dir``; journey partitioned by start month.

    ``out_dir`` must be new: the writer refuses an existing folder, so the
    source of the tables can never be overwritten.
    """
    if source_dir is not None and _same_folder(source_dir, out_dir):
        raise ValueError("refusing to write tables over the folder they are read from")
    for name, df in tables.items():
        if name == "journey":
            # Rebalance on the partition columns: each month goes to few
            # tasks, and adaptive execution splits a month too large for one.
            part = with_start_month(df).hint("rebalance", *MONTH_PARTITIONS)
            write_table(part, table_path(out_dir, name), MONTH_PARTITIONS)
        else:
            write_table(df, table_path(out_dir, name))


def read_written_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read back a table written by :func:`write_tables` with its declared types."""
    df = spark.read.parquet(table_path(out_dir, name))
    cols = [F.col(c.name).cast(c.dtype).alias(c.name) for c in TABLES[name].columns]
    return df.select(cols)


def written_partitions(spark: SparkSession, out_dir: str, names: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per written partition: table, year, month (NULL when unpartitioned), rows."""
    parts = []
    for name in names:
        df = spark.read.parquet(table_path(out_dir, name))
        if name == "journey":
            agg = df.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
                F.count(F.lit(1)).alias("rows")
            )
        else:
            agg = df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), "rows"
            )
        parts.append(agg.select(F.lit(name).alias("table"), "year", "month", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
