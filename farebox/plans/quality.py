"""Load, integrity, quarantine and sink jobs over the twelve transit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.integrity import integrity_report, quarantine
from farebox.plans.common import out_folder, write_read
from farebox.sources.sink import write_tables as sink_tables
from farebox.sources.sink import written_partitions
from farebox.sources.tables import TABLE_NAMES, load_tables, table_row_counts


def load_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the twelve tables with their declared schemas (failing on a
    mismatch), register each as a view and report its row count."""
    tables = load_tables(spark, tables_dir, register=True)
    return table_row_counts(tables).orderBy("table")


def check_integrity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Violations per table, column and rule; the report is written as a table."""
    tables = load_tables(spark, tables_dir)
    work = out_folder(spark, "check_integrity", out_dir)
    return write_read(integrity_report(tables), f"{work}/integrity").orderBy("table", "column", "rule")


def clean_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep rows breaking no rule, quarantine the others with their first
    broken rule; kept rows go to ``clean/``, the others to ``quarantine/``.
    The input folder is only read."""
    tables = load_tables(spark, tables_dir)
    work = out_folder(spark, "clean_load", out_dir)
    counts = []
    for name in TABLE_NAMES:
        judged = write_read(quarantine(name, tables), f"{work}/judged/{name}")
        cols = [c for c in judged.columns if not c.startswith("_")]
        judged.where(F.col("_rule").isNull()).select(*cols).write.parquet(f"{work}/clean/{name}.parquet")
        judged.where(F.col("_rule").isNotNull()).select(
            F.lit(name).alias("table"), F.col("_rule").alias("rule"), F.col("_column").alias("column"), *cols
        ).write.parquet(f"{work}/quarantine/{name}.parquet")
        counts.append(
            judged.groupBy(F.coalesce(F.col("_rule"), F.lit("kept")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table"), "outcome", "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.orderBy("table", "outcome")


def write_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all twelve tables to a new folder (journey partitioned by trip
    start year and month); report the rows of every written partition."""
    tables = load_tables(spark, tables_dir)
    work = out_folder(spark, "write_tables", out_dir)
    sink_tables(tables, f"{work}/tables", source_dir=tables_dir)
    return written_partitions(spark, f"{work}/tables", list(TABLE_NAMES)).orderBy(
        "table", F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


# Reference SQL (DuckDB) for the row counts of the twelve tables.
LOAD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(*)::BIGINT AS rows FROM {name}" for name in TABLE_NAMES
)
