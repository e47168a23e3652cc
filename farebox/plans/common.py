"""Shared steps of the jobs: loading, the admitted trip table, write-and-read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.journeys import admit_journeys, admitted_trips
from farebox.session import new_work_dir
from farebox.sources.sink import MONTH_PARTITIONS, with_start_month
from farebox.sources.tables import load_tables

AS_OF = dt.date(2025, 1, 15)


def tables_of(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, tables_dir, list(names))


def out_folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


def write_read(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The schema is given because a partitioned table without rows has no file to read it from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_trip_table(trips: DataFrame, path: str) -> DataFrame:
    """Write admitted trips partitioned by start month; return them with the
    ``year`` / ``month`` partition columns, so a monthly job that filters on
    them reads only its month's files. Every task writes the months it holds:
    the trips, a table as large as the feed, are not shuffled for it."""
    back = write_read(with_start_month(trips), path, MONTH_PARTITIONS)
    return back.select("seq", "email", "time_start", "time_end", "station_start", "station_end", *MONTH_PARTITIONS)


def admit_feed(spark: SparkSession, tables: dict[str, DataFrame], work: str,
               requests: DataFrame | None = None, admitted_before: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Run admission over the feed; write verdicts and trips under ``work``.

    Returns (verdicts, trips), both read back from the written files.
    """
    req = requests if requests is not None else tables["journey"]
    judged = admit_journeys(req, tables["rider"], tables["station"], admitted_before)
    verdicts = write_read(judged.select("seq", "ok", "reason"), f"{work}/judged")
    trips = write_trip_table(admitted_trips(judged), f"{work}/trip")
    return verdicts, trips

