"""Typed loading and the Parquet sink."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.plans.quality import write_tables
from farebox.sources.sink import read_written_table
from farebox.sources.tables import TABLE_NAMES, SchemaMismatch, load_tables, read_table


def test_schema_mismatch_names_the_table(spark, small, tmp_path):
    bad = str(tmp_path / "station.parquet")
    spark.read.parquet(os.path.join(small, "station.parquet")).withColumn("zone", F.col("zone").cast("string")).write.parquet(bad)
    with pytest.raises(SchemaMismatch, match="station"):
        read_table(spark, bad, "station")


def test_missing_status_takes_its_default(spark, small, tmp_path):
    path = str(tmp_path / "subscription.parquet")
    src = spark.read.parquet(os.path.join(small, "subscription.parquet"))
    src.drop("status").write.parquet(path)
    df = read_table(spark, path, "subscription")
    assert df.where(F.col("status") != "Incomplete").count() == 0
    assert df.count() == src.count()


def test_written_tables_read_back_equal(spark, small, tmp_path):
    report = write_tables(spark, small, out_dir=str(tmp_path / "run")).collect()
    tables = load_tables(spark, small)
    for name in TABLE_NAMES:
        back = read_written_table(spark, str(tmp_path / "run" / "tables"), name)
        assert back.exceptAll(tables[name]).count() == 0 and tables[name].exceptAll(back).count() == 0
        assert sum(r.rows for r in report if r.table == name) == tables[name].count()
    journey_parts = [r for r in report if r.table == "journey"]
    assert all(r.year is not None for r in journey_parts) and len(journey_parts) > 1
