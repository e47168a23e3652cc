"""Runs with nothing to write, interrupted attempts, stored partitions, and NULL values."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.operators import riders
from farebox.operators.integrity import flag_rows, integrity_report
from farebox.operators.renames import apply_email_map, rename_emails
from farebox.operators.ridership import distinct_estimate
from farebox.plans import billing_jobs
from farebox.sources.tables import TABLES, load_tables, read_table
from farebox.streaming import feed


@pytest.fixture(scope="module")
def folder_tables(data_dir, tmp_path_factory):
    """The small tables with the journey feed as a folder of two files."""
    small, out = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        if name != "journey":
            os.symlink(f"{small}/{name}.parquet", f"{out}/{name}.parquet")
    rows = pq.read_table(f"{small}/journey.parquet")
    os.mkdir(f"{out}/journey.parquet")
    pq.write_table(rows.slice(0, 1000), f"{out}/journey.parquet/part-0.parquet")
    pq.write_table(rows.slice(1000), f"{out}/journey.parquet/part-1.parquet")
    return out


def verdicts(df):
    return {r["seq"]: (r["ok"], r["reason"]) for r in df.collect()}


def test_a_month_without_trips_bills_nobody(spark, small):
    assert billing_jobs.monthly_billing(spark, small, year=2024, month=12).columns
    assert billing_jobs.monthly_billing(spark, small, year=2019, month=1).count() == 0


def test_rename_to_null_frees_the_address(spark):
    rider = spark.createDataFrame([(1, "a@x"), (2, "b@x")], "id bigint, email string")
    employee = spark.createDataFrame([("la", "a@x"), ("lb", "b@x")], "login string, email string")
    journey = spark.createDataFrame([], "email string")
    requests = spark.createDataFrame([(1, "la", None), (2, "lb", "a@x")], "seq bigint, login string, new string")
    judged, moved = rename_emails(requests, employee, rider, journey)
    assert {r["seq"]: (r["ok"], r["email_after"]) for r in judged.collect()} == {1: (True, None), 2: (True, "a@x")}
    assert {r["id"]: r["email"] for r in apply_email_map(rider, moved).collect()} == {1: None, 2: "a@x"}


def test_stations_without_a_name_are_listed(spark):
    rider = spark.createDataFrame([("a@x", "Lyon")], "email string, town string")
    station = spark.createDataFrame([("Lyon", None), ("Lyon", "Gare"), ("Lyon", "gare")], "town string, name string")
    assert [r["station"] for r in riders.list_station_near_user(rider, station).collect()].count(None) == 1


def test_violation_counts_equal_the_flagged_rows(spark, small):
    tables = load_tables(spark, small)
    report = {(r["table"], r["column"], r["rule"]): r["violations"] for r in integrity_report(tables).collect()}
    for name in tables:
        flagged, rules = flag_rows(name, tables)
        counts = flagged.agg(*[F.count_if(r.flag).alias(r.flag) for r in rules]).first() if rules else {}
        assert {r.flag: report[name, r.column, r.rule] for r in rules} == {r.flag: counts[r.flag] for r in rules}


def test_sketches_stay_close_at_every_size(spark):
    sizes = [1, 4, 50, 1_000, 20_000, 100_000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n int").select("n", F.explode(F.sequence(F.lit(1), "n")).alias("v"))
    for r in distinct_estimate(rows.withColumn("v", F.col("v").cast("string")), ["n"], "v").collect():
        assert abs(r["estimate"] - r["n"]) <= 0.05 * r["n"]


def test_the_partitioned_journey_table_loads_again(spark, small, out_dir):
    from farebox.sources.sink import write_tables

    journey = load_tables(spark, small, ["journey"])
    write_tables(journey, out_dir)
    path = next(os.path.join(out_dir, d) for d in os.listdir(out_dir) if d.startswith("journey"))
    assert read_table(spark, path, "journey").count() == journey["journey"].count()
