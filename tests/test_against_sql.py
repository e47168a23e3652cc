"""Reports, billing amounts and integrity counts against reference SQL run by DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from farebox.operators import billing as B
from farebox.operators import integrity as I
from farebox.operators.subscribers import SUBSCRIBER_RETENTION_SQL
from farebox.operators.journeys import admit_journeys, admitted_trips, distinct_requests
from farebox.sources.tables import TABLE_NAMES, load_tables


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return folder, con


def test_rider_amounts(spark, odd, tmp_path):
    folder, con = odd
    t = load_tables(spark, folder)
    trips = admitted_trips(admit_journeys(distinct_requests(t["journey"]), t["rider"], t["station"]))
    path = str(tmp_path / "trip")
    trips.write.parquet(path)
    trips = spark.read.parquet(path)
    import datetime as dt

    got = B.rider_month_amounts(trips, t["rider"], t["station"], t["fare_zone"], t["subscription"], t["offer"],
                                t["contract"], t["service"], [(2024, 11)], dt.date(2025, 1, 15)).collect()
    con.execute(f"CREATE OR REPLACE VIEW trip AS SELECT * FROM '{path}/*.parquet'")
    expected = con.execute(B.RIDER_AMOUNTS_SQL.format(year=2024, month=11, first_day="2025-01-01")).fetchall()
    assert _bag(got) == _bag(expected)

    lines = B.rider_month_statement(trips, t["rider"], t["station"], t["fare_zone"], t["subscription"], t["offer"],
                                    t["contract"], t["service"], [(2024, 11)], dt.date(2025, 1, 15)).collect()
    totals = {}
    for r in lines:
        if r.amount is None:
            totals[r.email] = None
        elif totals.get(r.email, 0) is not None:
            totals[r.email] = totals.get(r.email, Decimal("0")) + r.amount
    owed = {r.email: r.total_amount for r in got}
    assert {k: v for k, v in totals.items() if v is None or v != 0} == owed

    from farebox.operators.ridership import STATION_PAIR_RIDERSHIP_SQL, station_pair_ridership

    pairs = station_pair_ridership(trips).collect()
    assert _bag(pairs) == _bag(con.execute(STATION_PAIR_RIDERSHIP_SQL).fetchall())


def test_integrity_counts(spark, odd):
    folder, con = odd
    report = {(r.table, r.column, r.rule): r.violations for r in I.integrity_report(load_tables(spark, folder)).collect()}
    for table, column, rule, count in con.execute(I.JOURNEY_RIDER_INTEGRITY_SQL).fetchall():
        assert report[(table, column, rule)] == count


def test_ridership_counts_keep_null_months(spark, odd):
    from farebox.operators.ridership import (
        EXACT_ACTIVE_RIDERS_PER_MONTH_SQL, EXACT_RIDERS_PER_STATION_MONTH_SQL, approx_active_riders_per_month,
        approx_riders_per_station_month,
    )

    folder, con = odd
    journey = load_tables(spark, folder, ["journey"])["journey"]
    assert _bag(approx_active_riders_per_month(journey).collect()) == _bag(con.execute(EXACT_ACTIVE_RIDERS_PER_MONTH_SQL).fetchall())
    assert _bag(approx_riders_per_station_month(journey).collect()) == _bag(con.execute(EXACT_RIDERS_PER_STATION_MONTH_SQL).fetchall())


def test_sketch_stays_within_five_percent(spark, odd):
    from pyspark.sql import functions as F

    from farebox.operators.ridership import distinct_estimate

    folder, con = odd
    journey = load_tables(spark, folder, ["journey"])["journey"]
    rows = journey.where(F.col("email").isNotNull()).select(F.month("time_start").alias("month"), "email")
    est = {r.month: r.estimate for r in distinct_estimate(rows, ["month"], "email").collect()}
    exact = dict(con.execute("SELECT month(time_start), count(DISTINCT email) FROM journey "
                             "WHERE email IS NOT NULL GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
