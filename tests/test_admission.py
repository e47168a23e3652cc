"""Journey admission against a row-by-row model of the rules."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators.journeys import admit_journeys, admitted_trips, distinct_requests
from farebox.sources.tables import TABLES, load_tables
from sequential_model import admit_sequentially


def _model(spark, tables, req):
    rows = [r.asDict() for r in req.collect()]
    emails = {r.email for r in tables["rider"].select("email").collect() if r.email is not None}
    ids = {r.id for r in tables["station"].select("id").collect()}
    return admit_sequentially(rows, emails, ids)


def _check(spark, folder):
    t = load_tables(spark, folder, ["journey", "rider", "station"])
    req = distinct_requests(t["journey"])
    got = {r.seq: (r.ok, r.reason) for r in admit_journeys(req, t["rider"], t["station"]).collect()}
    expected, _ = _model(spark, t, req)
    assert got == expected


def test_small_feed(spark, small):
    _check(spark, small)


def test_odd_feed(spark, data_dir):
    _check(spark, os.path.join(data_dir, "odd"))


def test_resume_equals_one_run(spark, small):
    t = load_tables(spark, small, ["journey", "rider", "station"])
    req = distinct_requests(t["journey"]).cache()
    whole = {r.seq: (r.ok, r.reason) for r in admit_journeys(req, t["rider"], t["station"]).collect()}
    seqs = sorted(whole)
    split = seqs[len(seqs) // 2]
    first = admit_journeys(req.where(f"seq < {split}"), t["rider"], t["station"]).cache()
    second = admit_journeys(req.where(f"seq >= {split}"), t["rider"], t["station"], admitted_trips(first))
    both = {r.seq: (r.ok, r.reason) for r in first.unionByName(second).collect()}
    assert both == whole


BASE = dt.datetime(2024, 5, 1, 6, 0)
minutes = st.integers(min_value=0, max_value=60 * 40)
lengths = st.one_of(st.integers(min_value=-5, max_value=120), st.sampled_from([24 * 60, 24 * 60 + 1]))
request = st.tuples(
    st.sampled_from(["r1@example.org", "r2@example.org", "ghost@example.org", None]),
    minutes, st.one_of(lengths, st.none()), st.sampled_from([1, 2, 99, None]), st.sampled_from([1, 2, None]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(request, min_size=1, max_size=40))
def test_random_feeds(spark, feed):
    # Made-up riders and trips, with NULL times, unknown stations and overlaps.
    rows = []
    for seq, (email, start, length, a, b) in enumerate(feed):
        s = BASE + dt.timedelta(minutes=start)
        e = None if length is None else s + dt.timedelta(minutes=length)
        rows.append((seq, email, s, e, a, b))
    req = spark.createDataFrame(rows, TABLES["journey"].schema)
    riders = spark.createDataFrame([(1, "r1@example.org"), (2, "r2@example.org")], "id long, email string")
    stations = spark.createDataFrame([(1, 1), (2, 1)], "id long, zone long")
    got = {r.seq: (r.ok, r.reason) for r in admit_journeys(req, riders, stations).collect()}
    expected, _ = admit_sequentially([dict(zip(["seq", "email", "time_start", "time_end", "station_start",
                                                "station_end"], r)) for r in rows],
                                     {"r1@example.org", "r2@example.org"}, {1, 2})
    assert got == expected


long_trip = st.tuples(st.integers(min_value=0, max_value=4 * 24 * 60), st.integers(min_value=1, max_value=24 * 60),
                      st.sampled_from([1, 2, None]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(long_trip, min_size=2, max_size=60), st.sampled_from([1, 3, 10]))
def test_trips_across_slots(spark, feed, slot):
    # One made-up rider with dense, long and midnight-crossing trips, cut into slots of very few trips.
    rows = []
    for seq, (start, length, a) in enumerate(feed):
        s = BASE + dt.timedelta(minutes=start)
        rows.append((seq, "r1@example.org", s, s + dt.timedelta(minutes=length), a, a))
    _check_one_rider(spark, rows, slot)


def test_dense_rider_over_many_days(spark):
    # A made-up group pass: a trip starts every ten minutes for ten days and lasts up to two hours.
    rows = []
    for k in range(1440):
        s = BASE + dt.timedelta(minutes=10 * k)
        rows.append((k * 577 % 1440, "r1@example.org", s, s + dt.timedelta(minutes=5 + k * 37 % 115), 1, 2))
    _check_one_rider(spark, rows, 50)


def _check_one_rider(spark, rows, slot):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, slot)
    try:
        req = spark.createDataFrame(rows, TABLES["journey"].schema)
        riders = spark.createDataFrame([(1, "r1@example.org")], "id long, email string")
        stations = spark.createDataFrame([(1, 1), (2, 1)], "id long, zone long")
        got = {r.seq: (r.ok, r.reason) for r in admit_journeys(req, riders, stations).collect()}
    finally:
        spark.conf.set(size, before)
    names = ["seq", "email", "time_start", "time_end", "station_start", "station_end"]
    expected, _ = admit_sequentially([dict(zip(names, r)) for r in sorted(rows)], {"r1@example.org"}, {1, 2})
    assert got == expected


def test_repeated_requests_of_riders_spread_over_tasks(spark):
    # Made-up trips, each requested twice: two riders and a stranger between them, with more trips than a task holds.
    rows = []
    for seq in range(240):
        s = BASE + dt.timedelta(minutes=seq * 37 % 900)
        rows.append((seq, f"r{seq % 3}@example.org", s, s + dt.timedelta(minutes=9), 1, 99 if seq % 7 == 0 else 2))
    small = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(small)
    spark.conf.set(small, "false")
    try:
        req = spark.createDataFrame(rows + rows, TABLES["journey"].schema)
        riders = spark.createDataFrame([(0, "r0@example.org"), (2, "r2@example.org")], "id long, email string")
        stations = spark.createDataFrame([(1, 1), (2, 1)], "id long, zone long")
        got = [(r.seq, r.ok, r.reason) for r in admit_journeys(req, riders, stations).collect()]
    finally:
        spark.conf.set(small, before)
    names = ["seq", "email", "time_start", "time_end", "station_start", "station_end"]
    expected, _ = admit_sequentially([dict(zip(names, r)) for r in rows], {"r0@example.org", "r2@example.org"}, {1, 2})
    assert sorted(got) == sorted((seq, *verdict) for seq, verdict in expected.items())
