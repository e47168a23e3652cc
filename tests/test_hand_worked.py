"""Hand-worked cases on a small made-up network (see network_fixture)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators import billing as B
from farebox.operators import network as N
from farebox.operators import ridership as RS
from farebox.operators import riders as R
from farebox.operators import updates as U
from farebox.operators.journeys import admit_journeys, journey_fares
from farebox.operators.updates import utc_instant
from farebox.plans.billing_jobs import bills_per_month
from network_fixture import AS_OF, build, mail


@pytest.fixture(scope="module")
def net(spark):
    return build(spark)


def _amounts(net, months=((2024, 1),), as_of=AS_OF):
    return B.rider_month_amounts(
        net["journey"], net["rider"], net["station"], net["fare_zone"], net["subscription"], net["offer"],
        net["contract"], net["service"], list(months), as_of,
    )


def test_january_bills(net):
    got = {r.email: r.total_amount for r in _amounts(net).collect()}
    assert got == {
        mail("a"): Decimal("5.75"),   # no subscription; a same-zone trip
        mail("b"): Decimal("23.20"),  # full and partial cover
        mail("c"): Decimal("8.58"),   # discount rounded before subtraction
        mail("d"): Decimal("1.95"),   # December's offer is ignored
        mail("e"): Decimal("8.85"),   # inverted offer range covers nothing
        mail("g"): Decimal("2.70"),   # billed by start time; contract ended
        mail("h"): Decimal("14.05"),  # uncovered zones on both sides
    }


def test_bill_run_and_rerun(spark, net):
    amounts = _amounts(net)
    empty = spark.createDataFrame([], "id long, email string, year int, month int, total_amount decimal(10,2), status string")
    first = B.bill_run(amounts, empty, [(2024, 1)], AS_OF).cache()
    assert first.count() == 7
    assert sorted(r.id for r in first.collect()) == list(range(1, 8))
    per_month = bills_per_month(first).collect()
    assert [(r.year, r.month, r.bill, r.total) for r in per_month] == [(2024, 1, 7, Decimal("65.08"))]
    again = B.bill_run(amounts, first.select(*B.BILL_COLS), [(2024, 1)], AS_OF)
    assert again.count() == 0
    refused = B.bill_run(_amounts(net, ((2024, 2),)), empty, [(2024, 2)], AS_OF)
    assert refused.count() == 0


def test_payment(spark, net):
    empty = spark.createDataFrame([], "id long, email string, year int, month int, total_amount decimal(10,2), status string")
    requests = spark.createDataFrame(
        [(1, mail("a"), 2024, 1), (2, mail("a"), 2024, 1), (3, mail("i"), 2024, 1), (4, "nobody@example.org", 2024, 1)],
        "seq long, email string, year int, month int",
    )
    verdicts, bills = B.pay_requests(requests, _amounts(net), net["rider"], empty, AS_OF)
    got = {r.seq: (r.ok, r.reason, r.status) for r in verdicts.collect()}
    assert got == {
        1: (True, None, "paid"),
        2: (True, "already_paid", "paid"),
        3: (True, "nothing_to_pay", None),
        4: (False, "unknown_rider", None),
    }
    assert [(r.email, r.status) for r in bills.collect()] == [(mail("a"), "paid")]


def test_fares(spark, net):
    req = spark.createDataFrame([(1, 10, 30), (2, 30, 10), (3, 10, 10), (4, 10, 50), (5, 10, 99)],
                                "seq long, station_start long, station_end long")
    got = {r.seq: r.fare for r in journey_fares(req, net["station"], net["fare_zone"]).collect()}
    assert got == pytest.approx({1: 3.85, 2: 3.85, 3: 1.90, 4: 5.90, 5: 0.0})


def test_network_reports(net):
    assert {r.transport for r in N.view_transport_50_300_users(net["transport_type"]).collect()} == {"Metro", "Bus"}
    assert [tuple(r) for r in N.view_nb_station_type(net["station"], net["transport_type"]).collect()] == [
        ("Metro", 4), ("Bus", 1)]
    assert [tuple(r) for r in N.view_line_duration(net["transit_line"], net["transport_type"], net["line_stop"]).collect()] == [
        ("Metro", "M1", 6)]
    assert [tuple(r) for r in N.view_station_capacity(net["station"], net["transport_type"]).collect()] == [
        ("Alma", 300), ("Alma", 300), ("avron", 300)]
    line = N.list_station_in_line(net["transit_line"], net["line_stop"], net["station"], "M1")
    assert [r.station for r in line.collect()] == ["École", "Alma", "avron"]
    assert N.list_station_in_line(net["transit_line"], net["line_stop"], net["station"], "XX").count() == 0


def test_french_order(spark):
    from farebox.functions.text import french

    df = spark.createDataFrame([("Zola",), ("École",), ("avron",), ("Alma",), ("Etoile",), (None,)], "n string")
    assert [r.n for r in df.orderBy(french("n")).collect()] == ["Alma", "avron", "École", "Etoile", "Zola", None]


def test_unloved_offers(net):
    assert [r.name for r in R.view_unloved_offers(net["offer"], net["subscription"]).collect()] == ["NONE"]


def test_status_updates_and_log(spark, net):
    at = utc_instant(2024, 2, 15, 10)
    req = spark.createDataFrame([(1, 1, "Pending"), (2, 1, "Pending"), (3, 1, "Bogus"), (4, 1, "Registered")],
                                "seq long, num long, status string").withColumn("modified_at", at)
    judged, table, history = U.update_status(net["subscription"], req)
    assert [(r.ok, r.logged) for r in judged.orderBy("seq").collect()] == [
        (True, True), (True, False), (False, False), (True, True)]
    assert history.count() == 2
    assert table.where("num = 1").first().status == "Registered"
    shown = U.view_status_updates(history, "UTC").first().modification_date
    assert shown == dt.datetime(2024, 2, 15, 10, 0)


def test_price_updates_and_log(spark, net):
    at = utc_instant(2024, 2, 15, 9)
    req = spark.createDataFrame([(1, "Z12", 20.004), (2, "Z12", 21.0)], "seq long, code string, price double")
    judged, table, history = U.update_offer_price(net["offer"], req.withColumn("modified_at", at))
    assert [r.ok for r in judged.collect()] == [True, True]
    assert [(r.old_price, r.new_price) for r in history.collect()] == [(Decimal("20.00"), Decimal("21.00"))]
    assert table.where("code = 'Z12'").first().price == Decimal("21.00")


def test_admission_order(spark, net):
    def t(h, m, mins):
        s = dt.datetime(2024, 3, 1, h, m)
        return s, s + dt.timedelta(minutes=mins)

    rows = [(1, *t(8, 0, 10)), (2, *t(8, 5, 10)), (3, *t(8, 12, 8)), (4, *t(8, 20, 10))]
    week = dt.datetime(2024, 4, 1)
    rows += [(5, week, week + dt.timedelta(hours=24)),
             (6, week + dt.timedelta(days=7), week + dt.timedelta(days=8, seconds=1)),
             (7, week + dt.timedelta(days=14), week + dt.timedelta(days=14))]
    req = spark.createDataFrame(
        [(seq, mail("i"), s, e, 10, 11) for seq, s, e in rows],
        "seq long, email string, time_start timestamp_ntz, time_end timestamp_ntz, station_start long, station_end long",
    )
    got = {r.seq: (r.ok, r.reason) for r in admit_journeys(req, net["rider"], net["station"]).collect()}
    assert got == {1: (True, None), 2: (False, "overlap"), 3: (True, None), 4: (True, None),
                   5: (True, None), 6: (False, "too_long"), 7: (False, "not_after")}


def test_average_entries(net):
    got = [tuple(r) for r in RS.view_average_entries_station(net["journey"], net["station"], net["transport_type"]).collect()]
    assert got == [("Metro", "Alma", Decimal("3.50")), ("Metro", "avron", Decimal("1.00")), ("Metro", "École", Decimal("1.00"))]


def test_contract_close(spark, net):
    contracts = net["contract"].unionByName(
        spark.createDataFrame([("x", "x@example.org", dt.date(2025, 3, 1), None, "Ops"),
                               ("y", "y@example.org", dt.date(2023, 1, 1), None, "Ops"),
                               ("y", "y@example.org", dt.date(2023, 1, 1), None, "Ops")], net["contract"].schema))
    req = spark.createDataFrame(
        [(1, mail("c")), (2, mail("g")), (3, "x@example.org"), (4, "y@example.org")], "seq long, email string"
    ).withColumn("end_date", F.lit(dt.date(2024, 12, 31)))
    judged, table = U.close_contracts(contracts, req)
    assert {r.seq: r.reason for r in judged.collect()} == {
        1: None, 2: "no_open_contract", 3: "ends_before_start", 4: "several_open"}
    assert table.where(F.col("email") == mail("c")).first().end_contract == dt.date(2024, 12, 31)


def test_statement_adds_up_to_the_bill(net):
    args = (net["journey"], net["rider"], net["station"], net["fare_zone"], net["subscription"], net["offer"],
            net["contract"], net["service"], [(2024, 1)], AS_OF)
    lines = B.rider_month_statement(*args).collect()
    totals = {}
    for r in lines:
        totals[r.email] = totals.get(r.email, Decimal("0")) + r.amount
    bills = {r.email: r.total_amount for r in B.rider_month_amounts(*args).collect()}
    assert {k: v for k, v in totals.items() if v != 0} == bills
    b_lines = sorted((r.line, r.lo, r.hi, r.trips, r.trip_fare, r.amount) for r in lines if r.email == mail("b"))
    assert b_lines == [("subscription", None, None, None, None, Decimal("20.00")),
                       ("trips", 1, 2, 1, Decimal("0.00"), Decimal("0.00")),
                       ("trips", 1, 5, 1, Decimal("3.20"), Decimal("3.20"))]
