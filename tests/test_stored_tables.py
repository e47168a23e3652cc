"""Loads, renewals and billing on top of tables that already hold rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from farebox.operators import billing as B
from farebox.operators.accounts import year_accounts
from farebox.operators.journeys import distinct_requests
from farebox.operators.riders import renewals_due
from farebox.plans import billing_jobs
from farebox.plans.deliveries import LOADS, new_rows
from farebox.sources.tables import TABLES, load_tables
from network_fixture import AS_OF, build, mail

# For each load, the order in which its requests are taken.
ORDERS = {
    "register_riders": ["id"], "add_transport_type": ["code", "name"], "add_zone": ["id"], "add_station": ["id"],
    "add_line": ["code", "transport_id"], "add_station_to_line": ["line", "pos", "station"], "add_offer": ["code", "name"],
    "add_service": ["name", "discount"], "add_subscription": ["num"], "add_contract": ["date_beginning", "login", "service", "email"],
}


def verdicts(judged, order):
    ids = ["new_id"] if "new_id" in judged.columns else []
    return sorted((tuple(r) for r in judged.select(*order, *ids, "reason").collect()), key=repr)


@pytest.mark.parametrize("name", LOADS)
def test_two_halves_load_like_the_whole(spark, data_dir, name):
    t = load_tables(spark, f"{data_dir}/odd")
    table, load = LOADS[name]
    rows = sorted(t[table].collect(), key=lambda r: [(r[c] is None, r[c]) for c in ORDERS[name]])
    half = len(rows) // 2
    schema = TABLES[table].schema
    first, second = [spark.createDataFrame(part, schema) for part in (rows[:half], rows[half:])]
    whole = verdicts(load(t, None), ORDERS[name])
    judged = load({**t, table: first}, None)
    stored = new_rows(judged, table)
    parts = verdicts(judged, ORDERS[name]) + verdicts(load({**t, table: second}, stored), ORDERS[name])
    assert sorted(parts, key=repr) == whole


def test_renewals_follow_the_subscription_that_ends_last(spark):
    def sub(num, who, code, day, status="Registered"):
        return num, who and mail(who), code, day, status

    subs = spark.createDataFrame([
        sub(1, "a", "Z12", dt.date(2024, 1, 31)), sub(2, "a", "Z23", dt.date(2022, 1, 1)), sub(3, "b", "Z12", dt.date(2024, 2, 20)),
        sub(4, "c", "Z12", dt.date(2023, 5, 1)), sub(9, "c", "INV", dt.date(2023, 5, 1)), sub(5, "d", "Z12", dt.date(2023, 5, 1), "Pending"),
        sub(6, None, "Z12", dt.date(2023, 5, 1)), sub(7, "e", "XX", dt.date(2023, 5, 1)), sub(8, "f", "Z12", None)], TABLES["subscription"].schema)
    due = renewals_due(subs, build(spark)["offer"], dt.date(2024, 2, 29))
    assert sorted(map(tuple, due.select("num", "email", "code", "ended_on").collect())) == [
        (10, mail("a"), "Z12", dt.date(2024, 2, 29)), (11, mail("c"), "INV", dt.date(2023, 6, 1))]


def test_closing_a_year_adds_up_and_closing_again_changes_nothing(spark, out_dir):
    net = build(spark)
    december = {r.email: r.total_amount for r in B.rider_month_amounts(
        net["journey"], *(net[n] for n in ("rider", "station", "fare_zone", "subscription", "offer", "contract", "service")),
        [(2023, 12)], AS_OF).collect()}
    assert december == {mail("d"): Decimal("10.10")}
    bills = spark.createDataFrame([
        (5, mail("d"), 2023, 2, Decimal("4.00"), "paid"), (6, mail("d"), 2023, 3, None, None), (7, mail("a"), 2023, 12, Decimal("1.50"), "PAID"),
        (8, mail("a"), 2022, 1, Decimal("9.00"), None), (9, mail("b"), 2023, 5, Decimal("2.00"), "paid")],
        "id long, email string, year int, month int, total_amount decimal(10,2), status string")
    trips = net["journey"].selectExpr("*", "year(time_start) year", "month(time_start) month")
    accounts, table = billing_jobs.close_year(spark, net, trips, bills, 2023, AS_OF, f"{out_dir}/one")
    want = {
        mail("a"): (1, Decimal("1.50"), Decimal("0.00"), Decimal("1.50"), dt.date(2023, 12, 1)),
        mail("b"): (1, Decimal("2.00"), Decimal("2.00"), Decimal("0.00"), None),
        mail("d"): (3, Decimal("14.10"), Decimal("4.00"), Decimal("10.10"), dt.date(2023, 3, 1))}
    assert {r[0]: tuple(r[1:]) for r in accounts.collect()} == want
    assert (10, mail("d"), 2023, 12, Decimal("10.10"), None) in set(map(tuple, table.collect()))
    _, again = billing_jobs.close_year(spark, net, trips, table, 2023, AS_OF, f"{out_dir}/two")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))
    assert year_accounts(bills, 1999).count() == 0


def test_corrections_match_bills_made_at_each_close(spark, small):
    t = load_tables(spark, small)
    months = [(2023, 12), (2024, 6), (2024, 11)]
    tables = [t[n] for n in ("rider", "station", "fare_zone", "subscription", "offer", "contract", "service")]
    got = {tuple(r) for r in billing_jobs.late_trip_corrections(spark, small).collect() if (r.year, r.month) in months}
    feed = t["journey"].collect()
    want = set()
    whole = billing_jobs.admit_feed(spark, t, billing_jobs.out_folder(spark, "whole", None))[1]
    for y, m in months:
        after = dt.datetime(y + m // 12, m % 12 + 1, 1)
        close = min((r.seq for r in feed if r.time_start and r.time_start >= after), default=None)
        # The feed as it stood, admitted by itself.
        known = distinct_requests(t["journey"].where(f"seq < {close}"))
        trips = billing_jobs.admit_feed(spark, t, billing_jobs.out_folder(spark, "part", None), known)[1]
        billed, owed = [{r.email: r.total_amount for r in B.rider_month_amounts(x, *tables, [(y, m)], billing_jobs.AS_OF).collect()}
                        for x in (trips, whole)]
        for email in billed.keys() | owed.keys():
            b, o = billed.get(email, Decimal("0.00")), owed.get(email, Decimal("0.00"))
            if b != o:
                want.add((email, y, m, b, o, None if None in (b, o) else o - b))
    assert got == want and want
