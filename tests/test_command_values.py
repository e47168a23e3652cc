"""Loads, updates, bills and reports against hand-worked rows and a one-request-at-a-time model."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators import billing as B
from farebox.operators import network as N
from farebox.operators import updates as U
from farebox.plans import billing_jobs, quality
from farebox.sources.tables import TABLE_NAMES, TABLES, load_tables
from network_fixture import AS_OF, build, mail


@pytest.fixture(scope="module")
def net(spark):
    return build(spark)


def last(v):
    return v is None, v


def longer(row, **limits):
    return any(row[c] is not None and len(row[c]) > n for c, n in limits.items())


def test_discounts_apply_in_order(spark):
    services = spark.createDataFrame([("Ops", 15), ("Board", None)], TABLES["service"].schema)
    asked = spark.createDataFrame([(1, "Ops", 120), (2, "Ops", 20), (3, "Ops", -1), (4, "Board", 0), (5, "None", 5), (6, "Ops", 30)],
                                  "seq long, name string, discount int")
    verdicts, table = U.update_service(services, asked)
    assert {r.seq: r.ok for r in verdicts.collect()} == {1: False, 2: True, 3: False, 4: True, 5: False, 6: True}
    assert {tuple(r) for r in table.select("name", "discount").collect()} == {("Ops", 30), ("Board", 0)}


def test_price_log_in_wall_clock_time(spark):
    offers = spark.createDataFrame([("A", "A", Decimal("1.00"), 1, 1, 1)], TABLES["offer"].schema)
    at = [U.utc_instant(2025, 7, 1, 23, 30, k) for k in range(3)]
    asked = spark.createDataFrame([(1, "A", 2.0), (2, "A", 2.001), (3, "A", 3.5)], "seq long, code string, price double")
    asked = asked.withColumn("modified_at", F.element_at(F.array(*at), F.col("seq").cast("int")))
    log = U.view_offer_updates(U.update_offer_price(offers, asked)[2], "UTC").collect()
    assert [tuple(r)[-2:] for r in log] == [(Decimal("1.00"), Decimal("2.00")), (Decimal("2.00"), Decimal("3.50"))]
    assert [v for v in log[0] if isinstance(v, dt.datetime)] == [dt.datetime(2025, 7, 1, 23, 30)]


def test_single_bills_and_their_reports(spark, net):
    tables = [net[n] for n in ("journey", "rider", "station", "fare_zone", "subscription", "offer", "contract", "service")]
    amounts = B.rider_month_amounts(*tables, None, AS_OF)
    stored = spark.createDataFrame([(7, mail("b"), 2024, 1, Decimal("23.20"), "paid")],
                                   "id long, email string, year int, month int, total_amount decimal(10,2), status string")
    asked = spark.createDataFrame([
        (1, mail("a"), 2024, 1), (2, mail("a"), 2024, 1), (3, mail("b"), 2024, 1), (4, "x@example.org", 2024, 1), (5, mail("a"), 2024, 2),
        (6, mail("i"), 2024, 1), (7, None, 2024, 1), (8, mail("d"), 2024, 1)], "seq long, email string, year int, month int")
    judged = B.bill_requests(asked, amounts, net["rider"], stored, AS_OF)
    assert {r.seq: (r.ok, r.reason, r.bill_id, r.total_amount) for r in judged.collect()} == {
        1: (True, None, 8, Decimal("5.75")), 2: (False, "existing_bill", None, None), 3: (False, "existing_bill", None, None),
        4: (False, "unknown_rider", None, None), 5: (False, "current_month", None, None), 6: (True, None, None, None),
        7: (False, "unknown_rider", None, None), 8: (True, None, 9, Decimal("1.95"))}
    bills = stored.unionByName(judged.where("bill_id is not null").selectExpr(
        "bill_id id", "email", "year", "month", "total_amount", "cast(null as string) status"))
    assert [tuple(r) for r in billing_jobs.all_bills_report(net, bills).collect()] == [
        ("Lastb", "Firstb", 7, Decimal("23.20")), ("Lasta", "Firsta", 8, Decimal("5.75")), ("Lastd", "Firstd", 9, Decimal("1.95"))]
    assert [r.bill_number for r in billing_jobs.non_paid_bills_report(net, bills).collect()] == [8, 9]


def test_fares_of_all_station_pairs(net):
    price = {1: Decimal("1.90"), 2: Decimal("0.80"), 3: Decimal("1.15"), 5: Decimal("2.05")}
    zone = {10: 1, 11: 1, 20: 2, 30: 3, 50: 5}
    want = {(a, b): float(sum(p for z, p in price.items() if min(zone[a], zone[b]) <= z <= max(zone[a], zone[b]))) for a in zone for b in zone}
    got = {(r.station_start, r.station_end): r.fare for r in N.fare_matrix(net["station"], net["fare_zone"]).collect()}
    assert got == pytest.approx({k: want[k] for k in got}) and len(got) == 25


def test_clean_load_sets_broken_rows_aside(spark, data_dir, out_dir):
    odd = f"{data_dir}/odd"
    counts = {(r.table, r.outcome): r.rows for r in quality.clean_load(spark, odd, out_dir).collect()}
    t = load_tables(spark, odd)
    for name in TABLE_NAMES:
        assert sum(n for (table, _), n in counts.items() if table == name) == t[name].count()
    # The feed may repeat rows and leave fields open; its emails and stations must exist where given.
    riders, stations = {r.email for r in t["rider"].collect()}, {r.id for r in t["station"].collect()}
    broken = sum(r.email not in riders | {None} or not {r.station_start, r.station_end} <= stations | {None} for r in t["journey"].collect())
    assert {outcome: n for (table, outcome), n in counts.items() if table == "journey"} == {
        "kept": t["journey"].count() - broken, "foreign_key": broken}
    # All rows that share an email are set aside, whatever else is wrong with them later in the order of rules.
    emails = Counter(r.email for r in t["rider"].collect() if r.email is not None)
    unique = {r.id for r in t["rider"].collect() if emails[r.email] > 1}
    aside = spark.read.parquet(f"{out_dir}/clean/rider.parquet").select("id").collect()
    assert unique and not unique & {r.id for r in aside}
