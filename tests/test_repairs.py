"""Repairs of stored tables: emails moved or merged, subscriptions replayed."""

from __future__ import annotations

import os
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from farebox.operators.renames import rename_emails
from farebox.operators.subscribers import replay_subscriptions
from farebox.plans.changes import account_merge, erase_riders, merge_accounts
from farebox.sources.tables import TABLES, load_tables
from network_fixture import build, mail, trip
from sequential_model import rename_sequentially, replay_sequentially


def test_journeys_and_bills_keep_an_email(spark):
    rng = random.Random(5)
    boxes = [mail(c) for c in "abcdefghijklmnop"]
    staff = {f"l{i}": boxes[i] if i < 6 else rng.choice([*boxes, None]) for i in range(12)}
    riders, travelled, billed = boxes[:12] + boxes[:2], set(boxes[:3]), set(boxes[2:6])
    asked = [(i, rng.choice([*staff, "nobody"]), rng.choice([*boxes, f"new{i}", f"new{i % 9}"])) for i in range(80)]
    emails = lambda values: spark.createDataFrame([(v,) for v in values], "email string")
    judged, _ = rename_emails(spark.createDataFrame(asked, "seq bigint, login string, new string"),
                              spark.createDataFrame(list(staff.items()), "login string, email string"),
                              emails(riders), emails([*travelled, None]), emails(billed))
    expected, _ = rename_sequentially(asked, staff, riders, travelled, billed)
    assert {r.seq: (r.ok, r.reason, r.email_after) for r in judged.collect()} == expected
    assert {"has_journeys", "has_bills"} <= {reason for _, reason, _ in expected.values()}


def test_split_accounts_are_merged_once(spark, out_dir):
    net = build(spark)
    rows = [(90, "B", "Two", " B@Example.org", "0", "1 rue Test", "Paris", "75001"),
            (91, "No", "Mail", " ", "0", "1 rue Test", "Paris", "75001"),
            (92, "No", "Mail", None, "0", "1 rue Test", "Paris", "75001")]
    rider = net["rider"].unionByName(spark.createDataFrame(rows, TABLES["rider"].schema))
    trips = [(101, " B@Example.org", *trip(6, 8), 10, 20),  # admitted under either email
             (102, " B@Example.org", *trip(5, 8, 10), 10, 20),  # overlaps a trip of b
             (103, "D@example.org", *trip(7, 8), 10, 20), (103, "D@example.org", *trip(7, 8), 10, 20)]
    journey = net["journey"].unionByName(spark.createDataFrame(trips, TABLES["journey"].schema))
    t = {**net, "rider": rider, "journey": journey}
    report, new = merge_accounts(spark, t, f"{out_dir}/first")
    assert sorted(map(tuple, report.collect())) == [(2, mail("b"), 2, 4, 3), (4, mail("d"), 1, 1, 2)]
    assert new["rider"].count() == rider.count() - 1 and new["journey"].count() == journey.count()
    assert new["journey"].where(F.col("email") != F.lower(F.trim("email"))).isEmpty()
    assert merge_accounts(spark, new, f"{out_dir}/second")[0].isEmpty()


def test_only_inactive_riders_are_erased(spark, out_dir):
    net = build(spark)  # every trip is in January 2024; c, f and g are staff
    old, day = TABLES["journey"].schema, dt.date(2023, 12, 1)
    journey = net["journey"].unionByName(spark.createDataFrame(
        [(201, " A@example.org", *trip(1, 9), 10, 20), (201, " A@example.org", *trip(1, 9), 10, 20)], old))
    subs = [(1, mail("b"), "Z12", day, "Pending"), (2, "A@EXAMPLE.org", "Z12", day, "Registered"),
            (3, mail("d"), "Z12", dt.date(2024, 3, 2), "Registered"), (4, mail("i"), "Z12", None, None), (5, None, "Z12", day, None)]
    t = {**net, "journey": journey, "subscription": spark.createDataFrame(subs, TABLES["subscription"].schema)}
    report, new = erase_riders(t, out_dir, dt.date(2025, 3, 1))
    assert {r.id: tuple(r)[1:] for r in report.collect()} == {
        1: (None, 3, 1), 2: ("unfinished", 0, 0), 3: ("staff", 0, 0), 4: ("recent", 0, 0), 5: (None, 1, 0),
        6: ("staff", 0, 0), 7: ("staff", 0, 0), 8: (None, 1, 0), 9: ("undated", 0, 0)}
    for name in ("rider", "journey", "subscription"):
        assert new[name].columns == t[name].columns and new[name].count() == t[name].count()
        assert new[name].where(F.lower(F.trim("email")).isin(mail("a"), mail("e"), mail("h"))).isEmpty()
    gone = new["rider"].where("id = 1").first()
    assert gone.email and not any(v for c, v in gone.asDict().items() if c not in ("id", "email"))
    # The two trips under the stored email share its pseudonym, the other spelling has its own.
    assert new["journey"].where(F.col("email") == gone.email).count() == 2


@pytest.mark.parametrize("made_up", [True, False])
def test_replay_equals_a_replay_row_by_row(spark, data_dir, made_up):
    t = load_tables(spark, f"{data_dir}/odd", ["subscription", "rider", "offer"])
    if made_up:
        rng = random.Random(3)
        choose = lambda: (rng.choice([mail("a"), mail("b"), mail("zz"), None]), rng.choice(["Z12", "Z12", "INV", "XX", None]),
                          rng.choice([None, *[dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(900))] * 9]),
                          rng.choice([None, "Registered", "Registered", "Registered", "Pending", "Incomplete", "registered"]))
        rows = [(n, *choose()) for n in range(400)]
        # One rider signs up every week, so that most sign-ups meet an open subscription.
        rows += [(2000 - n, mail("c"), "Z12", dt.date(2022, 1, 1) + dt.timedelta(n), "Registered") for n in range(0, 700, 5)]
        t = {**build(spark), "subscription": spark.createDataFrame(rows, TABLES["subscription"].schema)}
    verdicts, table, history = replay_subscriptions(t["subscription"], t["rider"], t["offer"])
    expected = replay_sequentially([tuple(r) for r in t["subscription"].select("num", "email", "code", "date_sub", "status").collect()],
                                   {r.email for r in t["rider"].collect()} - {None}, {r.code for r in t["offer"].collect()})
    got = verdicts.collect()
    assert {(r.num, r.action): (r.reason, r.status) for r in got} == expected and len(got) == len(expected)
    assert {r.num: r.status for r in table.collect()} == {
        n: expected[n, "change"][1] for n, a in expected if a == "signup" and expected[n, a][0] is None}
    assert history.count() == sum(a == "change" and reason is None and status != "Incomplete"
                                  for (_, a), (reason, status) in expected.items())


def test_only_merged_accounts_get_a_trip_table(spark, small, out_dir):
    account_merge(spark, small, out_dir)
    assert os.path.isdir(f"{out_dir}/after/trip") and not os.path.exists(f"{out_dir}/before")
