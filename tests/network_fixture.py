"""A small hand-made network, riders and staff with known answers.

All names, addresses and amounts are made up for the tests. Riders ``a`` to
``i`` have emails ``a@example.org`` and so on; the billing run is dated
2024-02-15 and bills January 2024.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from farebox.sources.tables import TABLES

AS_OF = dt.date(2024, 2, 15)


def mail(x: str) -> str:
    return f"{x}@example.org"


def trip(day: int, hour: int, minute: int = 0, minutes: int = 30, month: int = 1):
    start = dt.datetime(2024, month, day, hour, minute)
    return start, start + dt.timedelta(minutes=minutes)


def build(spark: SparkSession) -> dict:
    rows = {
        "transport_type": [("MET", "Metro", 300, 2), ("BUS", "Bus", 50, 5), ("RER", "Rail", 301, 4)],
        "fare_zone": [(1, "Z1", Decimal("1.90")), (2, "Z2", Decimal("0.80")), (3, "Z3", Decimal("1.15")),
                      (5, "Z5", Decimal("2.05"))],
        "station": [(10, "Alma", "Paris", 1, "MET"), (11, "avron", "Paris", 1, "MET"), (20, "École", "Ivry", 2, "MET"),
                    (30, "Alma", "Orly", 3, "MET"), (50, "Zola", "Melun", 5, "BUS")],
        "transit_line": [("M1", "MET"), ("B1", "BUS")],
        "line_stop": [("M1", 20, 0), ("M1", 10, 1), ("M1", 11, 2)],
        "offer": [("Z12", "Z12", Decimal("20.00"), 1, 1, 2), ("Z23", "Z23", Decimal("10.10"), 12, 2, 3),
                  ("INV", "INV", Decimal("5.00"), 1, 3, 1), ("NONE", "NONE", Decimal("9.00"), 1, 1, 5)],
        "service": [("Ops", 15), ("Board", 100), ("Empty", 0)],
        "rider": [(i + 1, f"First{x}", f"Last{x}", mail(x), "0100000000", "1 rue Test", "Paris", "75001")
                  for i, x in enumerate("abcdefghi")],
        "employee": [(x, mail(x)) for x in "cfg"],
        "contract": [("c", mail("c"), dt.date(2023, 1, 1), None, "Ops"),
                     ("f", mail("f"), dt.date(2023, 1, 1), None, "Board"),
                     ("g", mail("g"), dt.date(2023, 1, 1), dt.date(2024, 1, 31), "Ops")],
        "subscription": [(1, mail("b"), "Z12", dt.date(2024, 1, 20), "Registered"),
                         (2, mail("c"), "Z23", dt.date(2024, 1, 3), "Registered"),
                         (3, mail("d"), "Z23", dt.date(2023, 12, 1), "Registered"),
                         (4, mail("e"), "INV", dt.date(2024, 1, 31), "Registered"),
                         (5, mail("h"), "Z23", dt.date(2024, 1, 10), "Registered")],
    }
    trips = [
        ("a", trip(5, 8), 10, 30), ("a", trip(5, 18), 11, 10),
        ("b", trip(5, 8), 10, 20), ("b", trip(5, 18), 10, 50),
        ("d", trip(5, 8), 20, 30),
        ("e", trip(5, 8), 10, 30),
        ("f", trip(5, 8), 10, 20),
        ("g", trip(31, 23, 50), 10, 20),
        ("h", trip(5, 8), 10, 50),
    ]
    rows["journey"] = [(i + 1, mail(x), s, e, a, b) for i, (x, (s, e), a, b) in enumerate(trips)]
    return {name: spark.createDataFrame(data, TABLES[name].schema) for name, data in rows.items()}
