"""Travel times, busiest moments, zone revenue, offer advice and orphan emails against plain models."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from farebox.operators.billing import rider_month_amounts
from farebox.operators.orphans import orphan_emails


def crossed(lo, hi, zones):
    return [z for z in zones if lo is not None and lo <= z <= hi]


def covered(zone, offer):
    return (offer.zone_from is None or zone >= offer.zone_from) and (offer.zone_to is None or zone <= offer.zone_to)


def test_orphan_emails_find_their_rider(spark):
    def emails(*some):
        return spark.createDataFrame([(e,) for e in some], "email string")

    riders = emails("ann@x.org", "Bob@x.org", "bob@x.org", "bob@x.org", " cy@x.org", None, "Éva@x.org")
    journey = spark.createDataFrame([(1, "ANN@x.org"), (1, "ANN@x.org"), (2, "ANN@x.org"), (3, "ann@x.org"), (4, None), (5, "no@x.org")],
                                    "seq bigint, email string")
    got = orphan_emails(journey, emails("BOB@x.org ", "ANN@x.org", "ann@x.org "), emails("cy@x.org", "cy@x.org", "éva@x.org", None), riders)
    assert {tuple(r) for r in got.collect()} == {
        ("ANN@x.org", 2, 1, 0, 1, "ann@x.org"), ("ann@x.org ", 0, 1, 0, 1, "ann@x.org"), ("no@x.org", 1, 0, 0, 0, None),
        ("BOB@x.org ", 0, 1, 0, 2, None), ("cy@x.org", 0, 0, 2, 1, " cy@x.org"), ("éva@x.org", 0, 0, 1, 1, "Éva@x.org")}
