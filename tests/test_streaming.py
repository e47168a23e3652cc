"""Streaming jobs: a stop and restart gives the batch result, with no
verdict, trip or count lost or repeated."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pyarrow.parquet as pq

from farebox.operators.journeys import distinct_requests, journey_fares
from farebox.sources.tables import load_tables
from farebox.streaming import feed as S


def _split_feed(small: str, folder: str, parts: int) -> list[str]:
    """Cut the feed file into ``parts`` files in arrival order."""
    table = pq.read_table(os.path.join(small, "journey.parquet"))
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def _deliver(names: list[str], feed: str) -> None:
    os.makedirs(feed, exist_ok=True)
    for name in names:
        shutil.copy(name, feed)
        time.sleep(0.05)


def test_fares_and_entries_streams(spark, small, tmp_path):
    staged = _split_feed(small, str(tmp_path / "staged"), 3)
    feed = str(tmp_path / "feed")
    _deliver(staged[:1], feed)
    S.fares_stream(spark, small, feed, str(tmp_path / "fares"), files_per_batch=1)
    S.daily_entries_stream(spark, feed, str(tmp_path / "entries"), files_per_batch=1)
    _deliver(staged[1:], feed)
    fares = S.fares_stream(spark, small, feed, str(tmp_path / "fares"), files_per_batch=1).collect()
    entries = S.daily_entries_stream(spark, feed, str(tmp_path / "entries"), files_per_batch=1).collect()

    t = load_tables(spark, small, ["journey", "station", "fare_zone"])
    req = distinct_requests(t["journey"])
    expected = {r.seq: r.fare for r in journey_fares(req, t["station"], t["fare_zone"]).collect()}
    assert len(fares) == len(expected)
    assert {r.seq: r.fare for r in fares} == expected

    rows = [r for r in req.collect() if r.email is not None and r.station_start is not None]
    counts = {}
    for r in rows:
        key = (r.station_start, r.time_start.date())
        counts[key] = counts.get(key, 0) + 1
    assert {(r.station, r.day): r.entries for r in entries} == counts
