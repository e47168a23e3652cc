"""The trip table is written where its trips are, without a shuffle."""

from __future__ import annotations

import datetime as dt

from farebox.plans.common import write_trip_table


def test_trips_stay_in_their_tasks(spark, out_dir):
    # Made-up trips: each of two tasks holds trips of both months.
    days = [dt.datetime(2024, month, day, 8) for day in (1, 2) for month in (1, 2)]
    rows = [(seq, "a@example.org", start, start + dt.timedelta(hours=1), 1, 2) for seq, start in enumerate(days)]
    trips = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2),
        "seq long, email string, time_start timestamp_ntz, time_end timestamp_ntz, station_start long, station_end long")
    back = write_trip_table(trips, out_dir)
    assert sorted((r.seq, r.year, r.month) for r in back.collect()) == [(0, 2024, 1), (1, 2024, 2), (2, 2024, 1), (3, 2024, 2)]
    assert len(back.inputFiles()) == 4
