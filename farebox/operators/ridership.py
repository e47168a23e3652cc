"""Ridership reports over the feed and the admitted trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.money import rounded_ratio
from farebox.functions.text import french

# Log2 of the registers of a distinct-count sketch: 16,384 registers keep the
# relative standard error near 0.8%. A sketch of few values is a short list of
# them, so small groups stay exact and cheap.
SKETCH_LOG_REGISTERS = 14


def daily_entries(trips: DataFrame) -> DataFrame:
    """Departures per station id and calendar day (rows with an email)."""
    return (
        trips.where(F.col("email").isNotNull() & F.col("station_start").isNotNull())
        .groupBy(F.col("station_start").alias("station"), F.to_date("time_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def view_average_entries_station(trips: DataFrame, station: DataFrame, transport_type: DataFrame) -> DataFrame:
    """Average daily departures per (type name, station name), to the cent.

    Days without departures are ignored; same-named stations of one type
    pool their days. Counting per (station, day) is the one large
    aggregation; it is partial before the shuffle.
    """
    days = daily_entries(trips)
    names = F.broadcast(station.select(F.col("id").alias("station"), F.col("name").alias("_sname"), "type"))
    types = F.broadcast(transport_type.select(F.col("code").alias("type"), F.col("name").alias("_tname")))
    pooled = (
        days.join(names, "station").join(types, "type")
        .groupBy(F.col("_tname").alias("type"), F.col("_sname").alias("station"))
        .agg(F.sum("entries").alias("_total"), F.count(F.lit(1)).alias("_days"))
    )
    return pooled.select("type", "station", rounded_ratio(F.col("_total"), F.col("_days")).alias("entries")).orderBy(
        french("type"), french("station")
    )


def distinct_estimate(rows: DataFrame, keys: list[str], col: str,
                      log_registers: int = SKETCH_LOG_REGISTERS) -> DataFrame:
    """(keys…, estimate): distinct ``col`` values per group, from one sketch per
    group whose size follows the number of values up to its registers."""
    sketch = F.hll_sketch_agg(col, log_registers)
    return rows.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimate"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, as grouping treats NULL as a
    group of its own (a trip with no start time still forms a month group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{k}" for k in keys])


def station_pair_ridership(trips: DataFrame) -> DataFrame:
    """Admitted trips per ordered (start, end) station pair and start month,
    with the number of distinct riders making them.

    The origin-destination matrix of the network. Counting is a partial
    aggregate per pair and month before the shuffle; the distinct riders are
    de-duplicated per pair and month, which the pairs spread over many tasks.
    """
    rows = trips.where(F.col("station_start").isNotNull() & F.col("station_end").isNotNull()).select(
        "station_start", "station_end", F.year("time_start").alias("year"), F.month("time_start").alias("month"),
        "email",
    )
    return (
        rows.groupBy("station_start", "station_end", "year", "month")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("email").alias("riders"))
        .orderBy("year", "month", F.col("trips").desc(), "station_start", "station_end")
    )


def approx_riders_per_station_month(journey: DataFrame) -> DataFrame:
    """Estimated distinct riders departing from each station each month.

    The groups are exact, the counts come from sketches (see
    :func:`distinct_estimate`). Never below 1, as every group has a rider.
    """
    rows = journey.where(F.col("email").isNotNull() & F.col("station_start").isNotNull()).select(
        F.col("station_start").alias("station"), F.year("time_start").alias("year"),
        F.month("time_start").alias("month"), "email",
    )
    est = distinct_estimate(rows, ["station", "year", "month"], "email")
    return est.select("station", "year", "month", F.greatest(F.col("estimate"), F.lit(1.0)).alias("riders"))


def approx_active_riders_per_month(journey: DataFrame) -> DataFrame:
    """Estimated distinct riders per month, with the exact number of trip
    requests (distinct ``seq``; replays once)."""
    rows = journey.where(F.col("email").isNotNull()).select(
        "seq", "email", F.year("time_start").alias("year"), F.month("time_start").alias("month")
    )
    requests = rows.select("seq", "year", "month").dropDuplicates(["seq"]).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("requests")
    )
    riders = distinct_estimate(rows, ["year", "month"], "email").withColumnRenamed("estimate", "riders")
    joined = _null_safe_join(riders, requests.withColumnRenamed("requests", "_requests").select(
        "year", "month", "_requests"), ["year", "month"], "inner")
    return joined.select("year", "month", "riders", F.col("_requests").alias("requests")).orderBy("year", "month")


AVERAGE_ENTRIES_SQL = """
WITH days AS (
  SELECT station_start AS station, CAST(time_start AS DATE) AS day, count(*) AS entries
  FROM trip WHERE email IS NOT NULL AND station_start IS NOT NULL
  GROUP BY 1, 2
)
SELECT tt.name AS type, s.name AS station,
       CAST(((200 * sum(d.entries) + count(*)) // (2 * count(*))) AS DECIMAL(18,0)) * 0.01 AS entries
FROM days d JOIN station s ON d.station = s.id JOIN transport_type tt ON s.type = tt.code
GROUP BY tt.name, s.name
"""

EXACT_RIDERS_PER_STATION_MONTH_SQL = """
SELECT station_start AS station, CAST(year(time_start) AS INTEGER) AS year,
       CAST(month(time_start) AS INTEGER) AS month, CAST(count(DISTINCT email) AS DOUBLE) AS riders
FROM journey WHERE email IS NOT NULL AND station_start IS NOT NULL
GROUP BY 1, 2, 3
"""

EXACT_ACTIVE_RIDERS_PER_MONTH_SQL = """
SELECT CAST(year(time_start) AS INTEGER) AS year, CAST(month(time_start) AS INTEGER) AS month,
       CAST(count(DISTINCT email) AS DOUBLE) AS riders, count(DISTINCT seq) AS requests
FROM journey WHERE email IS NOT NULL
GROUP BY 1, 2
"""

STATION_PAIR_RIDERSHIP_SQL = """
SELECT station_start, station_end, CAST(year(time_start) AS INTEGER) AS year,
       CAST(month(time_start) AS INTEGER) AS month, count(*) AS trips, count(DISTINCT email) AS riders
FROM trip WHERE station_start IS NOT NULL AND station_end IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
