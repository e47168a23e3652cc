"""Network and fare reports: transport types, stations, lines and zones.

All comparisons are exact (case, accents and spaces count). Report order
uses French collation for names, NULLs last. Station, line, zone and
transport-type tables are fixed-size dimensions, so their joins are
broadcast; the only large input here is the feed priced by
:func:`farebox.operators.journeys.journey_fares`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.fares import PREFIX_COLS, zone_prefixes
from farebox.functions.text import french


def view_transport_50_300_users(transport_type: DataFrame, low: int = 50, high: int = 300) -> DataFrame:
    """Distinct names of transport types carrying ``low`` to ``high`` passengers."""
    return transport_type.where(F.col("capacity").between(low, high)).select(F.col("name").alias("transport")).distinct()


def views_stations_from_paris(station: DataFrame, town: str = "Paris") -> DataFrame:
    """Names of stations whose town is exactly ``town``; repeats kept."""
    return station.where(F.col("town") == town).select(F.col("name").alias("station"))


def view_stations_zones(station: DataFrame, fare_zone: DataFrame) -> DataFrame:
    """Station names with their zone id, for stations whose zone exists."""
    zones = F.broadcast(fare_zone.select(F.col("id").alias("zone")))
    return (
        station.join(zones, "zone", "left_semi")
        .select(F.col("name").alias("station"), "zone")
        .orderBy("zone", french("station"))
    )


def view_nb_station_type(station: DataFrame, transport_type: DataFrame) -> DataFrame:
    """Number of stations per transport type name, largest first."""
    types = F.broadcast(transport_type.select(F.col("code").alias("type"), F.col("name").alias("type_name")))
    return (
        station.join(types, "type")
        .groupBy(F.col("type_name").alias("type"))
        .agg(F.count(F.lit(1)).alias("stations"))
        .orderBy(F.col("stations").desc(), french("type"))
    )


def view_line_duration(transit_line: DataFrame, transport_type: DataFrame, line_stop: DataFrame) -> DataFrame:
    """Run time of each line: stops (non-NULL station) × average interval."""
    types = F.broadcast(transport_type.select(F.col("code").alias("transport_id"), F.col("name").alias("type"), "avg_interval"))
    stops = line_stop.groupBy(F.col("line").alias("code")).agg(F.count("station").alias("_stops"))
    return (
        transit_line.join(types, "transport_id")
        .join(stops, "code")
        .select("type", F.col("code").alias("line"), (F.col("_stops") * F.col("avg_interval")).cast("long").alias("minutes"))
        .orderBy(french("type"), french("line"))
    )


def view_station_capacity(station: DataFrame, transport_type: DataFrame) -> DataFrame:
    """Stations whose name starts with ``A`` or ``a``, with their type's capacity."""
    types = F.broadcast(transport_type.select(F.col("code").alias("type"), "capacity"))
    first = F.substring(F.col("name"), 1, 1)
    return (
        station.where(first.isin("A", "a"))
        .join(types, "type")
        .select(F.col("name").alias("station"), "capacity")
        .orderBy(french("station"), "capacity")
    )


def list_station_in_line(transit_line: DataFrame, line_stop: DataFrame, station: DataFrame,
                         line: str | None = None) -> DataFrame:
    """Stations along every line (or one ``line``) in stop order, NULL positions last."""
    lines = transit_line.select(F.col("code").alias("line"))
    if line is not None:
        lines = lines.where(F.col("line") == line)
    names = F.broadcast(station.select(F.col("id").alias("station"), F.col("name").alias("_name")))
    return (
        line_stop.join(F.broadcast(lines), "line", "left_semi")
        .join(names, "station")
        .select("line", "pos", F.col("_name").alias("station"))
        .orderBy("line", F.col("pos").asc_nulls_last())
    )


def list_types_in_zone(fare_zone: DataFrame, station: DataFrame, transport_type: DataFrame) -> DataFrame:
    """For each fare zone, the distinct names of transport types serving it."""
    zones = F.broadcast(fare_zone.select(F.col("id").alias("zone")))
    types = F.broadcast(transport_type.select(F.col("code").alias("type"), F.col("name").alias("_tname")))
    return (
        station.join(zones, "zone", "left_semi")
        .join(types, "type")
        .select("zone", F.col("_tname").alias("type"))
        .distinct()
        .orderBy("zone", french("type"))
    )


def fare_matrix(station: DataFrame, fare_zone: DataFrame) -> DataFrame:
    """Fare of every ordered pair of stations, the same station twice included.

    The output is, by definition, every pair of the station table: n² rows
    for n stations. Each station first carries the zone prefix sums of its
    zone, so a pair is priced by arithmetic on its two rows with no further
    join. The pairing is the one product this report asks for; it is taken
    over the fixed-size station dimension with the second copy broadcast,
    so each task pairs its share of start stations with every end station.
    """
    prefixes = zone_prefixes(fare_zone, station.select(F.col("zone").alias("z")))
    st = station.select("id", "zone").join(F.broadcast(prefixes), F.col("zone") == F.col("z"), "left").drop("z")
    a = st.select(F.col("id").alias("station_start"), F.col("zone").alias("_za"),
                  *[F.col(c).alias(f"_a_{c}") for c in PREFIX_COLS])
    b = st.select(F.col("id").alias("station_end"), F.col("zone").alias("_zb"),
                  *[F.col(c).alias(f"_b_{c}") for c in PREFIX_COLS])
    pairs = a.join(F.broadcast(b), how="cross")
    lo_is_a = F.col("_zb").isNull() | (F.col("_za").isNotNull() & (F.col("_za") <= F.col("_zb")))
    hi_is_a = F.col("_zb").isNull() | (F.col("_za").isNotNull() & (F.col("_za") >= F.col("_zb")))
    lt_sum = F.when(lo_is_a, F.col("_a_lt_sum")).otherwise(F.col("_b_lt_sum"))
    lt_n = F.when(lo_is_a, F.col("_a_lt_n")).otherwise(F.col("_b_lt_n"))
    le_sum = F.when(hi_is_a, F.col("_a_le_sum")).otherwise(F.col("_b_le_sum"))
    le_n = F.when(hi_is_a, F.col("_a_le_n")).otherwise(F.col("_b_le_n"))
    fare = (
        F.when(F.col("_za").isNull() & F.col("_zb").isNull(), F.lit(None).cast("double"))
        .when(le_n - lt_n <= 0, F.lit(None).cast("double"))
        .otherwise((le_sum - lt_sum).cast("double"))
    )
    return pairs.select("station_start", "station_end", fare.alias("fare"))


VIEW_TRANSPORT_50_300_USERS_SQL = """
SELECT DISTINCT name AS transport FROM transport_type WHERE capacity BETWEEN 50 AND 300
"""

VIEWS_STATIONS_FROM_PARIS_SQL = """
SELECT name AS station FROM station WHERE town = 'Paris'
"""

VIEW_STATIONS_ZONES_SQL = """
SELECT s.name AS station, s.zone AS zone FROM station s WHERE s.zone IN (SELECT id FROM fare_zone)
"""

VIEW_NB_STATION_TYPE_SQL = """
SELECT t.name AS type, count(*)::BIGINT AS stations
FROM station s JOIN transport_type t ON s.type = t.code GROUP BY t.name
"""

VIEW_STATION_CAPACITY_SQL = """
SELECT s.name AS station, t.capacity AS capacity
FROM station s JOIN transport_type t ON s.type = t.code
WHERE substr(s.name, 1, 1) IN ('A', 'a')
"""

LIST_STATION_IN_LINE_SQL = """
SELECT ls.line AS line, ls.pos AS pos, s.name AS station
FROM line_stop ls JOIN station s ON ls.station = s.id
WHERE ls.line IN (SELECT code FROM transit_line)
"""

LIST_TYPES_IN_ZONE_SQL = """
SELECT DISTINCT s.zone AS zone, t.name AS type
FROM station s JOIN transport_type t ON s.type = t.code
WHERE s.zone IN (SELECT id FROM fare_zone)
"""

# Plain reading of the zone price rule: a correlated sum over the zones.
FARE_MATRIX_SQL = """
WITH pairs AS (
  SELECT a.id AS station_start, b.id AS station_end,
         coalesce(least(a.zone, b.zone), a.zone, b.zone) AS lo,
         coalesce(greatest(a.zone, b.zone), a.zone, b.zone) AS hi
  FROM station a CROSS JOIN station b
)
SELECT station_start, station_end,
       CAST((SELECT sum(z.price) FROM fare_zone z WHERE z.id BETWEEN p.lo AND p.hi) AS DOUBLE) AS fare
FROM pairs p
"""

JOURNEY_FARES_SQL = """
WITH req AS (SELECT DISTINCT seq, station_start, station_end FROM journey),
priced AS (
  SELECT r.seq, a.id AS a_id, b.id AS b_id,
         coalesce(least(a.zone, b.zone), a.zone, b.zone) AS lo,
         coalesce(greatest(a.zone, b.zone), a.zone, b.zone) AS hi
  FROM req r LEFT JOIN station a ON r.station_start = a.id LEFT JOIN station b ON r.station_end = b.id
)
SELECT seq,
       CASE WHEN a_id IS NULL OR b_id IS NULL THEN 0.0
            ELSE CAST((SELECT sum(z.price) FROM fare_zone z WHERE z.id BETWEEN p.lo AND p.hi) AS DOUBLE) END AS fare
FROM priced p
"""
