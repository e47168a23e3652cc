"""Bulk-load jobs: validate each table as one-by-one additions, write the
accepted rows as the new table and keep every job's verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import loads as L
from farebox.plans.common import AS_OF, admit_feed, out_folder, tables_of, write_read
from farebox.sources.tables import TABLES


def _run(spark: SparkSession, name: str, judged: DataFrame, table: str, columns: list[str],
         out_dir: str | None) -> DataFrame:
    work = out_folder(spark, name, out_dir)
    judged = write_read(judged, f"{work}/verdicts")
    write_read(L.accepted_rows(judged, columns), f"{work}/{table}")
    return judged


def register_riders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Riders as registration requests; accepted ones renumbered 1, 2, …"""
    t = tables_of(spark, tables_dir, "rider")
    judged = L.register_riders(t["rider"])
    cols = ["new_id"] + [c.name for c in TABLES["rider"].columns if c.name != "id"]
    work = out_folder(spark, "register_riders", out_dir)
    judged = write_read(judged, f"{work}/verdicts")
    rows = judged.where("ok").select(*cols).withColumnRenamed("new_id", "id")
    write_read(rows.select(*[c.name for c in TABLES["rider"].columns]), f"{work}/rider")
    return judged.select("seq", "ok", "reason", "new_id").orderBy("seq")


def add_transport_type(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transport types validated with two conflict keys."""
    t = tables_of(spark, tables_dir, "transport_type")
    judged = _run(spark, "add_transport_type", L.add_transport_type(t["transport_type"]), "transport_type",
                  ["code", "name", "capacity", "avg_interval"], out_dir)
    return judged.select("seq", "code", "ok", "reason").orderBy("seq")


def add_zone(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fare zones validated, stored in cents under new consecutive ids."""
    t = tables_of(spark, tables_dir, "fare_zone")
    work = out_folder(spark, "add_zone", out_dir)
    judged = write_read(L.add_zone(t["fare_zone"]), f"{work}/verdicts")
    write_read(judged.where("ok").select(F.col("new_id").alias("id"), "name", "price"), f"{work}/fare_zone")
    return judged.select("seq", "ok", "reason", "new_id", "price").orderBy("seq")


def add_station(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stations validated against transport types and zones."""
    t = tables_of(spark, tables_dir, "station", "transport_type", "fare_zone")
    judged = _run(spark, "add_station", L.add_station(t["station"], t["transport_type"], t["fare_zone"]),
                  "station", ["id", "name", "town", "zone", "type"], out_dir)
    return judged.select("id", "ok", "reason").orderBy("id")


def add_line(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines validated against transport types."""
    t = tables_of(spark, tables_dir, "transit_line", "transport_type")
    judged = _run(spark, "add_line", L.add_line(t["transit_line"], t["transport_type"]), "transit_line",
                  ["code", "transport_id"], out_dir)
    return judged.select("code", "ok", "reason").orderBy("seq")


def add_station_to_line(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Line stops validated with two conflict keys."""
    t = tables_of(spark, tables_dir, "line_stop", "transit_line", "station")
    judged = _run(spark, "add_station_to_line",
                  L.add_station_to_line(t["line_stop"], t["transit_line"], t["station"]),
                  "line_stop", ["line", "station", "pos"], out_dir)
    return judged.select("line", "station", "pos", "ok", "reason").orderBy("seq")


def add_offer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Offers validated against fare zones."""
    t = tables_of(spark, tables_dir, "offer", "fare_zone")
    judged = _run(spark, "add_offer", L.add_offer(t["offer"], t["fare_zone"]), "offer",
                  [c.name for c in TABLES["offer"].columns], out_dir)
    return judged.select("code", "ok", "reason").orderBy("seq")


def add_service(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Departments validated."""
    t = tables_of(spark, tables_dir, "service")
    judged = _run(spark, "add_service", L.add_service(t["service"]), "service", ["name", "discount"], out_dir)
    return judged.select("name", "ok", "reason").orderBy("seq")


def add_subscription(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Subscription sign-ups validated: one unfinished subscription per rider."""
    t = tables_of(spark, tables_dir, "subscription", "rider", "offer")
    judged = _run(spark, "add_subscription", L.add_subscription(t["subscription"], t["rider"], t["offer"], as_of),
                  "subscription", [c.name for c in TABLES["subscription"].columns], out_dir)
    return judged.select("num", "ok", "reason").orderBy("num")


def add_contract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staff contracts validated: one open contract per login."""
    t = tables_of(spark, tables_dir, "contract", "employee", "service")
    judged = _run(spark, "add_contract", L.add_contract(t["contract"], t["employee"], t["service"]), "contract",
                  [c.name for c in TABLES["contract"].columns], out_dir)
    return judged.select("login", "email", "date_beginning", "service", "ok", "reason").orderBy("seq")


LOAD_JOBS = (
    "register_riders", "add_transport_type", "add_zone", "add_station", "add_line", "add_station_to_line",
    "add_offer", "add_service", "add_subscription", "add_contract", "journey_admission",
)


def bulk_load_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests accepted and rejected per load and reason, over every bulk load.

    Each load's verdicts are kept as a table under the run folder.
    """
    work = out_folder(spark, "bulk_load_report", out_dir)
    jobs = {
        "register_riders": register_riders, "add_transport_type": add_transport_type, "add_zone": add_zone,
        "add_station": add_station, "add_line": add_line, "add_station_to_line": add_station_to_line,
        "add_offer": add_offer, "add_service": add_service, "add_subscription": add_subscription,
        "add_contract": add_contract,
    }
    parts = []
    for name in LOAD_JOBS:
        if name == "journey_admission":
            t = tables_of(spark, tables_dir, "journey", "rider", "station")
            verdicts, _ = admit_feed(spark, t, f"{work}/{name}")
        else:
            verdicts = jobs[name](spark, tables_dir, out_dir=f"{work}/{name}")
        parts.append(verdicts.groupBy("reason").agg(F.count(F.lit(1)).alias("requests"))
                     .select(F.lit(name).alias("job"), "reason", "requests"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return write_read(report, f"{work}/report").orderBy("job", F.col("reason").asc_nulls_first())
