"""Jobs that add to tables which already hold rows: repeated deliveries and renewals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.text import byte_order
from farebox.operators import loads as L
from farebox.operators.riders import renewals_due
from farebox.plans.common import AS_OF, out_folder, tables_of, write_read
from farebox.sources.tables import TABLES

DELIVERED = ("fare_zone", "transport_type", "station", "transit_line", "line_stop", "offer", "service", "rider",
             "employee", "contract", "subscription")

Load = Callable[[dict[str, DataFrame], "DataFrame | None"], DataFrame]

# The bulk loads by name: the table they fill, and the load of tables ``t`` on top of the ``stored`` rows.
LOADS: dict[str, tuple[str, Load]] = {
    "register_riders": ("rider", lambda t, stored: L.register_riders(t["rider"], stored)),
    "add_transport_type": ("transport_type", lambda t, stored: L.add_transport_type(t["transport_type"], stored)),
    "add_zone": ("fare_zone", lambda t, stored: L.add_zone(t["fare_zone"], stored)),
    "add_station": ("station", lambda t, stored: L.add_station(t["station"], t["transport_type"], t["fare_zone"], stored)),
    "add_line": ("transit_line", lambda t, stored: L.add_line(t["transit_line"], t["transport_type"], stored)),
    "add_station_to_line": (
        "line_stop", lambda t, stored: L.add_station_to_line(t["line_stop"], t["transit_line"], t["station"], stored)),
    "add_offer": ("offer", lambda t, stored: L.add_offer(t["offer"], t["fare_zone"], stored)),
    "add_service": ("service", lambda t, stored: L.add_service(t["service"], stored)),
    "add_subscription": (
        "subscription", lambda t, stored: L.add_subscription(t["subscription"], t["rider"], t["offer"], AS_OF, stored)),
    "add_contract": ("contract", lambda t, stored: L.add_contract(t["contract"], t["employee"], t["service"], stored)),
}


def new_rows(judged: DataFrame, table: str) -> DataFrame:
    """The accepted requests as rows of ``table``, under their new ids where the load gives any."""
    columns = [c.name for c in TABLES[table].columns]
    accepted = judged.where("ok")
    if "new_id" in judged.columns:
        accepted = accepted.drop("id").withColumnRenamed("new_id", "id")
    return accepted.select(*columns)


def load_on_top(t: dict[str, DataFrame], name: str, stored: DataFrame | None, work: str) -> tuple[DataFrame, DataFrame]:
    """Run the load ``name`` on top of the ``stored`` rows; returns (verdicts, the table with the new rows).

    Both are written to the new folder ``work``; the stored table stays as it is.
    """
    table, load = LOADS[name]
    verdicts = write_read(load(t, stored), f"{work}/verdicts")
    rows = new_rows(verdicts, table)
    return verdicts, write_read(rows if stored is None else stored.unionByName(rows), f"{work}/{table}")


def redelivery_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every table, then the same delivery again on top of what was stored.

    A delivery that is sent twice should change little. Returns, for the second
    load, the number of requests per job and reason (NULL: accepted again).
    """
    t = tables_of(spark, tables_dir, *DELIVERED)
    work = out_folder(spark, "redelivery_load", out_dir)
    report = None
    for name in LOADS:
        _, stored = load_on_top(t, name, None, f"{work}/{name}/first")
        verdicts, _ = load_on_top(t, name, stored, f"{work}/{name}/second")
        counts = verdicts.groupBy("reason").agg(F.count("*").alias("requests")).select(
            F.lit(name).alias("job"), "reason", "requests")
        report = counts if report is None else report.unionByName(counts)
    return write_read(report, f"{work}/report").orderBy("job", F.col("reason").asc_nulls_first())


def subscription_renewal(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Riders whose last registered subscription has ended sign up again for the same offer.

    Each sign-up is judged against the stored subscriptions; accepted ones are
    added to the subscription table. Returns one verdict per sign-up.
    """
    t = tables_of(spark, tables_dir, "subscription", "rider", "offer")
    work = out_folder(spark, "subscription_renewal", out_dir)
    asked = write_read(renewals_due(t["subscription"], t["offer"], as_of), f"{work}/requests")
    judged = write_read(L.add_subscription(asked, t["rider"], t["offer"], as_of, t["subscription"]), f"{work}/verdicts")
    write_read(t["subscription"].unionByName(new_rows(judged, "subscription")), f"{work}/subscription")
    return judged.join(asked.select("num", "ended_on"), "num").select(
        "email", "code", "ended_on", "num", "ok", "reason").orderBy(byte_order("email"))
