"""End-to-end month close: admit the feed, bill the month, settle the
payments received and refresh every report.

Each step writes its tables under one run folder; the job returns a summary
with one row per step and item (counts and amounts), and every refreshed
report is written under ``reports/``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import billing as B
from farebox.operators import network as N
from farebox.operators import riders as R
from farebox.operators import ridership as RS
from farebox.operators import staff as E
from farebox.plans.billing_jobs import (
    BILLING_TABLES, _amounts, _empty_bills, _write_bills, all_bills_report, bills_per_month, non_paid_bills_report,
)
from farebox.plans.common import AS_OF, admit_feed, out_folder, tables_of, write_read

CLOSE_TABLES = tuple(sorted(set(BILLING_TABLES) | {"transport_type", "employee", "transit_line", "line_stop"}))


def close_month(spark: SparkSession, tables_dir: str, payments: DataFrame | None = None,
                year: int | None = None, month: int | None = None, as_of: dt.date = AS_OF,
                bills: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Close the month before ``as_of`` (or ``year``/``month``).

    ``payments`` are payment requests (seq, email, year, month) received for
    the month; ``bills`` is the bill table before the close.
    """
    if year is None or month is None:
        first = as_of.replace(day=1) - dt.timedelta(days=1)
        year, month = first.year, first.month
    t = tables_of(spark, tables_dir, *CLOSE_TABLES)
    work = out_folder(spark, "monthly_close", out_dir)
    stored = bills if bills is not None else _empty_bills(spark)

    verdicts, trips = admit_feed(spark, t, work)
    amounts = _amounts(t, trips, [(year, month)], as_of)
    new = write_read(B.bill_run(amounts, stored, [(year, month)], as_of), f"{work}/new_bills")
    billed = _write_bills(stored.select(*B.BILL_COLS).unionByName(new.select(*B.BILL_COLS)), f"{work}/bill")
    if payments is not None:
        pay_verdicts, billed = B.pay_requests(payments, amounts, t["rider"], billed, as_of)
        pay_verdicts = write_read(pay_verdicts, f"{work}/payment_verdicts")
        billed = _write_bills(billed, f"{work}/bill_paid")
    else:
        pay_verdicts = None

    reports = {
        "view_all_bills": all_bills_report(t, billed),
        "view_bill_per_month": bills_per_month(billed),
        "view_current_non_paid_bills": non_paid_bills_report(t, billed),
        "view_average_entries_station": RS.view_average_entries_station(trips, t["station"], t["transport_type"]),
        "view_employees": E.view_employees(t["rider"], t["employee"], t["contract"], t["service"], as_of),
        "view_nb_employees_per_service": E.view_nb_employees_per_service(t["service"], t["contract"], as_of),
        "view_user_small_name": R.view_user_small_name(t["rider"]),
        "view_user_subscription": R.view_user_subscription(t["subscription"], t["rider"], t["offer"]),
        "view_unloved_offers": R.view_unloved_offers(t["offer"], t["subscription"]),
        "view_pending_subscriptions": R.view_pending_subscriptions(t["subscription"], t["rider"]),
        "view_old_subscription": R.view_old_subscription(t["subscription"], t["rider"], t["offer"], as_of),
        "view_transport_50_300_users": N.view_transport_50_300_users(t["transport_type"]),
        "views_stations_from_paris": N.views_stations_from_paris(t["station"]),
        "view_stations_zones": N.view_stations_zones(t["station"], t["fare_zone"]),
        "view_nb_station_type": N.view_nb_station_type(t["station"], t["transport_type"]),
        "view_line_duration": N.view_line_duration(t["transit_line"], t["transport_type"], t["line_stop"]),
        "view_station_capacity": N.view_station_capacity(t["station"], t["transport_type"]),
    }
    parts = [
        verdicts.groupBy(F.coalesce("reason", F.lit("admitted")).alias("item"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("admission").alias("step"), "item", "count", F.lit(None).cast("decimal(20,2)").alias("amount")),
        new.agg(F.count(F.lit(1)).alias("count"), F.sum("total_amount").cast("decimal(20,2)").alias("amount"))
        .select(F.lit("billing").alias("step"), F.lit(f"{year:04d}-{month:02d}").alias("item"), "count", "amount"),
    ]
    if pay_verdicts is not None:
        parts.append(
            pay_verdicts.groupBy(F.coalesce("reason", F.lit("paid")).alias("item"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum("total_amount").cast("decimal(20,2)").alias("amount"))
            .select(F.lit("payment").alias("step"), "item", "count", "amount")
        )
    for name, report in reports.items():
        written = write_read(report, f"{work}/reports/{name}")
        parts.append(
            written.agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit("report").alias("step"), F.lit(name).alias("item"), "count",
                    F.lit(None).cast("decimal(20,2)").alias("amount"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return write_read(out, f"{work}/summary").orderBy("step", "item")
