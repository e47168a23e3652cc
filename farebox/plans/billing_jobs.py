"""Billing jobs: amounts, monthly runs, backfill, single bills, payment and
the bill reports.

All of them bill from the *admitted* trip table, so each first runs journey
admission over the whole feed (see :mod:`farebox.operators.journeys`). Jobs
that write bills also write the trip table, partitioned by start month, so
that billing a month reads only that month's files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.text import byte_order, french
from farebox.operators import billing as B
from farebox.operators.accounts import bill_corrections, mark_late_trips, month_closes, year_accounts
from farebox.operators.journeys import admit_journeys, admitted_trips
from farebox.plans.common import AS_OF, admit_feed, out_folder, tables_of, write_read

BILLING_TABLES = ("rider", "journey", "station", "fare_zone", "subscription", "offer", "contract", "service")
BACKFILL_FIRST = (2023, 1)
BACKFILL_LAST = (2024, 10)


def _amounts(t: dict[str, DataFrame], trips: DataFrame, months: B.Months | None, as_of: dt.date) -> DataFrame:
    return B.rider_month_amounts(
        trips, t["rider"], t["station"], t["fare_zone"], t["subscription"], t["offer"],
        t["contract"], t["service"], months, as_of,
    )


def _write_bills(bills: DataFrame, path: str) -> DataFrame:
    """Write the bill table by month. Bills come numbered or stored by month, so a task has few months to write."""
    back = write_read(bills, path, ("year", "month"))
    return back.select(*B.BILL_COLS)


def rider_amounts_for_month(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 11,
                            as_of: dt.date = AS_OF) -> DataFrame:
    """What each rider owes for one month, without writing a table."""
    t = tables_of(spark, tables_dir, *BILLING_TABLES)
    trips = admitted_trips(admit_journeys(t["journey"], t["rider"], t["station"]))
    return _amounts(t, trips, [(year, month)], as_of).orderBy(byte_order("email"))


def rider_month_statement(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 11,
                          as_of: dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The priced lines behind each rider's bill for one month."""
    t = tables_of(spark, tables_dir, *BILLING_TABLES)
    work = out_folder(spark, "rider_month_statement", out_dir)
    _, trips = admit_feed(spark, t, work)
    lines = B.rider_month_statement(
        trips, t["rider"], t["station"], t["fare_zone"], t["subscription"], t["offer"],
        t["contract"], t["service"], [(year, month)], as_of,
    )
    return lines.orderBy(byte_order("email"), "line", "lo", "hi")


def monthly_billing(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 11,
                    as_of: dt.date = AS_OF, bills: DataFrame | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """One month's billing run; returns the new bills.

    Writes the new bill table (stored bills plus new ones) partitioned by
    year and month, and one verdict per rider row.
    """
    t = tables_of(spark, tables_dir, *BILLING_TABLES)
    work = out_folder(spark, "monthly_billing", out_dir)
    stored = bills if bills is not None else _empty_bills(spark)
    if (year, month) == (as_of.year, as_of.month):
        verdicts = B.run_verdicts(t["rider"], stored, stored.where(F.lit(False)), year, month, as_of)
        write_read(verdicts, f"{work}/verdicts")
        return stored.where(F.lit(False))
    _, trips = admit_feed(spark, t, work)
    amounts = _amounts(t, trips, [(year, month)], as_of)
    new = write_read(B.bill_run(amounts, stored, [(year, month)], as_of), f"{work}/new_bills")
    write_read(B.run_verdicts(t["rider"], stored, new, year, month, as_of), f"{work}/verdicts")
    _write_bills(stored.select(*B.BILL_COLS).unionByName(new.select(*B.BILL_COLS)), f"{work}/bill")
    return new.select(*B.BILL_COLS).orderBy("id")


def _empty_bills(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "id long, email string, year int, month int, total_amount decimal(10,2), status string"
    )


def backfill_bills(spark: SparkSession, t: dict[str, DataFrame], trips: DataFrame, work: str,
                   first: tuple[int, int] = BACKFILL_FIRST, last: tuple[int, int] = BACKFILL_LAST,
                   as_of: dt.date = AS_OF, stored: DataFrame | None = None) -> DataFrame:
    """Bill every month from ``first`` to ``last`` into one table.

    Running the months one after another gives the same bills as one plan
    over all of them: a month's run only looks at that month's bills, and
    ids are numbered by month and then email. So the months are billed in a
    single pass; a rerun over the result adds only missing bills.
    """
    months = B.month_range(first, last)
    stored = stored if stored is not None else _empty_bills(spark)
    amounts = _amounts(t, trips, months, as_of)
    new = B.bill_run(amounts, stored, months, as_of)
    return _write_bills(stored.select(*B.BILL_COLS).unionByName(new.select(*B.BILL_COLS)), f"{work}/bill")


def billing_backfill(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Bills for every closed month from January 2023 to October 2024."""
    t = tables_of(spark, tables_dir, *BILLING_TABLES)
    work = out_folder(spark, "billing_backfill", out_dir)
    _, trips = admit_feed(spark, t, work)
    return backfill_bills(spark, t, trips, work, as_of=as_of).orderBy("id")


def bill_requests_job(spark: SparkSession, tables_dir: str, requests: DataFrame, as_of: dt.date = AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Judge single-bill requests (seq, email, year, month) on an empty bill
    table; writes the verdicts and the bills made."""
    t = tables_of(spark, tables_dir, *BILLING_TABLES)
    work = out_folder(spark, "add_bill", out_dir)
    _, trips = admit_feed(spark, t, work)
    requests = write_read(requests, f"{work}/requests")
    # Written once: judging the requests reads the amounts more than once.
    amounts = write_read(_amounts(t, trips, None, as_of), f"{work}/amounts")
    judged = write_read(B.bill_requests(requests, amounts, t["rider"], _empty_bills(spark), as_of), f"{work}/verdicts")
    bills = judged.where(F.col("bill_id").isNotNull()).select(
        F.col("bill_id").alias("id"), "email", "year", "month", "total_amount", F.lit(None).cast("string").alias("status")
    )
    _write_bills(bills.hint("rebalance", "year", "month"), f"{work}/bill")
    return judged.select("seq", "email", "year", "month", "ok", "reason", "bill_id", "total_amount").orderBy("seq")


def settle_payments(spark: SparkSession, t: dict[str, DataFrame], trips: DataFrame, bills: DataFrame,
                    requests: DataFrame, work: str, as_of: dt.date = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Apply payment requests (seq, email, year, month); returns (verdicts, bill table)."""
    months = [(r.year, r.month) for r in requests.select("year", "month").distinct().collect()]
    # Written once: the verdicts and the new bill table both need the amounts.
    amounts = write_read(_amounts(t, trips, months, as_of), f"{work}/amounts_to_pay")
    verdicts, new_bills = B.pay_requests(requests, amounts, t["rider"], bills, as_of)
    verdicts = write_read(verdicts, f"{work}/payment_verdicts")
    new_bills = _write_bills(new_bills, f"{work}/bill_paid")
    return verdicts, new_bills


def backfill_and_settle(spark: SparkSession, tables_dir: str, requests_of, name: str,
                        out_dir: str | None = None) -> tuple[dict, DataFrame, DataFrame, DataFrame]:
    """Admit the feed, run the backfill, then apply the payment requests made
    by ``requests_of(tables)``; returns (tables, trips, verdicts, bill table)."""
    t = tables_of(spark, tables_dir, *BILLING_TABLES)
    work = out_folder(spark, name, out_dir)
    _, trips = admit_feed(spark, t, work)
    backfilled = backfill_bills(spark, t, trips, work)
    verdicts, bills = settle_payments(spark, t, trips, backfilled, requests_of(t), work)
    return t, trips, verdicts, bills


def close_year(spark: SparkSession, t: dict[str, DataFrame], trips: DataFrame, bills: DataFrame, year: int = 2024,
               as_of: dt.date = AS_OF, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Bill December on top of the stored ``trips`` and ``bills``; returns (each rider's account of the year, bill table).

    Stored bills keep their id, amount and status, so closing again changes nothing.
    """
    work, december = out_folder(spark, "close_year", out_dir), [(year, 12)]
    new = B.bill_run(_amounts(t, trips, december, as_of), bills, december, as_of)
    table = _write_bills(bills.select(*B.BILL_COLS).unionByName(new.select(*B.BILL_COLS)), f"{work}/bill")
    return year_accounts(table, year), table


def late_trip_corrections(spark: SparkSession, tables_dir: str, first: tuple[int, int] = BACKFILL_FIRST,
                          last: tuple[int, int] = (2024, 11), as_of: dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Rider-months billed wrongly because trips arrived after their month was closed, with the amount to correct.

    Whether a trip is admitted depends on earlier arrivals alone, so one
    admission serves every month: its bills come from the trips that had arrived
    by its close. Those bills are written and stay as they are. Only months with
    a late trip of the rider are priced again.
    """
    t = tables_of(spark, tables_dir, *BILLING_TABLES)
    work, months = out_folder(spark, "late_trip_corrections", out_dir), B.month_range(first, last)
    _, trips = admit_feed(spark, t, work)
    marked = mark_late_trips(trips, write_read(month_closes(t["journey"], months), f"{work}/closes"))
    billed = _write_bills(
        B.bill_run(_amounts(t, marked.where("not late"), months, as_of), _empty_bills(spark), months, as_of), f"{work}/bill")
    affected = write_read(marked.where("late").select("email", "year", "month").distinct(), f"{work}/affected")
    owed = _amounts(t, trips.join(affected, ["email", "year", "month"], "left_semi"), months, as_of)
    return bill_corrections(billed, owed, affected).orderBy(byte_order("email"), "year", "month")


def _holders(t: dict[str, DataFrame], bills: DataFrame) -> DataFrame:
    people = t["rider"].select("email", "lastname", "firstname").where(F.col("email").isNotNull())
    return bills.join(people, "email").select(
        "lastname", "firstname", F.col("id").alias("bill_number"), F.col("total_amount").alias("bill_amount"), "status"
    )


def all_bills_report(t: dict[str, DataFrame], bills: DataFrame) -> DataFrame:
    """Every bill with its holder's name, by bill number."""
    return _holders(t, bills).drop("status").orderBy("bill_number")


def non_paid_bills_report(t: dict[str, DataFrame], bills: DataFrame) -> DataFrame:
    """Bills not yet paid (status NULL or not exactly ``paid``), any month."""
    unpaid = bills.where(~F.col("status").eqNullSafe("paid"))
    return _holders(t, unpaid).drop("status").orderBy(french("lastname"), french("firstname"), "bill_number")


def bills_per_month(bills: DataFrame) -> DataFrame:
    """Number and total of bills per month, paid or not."""
    return (
        bills.groupBy("year", "month")
        .agg(F.count("id").alias("bill"), F.sum("total_amount").cast("decimal(20,2)").alias("total"))
        .orderBy("year", "month")
    )
