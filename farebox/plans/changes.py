"""Jobs that apply batches of change requests to the tables.

Each job takes the request table as an argument, applies it with the
operators of :mod:`farebox.operators.updates` and
:mod:`farebox.operators.renames`, writes the changed tables (and the
change logs) to a fresh folder and returns the verdicts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.ids import consecutive_ids
from farebox.operators import renames as RN
from farebox.operators import same_person as SP
from farebox.operators import updates as U
from farebox.operators.journeys import admit_journeys, admitted_trips
from farebox.operators.subscribers import replay_subscriptions
from farebox.plans.billing_jobs import billing_backfill
from farebox.plans.common import AS_OF, admit_feed, out_folder, tables_of, write_read
from farebox.session import cut_lineage


def apply_status_updates(spark: SparkSession, tables_dir: str, requests: DataFrame,
                         out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply subscription status requests; returns (verdicts, status_history)."""
    t = tables_of(spark, tables_dir, "subscription")
    work = out_folder(spark, "status_updates", out_dir)
    judged, table, history = U.update_status(t["subscription"], requests)
    judged = write_read(judged, f"{work}/verdicts")
    write_read(table, f"{work}/subscription")
    history = write_read(history, f"{work}/status_history")
    return judged, history


def apply_price_updates(spark: SparkSession, tables_dir: str, requests: DataFrame,
                        out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply offer price requests; returns (verdicts, offers_history)."""
    t = tables_of(spark, tables_dir, "offer")
    work = out_folder(spark, "price_updates", out_dir)
    judged, table, history = U.update_offer_price(t["offer"], requests)
    judged = write_read(judged, f"{work}/verdicts")
    write_read(table, f"{work}/offer")
    history = write_read(history, f"{work}/offers_history")
    return judged, history


def apply_service_updates(spark: SparkSession, tables_dir: str, requests: DataFrame,
                          out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply department discount requests; returns (verdicts, new service table)."""
    t = tables_of(spark, tables_dir, "service")
    work = out_folder(spark, "service_updates", out_dir)
    judged, table = U.update_service(t["service"], requests)
    judged = write_read(judged, f"{work}/verdicts")
    table = write_read(table, f"{work}/service")
    return judged, table


def apply_contract_closures(spark: SparkSession, tables_dir: str, requests: DataFrame,
                            out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Close open contracts; returns (verdicts, new contract table)."""
    t = tables_of(spark, tables_dir, "contract")
    work = out_folder(spark, "contract_closures", out_dir)
    judged, table = U.close_contracts(t["contract"], requests)
    judged = write_read(judged, f"{work}/verdicts")
    table = write_read(table, f"{work}/contract")
    return judged, table


def apply_email_renames(spark: SparkSession, tables_dir: str, requests: DataFrame,
                        out_dir: str | None = None, bills: DataFrame | None = None) -> DataFrame:
    """Apply staff email renames; rewrites rider, employee, contract and
    subscription under the run folder and returns the verdicts. Addresses on
    ``bills``, when given, cannot change."""
    t = tables_of(spark, tables_dir, "employee", "rider", "contract", "subscription", "journey")
    work = out_folder(spark, "email_renames", out_dir)
    verdicts, mapping = RN.rename_emails(requests, t["employee"], t["rider"], t["journey"], bills)
    verdicts = write_read(verdicts, f"{work}/verdicts")
    mapping = write_read(mapping, f"{work}/address_map")
    for name in ("rider", "employee", "contract", "subscription"):
        write_read(RN.apply_email_map(t[name], mapping), f"{work}/{name}")
    return verdicts


def staff_domain_move(spark: SparkSession, tables_dir: str, domain: str = "agents.example",
                      out_dir: str | None = None) -> DataFrame:
    """Move every staff member to the address <login>@``domain``, in login order, after the closed months were billed.

    An address that a journey or a bill still names stays as it is, so every
    bill keeps its rider. Writes the four rewritten tables and the bills.
    """
    work = out_folder(spark, "staff_domain_move", out_dir)
    bills = billing_backfill(spark, tables_dir, out_dir=f"{work}/billing")
    staff = tables_of(spark, tables_dir, "employee")["employee"].where(F.col("login").isNotNull())
    requests = consecutive_ids(staff.select("login"), ["login"], 1, "seq").withColumn(
        "new", F.concat("login", F.lit(f"@{domain}")))
    return apply_email_renames(spark, tables_dir, requests, f"{work}/renames", bills).orderBy("seq")


def merge_accounts(spark: SparkSession, t: dict[str, DataFrame], work: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Bring alike emails under one rider and judge the whole feed again; returns (report, new tables).

    The tables ``t`` stay as they are; the new ones are written below ``work``.
    """
    accounts = write_read(SP.accounts(t["rider"]), f"{work}/accounts")
    named = ("journey", "subscription", "employee", "contract")
    moved = write_read(SP.respelled([t[n] for n in named], accounts), f"{work}/address_map")
    new = {n: write_read(RN.apply_email_map(t[n], moved), f"{work}/{n}") for n in named}
    new["rider"] = write_read(SP.merged_riders(t["rider"], accounts), f"{work}/rider")
    # Only counted for the report, so no trip table is written for the old accounts.
    before = admitted_trips(admit_journeys(t["journey"], t["rider"], t["station"]))
    _, after = admit_feed(spark, {**t, **new}, f"{work}/after")
    return SP.merge_report(accounts, moved, before, after), {**t, **new}


def account_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair split accounts; one row per rider who took over other rider rows or emails."""
    t = tables_of(spark, tables_dir, "rider", "journey", "subscription", "employee", "contract", "station")
    report, _ = merge_accounts(spark, t, out_folder(spark, "account_merge", out_dir))
    return report.orderBy("id")


def erase_riders(t: dict[str, DataFrame], work: str, as_of: dt.date) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Erase the riders who did nothing for a year before ``as_of``; returns (report, new tables).

    Their trips and subscriptions stay under a pseudonym, one for each spelling
    of an email, so that admission judges the feed as before. What links emails
    to pseudonyms is only checkpointed, never written as a table.
    """
    since = as_of.replace(year=as_of.year - 1) + dt.timedelta(1)
    judged = cut_lineage(SP.judge_erasures(t, since))
    names = cut_lineage(SP.pseudonyms([t[n] for n in ("rider", "journey", "subscription")], judged))
    blank = judged.select("id", "email", *[
        F.when(F.col("kept_for").isNotNull(), F.col(c)).alias(c) for c in t["rider"].columns if c not in ("id", "email")])
    tables = {"rider": blank.select(*t["rider"].columns), "journey": t["journey"], "subscription": t["subscription"]}
    new = {n: write_read(RN.apply_email_map(df, names), f"{work}/{n}") for n, df in tables.items()}
    replaced = lambda c: F.when(F.col("kept_for").isNull(), F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint").alias(c)
    report = judged.select("id", "kept_for", replaced("journeys"), replaced("subscriptions"))
    return write_read(report, f"{work}/verdicts"), {**t, **new}


def rider_erasure(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Erase inactive riders from every table; one row per rider row with the reason why it was kept."""
    t = tables_of(spark, tables_dir, "rider", "journey", "subscription", "employee", "contract")
    return erase_riders(t, out_folder(spark, "rider_erasure", out_dir), as_of)[0].orderBy("id")


def subscription_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the subscription table from its sign-ups and status changes; one verdict per request."""
    t = tables_of(spark, tables_dir, "subscription", "rider", "offer")
    work = out_folder(spark, "subscription_replay", out_dir)
    verdicts, table, history = replay_subscriptions(t["subscription"], t["rider"], t["offer"])
    write_read(table, f"{work}/subscription")
    write_read(history, f"{work}/status_history")
    return write_read(verdicts, f"{work}/verdicts").orderBy("num", F.col("action").desc())


def offer_updates_report(spark: SparkSession, history: DataFrame) -> DataFrame:
    """The price change log as UTC wall-clock time, in time order."""
    return U.view_offer_updates(history, spark.conf.get("spark.sql.session.timeZone"))


def status_updates_report(spark: SparkSession, history: DataFrame) -> DataFrame:
    """The status change log as UTC wall-clock time, in time order."""
    return U.view_status_updates(history, spark.conf.get("spark.sql.session.timeZone"))
