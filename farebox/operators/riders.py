"""Rider, offer and subscription reports.

Riders are matched by email, exactly; a repeated rider email repeats the
rows it joins. Names are shown as stored; full names are
``firstname + ' ' + lastname`` with a NULL part read as empty text.
The rider and subscription tables grow with the data and are joined by
shuffling on email; offers and stations are fixed-size and broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.ids import consecutive_ids
from farebox.functions.text import byte_order, french, full_name


def _people(rider: DataFrame) -> DataFrame:
    return rider.select("email", "firstname", "lastname").where(F.col("email").isNotNull())


def renewals_due(subscription: DataFrame, offer: DataFrame, as_of: dt.date) -> DataFrame:
    """(num, email, code, ended_on): riders whose last registered subscription ended by ``as_of`` ask for it again.

    A subscription ends its offer's number of calendar months after its date.
    Requests get new numbers after the highest of the table, in order of email.
    """
    lasting = F.broadcast(offer.where("nb_month is not null").select("code", "nb_month"))
    registered = subscription.where("status = 'Registered' and email is not null and date_sub is not null").join(lasting, "code")
    last = registered.groupBy("email").agg(F.max(F.struct(
        F.add_months("date_sub", F.col("nb_month")).alias("ended_on"), "num", "code")).alias("last"))
    due = last.where(F.col("last.ended_on") <= F.lit(as_of)).select("email", "last.code", "last.ended_on")
    top = subscription.agg(F.max("num")).first()[0]
    return consecutive_ids(due, ["email"], int(top or 0) + 1, "num")


def view_user_small_name(rider: DataFrame, max_chars: int = 4) -> DataFrame:
    """Riders whose last name has at most ``max_chars`` characters."""
    return (
        rider.where(F.char_length("lastname") <= max_chars)
        .select("firstname", "lastname")
        .orderBy(french("lastname"), french("firstname"))
    )


def view_user_subscription(subscription: DataFrame, rider: DataFrame, offer: DataFrame) -> DataFrame:
    """Distinct (full name, offer name) pairs over subscriptions of any status."""
    offers = F.broadcast(offer.select("code", F.col("name").alias("offer")))
    return (
        subscription.select("email", "code")
        .join(_people(rider), "email")
        .join(offers, "code")
        .select(full_name("firstname", "lastname").alias("user"), "offer")
        .distinct()
        .orderBy(french("user"), french("offer"))
    )


def view_unloved_offers(offer: DataFrame, subscription: DataFrame) -> DataFrame:
    """Offers whose code no subscription uses."""
    used = subscription.select("code").where(F.col("code").isNotNull()).distinct()
    return offer.join(used, "code", "left_anti").select("name").orderBy(french("name"))


def view_pending_subscriptions(subscription: DataFrame, rider: DataFrame) -> DataFrame:
    """Holders of ``Pending`` subscriptions, oldest subscription first."""
    return (
        subscription.where(F.col("status") == "Pending")
        .select("email", "date_sub")
        .join(_people(rider), "email")
        .orderBy(F.col("date_sub").asc_nulls_last())
        .select("lastname", "firstname")
    )


def view_old_subscription(subscription: DataFrame, rider: DataFrame, offer: DataFrame,
                          as_of: dt.date, years: int = 1) -> DataFrame:
    """Unfinished subscriptions taken out ``years`` calendar years or more before ``as_of``."""
    limit = F.add_months(F.lit(as_of), -12 * years)
    offers = F.broadcast(offer.select("code", F.col("name").alias("subscription")))
    return (
        subscription.where(F.col("status").isin("Incomplete", "Pending") & (F.col("date_sub") <= limit))
        .select("email", "code", "status")
        .join(_people(rider), "email")
        .join(offers, "code")
        .select("lastname", "firstname", "subscription", "status")
        .orderBy(french(full_name("firstname", "lastname")), french("subscription"))
    )


def list_station_near_user(rider: DataFrame, station: DataFrame, email: str | None = None) -> DataFrame:
    """For every rider email (or one ``email``), the lower-cased names of the
    stations in a town of that email's rider rows."""
    towns = rider.select("email", "town").where(F.col("email").isNotNull() & F.col("town").isNotNull())
    if email is not None:
        towns = towns.where(F.col("email") == email)
    names = F.broadcast(station.select("town", F.lower("name").alias("station")).distinct())
    # Riders are put in order before their stations multiply the rows, which then stay where they are.
    tasks = int(rider.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        towns.repartitionByRange(tasks, byte_order("email"))
        .join(names, "town")
        .select("email", "station")
        .distinct()
        .orderBy(byte_order("email"), french("station"))
    )


def list_subscribers(offer: DataFrame, subscription: DataFrame, rider: DataFrame,
                     offer_code: str | None = None, max_chars: int = 64) -> DataFrame:
    """For every offer (or one ``offer_code``), the distinct full names of its
    subscribers, cut to ``max_chars`` characters."""
    codes = offer.select("code")
    if offer_code is not None:
        codes = codes.where(F.col("code") == offer_code)
    return (
        subscription.select("email", "code")
        .join(F.broadcast(codes), "code", "left_semi")
        .join(_people(rider), "email")
        .select("code", F.substring(full_name("firstname", "lastname"), 1, max_chars).alias("subscriber"))
        .distinct()
        .orderBy(byte_order("code"), french("subscriber"))
    )


def list_subscription(subscription: DataFrame, email: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Codes of ``Registered`` subscriptions taken out on a day, per rider and day."""
    subs = subscription.where((F.col("status") == "Registered") & F.col("email").isNotNull())
    if email is not None:
        subs = subs.where(F.col("email") == email)
    if day is not None:
        subs = subs.where(F.col("date_sub") == F.lit(day))
    return subs.select("email", "date_sub", "code").orderBy(byte_order("email"), "date_sub", byte_order("code"))


VIEW_USER_SMALL_NAME_SQL = """
SELECT firstname, lastname FROM rider WHERE length(lastname) <= 4
"""

VIEW_USER_SUBSCRIPTION_SQL = """
SELECT DISTINCT coalesce(r.firstname, '') || ' ' || coalesce(r.lastname, '') AS "user", o.name AS offer
FROM subscription s JOIN rider r ON s.email = r.email JOIN offer o ON s.code = o.code
"""

VIEW_UNLOVED_OFFERS_SQL = """
SELECT o.name FROM offer o WHERE NOT EXISTS (SELECT 1 FROM subscription s WHERE s.code = o.code)
"""

VIEW_PENDING_SUBSCRIPTIONS_SQL = """
SELECT r.lastname, r.firstname FROM subscription s JOIN rider r ON s.email = r.email WHERE s.status = 'Pending'
"""

VIEW_OLD_SUBSCRIPTION_SQL = """
SELECT r.lastname, r.firstname, o.name AS subscription, s.status
FROM subscription s JOIN rider r ON s.email = r.email JOIN offer o ON s.code = o.code
WHERE s.status IN ('Incomplete', 'Pending') AND s.date_sub <= DATE '2024-01-15'
"""

LIST_STATION_NEAR_USER_SQL = """
SELECT DISTINCT r.email, lower(s.name) AS station
FROM rider r JOIN station s ON s.town = r.town
WHERE r.email IS NOT NULL
"""

LIST_SUBSCRIBERS_SQL = """
SELECT DISTINCT s.code, substr(coalesce(r.firstname, '') || ' ' || coalesce(r.lastname, ''), 1, 64) AS subscriber
FROM subscription s JOIN rider r ON s.email = r.email
WHERE s.code IN (SELECT code FROM offer)
"""

LIST_SUBSCRIPTION_SQL = """
SELECT email, date_sub, code FROM subscription WHERE status = 'Registered' AND email IS NOT NULL
"""
