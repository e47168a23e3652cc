"""Report jobs over the network, rider and staff tables.

Each job reads only the tables it needs, with their declared schemas, and
returns the report; none writes an output table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import loads, orphans, travel
from farebox.operators import network as N
from farebox.operators import riders as R
from farebox.operators import staff as E
from farebox.operators import subscribers
from farebox.plans.common import AS_OF, tables_of

LIST_DAY = dt.date(2024, 6, 30)


def view_transport_50_300_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of transport types carrying 50 to 300 passengers."""
    return N.view_transport_50_300_users(tables_of(spark, tables_dir, "transport_type")["transport_type"])


def views_stations_from_paris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of stations whose town is exactly ``Paris``."""
    return N.views_stations_from_paris(tables_of(spark, tables_dir, "station")["station"])


def view_stations_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station names with their fare zone id, for stations whose zone exists."""
    t = tables_of(spark, tables_dir, "station", "fare_zone")
    return N.view_stations_zones(t["station"], t["fare_zone"])


def view_nb_station_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations per transport type name, largest first."""
    t = tables_of(spark, tables_dir, "station", "transport_type")
    return N.view_nb_station_type(t["station"], t["transport_type"])


def view_line_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time of each line."""
    t = tables_of(spark, tables_dir, "transit_line", "transport_type", "line_stop")
    return N.view_line_duration(t["transit_line"], t["transport_type"], t["line_stop"])


def view_station_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity serving each station whose name starts with A or a."""
    t = tables_of(spark, tables_dir, "station", "transport_type")
    return N.view_station_capacity(t["station"], t["transport_type"])


def list_station_in_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations along every line, in stop order."""
    t = tables_of(spark, tables_dir, "transit_line", "line_stop", "station")
    return N.list_station_in_line(t["transit_line"], t["line_stop"], t["station"])


def list_types_in_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transport types serving each fare zone."""
    t = tables_of(spark, tables_dir, "fare_zone", "station", "transport_type")
    return N.list_types_in_zone(t["fare_zone"], t["station"], t["transport_type"])


def fare_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare of every ordered pair of stations."""
    t = tables_of(spark, tables_dir, "station", "fare_zone")
    return N.fare_matrix(t["station"], t["fare_zone"])


def view_user_small_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders whose last name has at most four characters."""
    return R.view_user_small_name(tables_of(spark, tables_dir, "rider")["rider"])


def view_user_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (rider full name, offer name) pairs."""
    t = tables_of(spark, tables_dir, "subscription", "rider", "offer")
    return R.view_user_subscription(t["subscription"], t["rider"], t["offer"])


def view_unloved_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers nobody subscribed to."""
    t = tables_of(spark, tables_dir, "offer", "subscription")
    return R.view_unloved_offers(t["offer"], t["subscription"])


def view_pending_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders of pending subscriptions, oldest first."""
    t = tables_of(spark, tables_dir, "subscription", "rider")
    return R.view_pending_subscriptions(t["subscription"], t["rider"])


def view_old_subscription(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Unfinished subscriptions a year old or more."""
    t = tables_of(spark, tables_dir, "subscription", "rider", "offer")
    return R.view_old_subscription(t["subscription"], t["rider"], t["offer"], as_of)


def list_station_near_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations in each rider's town."""
    t = tables_of(spark, tables_dir, "rider", "station")
    return R.list_station_near_user(t["rider"], t["station"])


def list_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subscriber names per offer."""
    t = tables_of(spark, tables_dir, "offer", "subscription", "rider")
    return R.list_subscribers(t["offer"], t["subscription"], t["rider"])


def list_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered subscription codes per rider and day."""
    return R.list_subscription(tables_of(spark, tables_dir, "subscription")["subscription"])


def view_employees(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Staff with a current contract."""
    t = tables_of(spark, tables_dir, "rider", "employee", "contract", "service")
    return E.view_employees(t["rider"], t["employee"], t["contract"], t["service"], as_of)


def view_nb_employees_per_service(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct staff logins per department under a current contract."""
    t = tables_of(spark, tables_dir, "service", "contract")
    return E.view_nb_employees_per_service(t["service"], t["contract"], as_of)


def list_login_employee(spark: SparkSession, tables_dir: str, day: dt.date = LIST_DAY) -> DataFrame:
    """Logins under contract on a day."""
    return E.list_login_employee(tables_of(spark, tables_dir, "contract")["contract"], day)


def list_not_employee(spark: SparkSession, tables_dir: str, day: dt.date = LIST_DAY) -> DataFrame:
    """Riders not under contract on a day, with whether they ever worked."""
    t = tables_of(spark, tables_dir, "rider", "employee", "contract")
    return E.list_not_employee(t["rider"], t["employee"], t["contract"], day)


def list_subscription_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline of subscriptions and contracts per rider."""
    t = tables_of(spark, tables_dir, "rider", "subscription", "offer", "contract")
    return E.list_subscription_history(t["rider"], t["subscription"], t["offer"], t["contract"])


def travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest ride time between every two connected stations, over the stops that pass the bulk load's checks."""
    t = tables_of(spark, tables_dir, "line_stop", "transit_line", "station", "transport_type")
    stops = loads.add_station_to_line(t["line_stop"], t["transit_line"], t["station"]).where("ok and pos is not null")
    return travel.travel_times(stops.select("line", "station", "pos"), t["transit_line"], t["transport_type"], t["station"])


def orphan_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails in trips, subscriptions and staff records that no rider has, with the rider who may be meant."""
    t = tables_of(spark, tables_dir, "journey", "subscription", "employee", "rider")
    return orphans.orphan_emails(t["journey"], t["subscription"], t["employee"], t["rider"])


def subscriber_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the riders who first subscribed in a month, how many are subscribed in each month after."""
    t = tables_of(spark, tables_dir, "subscription", "offer")
    return subscribers.subscriber_retention(t["subscription"], t["offer"]).orderBy("cohort", "month")
