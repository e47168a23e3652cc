"""Keyed updates and the change logs they feed.

A batch of update requests carries a unique ``seq`` and is applied in that
order. Each request is validated, an accepted request replaces the stored
value of its key, and a change log row is appended when the stored value
really changes (compared NULL-safely). Because a request only sees the
value left by the earlier requests of *its own key*, the batch is evaluated
with windows partitioned by key and ordered by ``seq``: the value before a
request is the value asked by the last accepted request before it, or the
stored value. Keys are spread across tasks; one key's requests are few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.money import double_to_money
from farebox.functions.text import byte_order

STATUSES = ("Registered", "Pending", "Incomplete")


def _value_before(accepted: Column, value: Column, stored: Column, key: str, seq: str = "seq") -> Column:
    """Value in force just before each request: the last accepted value of
    the key, else the stored one (a struct keeps accepted NULLs apart)."""
    w = Window.partitionBy(key).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(accepted, F.struct(value.alias("v"))), ignorenulls=True).over(w)
    return F.when(last.isNotNull(), last["v"]).otherwise(stored)


def _latest_accepted(judged: DataFrame, key: str, value: str) -> DataFrame:
    """(key, _last): the value of the last accepted request per key, in a
    struct so that an accepted NULL is told apart from no request."""
    return (
        judged.where("ok")
        .groupBy(key)
        .agg(F.max_by(F.struct(F.col(value).alias("v")), F.col("seq")).alias("_last"))
    )


def update_status(subscription: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply status requests (seq, num, status, modified_at).

    Reasons, first match: ``bad_status`` (not one of the three statuses),
    ``unknown_subscription``, ``unloggable`` (the status would change but
    the subscription's email or offer code is NULL, so the change could not
    be logged). Any transition is allowed.

    A subscription with a NULL email or code can never change, so for it a
    request is accepted exactly when it asks for the stored status; every
    other subscription accepts every valid request. That makes the outcome
    of each request independent of the others' outcomes.

    Returns (judged requests, new subscription table, status_history rows).
    """
    stored = subscription.select(
        "num", F.col("email").alias("_email"), F.col("code").alias("_code"), F.col("status").alias("_stored"),
        F.lit(True).alias("_known"),
    )
    r = requests.join(stored, "num", "left")
    bad = ~F.col("status").isin(*STATUSES)
    unknown = F.col("_known").isNull()
    frozen = F.col("_email").isNull() | F.col("_code").isNull()
    unloggable = frozen & ~F.col("status").eqNullSafe(F.col("_stored"))
    reason = (
        F.when(F.coalesce(bad, F.lit(False)), F.lit("bad_status"))
        .when(unknown, F.lit("unknown_subscription"))
        .when(unloggable, F.lit("unloggable"))
    )
    r = r.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    old = _value_before(F.col("ok"), F.col("status"), F.col("_stored"), "num")
    r = r.withColumn("old_status", F.when(~unknown, old))
    r = r.withColumn("new_status", F.when(F.col("ok"), F.col("status")).otherwise(F.col("old_status")))
    r = r.withColumn("logged", F.col("ok") & ~F.col("old_status").eqNullSafe(F.col("new_status")))

    history = r.where("logged").select(
        F.col("_email").alias("user_email"), F.col("_code").alias("sub_code"), "modified_at", "old_status", "new_status"
    )
    latest = _latest_accepted(r, "num", "status")
    new_table = subscription.join(latest, "num", "left").select(
        "num", "email", "code", "date_sub",
        F.when(F.col("_last").isNotNull(), F.col("_last.v")).otherwise(F.col("status")).alias("status"),
    )
    judged = r.select("seq", "num", "ok", "reason", "old_status", "new_status", "logged")
    return judged, new_table, history


def update_offer_price(offer: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply price requests (seq, code, price as a double, modified_at).

    Reasons, first match: ``unknown_offer``; ``bad_price`` (asked price
    ``<= 0``, checked before rounding). An accepted price is stored rounded
    to cents, half away from zero. Returns (judged requests, new offer
    table, offers_history rows).
    """
    stored = offer.select("code", F.col("price").alias("_stored"), F.lit(True).alias("_known"))
    r = requests.join(stored, "code", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_offer"))
        .when(F.coalesce(F.col("price") <= 0, F.lit(False)), F.lit("bad_price"))
    )
    r = r.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    r = r.withColumn("_cents", double_to_money(F.col("price")))
    old = _value_before(F.col("ok"), F.col("_cents"), F.col("_stored"), "code")
    r = r.withColumn("old_price", F.when(F.col("_known").isNotNull(), old))
    r = r.withColumn("new_price", F.when(F.col("ok"), F.col("_cents")).otherwise(F.col("old_price")))
    r = r.withColumn("logged", F.col("ok") & ~F.col("old_price").eqNullSafe(F.col("new_price")))

    history = r.where("logged").select(F.col("code").alias("offer_code"), "modified_at", "old_price", "new_price")
    latest = _latest_accepted(r, "code", "_cents")
    new_table = offer.join(latest, "code", "left").select(
        "code", "name",
        F.when(F.col("_last").isNotNull(), F.col("_last.v")).otherwise(F.col("price")).alias("price"),
        "nb_month", "zone_from", "zone_to",
    )
    judged = r.select("seq", "code", "ok", "reason", "old_price", "new_price", "logged")
    return judged, new_table, history


def update_service(service: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply discount requests (seq, name, discount); not logged.

    Reasons, first match: ``bad_discount`` (below 0 or above 100; NULL
    passes), ``unknown_service``. Returns (judged requests, new service table).
    """
    known = service.select("name", F.lit(True).alias("_known"))
    r = requests.join(known, "name", "left")
    reason = (
        F.when(F.coalesce((F.col("discount") < 0) | (F.col("discount") > 100), F.lit(False)), F.lit("bad_discount"))
        .when(F.col("_known").isNull(), F.lit("unknown_service"))
    )
    r = r.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    latest = _latest_accepted(r, "name", "discount")
    new_table = service.join(latest, "name", "left").select(
        "name", F.when(F.col("_last").isNotNull(), F.col("_last.v")).otherwise(F.col("discount")).alias("discount")
    )
    return r.select("seq", "name", "discount", "ok", "reason"), new_table


def close_contracts(contract: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Close open contracts: requests (seq, email, end_date), one per email.

    Reasons, first match: ``no_open_contract``, ``several_open`` (repeated
    rows count), ``ends_before_start`` (the same day passes). Otherwise the
    open row of that email gets the end date. Returns (judged requests, new
    contract table).
    """
    open_rows = (
        contract.where(F.col("end_contract").isNull() & F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("_open"), F.min("date_beginning").alias("_start"))
    )
    r = requests.join(open_rows, "email", "left")
    reason = (
        F.when(F.col("_open").isNull(), F.lit("no_open_contract"))
        .when(F.col("_open") > 1, F.lit("several_open"))
        .when(F.coalesce(F.col("end_date") < F.col("_start"), F.lit(False)), F.lit("ends_before_start"))
    )
    r = r.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    # Requests are one per email; should an email be asked twice, the first
    # accepted request closes the contract and later ones find none open.
    first = Window.partitionBy("email").orderBy("seq")
    r = r.withColumn("_nth", F.sum(F.col("ok").cast("int")).over(first.rowsBetween(Window.unboundedPreceding, 0)))
    r = r.withColumn("reason", F.when(F.col("ok") & (F.col("_nth") > 1), F.lit("no_open_contract")).otherwise(F.col("reason")))
    r = r.withColumn("ok", F.col("reason").isNull())
    closing = r.where("ok").select("email", F.col("end_date").alias("_close"))
    new_table = contract.join(closing, "email", "left").select(
        "login", "email", "date_beginning",
        F.when(F.col("end_contract").isNull() & F.col("_close").isNotNull(), F.col("_close"))
        .otherwise(F.col("end_contract")).alias("end_contract"),
        "service",
    )
    return r.select("seq", "email", "ok", "reason"), new_table


def utc_wall_clock(ts: Column, session_zone: str) -> Column:
    """A zoned timestamp shown as UTC wall-clock time without a zone."""
    return F.convert_timezone(F.lit(session_zone), F.lit("UTC"), ts.cast("timestamp_ntz"))


def view_offer_updates(offers_history: DataFrame, session_zone: str) -> DataFrame:
    """Price change log in time order, as UTC wall-clock time."""
    return offers_history.select(
        "offer_code", utc_wall_clock(F.col("modified_at"), session_zone).alias("modification_date"),
        "old_price", "new_price",
    ).orderBy("modification_date", byte_order("offer_code"))


def view_status_updates(status_history: DataFrame, session_zone: str) -> DataFrame:
    """Status change log in time order, as UTC wall-clock time."""
    return status_history.select(
        "user_email", "sub_code", utc_wall_clock(F.col("modified_at"), session_zone).alias("modification_date"),
        "old_status", "new_status",
    ).orderBy("modification_date")


def utc_instant(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> Column:
    """A zoned timestamp literal for a UTC wall-clock time."""
    text = dt.datetime(year, month, day, hour, minute, second).strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
