"""Monthly billing: amounts, bill runs, single-bill requests and payment.

The amount a rider owes for a month:

1. *Trips* are the rider's admitted trips that start in the month and whose
   two stations exist; a trip spans zone ids ``lo..hi`` (least and greatest of
   the stations' zones, NULL zones skipped).
2. *Subscription*: the rider's lowest-numbered subscription with status
   exactly ``Registered``, taken out in the month, on an existing offer; its
   offer covers zones ``from..to`` at price ``p`` (a NULL bound covers its
   whole side).
3. *Fare* of a trip: the prices of the zones in ``lo..hi`` that are not
   covered; an empty sum is 0.
4. *Gross* = fares + ``p``.
5. *Discount* ``d``: the department discount of the rider's own staff
   contract covering the first day of the billing run's month (earliest
   start, then department name).
6. *Net* = gross − round(gross × d / 100, 2) when d > 0, else gross. A net
   of exactly 0 gives no bill; a NULL net gives a bill with a NULL amount.

The plan never visits riders one by one. Trips are first counted per
(rider, month, lo, hi) – a partial aggregate, so a heavy rider shrinks to a
few rows per month before any shuffle – and each group is priced with the
zone prefix sums of :mod:`farebox.functions.fares`. Rider-months with neither
trips nor a subscription owe nothing and are never materialised, so no
rider × month product is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.fares import attach_prefix, zone_prefixes
from farebox.functions.ids import consecutive_ids
from farebox.functions.money import WIDE_MONEY, to_money

BILL_COLS = ("id", "email", "year", "month", "total_amount", "status")


Months = list[tuple[int, int]]


def in_months(df: DataFrame, months: Months | None, ts_col: str) -> DataFrame:
    """Keep rows whose ``ts_col`` falls in one of ``months``, adding year/month.

    ``months=None`` keeps every month.

    Written trip tables carry ``year`` / ``month`` partition columns, which
    are used directly so whole months of files are skipped; otherwise the
    months are read from ``ts_col`` behind a range filter that Parquet can
    push down.
    """
    if months is None:
        if "year" in df.columns and "month" in df.columns:
            return df
        return df.withColumn("year", F.year(ts_col)).withColumn("month", F.month(ts_col))
    keys = sorted({y * 100 + m for y, m in months})
    if "year" in df.columns and "month" in df.columns:
        ym = F.col("year") * 100 + F.col("month")
        return df.where(ym.isin(keys))
    first = min(months)
    last = max(months)
    lo = dt.date(first[0], first[1], 1)
    hi = dt.date(last[0] + (last[1] == 12), last[1] % 12 + 1, 1)
    ts = F.col(ts_col)
    kind = df.schema[ts_col].dataType.simpleString()
    # Bounds as zone-free literals of the column's own type.
    bounded = df.where((ts >= F.lit(lo.isoformat()).cast(kind)) & (ts < F.lit(hi.isoformat()).cast(kind)))
    dated = bounded.withColumn("year", F.year(ts_col)).withColumn("month", F.month(ts_col))
    return dated.where((F.col("year") * 100 + F.col("month")).isin(keys))


def month_range(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Calendar months from ``first`` to ``last`` inclusive."""
    y, m = first
    out = []
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def is_current_month(year: Column, month: Column, as_of: dt.date) -> Column:
    return (year == F.lit(as_of.year)) & (month == F.lit(as_of.month))


def next_bill_id(bills: DataFrame) -> int:
    """The id after the highest stored bill id (1 for an empty table)."""
    top = bills.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def _rider_emails(riders: DataFrame) -> DataFrame:
    return riders.select("email").where(F.col("email").isNotNull()).distinct()


def trip_zone_counts(trips: DataFrame, stations: DataFrame, months: Months | None) -> DataFrame:
    """(email, year, month, lo, hi, n): trips per rider, month and zone span.

    Only trips whose two stations exist count.
    """
    st = F.broadcast(stations.select("id", "zone"))
    s1 = st.select(F.col("id").alias("_s1"), F.col("zone").alias("_z1"))
    s2 = st.select(F.col("id").alias("_s2"), F.col("zone").alias("_z2"))
    dated = in_months(trips, months, "time_start").select("email", "station_start", "station_end", "year", "month")
    spans = (
        dated.join(s1, F.col("station_start") == F.col("_s1"))
        .join(s2, F.col("station_end") == F.col("_s2"))
        .select("email", "year", "month", F.least("_z1", "_z2").alias("lo"), F.greatest("_z1", "_z2").alias("hi"))
    )
    return spans.groupBy("email", "year", "month", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))


def month_subscriptions(subscriptions: DataFrame, offers: DataFrame, months: Months | None) -> DataFrame:
    """(email, year, month, zone_from, zone_to, price): the subscription billed.

    The lowest-numbered ``Registered`` subscription dated in the month whose
    offer exists.
    """
    registered = subscriptions.where((F.col("status") == "Registered") & F.col("email").isNotNull())
    subs = in_months(registered.select("num", "email", "code", "date_sub"), months, "date_sub")
    offer = offers.select("code", "zone_from", "zone_to", "price")
    picked = subs.join(F.broadcast(offer), "code").groupBy("email", "year", "month").agg(
        F.min_by(F.struct("zone_from", "zone_to", "price"), F.col("num")).alias("_o")
    )
    return picked.select(
        "email", "year", "month",
        F.col("_o.zone_from").alias("zone_from"), F.col("_o.zone_to").alias("zone_to"),
        F.col("_o.price").cast(WIDE_MONEY).alias("sub_price"),
    )


def staff_discounts(contracts: DataFrame, services: DataFrame, as_of: dt.date) -> DataFrame:
    """(email, discount): discount of the contract covering the run month's first day.

    Ends are inclusive, an open end never ends; with several contracts the
    earliest start, then the department name in byte order, wins.
    """
    day = F.lit(as_of.replace(day=1))
    covering = contracts.where(
        F.col("email").isNotNull()
        & (F.col("date_beginning") <= day)
        & (F.col("end_contract").isNull() | (F.col("end_contract") >= day))
    )
    svc = services.select(F.col("name").alias("service"), "discount")
    return (
        covering.join(F.broadcast(svc), "service")
        .groupBy("email")
        .agg(F.min(F.struct("date_beginning", "service", "discount")).alias("_c"))
        .select("email", F.col("_c.discount").alias("discount"))
    )


def priced_spans(
    trips: DataFrame,
    riders: DataFrame,
    stations: DataFrame,
    fare_zone: DataFrame,
    subscriptions: DataFrame,
    offers: DataFrame,
    months: Months | None,
) -> tuple[DataFrame, DataFrame]:
    """(spans, subscriptions) for the rider-months of ``months``.

    ``spans`` has one row per (email, year, month, lo, hi) with the number of
    trips ``n``, the fare of one such trip ``trip_fare`` and ``subtotal``;
    ``subscriptions`` has the billed subscription per rider-month.
    """
    counts = trip_zone_counts(trips, stations, months)
    subs = (
        month_subscriptions(subscriptions, offers, months)
        .join(_rider_emails(riders), "email", "left_semi")
        .withColumn("_sub", F.lit(True))
    )

    values = (
        stations.select(F.col("zone").alias("z"))
        .unionByName(offers.select(F.col("zone_from").alias("z")))
        .unionByName(offers.select(F.col("zone_to").alias("z")))
    )
    prefixes = zone_prefixes(fare_zone, values)

    # The prefix figures come last, so that they are not shuffled with the counts.
    priced = counts.join(subs, ["email", "year", "month"], "left")
    for key, prefix in (("lo", "lo"), ("hi", "hi"), ("zone_from", "f"), ("zone_to", "t")):
        priced = attach_prefix(priced, prefixes, key, prefix)

    lo, hi, f, t = F.col("lo"), F.col("hi"), F.col("zone_from"), F.col("zone_to")
    full = F.when(lo.isNull(), F.lit(0)).otherwise(F.col("hi_le_sum") - F.col("lo_lt_sum"))
    # Covered part [max(lo, from), min(hi, to)]; greatest/least skip a NULL
    # bound, which is exactly "a NULL bound covers its side".
    a = F.greatest(lo, f)
    b = F.least(hi, t)
    lt_a = F.when(f.isNotNull() & (f > lo), F.col("f_lt_sum")).otherwise(F.col("lo_lt_sum"))
    le_b = F.when(t.isNotNull() & (t < hi), F.col("t_le_sum")).otherwise(F.col("hi_le_sum"))
    covered = F.when(lo.isNull() | (a > b), F.lit(0)).otherwise(le_b - lt_a)
    fare = F.when(F.col("_sub").isNotNull(), full - covered).otherwise(full)
    spans = priced.select(
        "email", "year", "month", "lo", "hi", "n",
        fare.cast(WIDE_MONEY).alias("trip_fare"),
        (fare * F.col("n")).cast(WIDE_MONEY).alias("subtotal"),
    )
    return spans, subs


def rider_month_amounts(
    trips: DataFrame,
    riders: DataFrame,
    stations: DataFrame,
    fare_zone: DataFrame,
    subscriptions: DataFrame,
    offers: DataFrame,
    contracts: DataFrame,
    services: DataFrame,
    months: Months | None,
    as_of: dt.date,
) -> DataFrame:
    """(email, year, month, total_amount) for every rider-month owing a non-zero
    or NULL amount. ``trips`` is an admitted trip table."""
    spans, subs = priced_spans(trips, riders, stations, fare_zone, subscriptions, offers, months)
    fares = spans.groupBy("email", "year", "month").agg(F.sum("subtotal").cast(WIDE_MONEY).alias("fares"))
    owed = fares.join(subs, ["email", "year", "month"], "full")
    owed = owed.join(staff_discounts(contracts, services, as_of), "email", "left")
    gross = F.coalesce(F.col("fares"), F.lit(0).cast(WIDE_MONEY)) + F.when(
        F.col("_sub").isNotNull(), F.col("sub_price")
    ).otherwise(F.lit(0).cast(WIDE_MONEY))
    d = F.col("discount")
    net = F.when(d > 0, F.col("gross") - F.round(F.col("gross") * d / F.lit(100), 2)).otherwise(F.col("gross"))
    out = owed.withColumn("gross", gross.cast(WIDE_MONEY)).withColumn("net", net.cast(WIDE_MONEY))
    out = out.where(F.col("net").isNull() | (F.col("net") != 0))
    return out.select("email", F.col("year").cast("int"), F.col("month").cast("int"), to_money(F.col("net")).alias("total_amount"))


def rider_month_statement(
    trips: DataFrame,
    riders: DataFrame,
    stations: DataFrame,
    fare_zone: DataFrame,
    subscriptions: DataFrame,
    offers: DataFrame,
    contracts: DataFrame,
    services: DataFrame,
    months: Months | None,
    as_of: dt.date,
) -> DataFrame:
    """The lines behind each rider-month's bill.

    One ``trips`` line per zone span travelled (lo..hi, trips, fare of one
    trip, subtotal), one ``subscription`` line with the offer's price, and
    one ``discount`` line with the staff discount taken off (a negative
    amount). The lines of a rider-month add up to its bill amount.
    """
    spans, subs = priced_spans(trips, riders, stations, fare_zone, subscriptions, offers, months)
    gross = (
        spans.groupBy("email", "year", "month").agg(F.sum("subtotal").alias("fares"))
        .join(subs, ["email", "year", "month"], "full")
        .select("email", "year", "month",
                (F.coalesce("fares", F.lit(0)) + F.when(F.col("_sub").isNotNull(), F.col("sub_price"))
                 .otherwise(F.lit(0))).cast(WIDE_MONEY).alias("gross"))
    )
    discounts = gross.join(staff_discounts(contracts, services, as_of), "email").where(F.col("discount") > 0)
    empty_span = [F.lit(None).cast("long").alias("lo"), F.lit(None).cast("long").alias("hi")]
    trip_lines = spans.select(
        "email", "year", "month", F.lit("trips").alias("line"), "lo", "hi",
        F.col("n").alias("trips"), "trip_fare", F.col("subtotal").alias("amount"),
    )
    sub_lines = subs.select(
        "email", "year", "month", F.lit("subscription").alias("line"), *empty_span,
        F.lit(None).cast("long").alias("trips"), F.lit(None).cast(WIDE_MONEY).alias("trip_fare"),
        F.col("sub_price").alias("amount"),
    )
    discount_lines = discounts.select(
        "email", "year", "month", F.lit("discount").alias("line"), *empty_span,
        F.lit(None).cast("long").alias("trips"), F.lit(None).cast(WIDE_MONEY).alias("trip_fare"),
        (-F.round(F.col("gross") * F.col("discount") / F.lit(100), 2)).cast(WIDE_MONEY).alias("amount"),
    )
    lines = trip_lines.unionByName(sub_lines).unionByName(discount_lines)
    return lines.select(
        "email", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "line", "lo", "hi", "trips", "trip_fare", F.col("amount").cast(WIDE_MONEY).alias("amount"),
    )


def bill_run(
    amounts: DataFrame,
    existing_bills: DataFrame,
    months: Months,
    as_of: dt.date,
) -> DataFrame:
    """New bills for every rider and period that owes something.

    The month of ``as_of`` is refused. A NULL email gets no bill, nor does an
    email already billed for the month (repeated emails are billed once,
    because amounts are per email). New ids continue after the highest stored
    id, consecutively by month and then email byte order.
    """
    open_months = [(y, m) for y, m in months if (y, m) != (as_of.year, as_of.month)]
    if not open_months:
        return existing_bills.select(*BILL_COLS).where(F.lit(False))
    billed = existing_bills.select("email", "year", "month").where(F.col("email").isNotNull()).distinct()
    keys = [y * 100 + m for y, m in open_months]
    todo = amounts.where((F.col("year") * 100 + F.col("month")).isin(keys)).join(
        billed, ["email", "year", "month"], "left_anti"
    )
    new = consecutive_ids(todo, ["year", "month", "email"], next_bill_id(existing_bills))
    return new.select("id", "email", "year", "month", "total_amount", F.lit(None).cast("string").alias("status"))


def run_verdicts(
    riders: DataFrame,
    existing_bills: DataFrame,
    new_bills: DataFrame,
    year: int,
    month: int,
    as_of: dt.date,
) -> DataFrame:
    """One verdict per rider row for a one-month run.

    The first rider row of an email (by id) carries the outcome; a later row
    of the same email finds the bill already made.
    """
    # NULL emails never share a bill; the extra key keeps them out of one group.
    first_row = Window.partitionBy("email", F.when(F.col("email").isNull(), F.col("id"))).orderBy("id")
    rows = riders.select("id", "email").withColumn("_nth", F.row_number().over(first_row))
    stored = (
        existing_bills.where((F.col("year") == year) & (F.col("month") == month))
        .select("email").distinct().withColumn("_stored", F.lit(True))
    )
    made = new_bills.where((F.col("year") == year) & (F.col("month") == month)).select(
        "email", F.col("id").alias("bill_id"), "total_amount"
    )
    v = rows.join(stored, "email", "left").join(made, "email", "left")
    current = year == as_of.year and month == as_of.month
    reason = (
        F.when(F.lit(current), F.lit("current_month"))
        .when(F.col("email").isNull(), F.lit("null_email"))
        .when(F.col("_stored").isNotNull() | (F.col("_nth") > 1), F.lit("existing_bill"))
        .when(F.col("bill_id").isNull(), F.lit("nothing_owed"))
    )
    return v.select(
        F.col("id").alias("rider_id"), "email", F.lit(year).alias("year"), F.lit(month).alias("month"),
        reason.isNull().alias("billed"), reason.alias("reason"),
        F.when(reason.isNull(), F.col("bill_id")).alias("bill_id"),
        F.when(reason.isNull(), F.col("total_amount")).alias("total_amount"),
    )


def bill_requests(
    requests: DataFrame,
    amounts: DataFrame,
    riders: DataFrame,
    existing_bills: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Judge single-bill requests (seq, email, year, month) in ``seq`` order.

    Reasons, first match: ``unknown_rider``, ``current_month``,
    ``existing_bill`` (stored, or written by an earlier request of the batch).
    Otherwise a non-zero amount is billed under the next id; a zero amount
    is accepted and writes nothing. Returns the requests with ``ok``,
    ``reason``, ``bill_id`` and ``total_amount``.
    """
    known = _rider_emails(riders).withColumn("_rider", F.lit(True))
    stored = existing_bills.select("email", "year", "month").distinct().withColumn("_stored", F.lit(True))
    first = Window.partitionBy("email", "year", "month").orderBy("seq")
    r = (
        requests.join(known, "email", "left")
        .join(stored, ["email", "year", "month"], "left")
        .withColumn("_nth", F.row_number().over(first))
    )
    reason = (
        F.when(F.col("_rider").isNull(), F.lit("unknown_rider"))
        .when(F.coalesce(is_current_month(F.col("year"), F.col("month"), as_of), F.lit(False)), F.lit("current_month"))
        .when(F.col("_stored").isNotNull(), F.lit("existing_bill"))
    )
    r = r.withColumn("reason", reason)
    # Among the requests that pass, only the first of a rider-month can bill;
    # a later one finds the bill, unless the first one owed nothing.
    r = r.join(amounts.withColumn("_owes", F.lit(True)), ["email", "year", "month"], "left")
    passing = F.col("reason").isNull()
    w_pass = Window.partitionBy("email", "year", "month").orderBy("seq")
    r = r.withColumn("_pass_rank", F.sum(passing.cast("int")).over(w_pass.rowsBetween(Window.unboundedPreceding, 0)))
    billed_earlier = passing & F.col("_owes").isNotNull() & (F.col("_pass_rank") > 1)
    r = r.withColumn("reason", F.when(billed_earlier, F.lit("existing_bill")).otherwise(F.col("reason")))
    writes = F.col("reason").isNull() & F.col("_owes").isNotNull()
    r = r.withColumn("_writes", writes)
    writing = consecutive_ids(r.where("_writes").select("seq"), ["seq"], next_bill_id(existing_bills), "bill_id")
    out = r.join(writing.select("seq", "bill_id"), "seq", "left")
    return out.select(
        "seq", "email", "year", "month",
        F.col("reason").isNull().alias("ok"), "reason", "bill_id",
        F.when(F.col("bill_id").isNotNull(), F.col("total_amount")).alias("total_amount"),
    )


def pay_requests(
    requests: DataFrame,
    amounts: DataFrame,
    riders: DataFrame,
    bills: DataFrame,
    as_of: dt.date,
) -> tuple[DataFrame, DataFrame]:
    """Settle payment requests (seq, email, year, month) in ``seq`` order.

    A request of an unknown rider fails (``unknown_rider``). A missing bill
    is first created by the billing rule (a zero amount creates nothing; the
    current month is never billed) under the next id. Then: no bill gives
    ``nothing_to_pay`` (ok); a stored amount of exactly 0 fails
    (``zero_amount``); a paid bill gives ``already_paid`` (ok); otherwise the
    bill becomes ``paid``. Returns (verdicts, new bill table).
    """
    known = _rider_emails(riders).withColumn("_rider", F.lit(True))
    # Bills of months that no request names stay as they are, and take part in no join by rider.
    months = F.broadcast(requests.select("year", "month").distinct())
    named = bills.join(months, ["year", "month"], "left_semi")
    stored = named.select(
        "email", "year", "month", F.col("id").alias("_bid"), F.col("total_amount").alias("_bamount"),
        F.col("status").alias("_bstatus"),
    )
    r = requests.join(known, "email", "left").join(stored, ["email", "year", "month"], "left")
    r = r.withColumn("_valid", F.col("_rider").isNotNull())
    owed = amounts.withColumnRenamed("total_amount", "_owed").withColumn("_owes", F.lit(True))
    r = r.join(owed, ["email", "year", "month"], "left")
    # Requests of an unknown (or NULL) email fail alone; the extra key keeps
    # NULL emails out of one group.
    w = Window.partitionBy("email", "year", "month", F.when(F.col("email").isNull(), F.col("seq"))).orderBy("seq")
    r = r.withColumn("_rank", F.sum(F.col("_valid").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    current = F.coalesce(is_current_month(F.col("year"), F.col("month"), as_of), F.lit(False))
    creates = F.col("_valid") & (F.col("_rank") == 1) & F.col("_bid").isNull() & F.col("_owes").isNotNull() & ~current
    r = r.withColumn("_creates", creates)
    created = consecutive_ids(
        r.where("_creates").select("seq", "email", "year", "month", "_owed"), ["seq"], next_bill_id(bills), "_new_id"
    )
    made = created.select("email", "year", "month", "_new_id", "_owed")
    r = r.drop("_owed").join(made, ["email", "year", "month"], "left")
    bill_id = F.coalesce(F.col("_bid"), F.col("_new_id"))
    amount = F.when(F.col("_bid").isNotNull(), F.col("_bamount")).otherwise(F.col("_owed"))
    status_before = F.when(F.col("_bid").isNotNull(), F.col("_bstatus"))
    first = F.col("_rank") == 1
    # The first valid request of a rider-month meets the bill as stored (or
    # just created); every later one meets it after the first has paid it.
    zero = amount == F.lit(0)
    paid_before = F.coalesce(status_before == F.lit("paid"), F.lit(False))
    reason = (
        F.when(~F.col("_valid"), F.lit("unknown_rider"))
        .when(bill_id.isNull(), F.lit("nothing_to_pay"))
        .when(F.coalesce(zero, F.lit(False)), F.lit("zero_amount"))
        .when(first & ~paid_before, F.lit(None))
        .otherwise(F.lit("already_paid"))
    )
    ok = F.col("_valid") & ~F.coalesce(zero, F.lit(False))
    status_after = F.when(bill_id.isNull() | ~F.col("_valid"), F.lit(None)).when(
        F.coalesce(zero, F.lit(False)), status_before
    ).otherwise(F.lit("paid"))
    verdicts = r.select(
        "seq", ok.alias("ok"), reason.alias("reason"),
        F.when(F.col("_valid"), bill_id).alias("bill_id"),
        F.when(F.col("_valid") & bill_id.isNotNull(), amount).alias("total_amount"),
        F.when(F.col("_valid"), status_after).alias("status"),
        "email", "year", "month",
    )
    # New bill table: stored bills, then created ones; paid where any valid
    # request reached a bill with a non-zero amount.
    settle = (
        verdicts.where(F.col("status") == "paid")
        .select("email", "year", "month").distinct().withColumn("_settled", F.lit(True))
    )
    new_rows = created.select(
        F.col("_new_id").alias("id"), "email", "year", "month", F.col("_owed").alias("total_amount"),
        F.lit(None).cast("string").alias("status"),
    )
    all_bills = named.select(*BILL_COLS).unionByName(new_rows)
    updated = all_bills.join(settle, ["email", "year", "month"], "left").select(
        "id", "email", "year", "month", "total_amount",
        F.when(F.col("_settled").isNotNull(), F.lit("paid")).otherwise(F.col("status")).alias("status"),
    ).unionByName(bills.join(months, ["year", "month"], "left_anti").select(*BILL_COLS))
    return verdicts.drop("email", "year", "month"), updated


# Reference SQL (DuckDB dialect) for rider_month_amounts over one month. It
# prices every trip with a correlated sum over the zones, the plain reading of
# the billing rule, and is used to test the set-based plan above. Expects the
# views trip, rider, station, fare_zone, subscription, offer, contract,
# service; format with year, month and first_day (first day of the run month).
RIDER_AMOUNTS_SQL = """
WITH riders AS (SELECT DISTINCT email FROM rider WHERE email IS NOT NULL),
sub AS (
  SELECT email, zone_from, zone_to, price FROM (
    SELECT s.email, o.zone_from, o.zone_to, o.price,
           row_number() OVER (PARTITION BY s.email ORDER BY s.num) AS rn
    FROM subscription s JOIN offer o ON s.code = o.code
    WHERE s.status = 'Registered' AND s.email IS NOT NULL
      AND year(s.date_sub) = {year} AND month(s.date_sub) = {month}
  ) WHERE rn = 1
),
trips AS (
  SELECT t.email,
         CASE WHEN s1.zone IS NULL THEN s2.zone WHEN s2.zone IS NULL THEN s1.zone
              ELSE least(s1.zone, s2.zone) END AS lo,
         CASE WHEN s1.zone IS NULL THEN s2.zone WHEN s2.zone IS NULL THEN s1.zone
              ELSE greatest(s1.zone, s2.zone) END AS hi
  FROM trip t JOIN station s1 ON t.station_start = s1.id JOIN station s2 ON t.station_end = s2.id
  WHERE year(t.time_start) = {year} AND month(t.time_start) = {month}
),
fares AS (
  SELECT tr.email,
         sum(coalesce((SELECT sum(z.price) FROM fare_zone z
                       WHERE z.id BETWEEN tr.lo AND tr.hi
                         AND (sb.email IS NULL OR z.id < sb.zone_from OR z.id > sb.zone_to)), 0)) AS fares
  FROM trips tr LEFT JOIN sub sb ON tr.email = sb.email
  GROUP BY tr.email
),
disc AS (
  SELECT email, discount FROM (
    SELECT c.email, s.discount,
           row_number() OVER (PARTITION BY c.email ORDER BY c.date_beginning, c.service) AS rn
    FROM contract c JOIN service s ON c.service = s.name
    WHERE c.email IS NOT NULL AND c.date_beginning <= DATE '{first_day}'
      AND (c.end_contract IS NULL OR c.end_contract >= DATE '{first_day}')
  ) WHERE rn = 1
),
gross AS (
  SELECT r.email,
         coalesce(f.fares, 0) + CASE WHEN sb.email IS NOT NULL THEN sb.price ELSE 0 END AS gross
  FROM riders r LEFT JOIN fares f ON r.email = f.email LEFT JOIN sub sb ON r.email = sb.email
),
net AS (
  SELECT g.email,
         CASE WHEN d.discount > 0 THEN g.gross - round(g.gross * d.discount * 0.01, 2) ELSE g.gross END AS net
  FROM gross g LEFT JOIN disc d ON g.email = d.email
)
SELECT email, CAST({year} AS INTEGER) AS year, CAST({month} AS INTEGER) AS month,
       CAST(net AS DECIMAL(10,2)) AS total_amount
FROM net WHERE net IS NULL OR net <> 0
"""
