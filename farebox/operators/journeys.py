"""Journey admission and trip pricing.

Admission takes the tap-in feed in arrival order (``seq``) and decides, for
every distinct ``seq``, whether the trip enters the trip table. The first
failing check gives the reason:

1. ``unknown_rider``   – email NULL or equal to no rider email (exactly);
2. ``too_long``        – ``time_end - time_start`` over 24 hours;
3. ``not_after``       – ``time_end <= time_start``;
4. ``duplicate``       – an admitted trip of the rider with the same times and stations;
5. ``overlap``         – an admitted trip of the rider overlaps this one;
6. ``unknown_station`` – a non-NULL station that does not exist.

A comparison with NULL rejects nothing, and rejected requests block nothing.
Checks 4 and 5 depend on what was admitted before, so the result depends on
the order. The plan keeps that order dependence local:

* The feed is shuffled once: requests and rider rows are put in order of email
  and time together, so that a rider row comes right before the trips it
  makes known, and repeated requests lie next to each other.
* Requests that fail 1–3 take no part in the ordered decision. Those with a
  NULL time or an unknown station do, at the moment that they name, but
  never block another trip.
* In this order the requests are cut into **slots** of some thousand trips,
  wherever the cut falls, so a rider holding a third of the feed is spread over
  many slots. Every slot is decided by itself in ``seq`` order. A trip that
  nothing overlaps is admitted outright.
* Trips near the ends of a slot may clash with trips of its neighbours. Every
  slot is told the admitted trips of other slots that reach into it, and
  slots for which these changed are decided again, until none changes. Each
  repetition settles at least the lowest ``seq`` that was wrong, so the
  result is that of one ordered replay.

``admitted_before`` lets a run resume from the trip table of an earlier run:
those trips count as admitted ahead of every new request.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.fares import attach_prefix, plain_fare, station_zone_pairs, zone_prefixes
from farebox.session import cut_lineage, store

TRIP_COLS = ("seq", "email", "time_start", "time_end", "station_start", "station_end")
DAY_US = 86_400_000_000
# When a request takes place. One with a NULL time takes a microsecond at the other.
START = "coalesce(time_start, time_end - INTERVAL '0.000001' SECOND)"
END = "coalesce(time_end, time_start + INTERVAL '0.000001' SECOND)"


def micros(c: str | Column) -> Column:
    """Wall-clock timestamp as microseconds since 1970-01-01, no time zone involved."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), col)


def _with_micros(trips: DataFrame) -> DataFrame:
    """Add ``s_us`` and ``e_us``, start and end in microseconds. They follow from the times, so stored rows do without."""
    return trips.withColumn("s_us", micros(F.expr(START))).withColumn("e_us", micros(F.expr(END)))


def distinct_requests(journey: DataFrame) -> DataFrame:
    """One request per ``seq``: replayed rows are identical copies and are dropped."""
    return journey.select(*TRIP_COLS).dropDuplicates(["seq"])


def _known_emails(riders: DataFrame) -> DataFrame:
    return riders.select("email").where(F.col("email").isNotNull()).distinct().withColumn("_rider", F.lit(True))


def _known_station_ids(stations: DataFrame) -> DataFrame:
    # The station table is a fixed-size dimension; broadcasting it avoids
    # shuffling the feed for the two station lookups.
    return F.broadcast(stations.select(F.col("id").alias("_sid")).distinct())


def _flag_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    ids = _known_station_ids(stations)
    s1 = ids.select(F.col("_sid").alias("_s1"))
    s2 = ids.select(F.col("_sid").alias("_s2"))
    out = (
        df.join(s1, df["station_start"] == s1["_s1"], "left")
        .join(s2, df["station_end"] == s2["_s2"], "left")
        .withColumn(
            "_stations_ok",
            (F.col("station_start").isNull() | F.col("_s1").isNotNull())
            & (F.col("station_end").isNull() | F.col("_s2").isNotNull()),
        )
    )
    return out.drop("_s1", "_s2")


def _flag_known_riders(requests: DataFrame, riders: DataFrame) -> DataFrame:
    """Add ``_rider`` (true or NULL): whether the email is a rider's email.

    Adaptive execution splits the requests of a very busy rider; repeating all
    riders for several join keys would shuffle more rows than the feed has.
    """
    return requests.join(_known_emails(riders), "email", "left")


def _fields(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)


def _numbered(emails: pa.Array) -> np.ndarray:
    """A number for each email, -1 for NULL."""
    return emails.dictionary_encode().indices.fill_null(-1).to_numpy()


def _recognise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rider rows and repeated requests from sorted rows; ``_rider`` tells whether the email is a rider's.

    It is NULL for the first email of a task without a rider row there, as
    that may be the last row of the task before. Requests of strangers get
    their reason in ``_early``, and are no candidates.
    """
    last_email, last_seq, known = None, None, -1
    for batch in batches:
        if not batch.num_rows:
            continue
        email = _numbered(batch["email"])
        rider = batch["_rider"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(email, prepend=email[0] - 1))
        found = np.logical_or.reduceat(rider, starts).astype(np.int8)
        if last_seq is None or batch["email"][0].as_py() == last_email:
            found[0] = max(found[0], known) if found[0] else known
        flags = np.repeat(found, np.diff(starts, append=len(email)))
        seq = batch["seq"].fill_null(-1).to_numpy()
        fresh = np.diff(email, prepend=email[0]) != 0
        fresh[0] = last_seq is None or batch["email"][0].as_py() != last_email
        fresh |= np.diff(seq, prepend=seq[0] - 1 if last_seq is None else last_seq) != 0
        last_email, last_seq, known = batch["email"][-1].as_py(), seq[-1], found[-1]
        stranger = (flags == 0) | (email < 0)
        refused = pa.array(stranger & ~batch["pre"].fill_null(False).to_numpy(zero_copy_only=False))
        changed = {
            "_rider": pa.array(flags == 1, mask=flags < 0),
            "_early": pc.if_else(pa.array(stranger), pa.scalar("unknown_rider", batch["_early"].type), batch["_early"]),
            **{c: pc.if_else(refused, pa.scalar(None, batch[c].type), batch[c]) for c in ("s_us", "e_us")}}
        for name, column in changed.items():
            batch = batch.set_column(batch.schema.get_field_index(name), name, column)
        yield batch.filter(pa.array(fresh & ~rider))


def _stateless(requests: DataFrame, riders: DataFrame, stations: DataFrame) -> DataFrame:
    """Requests and rider rows in order of email and start, with flags and the reasons that a request gives by itself."""
    rows = requests.withColumn("_rider", F.lit(False)).unionByName(
        riders.where("email is not null").select("email", F.lit(True).alias("_rider")), allowMissingColumns=True)
    key = ["email", F.desc("_rider"), F.expr(START), "seq"]
    df = _flag_stations(rows.repartitionByRange(*key), stations).sortWithinPartitions(*key)
    s, e = F.col("time_start"), F.col("time_end")
    too_long = (e - s) > F.expr("INTERVAL '24' HOUR")
    not_after = e <= s
    reason = F.when(F.coalesce(too_long, F.lit(False)), F.lit("too_long")).when(
        F.coalesce(not_after, F.lit(False)), F.lit("not_after"))
    return _with_micros(df.withColumn("_early", reason)).withColumn("_proper", s.isNotNull() & e.isNotNull())


def _reasons(trips: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The rider number of each trip, and why it is refused (None: admitted).

    Trips marked ``pre`` or ``guest`` are admitted already; those whose ``pre``
    is NULL block no other. Admitted trips of a rider never overlap, so a
    request only has to be compared with the one that starts last before the
    request ends.
    """
    rider = _numbered(trips["email"].combine_chunks())
    seq, start, end = (trips[c].to_numpy() for c in ("seq", "s_us", "e_us"))
    pre, blocks = trips["pre"].fill_null(False).to_numpy(), trips["pre"].is_valid().to_numpy()
    given = pre | trips["guest"].to_numpy()
    # Islands: trips of a rider chained by overlap. Only these need a replay.
    order = np.lexsort((start, rider))
    reach = pd.Series(end[order]).groupby(rider[order]).cummax().to_numpy()
    cut = np.ones(len(order), dtype=bool)
    cut[1:] = (np.diff(rider[order]) != 0) | (start[order][1:] >= reach[:-1])
    island = np.empty(len(order), dtype=np.int64)
    island[order] = np.cumsum(cut)
    crowded = np.flatnonzero(np.bincount(island)[island] > 1)
    crowded = crowded[np.lexsort((seq[crowded], ~pre[crowded], island[crowded]))]

    reasons = np.full(len(order), None, dtype=object)
    stops = trips.select(["station_start", "station_end"]).take(pa.array(crowded))
    current = None
    for i, group, s, e, known, blocking, *stations in zip(
            crowded.tolist(), island[crowded].tolist(), start[crowded].tolist(), end[crowded].tolist(),
            given[crowded].tolist(), blocks[crowded].tolist(), stops["station_start"].to_pylist(), stops["station_end"].to_pylist()):
        if group != current:
            current, starts, admitted = group, [], []
        last = bisect_left(starts, e) - 1
        if not known and last >= 0 and admitted[last][1] > s:
            same = blocking and admitted[last] == (s, e, stations) and None not in stations
            reasons[i] = "duplicate" if same else "overlap"
            continue
        if not blocking:
            continue
        at = bisect_left(starts, s)
        starts.insert(at, s)
        admitted.insert(at, (s, e, stations))
    return rider, reasons


def _decide_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide sorted candidates batch by batch; each batch is a slot.

    ``edge`` marks trips that may clash with trips of other slots: those of
    the last rider that end after the slot's last start, and those of the
    first rider within a day, the longest trip, of the slot's first start.
    It is NULL for rows that are no candidates.
    """
    task = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        taken = rows["s_us"].is_valid().to_numpy()
        edges, reasons = np.zeros(len(taken), dtype=bool), np.full(len(taken), None, dtype=object)
        if taken.any():
            trips = rows.filter(pa.array(taken))
            rider, reasons[taken] = _reasons(trips)
            start, end = trips["s_us"].to_numpy(), trips["e_us"].to_numpy()
            edges[taken] = (rider == rider[0]) & (start < start[0] + DAY_US) | (rider == rider[-1]) & (end > start[-1])
        yield from (rows.append_column("slot", pa.array(np.full(len(taken), task + number)))
                    .append_column("edge", pa.array(edges, mask=~taken))
                    .append_column("reason", pa.array(reasons, pa.string())).to_batches())


def _decide_again(trips: pa.Table) -> pa.Table:
    """Decide one slot with the admitted trips that reach into it from others."""
    _, reasons = _reasons(trips)
    decided = trips.set_column(trips.column_names.index("reason"), "reason", pa.array(reasons, pa.string()))
    return decided.filter(pa.array(~trips["guest"].to_numpy()))


def _guests(edges: DataFrame, spans: DataFrame) -> DataFrame:
    """Admitted trips for each other slot that they reach into."""
    out = edges.where("reason is null and pre is not null").withColumnRenamed("slot", "_home").withColumn(
        "_day", F.explode(F.sequence(F.to_date("time_start"), F.to_date("time_end"))))
    met = out.join(spans, ["email", "_day"]).where("slot != _home and time_start < _until and time_end > _from")
    return met.dropDuplicates(["slot", "seq"]).withColumn("guest", F.lit(True)).select(*edges.columns)


def _recognise_and_decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _decide_slots(_recognise(batches))


def _replay(rows: DataFrame, with_riders: bool = False) -> DataFrame:
    """``rows`` with the ``reason`` why each candidate is refused, or NULL.

    Rows are in order of email and start. Those without ``s_us`` are no
    candidates: they keep a NULL ``reason`` and ``edge``. ``pre`` is true for
    trips admitted earlier, and NULL for requests that never block another.
    With ``with_riders`` the rows are those of :func:`_stateless`, from which
    rider rows and repeated requests are dropped in the same pass.
    """
    placed = rows.withColumn("guest", F.lit(False))
    schema = f"{_fields(placed)}, slot bigint, edge boolean, reason string"
    slots = placed.mapInArrow(_recognise_and_decide if with_riders else _decide_slots, schema)
    everything = _with_micros(store(slots.drop("s_us", "e_us"), "decided_trips")).select(*slots.columns)
    decided = everything.where("edge is not null")

    edges = decided.where("edge")
    until = F.to_date("_until")
    spans = edges.groupBy("email", "slot").agg(F.min(F.expr(START)).alias("_from"), F.max(F.expr(END)).alias("_until")).withColumn(
        "_day", F.explode(F.array_distinct(F.array(F.to_date("_from"), F.date_sub(until, 1), until))))
    spans = cut_lineage(spans)
    rounds, redone = [decided], []
    told = decided.where("false")
    while True:
        guests = cut_lineage(_guests(edges, spans))
        both = guests.select("slot", "seq").unionAll(told.select("slot", "seq"))
        changed = cut_lineage(both.groupBy("slot", "seq").count().where("count = 1").select("slot").distinct())
        if changed.isEmpty():
            break
        fed = decided.unionByName(guests).join(changed, "slot", "left_semi")
        again = cut_lineage(fed.groupBy("slot").applyInArrow(_decide_again, schema))
        edges = cut_lineage(edges.join(changed, "slot", "left_anti").unionByName(again.where("edge")))
        redone.append(changed.withColumn("_round", F.lit(len(rounds))))
        rounds.append(again)
        told = guests
    if not redone:
        return everything
    # Of every slot, the decisions of its last round count.
    last = redone[0]
    for more in redone[1:]:
        last = last.unionAll(more)
    last = last.groupBy("slot").agg(F.max("_round").alias("_round"))
    newer = rounds[1].where("false")
    for number, again in enumerate(rounds[1:], 1):
        newer = newer.unionByName(again.join(last.where(F.col("_round") == number), "slot", "left_semi"))
    stale = last.select(F.col("slot").alias("_slot"))
    kept = everything.join(stale, (F.col("slot") == F.col("_slot")) & F.col("edge").isNotNull(), "left_anti")
    # Few trips are decided again: a task per core keeps the files written from them few as well.
    return kept.unionByName(newer.coalesce(rows.sparkSession.sparkContext.defaultParallelism))


def admit_journeys(
    requests: DataFrame,
    riders: DataFrame,
    stations: DataFrame,
    admitted_before: DataFrame | None = None,
) -> DataFrame:
    """Judge every request; returns the request columns plus ``ok`` and ``reason``, one row per ``seq``.

    ``requests`` may repeat rows. ``admitted_before`` is an earlier trip table
    whose trips all have a lower ``seq`` than every request here.
    """
    feed = requests.select(*TRIP_COLS, F.lit(False).alias("pre"))
    if admitted_before is not None:
        before = admitted_before.where("time_start is not null and time_end is not null")
        feed = feed.unionByName(before.select(*TRIP_COLS, F.lit(True).alias("pre")))
    checked = _stateless(feed, riders, stations)
    blocks = F.col("_proper") & F.col("_stations_ok")
    decided = _replay(checked.withColumn("pre", F.when(F.col("pre") | blocks, F.col("pre"))).select(
        *[F.when(F.col("_early").isNull() | F.col("pre"), F.col(c)).alias(c) if c in ("s_us", "e_us") else F.col(c)
          for c in checked.columns]), with_riders=True)
    reason = F.coalesce("_early", "reason", F.when(~F.col("_stations_ok"), "unknown_station"))
    out = decided.where("pre is not true").withColumn("reason", reason)
    # At most one email of each task is in doubt.
    doubtful = out.where("_rider is null and email is not null").select("email").distinct()
    strangers = [r.email for r in _flag_known_riders(doubtful, riders).where("_rider is null").collect()]
    if strangers:
        out = out.withColumn("reason", F.when(F.col("email").isin(strangers), "unknown_rider").otherwise(F.col("reason")))
    return out.select(*TRIP_COLS, F.col("reason").isNull().alias("ok"), "reason")


def admitted_trips(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("ok")).select(*TRIP_COLS)


def journey_fares(requests: DataFrame, stations: DataFrame, fare_zone: DataFrame) -> DataFrame:
    """Fare of every request by the zone price rule, as a double.

    0 when a station is NULL or unknown; otherwise the price of the zones
    between the two stations' zones (a NULL zone is skipped), NULL when both
    zones are NULL or no priced zone lies in the range.
    """
    paired = station_zone_pairs(requests.select("seq", "station_start", "station_end"), stations,
                                "station_start", "station_end")
    prefixes = zone_prefixes(fare_zone, stations.select(F.col("zone").alias("z")))
    priced = attach_prefix(attach_prefix(paired, prefixes, "lo", "lo"), prefixes, "hi", "hi")
    return priced.select("seq", plain_fare(priced).alias("fare"))
