"""Staff email renames, applied in order, with chained renames.

A request (seq, login, new) asks that the staff member's email become
``new``; ``old`` is the member's email at that moment. Reasons, first
match: ``unknown_login``; ``email_taken`` (some rider row holds ``new``,
the member's own included; NULL is never taken). Then, when no rider holds
``old`` nothing changes and the request succeeds; when a journey carries
``old`` it fails with ``has_journeys``, when a bill does with ``has_bills``;
otherwise every rider, employee, contract and subscription email equal to
``old`` becomes ``new``.

One rename can free an address for a later one, so order matters. The
state involved is small – one row per address that is some employee's email
or some request's target – so the batch is decided in rounds over that
state, never row by row:

* A request *waits* only for earlier undecided requests that share its
  login or one of its addresses (current or new) **and could still
  succeed**. A request can never succeed when its login's original address
  carries journeys or bills (that address can never be renamed away, so the
  login keeps it), when that address is NULL, or when it asks for an address that
  is held and carries journeys or bills (that address can never be freed). Such
  requests never change anything, so they never make others wait, which
  keeps the chains – and the rounds – short.
* Each round decides every request that waits for nobody, against the
  current state, and applies the successful ones together (they share no
  address, so they commute). The state is checkpointed between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.spread import join_spread
from farebox.session import cut_lineage


def rename_state(requests: DataFrame, employee: DataFrame, rider: DataFrame, journey: DataFrame,
                 bills: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(addresses, used addresses) for the addresses the batch can touch.

    ``addresses`` has (orig, cur, riders): every employee address and every
    requested address, the rider rows holding it, and where it stands now.
    The used addresses have (orig, use): the reason why they cannot change.
    """
    values = (
        employee.select(F.col("email").alias("orig"))
        .unionByName(requests.select(F.col("new").alias("orig")))
        .where(F.col("orig").isNotNull())
        .distinct()
    )
    held = rider.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("orig")).agg(
        F.count(F.lit(1)).alias("riders")
    )
    addresses = values.join(held, "orig", "left").select(
        "orig", F.col("orig").alias("cur"), F.coalesce("riders", F.lit(0)).cast("long").alias("riders")
    )
    uses = journey.select(F.col("email").alias("orig"), F.lit(True).alias("_journey"))
    if bills is not None:
        uses = uses.unionByName(bills.select(F.col("email").alias("orig"), F.lit(False).alias("_journey")))
    used = uses.join(values, "orig", "left_semi").groupBy("orig").agg(
        F.when(F.bool_or("_journey"), F.lit("has_journeys")).otherwise(F.lit("has_bills")).alias("use")
    )
    return addresses, used


def rename_emails(
    requests: DataFrame,
    employee: DataFrame,
    rider: DataFrame,
    journey: DataFrame,
    bills: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Decide every request; returns (verdicts, address map orig → final).

    Without ``bills`` only journeys keep an address from changing.
    ``verdicts``: seq, login, ok, reason, email_after.
    """
    addresses, used = rename_state(requests, employee, rider, journey, bills)
    addresses = cut_lineage(addresses)
    used = cut_lineage(used)
    logins = employee.select("login", F.col("email").alias("_orig_email"))

    req = requests.join(logins, "login", "left").join(
        logins.select("login", F.lit(True).alias("_known")), "login", "left"
    )
    unknown = req.where(F.col("_known").isNull()).select(
        "seq", "login", F.lit(False).alias("ok"), F.lit("unknown_login").alias("reason"),
        F.lit(None).cast("string").alias("email_after"),
    )
    # Static test: can this request ever change anything?
    req = (
        req.where(F.col("_known").isNotNull())
        .join(used.select(F.col("orig").alias("_orig_email"), F.col("use").alias("_old_use")), "_orig_email", "left")
        .join(used.select(F.col("orig").alias("new"), F.col("use").alias("_new_use")), "new", "left")
        .join(addresses.select(F.col("orig").alias("new"), F.col("riders").alias("_new_held")), "new", "left")
    )
    may_change = (
        F.col("_orig_email").isNotNull()
        & F.col("_old_use").isNull()
        & ~(F.col("_new_use").isNotNull() & (F.coalesce(F.col("_new_held"), F.lit(0)) > 0))
    )
    pending = cut_lineage(req.select("seq", "login", "new", "_orig_email", may_change.alias("_may_change")))

    decided: list[DataFrame] = []
    while not pending.isEmpty():  # every round decides one request at least
        cur = addresses.select(F.col("orig").alias("_orig_email"), F.col("cur").alias("old"))
        p = pending.join(cur, "_orig_email", "left")
        keys = p.select(
            "seq", "_may_change",
            F.explode(F.array(
                F.concat(F.lit("L:"), F.col("login")), F.concat(F.lit("E:"), F.col("old")),
                F.concat(F.lit("E:"), F.col("new")),
            )).alias("_key"),
        ).where(F.col("_key").isNotNull())
        first_changer = keys.where("_may_change").groupBy("_key").agg(F.min("seq").alias("_first"))
        waiting = (
            keys.join(first_changer, "_key").where(F.col("_first") < F.col("seq")).select("seq").distinct()
        )
        ready = p.join(waiting, "seq", "left_anti")

        held = addresses.groupBy(F.col("cur").alias("_v")).agg(F.sum("riders").alias("_n"))
        held_new = held.select(F.col("_v").alias("new"), F.col("_n").alias("_n_new"))
        held_old = held.select(F.col("_v").alias("old"), F.col("_n").alias("_n_old"))
        used_old = used.select(F.col("orig").alias("old"), "use")
        r = ready.join(held_new, "new", "left").join(held_old, "old", "left").join(used_old, "old", "left")
        taken = F.col("new").isNotNull() & (F.coalesce(F.col("_n_new"), F.lit(0)) > 0)
        nothing = F.col("old").isNull() | (F.coalesce(F.col("_n_old"), F.lit(0)) == 0)
        reason = (
            F.when(taken, F.lit("email_taken"))
            .when(nothing, F.lit(None))
            .otherwise(F.col("use"))
        )
        success = ~taken & ~nothing & F.col("use").isNull()
        r = cut_lineage(r.select(
            "seq", "login", reason.isNull().alias("ok"), reason.alias("reason"),
            F.when(success, F.col("new")).otherwise(F.col("old")).alias("email_after"),
            success.alias("_renamed"), "old", "new",
        ))
        moves = r.where("_renamed").select(F.col("old").alias("cur"), F.col("new").alias("_to"), F.lit(True).alias("_moved"))
        addresses = cut_lineage(
            addresses.join(moves, "cur", "left").select(
                "orig", F.when(F.col("_moved"), F.col("_to")).otherwise(F.col("cur")).alias("cur"), "riders"
            )
        )
        decided.append(r.select("seq", "login", "ok", "reason", "email_after"))
        pending = cut_lineage(pending.join(r.select("seq"), "seq", "left_anti"))

    verdicts = unknown
    for part in decided:
        verdicts = verdicts.unionByName(part)
    mapping = addresses.where(~F.col("orig").eqNullSafe(F.col("cur"))).select("orig", F.col("cur").alias("final"))
    return verdicts, mapping


def apply_email_map(df: DataFrame, mapping: DataFrame, col: str = "email") -> DataFrame:
    """Rewrite ``df[col]`` through the orig → final address map."""
    m = mapping.select(F.col("orig").alias(col), F.col("final").alias("_final"), F.lit(True).alias("_moved"))
    final = F.when(F.col("_moved"), F.col("_final")).otherwise(F.col(col)).alias(col)
    return join_spread(df, m, col).select(*[final if c == col else F.col(c) for c in df.columns])
