"""Plain Python models of the order-dependent operators, used as test oracles.

They apply requests one at a time exactly as the rules read, with no attempt
at speed, so they are only run on small inputs.
"""

from __future__ import annotations

from datetime import timedelta


def _lt(a, b):
    return None if a is None or b is None else a < b


def _le(a, b):
    return None if a is None or b is None else a <= b


def _and(*xs):
    if any(x is False for x in xs):
        return False
    if any(x is None for x in xs):
        return None
    return True


def _or(*xs):
    if any(x is True for x in xs):
        return True
    if any(x is None for x in xs):
        return None
    return False


def admit_sequentially(rows, rider_emails, station_ids, admitted=None):
    """rows: dicts with seq, email, time_start, time_end, station_start, station_end.

    Returns {seq: (ok, reason)} and the list of admitted rows.
    """
    trips = list(admitted or [])
    by_rider: dict = {}
    for t in trips:
        by_rider.setdefault(t["email"], []).append(t)
    verdicts = {}
    for r in sorted(rows, key=lambda x: x["seq"]):
        s, e = r["time_start"], r["time_end"]
        email = r["email"]
        reason = None
        if email is None or email not in rider_emails:
            reason = "unknown_rider"
        elif s is not None and e is not None and (e - s) > timedelta(hours=24):
            reason = "too_long"
        elif s is not None and e is not None and e <= s:
            reason = "not_after"
        else:
            mine = by_rider.get(email, [])
            dup = any(
                t["time_start"] == s and t["time_end"] == e and t["station_start"] == r["station_start"]
                and t["station_end"] == r["station_end"]
                and None not in (s, e, r["station_start"], r["station_end"], t["time_start"], t["time_end"],
                                 t["station_start"], t["station_end"])
                for t in mine
            )
            if dup:
                reason = "duplicate"
            else:
                for t in mine:
                    ts, te = t["time_start"], t["time_end"]
                    c = _or(
                        _and(_le(ts, s), _lt(s, te)),
                        _and(_lt(ts, e), _le(e, te)),
                        _and(_le(s, ts), _le(te, e)),
                    )
                    if c is True:
                        reason = "overlap"
                        break
            if reason is None:
                for st in (r["station_start"], r["station_end"]):
                    if st is not None and st not in station_ids:
                        reason = "unknown_station"
                        break
        verdicts[r["seq"]] = (reason is None, reason)
        if reason is None:
            trips.append(r)
            by_rider.setdefault(email, []).append(r)
    return verdicts, trips


def judge_sequentially(rows, rules):
    """rows: dicts in apply order. rules: ("check", reason, fn(row) -> bool|None)
    or ("key", reason, fn(row) -> tuple|None). Returns a list of reasons."""
    taken = {reason: set() for kind, reason, _ in rules if kind == "key"}
    out = []
    for r in rows:
        reason = None
        for kind, name, fn in rules:
            if kind == "check":
                if fn(r) is True:
                    reason = name
                    break
            else:
                k = fn(r)
                if k is not None and None not in k and k in taken[name]:
                    reason = name
                    break
        if reason is None:
            for kind, name, fn in rules:
                if kind == "key":
                    k = fn(r)
                    if k is not None and None not in k:
                        taken[name].add(k)
        out.append(reason)
    return out


def rename_sequentially(requests, employees, rider_emails, journey_emails, bill_emails=()):
    """requests: (seq, login, new) in any order; employees: {login: email};
    rider_emails: list of rider email values (repeats kept); journey_emails and
    bill_emails: sets.

    Returns {seq: (ok, reason, email_after)} and the final employee emails.
    """
    from collections import Counter

    riders = Counter(e for e in rider_emails if e is not None)
    emp = dict(employees)
    out = {}
    for seq, login, new in sorted(requests):
        if login not in emp:
            out[seq] = (False, "unknown_login", None)
            continue
        old = emp[login]
        if new is not None and riders.get(new, 0) > 0:
            out[seq] = (False, "email_taken", old)
            continue
        if old is None or riders.get(old, 0) == 0:
            out[seq] = (True, None, old)
            continue
        if old in journey_emails:
            out[seq] = (False, "has_journeys", old)
            continue
        if old in bill_emails:
            out[seq] = (False, "has_bills", old)
            continue
        riders[new] = riders.get(new, 0) + riders.pop(old)
        for k, v in emp.items():
            if v == old:
                emp[k] = new
        out[seq] = (True, None, new)
    return out, emp


def replay_sequentially(rows, rider_emails, offer_codes):
    """rows: (num, email, code, day, status). Returns {(num, action): (reason, status afterwards)}."""
    log = [(day + timedelta(30), 0, num, email, code, status) for num, email, code, day, status in rows if day]
    log += [(day, 1, num, email, code, status) for num, email, code, day, status in rows if day]
    stored, out = {}, {}
    for _, signup, num, email, code, status in sorted(log, key=lambda r: r[:3]):
        reason = None
        if signup:
            if email is not None and any(e == email and s in ("Pending", "Incomplete") for e, _, s in stored.values()):
                reason = "open_subscription"
            elif email not in rider_emails:
                reason = "unknown_rider"
            elif code is not None and code not in offer_codes:
                reason = "unknown_offer"
            else:
                stored[num] = (email, code, "Incomplete")
        elif status not in (None, "Registered", "Pending", "Incomplete"):
            reason = "bad_status"
        elif num not in stored:
            reason = "unknown_subscription"
        elif code is None and status != stored[num][2]:
            reason = "unloggable"
        else:
            stored[num] = (email, code, status)
        out[num, "signup" if signup else "change"] = reason, stored[num][2] if num in stored else None
    return out
