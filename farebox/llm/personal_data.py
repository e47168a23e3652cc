"""Find personal data: strict formats, and looser ones that a model confirms.

Emails, IP addresses, payment cards and international phone numbers in their
strict formats are always found. Broad patterns propose further spans: local
phone numbers, cards in odd groupings, emails written with "at" and "dot".
Boosted trees judge each proposal by its format and the text around it, and
only proposals above a calibrated threshold are added.

The trees learn from the corpus itself. Strict finds are examples of personal
data, as they are and rewritten in looser ways. Counterexamples are proposals
that no strict format confirms, and harmless numbers (dates, ranges, sums, book
numbers, cards with a wrong check digit) written with the digits of the finds.
The threshold is the lowest at which nearly all accepted proposals of held-out
documents are true examples.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.boosting import BoostedTrees, fit_boosted_trees
from farebox.llm.fitting import hashed_share

KINDS = ("email", "ip", "card", "phone")
# A long run of characters is read once: the second choice passes over a run that starts no email.
EMAIL = re.compile(r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]++")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What may be personal data: an address with spelled-out signs, and digits in groups.
SPELLED_EMAIL = re.compile(
    r"(?<![\w.])[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]| at ) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[\w-]{1,64}){1,5}", re.I)
NUMBER_GROUPS = re.compile(r"(?<![\w.])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,20}(?!\w)")
NATIONAL_PHONE = re.compile(r"(?<![\w+])(?:\+[0-9]{1,3}[\x20-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])")
CARD_GROUPS = re.compile(r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{3,4}(?![0-9])")
HINTS = re.compile(r"\b(?:call|phone|tel|telephone|mobile|fax|contact|mail|email|e-mail|card|visa|mastercard|whatsapp|sms)\b", re.I)
DOUBTS = re.compile(r"\b(?:version|release|license|isbn|issn|order|invoice|page|chapter|section|id|no)\b|[$€£#]", re.I)
Span = tuple[int, int, int]


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees | None
    threshold: float


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, c in enumerate(reversed(digits)):
        value = int(c) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[Span]:
    """(start, kind, end) of the strict formats, in this order; offsets in code points."""
    out: list[Span] = []
    if "@" in text:
        out += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = _digits(m.group())
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(out)


def proposals(text: str) -> list[Span]:
    """(start, kind, end) of everything that may be personal data; spans may overlap."""
    out = [(m.start(), 3 if len(_digits(m.group())) < 12 else 2, m.end()) for m in NUMBER_GROUPS.finditer(text)]
    out += [(m.start(), 3, m.end()) for m in NATIONAL_PHONE.finditer(text)]
    out += [(m.start(), 2, m.end()) for m in CARD_GROUPS.finditer(text)]
    if "@" in text or "at)" in text or "at]" in text or " dot " in text:
        out += [(m.start(), 0, m.end()) for m in SPELLED_EMAIL.finditer(text)]
    return sorted(set(out))


def span_features(span: str, before: str, after: str) -> list[float]:
    """Format of a span and its context."""
    digits = _digits(span)
    numbers = re.findall(r"[0-9]+", span)
    groups = [len(g) for g in numbers] or [0]
    return [
        span[0] in "(0", sum(len(g) == 4 and g[:2] in ("19", "20") for g in numbers), span[:3] in ("978", "979"),
        groups[1] if len(groups) > 1 else 0,
        len(span), len(digits), sum(c.isalpha() for c in span), len(groups), groups[0], groups[-1], max(groups), min(groups),
        span.count("("), span.count("-"), span.count("."), span.count(" "), span.count("/"), "@" in span,
        bool(re.search(r"\bat\b", span, re.I)), bool(re.search(r"\bdot\b", span, re.I)),
        bool(digits) and passes_luhn(digits), bool(HINTS.search(before)), bool(DOUBTS.search(before)),
        before[-1:].isspace() or not before, after[:1].isalnum()]


def _context(text: str, start: int, end: int) -> tuple[str, str, str]:
    return text[start:end], text[max(0, start - 30):start], text[end:end + 5]


def _looser(kind: int, span: str) -> list[str]:
    """A strict find as people also write it."""
    if kind == 0:
        name, host = span.split("@", 1)
        return [f"{name} at {host.replace('.', ' dot ')}", f"{name}(at){host}", f"{name} [at] {host.replace('.', ' [dot] ')}",
                f"{name} @ {host}"]
    d = _digits(span)
    if kind == 2 and len(d) == 16:
        return [mark.join(re.findall("....", d)) for mark in "./"]
    if kind == 3:
        d = d[-9:]
        return [f"0{d[:3]} {d[3:6]} {d[6:]}", f"0{d[:2]} {d[2:]}", f"0{d[:4]} {d[4:]}", f"0{d[0]} {d[1:3]} {d[3:5]} {d[5:7]} {d[7:]}",
                f"({d[:3]}) {d[3:6]}-{d[5:]}", f"{d[:3]}-{d[3:6]}-{d[5:]}", f"{d[:3]}.{d[3:6]}.{d[5:]}"]
    return []


def _harmless(kind: int, span: str) -> list[str]:
    """What looks like personal data but is none, from the characters of a strict find."""
    if kind == 0:
        host = span.split("@", 1)[1]
        return [f"{word} at {host}" for word in ("us", "shop", "people")]
    d = _digits(span) * 3
    year, month, day = 1950 + int(d[:2]) % 80, 1 + int(d[2:4]) % 12, 1 + int(d[4:6]) % 28
    dates = [f"{year}-{month:02}-{day:02} {int(d[6:8]) % 24:02}", f"{day:02}.{month:02}.{year}", f"{day:02}/{month:02}/{year}",
             f"{year} {year + 1} {year + 2}", f"{year}/{year + 1}", f"{year}-{year + 4}"]
    sums = [f"{d[:2]} {d[2:5]} {d[5:8]}", f"{d[:3]}.{d[3:6]}.{d[6:9]}", f"{d[0]}.{d[1:6]} {d[6:11]}", f"{d[:3]}-{d[3:6]} {d[6:9]}-{d[9:12]}",
            f"{d[:2]}-{d[2:4]} {d[4:6]}-{d[6:8]}", f"978-{d[0]}-{d[1:3]}-{d[3:9]}-{d[9]}"]
    wrong = d[:15] + str((int(d[15]) + 1 + int(passes_luhn(d[:15] + str((int(d[15]) + 1) % 10)))) % 10)
    return dates + sums + [mark.join(re.findall("....", wrong)) for mark in (" ", "-", ".")]


def _made(before: str, written: str, truth: int) -> list[tuple[list[float], int]]:
    """Examples from ``written`` after the text ``before``: the whole of it if true, else all that is proposed in it."""
    text = f"{before} {written}"
    start = len(before) + 1
    return [(span_features(*_context(text, s, e)), truth) for s, _, e in proposals(text)
            if (s, e) == (start, len(text)) or (not truth and s >= start)]


def _apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The ``spans`` that overlap none of ``taken``, which are sorted."""
    starts, reach = [s[0] for s in taken], list(accumulate((s[2] for s in taken), max))

    def free(span: Span) -> bool:
        before = bisect_left(starts, span[2])
        return not before or reach[before - 1] <= span[0]

    return list(filter(free, spans))


def examples(text: str, rewritten: int = 200) -> list[tuple[list[float], int]]:
    """Features and labels that a text teaches; its first ``rewritten`` different finds are also written in other ways."""
    strict, out = strict_spans(text), []
    seen: set[str] = set()
    for start, kind, end in strict:
        span, before, after = _context(text, start, end)
        out.append((span_features(span, before, after), 1))
        if span in seen or len(seen) >= rewritten:
            continue
        seen.add(span)
        # Each form once as it is, once after a word that often announces such data, or other numbers.
        for truth, forms, word in ((1, _looser(kind, span), " phone"), (0, _harmless(kind, span), " order")):
            for form in forms:
                out += _made(before, form, truth) + _made(before + word, form, truth)
    out += [(span_features(*_context(text, s[0], s[2])), 0) for s in _apart(proposals(text), strict)]
    return out


def fit_span_model(docs: DataFrame, sample_docs: int = 20_000, sample_spans: int = 60_000, precision: float = 0.98,
                   id_col: str = "doc_id", text_col: str = "text") -> SpanModel:
    """Learn from about ``sample_docs`` documents, chosen by a hash of their id.

    At most ``sample_spans`` examples reach the driver. Where they lack either
    class, or no threshold is precise enough, nothing is added to the strict finds.
    """
    chosen = docs.where(hashed_share(id_col, sample_docs / max(docs.count(), 1)))

    def teach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(x, y, i % 3 == 0) for i, text in zip(batch["fold"], batch["text"]) for x, y in examples(text)]
            if not rows:
                continue
            yield pd.DataFrame({"x": [np.asarray(r[0], dtype=float) for r in rows], "y": np.array([r[1] for r in rows], dtype=np.int32),
                                "held": np.array([r[2] for r in rows], dtype=bool)})

    rows = chosen.select(F.pmod(F.hash(id_col), F.lit(3)).alias("fold"), F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(
        teach, "x array<double>, y int, held boolean").orderBy(F.xxhash64("x", "y")).limit(sample_spans).collect()
    y, held = np.array([r["y"] for r in rows]), np.array([r["held"] for r in rows], dtype=bool)
    if len(set(y[~held])) < 2 or not held.any():
        return SpanModel(None, 1.0)
    x = np.array([r["x"] for r in rows])
    trees = fit_boosted_trees(x[~held], y[~held])
    score, truth = trees.probability(x[held]), y[held]
    order = np.argsort(-score, kind="stable")
    right = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
    last_of_score = np.r_[np.diff(score[order]) != 0, True]
    good = np.flatnonzero((right >= precision) & last_of_score)
    return SpanModel(trees, max(0.5, float(score[order][good[-1]]))) if len(good) else SpanModel(None, 1.0)


def span_finder(model: SpanModel) -> Callable[[str], tuple[list[Span], list[Span]]]:
    """A function from a text to its strict spans and to all its spans."""

    def find(text: str) -> tuple[list[Span], list[Span]]:
        strict = strict_spans(text)
        more = _apart(proposals(text), strict) if model.trees else []
        if not more:
            return strict, strict
        scores = model.trees.probability(np.array([span_features(*_context(text, s[0], s[2])) for s in more], dtype=float))
        added: list[Span] = []
        for score, span in sorted(zip(-scores, more)):
            at = bisect_left(added, span)
            # The added spans lie apart, so only the two next to the new one can overlap it.
            if -score >= model.threshold and _apart([span], added[max(0, at - 1):at + 1]):
                added.insert(at, span)
        return strict, sorted(strict + added)

    return find


def personal_spans(text: Column, model: SpanModel) -> Column:
    """Struct (strict, spans) of a text column; each an array of (kind, start, end), by start, then kind.

    NULL counts as an empty text. ``start`` counts code points from 0, ``end``
    is exclusive.
    """
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"strict {span}, spans {span}")
    def find_spans(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        find = span_finder(model)
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]
        for part in parts:
            found = [find(t or "") for t in part]
            yield pd.DataFrame({"strict": [named(a) for a, _ in found], "spans": [named(b) for _, b in found]})

    return find_spans(text)


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans merge into the first."""
    end = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda s, x: F.struct(
            F.when(x["start"] >= s["at"], F.concat(
                s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("<"), x["kind"], F.lit(">"))
            ).otherwise(s["out"]).alias("out"),
            F.greatest(s["at"], x["end"]).alias("at")))
    return F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text)))
