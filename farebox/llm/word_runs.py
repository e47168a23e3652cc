"""Stretches of text that repeat with a period, such as looping generated text.

A run is a stretch of words with smallest period q (words q apart are equal)
that no neighbouring word extends. To find all runs, the suffixes of a text are
sorted, and the number of leading words that neighbours in this order share is
computed. Going from the most shared words to the fewest, classes of suffixes
are united, each with the ordered set of its positions. When a union makes two
positions neighbours whose distance does not exceed the shared words, the text
repeats from the first to the second: a run. Unions stop where runs would be
shorter than asked for, so ordinary prose, which hardly repeats five words in a
row, costs little more than the sorting.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
# Texts are handled together until they have this many words; a longer text is handled alone.
WORDS_AT_ONCE = 300_000


def sorted_suffixes(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and how many symbols each surely shares with the one before it.

    ``ends`` holds the end of the text of each position. Texts must have no
    symbol in common. The true number of shared symbols is less than twice the
    given one; it is 0 where the given one is 0.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    starts = np.ones(n, dtype=bool)
    starts[1:] = np.diff(symbols[order]) != 0
    shared, rank, slots, known = np.zeros(n, dtype=np.int64), np.empty(n, dtype=np.int64), np.arange(n), 1
    rank[order] = np.maximum.accumulate(np.where(starts, slots, 0))
    while True:
        # Only groups of suffixes that are still equal are sorted on.
        single = starts & np.r_[starts[1:], True]
        slots, starts = slots[~single], starts[~single]
        if not len(slots):
            return order, shared
        at = order[slots]
        later = at + known
        follow = np.where(later < ends[at], rank[np.minimum(later, n - 1)], -1)
        key = rank[at] * (n + 1) + follow + 1
        turn = np.argsort(key, kind="stable")
        order[slots], key = at[turn], key[turn]
        split = np.ones(len(slots), dtype=bool)
        split[1:] = np.diff(key) != 0
        shared[slots[split & ~starts]] = known
        starts = split
        rank[order[slots]] = np.maximum.accumulate(np.where(starts, slots, 0))
        known *= 2


def shared_words(symbols: np.ndarray, ends: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(shared, i, j) for neighbours i, j in suffix order that share at least ``least`` symbols."""
    order, bound = sorted_suffixes(symbols, ends)
    slots = np.flatnonzero(2 * bound > least)
    slots = slots[np.argsort(order[slots])]
    s = [*symbols.tolist(), -1]
    found, last, size = [], -2, 0
    for i, j, sure in zip(order[slots].tolist(), order[slots - 1].tolist(), bound[slots].tolist()):
        # The suffix one word further shares at most one word less.
        size = max(size - 1, sure) if i == last + 1 else sure
        while s[i + size] == s[j + size]:
            size += 1
        last = i
        if size >= least:
            found.append((size, i, j))
    return found


def find_runs(symbols: np.ndarray, ends: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Sorted (start, period, length) of all runs of at least ``min_length`` symbols and ``min_periods`` periods."""
    period = max(1, min_length // min_periods)
    least = min(max(min_length, min_periods * q) - q for q in (period, period + 1))
    links = sorted(shared_words(symbols, ends, least), reverse=True)
    s = symbols.tolist()
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    runs: dict[tuple[int, int], int] = {}

    def root(x: int) -> int:
        if x not in parent:
            parent[x], members[x] = x, [x]
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for size, i, j in links:
        a, b = root(i), root(j)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        parent[b] = a
        ordered, moved = members[a], members.pop(b)
        for x in moved:
            at = bisect_left(ordered, x)
            for first, second in ((ordered[at - 1] if at else x, x), (x, ordered[at] if at < len(ordered) else x)):
                q = second - first
                length = size + q
                # A pair inside a run also belongs to the pair at the run's start.
                if 0 < q and length >= min_length and length >= min_periods * q and (first == 0 or s[first - 1] != s[second - 1]):
                    runs[first, length] = min(q, runs.get((first, length), q))
        if len(moved) < 8:
            for x in moved:
                insort(ordered, x)
        else:
            ordered += moved
            ordered.sort()
    return sorted((start, q, length) for (start, length), q in runs.items())


def _runs_of(texts: list[list[bytes]], min_length: int, min_periods: int) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of each text (a list of words), and the text without the repeats."""
    sizes = np.array([len(words) for words in texts])
    last = np.cumsum(sizes)
    codes, distinct = pd.factorize(np.array([w for words in texts for w in words], dtype=object)) if last[-1] else ([], [])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    symbols = text_of * len(distinct) + np.asarray(codes, dtype=np.int64)
    found: list[list[dict]] = [[] for _ in texts]
    repeated = np.zeros(len(symbols) + 1, dtype=np.int64)
    for start, period, length in find_runs(symbols, last[text_of], min_length, min_periods) if len(symbols) else []:
        text = text_of[start]
        found[text].append({"start": start - int(last[text] - sizes[text]), "length": length, "period": period})
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = np.cumsum(repeated)[:-1] == 0
    for words, runs, end in zip(texts, found, last.tolist()):
        yield runs, b" ".join(compress(words, kept[end - len(words):end].tolist()) if runs else words)


def periodic_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) for every row of ``docs``.

    Words are separated by ASCII white space. ``runs`` lists the start (word
    number from 0), length and period, in words, of every run of at least
    ``min_length`` words and ``min_periods`` (two or more) periods, by start and
    period. ``collapsed`` is the text with each run cut to its first period,
    its words joined by one space. A NULL or empty text has no words. Every row
    is handled by itself, repeated rows and rows without an id too; other
    columns of ``docs`` are ignored.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("runs", RUN_TYPE), ("collapsed", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            runs, collapsed = zip(*_runs_of(texts, min_length, min_periods))
            return pa.record_batch([ids, list(map(len, texts)), runs, pa.array(collapsed, pa.binary()).cast(pa.string())], schema=schema)

        for batch in batches:
            ids, texts, size = [], [], 0
            for i, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary())):
                words = text.as_py().split()
                if texts and size + len(words) > WORDS_AT_ONCE:
                    yield result(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(i)
                texts.append(words)
                size += len(words)
            if texts:
                yield result(ids, texts)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(find, "id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                                 "collapsed string").withColumnRenamed("id", id_col)
