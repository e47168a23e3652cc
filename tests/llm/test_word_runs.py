"""Periodic runs against a search of every stretch. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from farebox.llm import word_runs


def by_search(words, min_length, min_periods):
    """(start, length, period) of every run, from the definition."""
    n, runs = len(words), {}
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(min_length, min_periods * q):
                runs.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted(((i, length, q) for (i, length), q in runs.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("min_length, min_periods", [(6, 4), (2, 2), (9, 3), (4, 5)])
def test_runs_match_a_search_of_every_stretch(spark, min_length, min_periods):
    rng = random.Random(min_length)
    texts = [None, "", " \n\t ", "a", "a a a a a a", "a b " * 4 + "a", "x " + "a b c " * 9 + "a b d", "é 漢字 " * 5]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(60)]
    for _ in range(60):
        words = [rng.choice("abcdef") for _ in range(rng.randrange(1, 120))]
        start, q = rng.randrange(len(words)), rng.randrange(1, 9)
        texts.append("\n".join(w if k < start else words[start + (k - start) % q] for k, w in enumerate(words)))
    texts += ["p q r s t " * 3000 + "u", texts[6], texts[6]]
    docs = spark.createDataFrame([(None if i == 3 else i % 90, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, id int, runs string").repartition(3)
    got = sorted((repr(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed)
                 for r in word_runs.periodic_runs(docs, min_length, min_periods).collect())
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = by_search(words, min_length, min_periods) if len(words) < 10_000 else [(0, 15_000, 5)]
        want.append((repr(None if i == 3 else i % 90), len(words), runs, without_repeats(words, runs)))
    assert got == sorted(want)


def test_no_documents_give_no_rows(spark):
    assert word_runs.periodic_runs(spark.createDataFrame([], "doc_id int, text string")).collect() == []
