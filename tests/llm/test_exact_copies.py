"""Exact copies against a comparison of whole texts. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from farebox.llm import block_names

SCHEMA = "doc_id bigint, text string, name string, level int, copies string"


def by_comparison(rows):
    """Sorted (doc_id, keep_id, group_size, kept, digest) by grouping the whole texts."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i))
    out = []
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(text.encode()).digest()
        out += [(m[2], members[0][2], len(members), k == 0, digest) for k, m in enumerate(members)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes", [3, 4096])
def test_copies_match_a_comparison_of_whole_texts(spark, block_bytes):
    long = "one two three four five " * 40
    texts = [(1, "abc def ghi"), (2, "abcdef\nghi "), (3, None), (4, ""), (5, " \t\n"), (6, long), (7, long + "x"), (8, "  " + long),
             (9, "x" + long), (10, "漢字 ünï 🙂"), (11, "漢字ünï🙂"), (12, "ab"), (12, "ab"), (12, "other"), (None, "a b"), (None, long),
             (13, "abcdefghi"), (14, " ab"), (15, long), (15, long)]
    texts += [(100 + k, "hot text that many share") for k in range(300)]
    docs = spark.createDataFrame([(i, t, "n", 1, "c") for i, t in texts], SCHEMA).repartition(7)
    got = sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r)
                  for r in block_names.exact_copies(docs, block_bytes).collect()), key=repr)
    assert got == by_comparison(texts)


def test_contents_with_equal_hashes_keep_their_own_names(spark, monkeypatch):
    # A hash with four values makes unequal contents meet in every task and at every boundary.
    from pyspark.sql import functions as F
    monkeypatch.setattr(block_names.F, "xxhash64", lambda c: F.length(c).cast("bigint") % 4)
    texts = [(i, f"{'ab' * (i % 5)}{i % 17}") for i in range(400)]
    got = sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r)
                  for r in block_names.exact_copies(spark.createDataFrame(texts, "doc_id int, text string"), 4).collect()), key=repr)
    assert got == by_comparison(texts)


def test_no_documents_give_no_rows(spark):
    assert block_names.exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []
