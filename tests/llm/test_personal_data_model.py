"""What the span model adds to the strict formats. All names, addresses and numbers are made up for the test."""

from __future__ import annotations

import os

import pytest

from farebox.llm.personal_data import fit_span_model, span_finder

PERSONAL = [
    ("Ring Ada on {} after six", ["0161 496 0123", "(212) 555-0177", "212-555-0199", "01 23 45 67 89", "0891 2345678"]),
    ("{}", ["07911 123456", "312.555.0142"]),
    ("You can write to {} or come by", ["ada.byron at post dot example", "k.smith(at)mail.example", "lee [at] shop [dot] example", "m_roe @ mail.example"]),
    ("He paid with {} last week", ["4012.8888.8888.1881", "5555/5555/5555/4444", "3530 1113  3330 0000"]),
]
HARMLESS = [
    "open from 2019-03-02 10 to 2020-04-05 11", "on 03.11.1998 it rained", "the years 1987 1988 1989", "ISBN 978-0-306-40615-7",
    "a sum of 45 120 300 francs", "see pages 210-214 and 310-315", "2.71828 18284 is e", "the season 2014/2015", "card 1234-5678-9012-3456",
    "they met at shop.example", "lot 120.455.310 was sold", "results 11-9 11-7 12-10", "built in 1850-1854",
]


@pytest.fixture(scope="module")
def find(spark, data_dir):
    return span_finder(fit_span_model(spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))))


def test_loose_formats_are_found_and_harmless_numbers_left(find):
    cases = [(frame.format(data), data) for frame, many in PERSONAL for data in many]
    found = [[text[s:e] for s, _, e in find(text)[1]] for text, _ in cases]
    missed = [data for (_, data), spans in zip(cases, found) if data not in spans]
    wrong = [text for text in HARMLESS if find(text)[1]]
    right = len(cases) - len(missed)
    assert right / len(cases) >= 0.9, missed
    assert right / (right + len(wrong)) >= 0.9, wrong
