"""Vectorised handling of the words of many texts, and a filter of fixed size for 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26


def distinct_words(words: list) -> tuple[np.ndarray, np.ndarray]:
    """Codes of ``words`` and the distinct words that the codes stand for."""
    codes, distinct = pd.factorize(np.array(words, dtype=object)) if words else (np.array([], dtype=np.int64), np.array([], dtype=object))
    return codes, distinct


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One order-dependent 64-bit hash for each window of ``size`` word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.array([], dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = (out ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return out


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap of 8 MB with the bits of all hashes in ``column`` (bigint) set.

    The bits are merged in Spark; at most a million words reach the driver,
    however many hashes there are. A fuller bitmap lets more rows through to
    the exact join that follows, but never holds back a match.
    """
    bit = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = hashes.where(F.col(column).isNotNull()).select(
        F.shiftright(bit, 6).cast("int").alias("place"),
        F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bits"),
    ).groupBy("place").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    out[words["place"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return out


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` (unsigned) may be in the filter."""
    bit = hashes & np.uint64(FILTER_BITS - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
