"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

A document's fingerprint has 64 bits; each is the majority of that bit over
the hashes of the document's word shingles. Documents whose fingerprints
differ in few bits are linked, and linked documents form groups.

To find the links, the 64 bits are dealt into partitions, correlated bits
together. Each partition gets a threshold of its own. If two fingerprints
differ in at most d bits, some partition differs in no more than its
threshold, as long as the thresholds, each plus one, add up to d + 1. The
thresholds are chosen by dynamic programming on the number of probes and the
estimated number of candidates. Candidates are then verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.session import cut_lineage

BITS = 64
SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased, words are runs of characters other than ASCII white
    space, repeated shingles count each time. A text with fewer words than a
    shingle has one shingle, all its words.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a bigint; NULL counts as an empty text."""

    @F.pandas_udf("bigint")
    def simhash(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in part], dtype="int64")

    return simhash(text)


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set (64 x 64), over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS), dtype=np.int64)
        n = 0
        for batch in batches:
            bits = np.unpackbits(batch["fp"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little").astype(np.float32)
            both += np.rint(bits.T @ bits).astype(np.int64)
            n += len(bits)
        yield pd.DataFrame({"cell": np.arange(-1, BITS * BITS), "n": np.r_[n, both.ravel()]})

    rows = prints.select("fp").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = {r["cell"]: r["n"] for r in rows}
    return cells.get(-1, 0), np.array([cells.get(i, 0) for i in range(BITS * BITS)], dtype=float).reshape(BITS, BITS)


def correlated_groups(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of nearly equal size, correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    links = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda i: (links[i, sorted(left)].sum(), -i))]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda i: (links[i, group].sum(), -i))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(both: np.ndarray, n: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Partitions (bits, threshold) that find all pairs within ``max_distance`` at the least estimated cost.

    The cost of a partition is its probes plus its expected candidate pairs,
    from the share of fingerprints with each bit set. A partition may go
    unused. One to ``max_distance`` + 1 partitions are compared.
    """
    ones = np.diag(both) / max(n, 1)
    differ = 2 * ones * (1 - ones)
    best_cost, best = np.inf, []
    for parts in range(1, max_distance + 2):
        groups = correlated_groups(both, n, parts)
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            chance = np.array([1.0])
            for b in group:
                chance = np.convolve(chance, [1 - differ[b], differ[b]])
            nxt: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for credit in range(max_distance + 2 - used):
                    probes = sum(comb(len(group), t) for t in range(credit))
                    more = n * probes + n * n / 2 * chance[:credit].sum()
                    plan = (cost + more, chosen + [(group, credit - 1)] * (credit > 0))
                    if used + credit not in nxt or plan[0] < nxt[used + credit][0]:
                        nxt[used + credit] = plan
            plans = nxt
        cost, chosen = plans[max_distance + 1]
        if cost < best_cost:
            best_cost, best = cost, chosen
    return best


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _flips(bits: list[int], most: int) -> list[int]:
    """All masks that flip at most ``most`` of ``bits``."""
    return [_signed(sum(1 << b for b in some)) for t in range(most + 1) for some in combinations(bits, t)]


def _ball_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """All links within ``max_distance`` by meeting points instead of pairs.

    Two fingerprints within an even distance d share a point at most d/2 bits
    from either; for an odd one they share an edge between two such points.
    At most as many fingerprints as a ball has points meet at one point, so
    groups stay bounded however many near copies there are.
    """
    points = prints.select("fp", F.explode(F.array(*map(F.lit, _flips(list(range(BITS)), max_distance // 2)))).alias("m")
                           ).select("fp", F.col("fp").bitwiseXOR(F.col("m")).alias("point"))
    keys = ["point"]
    if max_distance % 2:
        points = points.select("fp", "point", F.posexplode(F.array(*map(F.lit, _flips(list(range(BITS)), 1)[1:]))).alias(
            "bit", "m")).select("fp", "bit", F.least("point", F.col("point").bitwiseXOR(F.col("m"))).alias("point"))
        keys = ["point", "bit"]
    met = points.groupBy(*keys).agg(F.collect_set("fp").alias("all")).where(F.size("all") > 1)
    return met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b").distinct()


def near_links(prints: DataFrame, max_distance: int = 2, crowd: int = 64) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` within ``max_distance`` bits.

    Partition values shared by up to ``crowd`` fingerprints are compared pair
    by pair. Fingerprints that meet a more crowded value are linked through
    shared neighbouring points instead, which gives the same groups without
    listing the pairs.
    """
    n, both = bit_agreement(prints)
    plan = allocate_thresholds(both, n, max_distance)
    masks = [_signed(sum(1 << b for b in bits)) for bits, _ in plan]

    def keyed(flips: list[list[int]]) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip)).alias("key"))
                for i, (mask, some) in enumerate(zip(masks, flips)) for flip in some]
        return prints.select("fp", F.explode(F.array(*keys)).alias("k")).select("fp", "k.part", "k.key")

    index = keyed([[0]] * len(plan))
    probes = keyed([_flips(bits, threshold) for bits, threshold in plan])
    sizes = index.groupBy("part", "key").agg(F.count("*").alias("n"))
    if all(threshold == 0 for _, threshold in plan):
        sizes = sizes.where("n > 1")
    sizes = cut_lineage(sizes)
    crowded = probes.join(sizes.where(F.col("n") > crowd), ["part", "key"], "left_semi").select("fp").distinct()
    light = index.join(sizes.where(F.col("n") <= crowd), ["part", "key"], "left_semi")
    pairs = probes.withColumnRenamed("fp", "a").join(light.withColumnRenamed("fp", "b"), ["part", "key"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).select("a", "b")
    return pairs.unionAll(_ball_links(crowded, max_distance))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id that links lead to. Documents
    without words (NULL text included) have fingerprint 0 and link to each
    other. Repeated rows give repeated results; a row without an id takes the
    group's smallest id, or NULL if no row of the group has one.
    """
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("id").alias("least")))
    members = connected_components(near_links(distinct.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    grouped = distinct.join(members, "fp")
    roots = grouped.groupBy("root").agg(F.min("least").alias("of_group"))
    linked = grouped.join(roots, "root").select("fp", "of_group")
    smallest = distinct.join(linked, "fp", "left").select("fp", F.coalesce("of_group", "least").alias("component_id"))
    return prints.join(smallest, "fp").select(
        F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")
