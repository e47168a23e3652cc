"""Remove repeated lines from a corpus, also where copies differ slightly.

Lines are normalised (case, digits, punctuation). The words of each line
are dealt into parts by their own hashes, and every part gets a 64-bit SimHash,
which is one block of the line's fingerprint. A changed word touches two parts
at most, so by the pigeonhole principle the lines still share the other blocks.
Lines that share a block are verified by edit similarity. Of lines with one
changed word or letter, or with a tenth of their words changed, 9 in 10 or more
share a block; where a fifth of the words changed, about half do. Of each connected
group of lines the first occurrence stays, in order of document id and line.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.hot_groups import join_groups
from farebox.llm.word_arrays import distinct_words, hash_filter, passes
from farebox.session import cut_lineage

# Blocks of a longer line; further parts are not needed to find lines like it.
BLOCKS = 9
# Lines of up to this many words get one block for each word left out.
SHORT = 12.5
# Different words that a part of a longer line must have to tell lines apart.
LEAST_WORDS = 4
# Letters that the remaining words of a short line must have together.
LEAST_LETTERS = 6
# Digits become 0, ASCII punctuation becomes a space; lower-casing comes first.
_PLAIN = bytes(48 if 48 <= b < 58 else b if 97 <= b < 123 or b >= 128 else 32 for b in range(256))
LINES_SCHEMA = "doc_id bigint, line int, hash bigint, blocks array<bigint>"


def normalised_lines(text: str | None) -> list[list[bytes]]:
    """The normalised words of each line of a text."""
    return [line.split() for line in (text or "").lower().encode("utf-8", "replace").replace(b"\r", b" ").translate(
        _PLAIN[:10] + b"\n" + _PLAIN[11:]).split(b"\n")]


def line_hash(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words))


def _signs(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """64-bit SimHashes from eight-bit vote counts (eight to a number) and the number of voters."""
    votes = np.ascontiguousarray(sums).view(np.uint8).reshape(-1, 64).astype(np.int64)
    return np.packbits(2 * votes > counts[:, None], axis=1).view(np.int64).ravel()


def simhash_blocks(lines: list[list[bytes]]) -> list[np.ndarray]:
    """The fingerprint blocks of each line: SimHashes of parts of its words.

    A line of n words has 3, 6, 12, ... parts, so that a part has four to eight
    words on average. Lines of few parts are dealt several times, by other
    hashes. Where n is near a step, the blocks of both sides are given, so that
    lines of slightly different lengths still meet. Short lines get one block
    for each word left out.
    """
    codes, distinct = distinct_words([w for words in lines for w in words])
    if not len(codes):
        return [np.array([], dtype=np.int64) for _ in lines]
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct], dtype=np.uint64)
    votes = np.unpackbits((hashes * np.uint64(0x9E3779B97F4A7C15)).view(np.uint8).reshape(-1, 8), axis=1).view(np.uint64)
    letters = np.array([len(w) for w in distinct])
    lengths = np.array([len(words) for words in lines])
    starts = np.cumsum(lengths) - lengths
    owners, blocks = [np.array([], dtype=np.int64)], [np.array([], dtype=np.int64)]

    for n in range(2, int(SHORT / 0.95) + 1):
        rows = np.flatnonzero(lengths == n)
        words = codes[starts[rows][:, None] + np.arange(n)]
        for k in range(n if len(rows) else 0):
            rest = np.delete(words, k, axis=1)
            telling = letters[rest].sum(axis=1) >= LEAST_LETTERS
            owners.append(rows[telling])
            blocks.append(_signs(votes[rest[telling]].sum(axis=1, dtype=np.uint64), np.full(telling.sum(), n - 1)))

    def step(n: np.ndarray) -> np.ndarray:
        return np.where(n <= SHORT, -1, np.log2(np.maximum(n, 12) / 12).astype(np.int64))

    low, high = step(lengths * 0.95), step(lengths * 1.05)
    line_of = np.repeat(np.arange(len(lines)), lengths)
    for steps, used in ((low, low >= 0), (high, (high > low) & (high >= 0))):
        parts = (3 << np.maximum(steps, 0))[line_of]
        for deal in range(-(-BLOCKS // 3)):
            place = deal * parts + (hashes >> np.uint64(8 * deal + 8)).astype(np.int64)[codes] % parts
            taken = np.flatnonzero(used[line_of] & (place < BLOCKS))
            if not len(taken):
                continue
            keys = np.sort((line_of[taken] * BLOCKS + place[taken]) * len(distinct) + codes[taken])
            keys = keys[np.diff(keys, prepend=-1) > 0]
            group, code = np.divmod(keys, len(distinct))
            first = np.flatnonzero(np.diff(group, prepend=-1))
            count = np.diff(first, append=len(group))
            telling = count >= LEAST_WORDS
            sums = np.add.reduceat(votes[code], first, axis=0)
            owners.append(group[first][telling] // BLOCKS)
            blocks.append(_signs(sums[telling], count[telling]))
    owner, block = np.concatenate(owners), np.concatenate(blocks)
    order = np.argsort(owner, kind="stable")
    return np.split(block[order], np.searchsorted(owner[order], np.arange(1, len(lines))))


def _common_start(a: str, b: str) -> int:
    """The number of leading characters that two strings share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _least_distance(plus: int, minus: int, rows: int, done: int, left: int) -> int:
    """The least that an edit distance can still become.

    ``plus`` and ``minus`` hold the steps down a column of the distance table
    that has ``rows`` rows, after ``done`` characters with ``left`` to come.
    What remains of the two strings differs in length by some edits at least.
    """
    size = rows // 8 + 1
    up, down = (np.unpackbits(np.frombuffer(bits.to_bytes(size, "little"), dtype=np.uint8), count=rows, bitorder="little")
                for bits in (plus, minus))
    column = np.cumsum(up.view(np.int8) - down.view(np.int8), dtype=np.int64)
    rest = np.abs(np.arange(rows - 1, -1, -1) - left)
    return done + min(abs(rows - left), int((column + rest).min()))


def edit_similarity(a: str, b: str, least: float = 0.0) -> float:
    """One less the edit distance of two strings over the length of the longer one.

    The distance is computed by Hyyrö's bit-parallel method: one column of the
    distance table is held in the bits of two integers. A similarity that turns
    out to be below ``least`` may be given as 0.
    """
    longest = max(len(a), len(b))
    same = _common_start(a, b)
    a, b = a[same:][::-1], b[same:][::-1]
    same = _common_start(a, b)
    a, b = a[same:], b[same:]
    if len(a) < len(b):
        a, b = b, a
    if not b:
        return 1 - len(a) / longest if longest else 1.0
    most = (1 - least) * longest + 1e-9
    places: dict[str, int] = {}
    for i, c in enumerate(b):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(b)) - 1, 1 << (len(b) - 1)
    plus, minus, distance = full, 0, len(b)
    for left, c in zip(range(len(a) - 1, -1, -1), a):
        match = places.get(c, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up = minus | ~(diagonal | plus)
        down = plus & diagonal
        distance += (up & top != 0) - (down & top != 0)
        if distance - left > most:
            return 0.0
        up, down = (up << 1) | 1, down << 1
        plus, minus = (down | ~(diagonal | up)) & full, up & diagonal & full
        if left & 63 == 63 and _least_distance(plus, minus, len(b), len(a) - left, left) > most:
            return 0.0
    return 1 - distance / longest


def few_edits(a: str, b: str, most: float, anchor: int = 6, reach: int = 32) -> bool:
    """Whether a single walk along two strings turns one into the other by at most ``most`` edits.

    At a difference the walk goes on at the nearest place where the next
    ``anchor`` characters agree again. The edits it counts suffice, though
    fewer may do, so False leaves the question open.
    """
    i = j = edits = 0
    while True:
        step = 16
        while step:
            if i + step <= len(a) and a[i:i + step] == b[j:j + step]:
                i, j, step = i + step, j + step, 2 * step
            else:
                step //= 2
        if edits + max(len(a) - i, len(b) - j) <= most:
            return True
        best = None
        for skip in range(min(reach, len(a) - i - anchor + 1)):
            if best and best[0] <= skip:
                break
            at = b.find(a[i + skip:i + skip + anchor], j, j + reach + anchor)
            if at >= 0 and (best is None or max(skip, at - j) < best[0]):
                best = max(skip, at - j), i + skip, at
        if best is None or edits + best[0] > most:
            return False
        edits, i, j = edits + best[0], best[1], best[2]


def _run_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """How often each character occurs, in 256 bins, and each run of three, in 2048 bins."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    runs = (points[:-2] * np.uint32(961) + points[1:-1] * np.uint32(31) + points[2:]) & np.uint32(2047)
    return tuple(np.minimum(np.bincount(bins, minlength=size), 16_000).astype(np.int16)
                 for bins, size in ((points & np.uint32(255), 256), (runs, 2048)))


def _pairs_to_compare(sides: np.ndarray, earlier: list[list[int]]) -> dict[int, np.ndarray]:
    """For each text, the texts before it that it is compared with; texts without any are left out.

    Texts of the same side are not compared, unless all are of one side. Nor
    are texts that meet in a group of ``earlier`` as well: that group compares them.
    """
    holders: dict[int, list[int]] = {}
    for place, groups in enumerate(earlier):
        for g in groups:
            holders.setdefault(g, []).append(place)
    one_side = (sides == sides[0]).all()
    found = {}
    for y in range(1, len(sides)):
        open_ = np.ones(y, dtype=bool) if one_side else sides[:y] != sides[y]
        for g in earlier[y]:
            known = holders[g]
            open_[known[:bisect_left(known, y)]] = False
        if open_.any():
            found[y] = np.flatnonzero(open_)
    return found


def link_similar(texts: list[str], sides: np.ndarray, similarity: float,
                 earlier: list[list[int]] | None = None) -> list[tuple[int, int]]:
    """Pairs of places in ``texts`` that connect all texts which are similar enough.

    Texts of the same side are not compared, unless all are of one side.
    ``earlier`` names for each text the other groups that come before this one;
    texts that meet there are not compared again. Every edit changes one
    character and three runs of three characters at most, so texts whose counts
    differ by more are passed over without computing the distance.
    """
    to_compare = _pairs_to_compare(sides, earlier or [[]] * len(texts))
    if not to_compare:
        return []
    letters, runs = (np.array(counts) for counts in zip(*map(_run_counts, texts)))
    lengths = np.array([len(t) for t in texts])
    group, found = np.arange(len(texts)), []
    for y, left in to_compare.items():
        left = left[group[left] != group[y]]
        for counts, changed in ((letters, 2), (runs, 6)):
            apart = np.abs(counts[left] - counts[y]).sum(axis=1, dtype=np.int64) + np.abs(lengths[left] - lengths[y])
            left = left[apart <= changed * (1 - similarity) * np.maximum(lengths[left], lengths[y]) + 1e-6]
        while len(left):
            x = left[0]
            a, b = texts[x], texts[y]
            if few_edits(a, b, (1 - similarity) * max(len(a), len(b))) or edit_similarity(a, b, similarity) >= similarity:
                found.append((int(x), y))
                group[group == group[x]] = group[y]
                left = left[group[left] != group[y]]
            else:
                left = left[1:]
    return found


def _occurrences(docs: DataFrame) -> DataFrame:
    """Every line that has a word: document, line number, hash, fingerprint blocks."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                rows = [(i, k, words) for i, text in zip(part["doc_id"], part["text"])
                        for k, words in enumerate(normalised_lines(text)) if words]
                if rows:
                    yield pd.DataFrame({
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i, _, _ in rows], dtype="Int64"),
                        "line": np.array([k for _, k, _ in rows], dtype=np.int32),
                        "hash": np.array([line_hash(w) for _, _, w in rows], dtype=np.uint64).view(np.int64),
                        "blocks": simhash_blocks([w for _, _, w in rows])})

    return docs.mapInPandas(measure, LINES_SCHEMA)


def _texts_of(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """(hash, text) for the distinct lines in ``hashes``, read again from the documents."""
    bitmap = docs.sparkSession.sparkContext.broadcast(hash_filter(hashes, "hash"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [b" ".join(w) for text in batch["text"] for w in normalised_lines(text) if w]
            known = np.array([xxhash.xxh3_64_intdigest(w) for w in lines], dtype=np.uint64)
            found = {int(known[i]): i for i in np.flatnonzero(passes(bitmap.value, known))} if len(known) else {}
            if found:
                yield pd.DataFrame({
                    "hash": np.array(list(found), dtype=np.uint64).view(np.int64),
                    "text": [lines[i].decode("utf-8", "replace") for i in found.values()]})

    return docs.select("text").mapInPandas(find, "hash bigint, text string").groupBy("hash").agg(F.first("text").alias("text"))


def _keys_in(distinct: DataFrame, blocks: DataFrame) -> DataFrame:
    """(hash, block) of the lines in ``distinct``, without most blocks that are not in ``blocks``.

    Few blocks are shared, so the others are dropped before they are shuffled.
    """
    bitmap = distinct.sparkSession.sparkContext.broadcast(hash_filter(blocks, "block"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch["blocks"].flatten()
            known = pa.array(passes(bitmap.value, block.to_numpy().view(np.uint64)))
            line = batch["hash"].take(pc.list_parent_indices(batch["blocks"]))
            yield pa.RecordBatch.from_arrays([line.filter(known), block.filter(known)], ["hash", "block"])

    return distinct.select("hash", F.array_distinct("blocks").alias("blocks")).mapInArrow(find, "hash bigint, block bigint")


def _similar_lines(distinct: DataFrame, docs: DataFrame, similarity: float, chunk: int) -> DataFrame:
    """Links (a, b) that connect all lines which share a block and are similar enough.

    Blocks that the very same lines share are compared once, and lines that
    share several blocks only in the lowest of them. Lines that share a block
    are dealt into chunks of about ``chunk`` lines, and each pair of chunks is
    compared by itself. A task therefore holds two chunks at most, and reports
    only links that join lines it had not joined yet.
    """
    keys = distinct.select("hash", F.explode(F.array_distinct("blocks")).alias("block"))
    sharing = keys.groupBy("block").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("hash")).alias("who"), F.min("hash").alias("least")).where("n > 1")
    sizes = cut_lineage(sharing.groupBy("n", "who", "least").agg(F.min("block").alias("block")).select("block", "n"))
    shared = _keys_in(distinct, sizes).join(sizes, "block")
    # A line has a dozen blocks at most.
    places = F.collect_list(F.struct("block", F.ceil(F.col("n") / chunk).cast("int").alias("chunks")))
    placed = cut_lineage(shared.groupBy("hash").agg(places.alias("places")))
    own = F.pmod(F.xxhash64("hash"), F.col("chunks")).cast("int")
    pairs = placed.join(_texts_of(docs, placed.select("hash")), "hash").select(
        "hash", "text", F.col("places.block").alias("blocks"), F.inline("places")).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "hash", "text", "blocks")
    task = ["block", "i", "j"]
    # Comparing takes long for the size of its rows, so the number of tasks is fixed, not left to their size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pairs.repartition(tasks, *task).sortWithinPartitions(*task, "hash")

    def links(block: int, members: list[tuple]) -> list[tuple[int, int]]:
        sides, hashes, texts, blocks = zip(*members)
        earlier = [[b for b in some if b < block] for some in blocks]
        return [(hashes[x], hashes[y]) for x, y in link_similar(list(texts), np.array(sides), similarity, earlier)]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Most groups give a link or none, so the links of many groups are handed on together.
        current, members, found = None, [], []
        for batch in batches:
            for block, i, j, *line in zip(*(batch[c].tolist() for c in ("block", "i", "j", "own", "hash", "text", "blocks"))):
                if (block, i, j) != current:
                    if len(members) > 1:
                        found += links(current[0], members)
                    current, members = (block, i, j), []
                members.append(line)
            yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")
            found = []
        if len(members) > 1:
            yield pd.DataFrame(links(current[0], members), columns=["a", "b"]).astype("int64")

    return dealt.mapInPandas(verify, "a bigint, b bigint")


def repeated_lines(docs: DataFrame, similarity: float = 0.8, chunk: int = 1000) -> DataFrame:
    """(doc_id, line) of every line of ``docs`` (doc_id, text) that repeats an earlier one.

    Lines count from 0. Lines without a word never count as repeats; lines of
    one word repeat only exact copies. Documents without an id come first, as
    one document.
    """
    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    lines = cut_lineage(_occurrences(source))
    place = F.struct("doc_id", "line")
    distinct = cut_lineage(lines.groupBy("hash").agg(
        F.min(place).alias("first"), F.first("blocks").alias("blocks"), F.count("*").alias("n")))
    groups = connected_components(_similar_lines(distinct, source, similarity, chunk))
    linked = distinct.join(groups.withColumnRenamed("node", "hash"), "hash").select("hash", "root", "first")
    keepers = linked.join(linked.groupBy("root").agg(F.min("first").alias("keep")), "root").select("hash", "keep")
    # Lines that stand alone need no decision.
    decided = distinct.join(keepers, "hash", "left").where("n > 1 or keep is not null").select(
        "hash", "n", F.coalesce("keep", "first").alias("keep"))
    return join_groups(lines.select("doc_id", "line", "hash"), decided, ["hash"], "n").where(
        ~F.col("keep").eqNullSafe(place)).select("doc_id", "line").distinct()


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                          text_col: str = "text", removed_col: str | None = None) -> DataFrame:
    """``docs`` with all columns, its texts without the lines that repeat an earlier one.

    ``removed_col`` names an extra column for the number of removed lines. A
    text without repeats stays as it is, NULL included. Rows that share an id
    count as one document: the same lines go from each.
    """
    repeats = repeated_lines(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), similarity)
    gone = repeats.groupBy("doc_id").agg(F.collect_list("line").alias("_gone")).withColumnRenamed("doc_id", "_gone_from")
    lines = F.split(F.col(text_col), "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    joined = docs.join(gone, F.col(id_col).cast("bigint").eqNullSafe(F.col("_gone_from")), "left")
    kept_lines = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(kept_lines)
    out = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns]
    if removed_col:
        out.append(F.coalesce(F.size("_gone"), F.lit(0)).alias(removed_col))
    return joined.select(*out)
