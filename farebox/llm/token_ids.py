"""Token ids of a corpus in compact binary blocks, coded with Simple-8b.

Every 64-bit word starts with a 4-bit selector that says how many ids follow
in it and how wide they are: many small ids or a few large ones. Ids that do
not fit 60 bits are kept in a list of their own, and their word holds the
place in that list. Words are grouped into runs of 65,536 ids with their word
offsets, so that a reader can decode any run alone; all words with the same
selector are decoded at once.

The corpus is written as a Parquet table in order of document id. One row
holds whole documents:

    shard, part       place of the row in the corpus, in this order
    doc_ids, lengths  the documents and their numbers of ids
    words             the coded ids, little-endian 64-bit words
    run_words         the word offset of each run of 65,536 ids
    large             ids of more than 60 bits, as decimal text

Spark's committers write the files, so a lost executor leaves no half-written
shard, and any storage that Spark can reach will do.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Ids per word and bits per id of selectors 1 to 14; selector 0 is a place in the list of large ids.
LAYOUT = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
          (2, 30), (1, 60)]
RUN = 1 << 16
BLOCK_SCHEMA = ("shard int, part int, doc_ids array<bigint>, lengths array<bigint>, words binary, "
                "run_words array<bigint>, large array<string>")
# A space inside or at the end of a longer run of white space: the words around it are not independent.
_TIED_SPACE = re.compile(r"\s \s|\s \Z")


def _pack_run(ids: np.ndarray, large: list[int]) -> np.ndarray:
    """Code one run of ids; ids of more than 60 bits are appended to ``large``."""
    n = len(ids)
    padded = np.concatenate([ids, np.zeros(60, dtype=np.uint64)])
    edges = np.array([1 << k for k in range(61)], dtype=np.uint64)
    width = np.searchsorted(edges, padded, "right").astype(np.uint8)
    selector = np.zeros(n, dtype=np.uint8)
    widest, reach = width, 1
    for k in range(len(LAYOUT), 0, -1):
        count, bits = LAYOUT[k - 1]
        if count > reach:
            # The widest of ``count`` ids, from two overlapping shorter stretches.
            steps = count - reach
            while steps > 0:
                hop = min(reach, steps)
                widest = np.maximum(widest[:-hop], widest[hop:])
                reach, steps = reach + hop, steps - hop
        selector[widest[:n] <= bits] = k
    jump = np.array([1] + [count for count, _ in LAYOUT], dtype=np.uint8)[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += jump[at]
    starts_ = np.array(starts, dtype=np.int64)
    chosen = selector[starts_]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k in np.unique(chosen):
        where = np.flatnonzero(chosen == k)
        if k == 0:
            words[where] |= np.arange(len(large), len(large) + len(where), dtype=np.uint64)
            large.extend(int(x) for x in ids[starts_[where]])
            continue
        count, bits = LAYOUT[k - 1]
        for slot in range(count):
            words[where] |= padded[starts_[where] + slot] << np.uint64(slot * bits)
    return words


def pack(ids: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """Simple-8b words of ``ids`` (unsigned), the word offset of each run, and the large ids."""
    ids = np.asarray(ids, dtype=np.uint64)
    large: list[int] = []
    runs = [_pack_run(ids[k:k + RUN], large) for k in range(0, len(ids), RUN)]
    offsets = np.cumsum([0] + [len(r) for r in runs])[:-1].tolist() if runs else []
    return b"".join(r.astype("<u8").tobytes() for r in runs), offsets, large


def unpack(words: bytes, run_words: list[int], large: list[int], n_ids: int) -> np.ndarray:
    """The ids that ``pack`` coded."""
    coded = np.frombuffer(words, dtype="<u8")
    counts = np.array([1] + [count for count, _ in LAYOUT] + [0])
    out = np.empty(n_ids, dtype=np.uint64)
    bounds = [*run_words, len(coded)]
    for r, (first, last) in enumerate(zip(bounds, bounds[1:])):
        run = coded[first:last]
        selector = (run >> np.uint64(60)).astype(np.int64)
        ends = np.cumsum(counts[selector])
        part = np.empty(ends[-1], dtype=np.uint64)
        for k in np.unique(selector):
            where = np.flatnonzero(selector == k)
            at = ends[where] - counts[k]
            if k == 0:
                part[at] = [int(large[i]) for i in run[where]]
                continue
            count, bits = LAYOUT[k - 1]
            for slot in range(count):
                part[at + slot] = (run[where] >> np.uint64(slot * bits)) & np.uint64((1 << bits) - 1)
        size = min(RUN, n_ids - r * RUN)
        out[r * RUN:r * RUN + size] = part[:size]
    return out


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str, remembered: int = 600_000) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids (little-endian 32-bit), for a byte-level BPE definition.

    Such a tokenizer splits before a single space, so words repeat as whole
    units: each distinct word is encoded once and remembered (at most
    ``remembered`` words), also for later tasks of the same worker. Texts where
    a space is tied to other white space, and texts with the string of a special
    token, which has an id of its own, are encoded as they are.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    # A byte-level piece has one character for each byte.
    sizes = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
    for piece, i in tokenizer.get_vocab().items():
        sizes[i] = len(piece)
    known: dict[str, bytes] = {}

    def ids_of(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def remember(words: list[str]) -> None:
        """Encode words in long rows, which costs less than one by one, and cut the ids at the words' ends."""
        for start in range(0, len(words), 20_000):
            some = [" " + w for w in words[start:start + 20_000]]
            ids = b"".join(ids_of(["".join(some[k:k + 200]) for k in range(0, len(some), 200)]))
            ends = np.cumsum([len(w.encode("utf-8", "replace")) for w in some])
            cuts = 4 * np.searchsorted(np.cumsum(sizes[np.frombuffer(ids, dtype=np.uint32)]), ends, "left") + 4
            known.update(zip(words[start:], map(ids.__getitem__, map(slice, [0, *cuts[:-1].tolist()], cuts.tolist()))))

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > remembered:
            known.clear()
        out: list[bytes] = [b""] * len(texts)
        whole, parted = [], []
        for i, text in enumerate(texts):
            if _TIED_SPACE.search(text) or any(s in text for s in special):
                whole.append(i)
            else:
                first, *words = text.split(" ")
                parted.append((i, first, words))
        new = list({w for _, _, words in parted for w in words if w not in known})
        # An empty word, or one that starts with white space, would merge with the end of the word before it.
        loose = [w for w in new if not w or w[0].isspace()]
        known.update(zip(loose, ids_of([" " + w for w in loose])))
        remember([w for w in new if w and not w[0].isspace()])
        heads = ids_of([first for _, first, _ in parted])
        for (i, _, words), head in zip(parted, heads):
            out[i] = head + b"".join(map(known.__getitem__, words))
        for i, ids in zip(whole, ids_of([texts[i] for i in whole])):
            out[i] = ids
        return out

    return encode


def token_blocks(docs: DataFrame, tokenizer_file: str, end_id: int | None, id_col: str = "doc_id",
                 text_col: str = "text", block_ids: int = 1 << 20) -> DataFrame:
    """The rows of a token file: documents in order of id, NULL ids first, each followed by ``end_id``.

    A NULL text is encoded as an empty one. Rows with equal ids follow each
    other, ordered by a hash of their text. A row of the file closes once it
    holds ``block_ids`` ids.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(definition.value)
        shard, part = TaskContext.get().partitionId(), 0
        ids, parts, size = [], [], 0

        def block() -> pd.DataFrame:
            words, run_words, large = pack(np.frombuffer(b"".join(parts), dtype="<u4"))
            return pd.DataFrame({
                "shard": [shard], "part": [part], "doc_ids": [ids], "lengths": [[len(p) // 4 for p in parts]],
                "words": [words], "run_words": [run_words], "large": [[str(i) for i in large]]})

        for batch in batches:
            texts = batch["text"].tolist()
            names = [None if missing else int(i) for i, missing in zip(batch["id"], batch["no_id"])]
            for start in range(0, len(texts), 500):
                for name, coded in zip(names[start:start + 500], encoder(texts[start:start + 500])):
                    ids.append(name)
                    parts.append(coded + end)
                    size += len(parts[-1])
                    if size >= 4 * block_ids:
                        yield block()
                        part, ids, parts, size = part + 1, [], [], 0
        if ids:
            yield block()

    rows = docs.select(F.col(id_col).cast("bigint").alias("i"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("i").sortWithinPartitions("i", F.xxhash64("text"))
    return ordered.select(
        F.coalesce("i", F.lit(0)).alias("id"), F.col("i").isNull().alias("no_id"), "text").mapInPandas(encode, BLOCK_SCHEMA)


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None, **columns: str) -> None:
    """Encode ``docs`` and write their token file to the new folder ``path``."""
    token_blocks(docs, tokenizer_file, end_id, **columns).write.mode("errorifexists").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start (ids of all documents before it), ids (binary, 32-bit little-endian)."""
    blocks = spark.read.parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)
    # One small row per block of about a million ids.
    starts = blocks.select("shard", "part", total.alias("n")).withColumn(
        "start", F.sum("n").over(Window.orderBy("shard", "part")) - F.col("n")).drop("n")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths = np.asarray(row.lengths, dtype=np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(row.words, list(row.run_words), list(row.large), int(ends[-1])).astype("<u4")
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], dtype="Int64"),
                    "start": row.start + ends - lengths,
                    "ids": [ids[e - n:e].tobytes() for n, e in zip(lengths, ends)]})

    return blocks.join(starts, ["shard", "part"]).select(
        "doc_ids", "lengths", "words", "run_words", "large", "start").mapInPandas(
        decode, "doc_id bigint, start bigint, ids binary")
