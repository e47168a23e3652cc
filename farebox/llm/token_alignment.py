"""Alignment of two tokenizers' ids on the same texts, and how often their ids meet.

A text is encoded by a byte-level tokenizer (A) and by a SentencePiece model
(B). The ends of the tokens, counted in bytes, are kept in one dictionary for
each tokenizer, from end to token. Ends that both dictionaries hold cut the two
id lists into groups, and within a group every pair of overlapping tokens is a
link.

Neither tokenizer joins a single space to what is before it, so texts are
aligned word by word, and each distinct word only once. Some megabytes of text
at a time become a chunk: the aligned words, the documents as numbers of words,
and how often each pair of ids was linked. The pairs are counted over the whole
corpus, the counts go back to the chunks that hold them, once for each chunk
however common a pair is, and every document is then described from its chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farebox.session import new_work_dir

# A single space between two words; both tokenizers start a new token here.
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# Aligned words that a worker remembers.
REMEMBERED = 300_000
CHUNKS_SCHEMA = ("chunk bigint, ids array<bigint>, words_in array<bigint>, words binary, sizes binary, links binary, "
                 "steps binary, pairs array<bigint>, counts array<bigint>")
ALIGNED_SCHEMA = ("id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                  "count_sum bigint, groups string")


def align_ids(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links of two token lists, given the tokens' sizes in bytes: token of A, token of B (from 0), and step.

    The step says what is new in a link: the token of A (1), the token of B (2),
    or both (3), which starts a group. Both lists must add up to the same length.
    """
    end_a, end_b = np.cumsum(a_sizes), np.cumsum(b_sizes)
    index_a, index_b = dict(zip(end_a.tolist(), range(len(end_a)))), dict(zip(end_b.tolist(), range(len(end_b))))
    cuts = sorted(index_a.keys() & index_b.keys())
    # Inside a group, each stretch between neighbouring ends lies in one token of either list.
    ends = np.union1d(end_a, end_b)
    i, j = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
    steps = np.ones(len(ends), dtype=np.uint8)
    steps[1:][i[1:] == i[:-1]] = 2
    steps[np.r_[0, np.searchsorted(ends, cuts[:-1]) + 1]] = 3
    return i, j, steps


def group_text(a: list[str], b: list[str], steps: bytes) -> str:
    """The groups of linked ids as ``a1,a2|b1;a3|b2``."""
    groups: list[tuple[list[str], list[str]]] = []
    for x, y, step in zip(a, b, steps):
        if step == 3:
            groups.append(([x], [y]))
        else:
            groups[-1][step - 1].append(x if step == 1 else y)
    return ";".join([f"{','.join(left)}|{','.join(right)}" for left, right in groups])


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes each that hold the largest; the width comes first."""
    width = next(w for w in (1, 2, 4, 8) if int(numbers.max(initial=0)) < 1 << 8 * w)
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, dtype=f"<u{packed[0]}", offset=1).astype(np.int64)


def _byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each entry of a byte-level vocabulary, which writes every byte as one character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}
    out = [b""] * tokenizer.get_vocab_size()
    for entry, i in tokenizer.get_vocab().items():
        out[i] = bytes(map(byte_of.__getitem__, entry))
    return out


def _piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    coded = [_BYTE_PIECE.fullmatch(p) if model.is_byte(i) else None for i, p in enumerate(pieces)]
    return [bytes([int(byte[1], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in zip(pieces, coded)]


@lru_cache(maxsize=1)
def word_aligner(byte_level_json: str, piece_model: bytes) -> Callable[[list[str]], list[tuple | None]]:
    """A function from texts to (links, steps), where a link is a 64-bit number, id of A << 32 | id of B.

    A text with a space before it is what both tokenizers encode. The result is
    None where the tokens of either do not spell exactly that.
    """
    tokenizer, pieces = Tokenizer.from_str(byte_level_json), SentencePieceProcessor(model_proto=piece_model)
    tokenizer.encode_special_tokens = True
    of_a, of_b = _byte_level_tokens(tokenizer), _piece_tokens(pieces)
    a_sizes, b_sizes = np.array(list(map(len, of_a))), np.array(list(map(len, of_b)))
    known: dict[str, tuple | None] = {}

    def learn(rows: list[list[str]]) -> None:
        """Align rows of words, each row as one text, and remember every word's part."""
        texts, words = list(map(" ".join, rows)), [w for row in rows for w in row]
        a = [i for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False) for i in e.ids]
        b = [i for ids in pieces.encode(texts, num_threads=1) for i in ids]
        spelled = [b" " + w.encode("utf-8", "replace") for w in words]
        ends, whole = np.cumsum(list(map(len, spelled))), b"".join(spelled)
        if b"".join(map(of_a.__getitem__, a)) == whole and b"".join(map(of_b.__getitem__, b)) == whole:
            a, b = np.array(a), np.array(b)
            end_a, end_b = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
            exact = all((e[np.searchsorted(e, ends)] == ends).all() for e in (end_a, end_b))
        else:
            exact = False
        if exact:
            i, j, steps = align_ids(a_sizes[a], b_sizes[b])
            links, steps = (a[i] << 32 | b[j]).astype("<i8").tobytes(), steps.tobytes()
            cuts = [0, *np.searchsorted(end_a[i], ends, "right").tolist()]
            known.update((w, (links[8 * s:8 * e], steps[s:e])) for w, (s, e) in zip(words, pairwise(cuts)))
        elif len(words) == 1:
            known[words[0]] = None
        else:
            # Some word is not spelled exactly; halving finds it.
            parts = rows if len(rows) > 1 else [[w] for w in words]
            learn(parts[:len(parts) // 2])
            learn(parts[len(parts) // 2:])

    def aligned(texts: list[str]) -> list[tuple | None]:
        new = [t for t in texts if t not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = texts
        # White space at the end of a word would merge with the space before the next.
        loose = [t for t in new if t[0].isspace() or t[-1].isspace()]
        tidy = [t for t in new if not (t[0].isspace() or t[-1].isspace())]
        rows = [[t] for t in loose] + [tidy[k:k + 200] for k in range(0, len(tidy), 200)]
        for start in range(0, len(rows), 50):
            learn(rows[start:start + 50])
        return list(map(known.__getitem__, texts))

    return aligned


def _chunk(number: int, ids: list, texts: list[list[str]], aligned: Callable) -> dict:
    """One row of the chunk table for documents given as lists of words."""
    codes, distinct = pd.factorize(np.array([w for words in texts for w in words], dtype=object)) if any(texts) else (
        np.array([], dtype=np.int64), [])
    found = aligned(list(distinct))
    lengths = np.array([len(words) for words in texts])
    ends = np.cumsum(lengths)
    broken = np.array([f is None for f in found], dtype=bool)
    if broken.any():
        # A text with a word that is not spelled exactly has no tokens at all.
        bad = np.diff(np.r_[0, np.cumsum(broken[codes])][np.r_[0, ends]]) > 0
        codes, lengths = codes[~np.repeat(bad, lengths)], np.where(bad, 0, lengths)
        found = [f or (b"", b"") for f in found]
    links = np.frombuffer(b"".join([links for links, _ in found]), dtype=np.int64)
    pairs, places = np.unique(links, return_inverse=True)
    n_links = np.array([len(steps) for _, steps in found], dtype=np.int64)
    times = np.repeat(np.bincount(codes, minlength=len(found)), n_links)
    counts = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(counts, places, times)
    return {"chunk": number, "ids": ids, "words_in": lengths, "words": _packed(codes), "sizes": _packed(n_links),
            "links": _packed(places), "steps": b"".join([steps for _, steps in found]), "pairs": pairs, "counts": counts}


def aligned_chunks(docs: DataFrame, byte_level_file: str, piece_file: str, chunk_chars: int) -> DataFrame:
    """Chunks of about ``chunk_chars`` characters of ``docs`` (id, text), or of one longer document."""
    context = docs.sparkSession.sparkContext
    models = context.broadcast((Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()))
    numbers, blob = pa.list_(pa.int64()), pa.binary()
    kinds = {"chunk": pa.int64(), "ids": numbers, "words_in": numbers, "words": blob, "sizes": blob, "links": blob,
             "steps": blob, "pairs": numbers, "counts": numbers}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = word_aligner(*models.value)
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            chunk = _chunk(number, ids, texts, aligned)
            return pa.record_batch({c: pa.array([chunk[c]], kind) for c, kind in kinds.items()})

        for batch in batches:
            for i, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(i)
                texts.append(_WORD_GAP.split(text) if text else [])
                size += len(text)
                if size >= chunk_chars:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield row()

    return docs.mapInArrow(align, CHUNKS_SCHEMA)


def pair_counts(chunks: DataFrame) -> DataFrame:
    """(pair, n, best) over all chunks; ``best`` is true for the most frequent pairs of an id of B."""
    each = chunks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
    totals = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("n"))
    b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = totals.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    return totals.withColumn("b", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each chunk, from its words and the corpus-wide counts of its pairs."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch[c][k] for c in batch.schema.names}
            codes, links = _unpacked(row["words"].as_py()), _unpacked(row["links"].as_py())
            steps = np.frombuffer(row["steps"].as_py(), dtype=np.uint8)
            ends = np.r_[0, np.cumsum(_unpacked(row["sizes"].as_py()))]
            stops = np.r_[0, np.cumsum(row["words_in"].values.to_numpy())]
            pair, totals, best = [row[c].values.to_numpy(zero_copy_only=False).astype(np.int64)[links] if len(links) else links
                                  for c in ("told_pairs", "totals", "best")]

            def per_document(of_link: np.ndarray) -> np.ndarray:
                of_word = np.diff(np.r_[0, np.cumsum(of_link)][ends])
                return np.diff(np.r_[0, np.cumsum(of_word[codes])][stops])

            figures = [per_document(f.astype(np.int64)) for f in (steps != 2, steps != 1, steps == 3, steps > 0, best, totals)]
            a, b = list(map(str, (pair >> 32).tolist())), list(map(str, (pair & (1 << 32) - 1).tolist()))
            groups = [group_text(a[i:j], b[i:j], steps[i:j].tobytes()) for i, j in pairwise(ends.tolist())]
            for start in range(0, len(stops) - 1, 500):
                end = min(start + 500, len(stops) - 1)
                texts = [";".join([groups[c] for c in codes[i:j].tolist()]) for i, j in pairwise(stops[start:end + 1].tolist())]
                yield pa.record_batch(
                    [row["ids"].values[start:end], *[pa.array(f[start:end]) for f in figures], pa.array(texts, pa.string())],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def aligned_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                   chunk_chars: int = 2_000_000) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every row of ``docs``.

    Returns the id and

    * ``n_a``, ``n_b``: numbers of tokens; A encodes the text with a space
      before it, as B does by itself; strings of special tokens are plain text;
    * ``n_groups``, ``groups``: the shortest stretches with common ends, as text
      ``a1,a2|b1;a3|b2`` of ids of A and B;
    * ``n_links``: pairs of tokens that overlap;
    * ``count_sum``: for every link, how many links of the corpus join the same
      two ids, summed;
    * ``n_best``: links whose count is the highest that their id of B has.

    NULL and empty texts, and texts that either tokenizer does not spell exactly,
    have no tokens. Every row counts by itself, repeated rows and rows without
    an id too; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    path = f"{new_work_dir(spark, 'token-alignment')}/chunks"
    aligned_chunks(rows, byte_level_file, piece_file, chunk_chars).write.parquet(path)
    chunks = spark.read.schema(CHUNKS_SCHEMA).parquet(path)
    asked = chunks.select("chunk", F.explode("pairs").alias("pair"))
    told = asked.join(pair_counts(chunks), "pair").groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("pair", "n", "best"))).alias("told")).select(
        "chunk", F.col("told.pair").alias("told_pairs"), F.col("told.n").alias("totals"), F.col("told.best").alias("best"))
    parts = chunks.drop("pairs", "counts").join(told, "chunk", "left")
    return parts.mapInArrow(_describe, ALIGNED_SCHEMA).withColumnRenamed("id", id_col)
