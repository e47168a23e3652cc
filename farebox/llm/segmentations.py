"""Sampled segmentations of texts into SentencePiece pieces, without replacement.

A text has many segmentations into pieces of a vocabulary. Each gets a
probability, and the ``k`` with the largest Gumbel-perturbed log-probability
are drawn: a sample without replacement. They are found by best-first search.
Summing the lattice backwards gives the exact probability of everything that
follows a place, so the perturbed value of a whole set of segmentations can
be drawn before any of them is spelled out. The search follows the best set
to its best member, splits off what it passes by as new sets with values of
their own (each below its parent's), and takes up the best of these next.

Pieces never cross from a word into the next space, so the lattice of each
distinct word is built once for many documents. Random numbers depend on the
document's key, the place in the text and the seed only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.word_arrays import distinct_words

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, their log-probabilities (-inf: never used), and a trie over their characters."""

    pieces: list[str]
    log_p: np.ndarray
    byte_ids: np.ndarray
    keys: np.ndarray  # hash table of parent state << 21 | character, -1 where a slot is free
    states: np.ndarray  # the state that the key of each slot leads to
    piece_of: np.ndarray  # the piece that ends in a state, or -1


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    """The first slot to look for each key in a hash table of ``size`` slots, a power of two."""
    with np.errstate(over="ignore"):
        return ((keys.view(np.uint64) * _ODD) >> np.uint64(65 - size.bit_length())).view(np.int64)


def _hash_table(entries: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values by slot; a key whose slot is taken moves on to the next free one."""
    size = 4 << len(entries).bit_length()
    keys, values = np.full(size, -1, dtype=np.int64), np.zeros(size, dtype=np.int64)
    for key, slot in zip(entries, _slots(np.array(list(entries), dtype=np.int64), size).tolist()):
        while keys[slot] >= 0:
            slot = (slot + 1) % size
        keys[slot], values[slot] = key, entries[key]
    return keys, values


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each key in ``table``, and whether it is there."""
    at = _slots(keys, len(table))
    held = table[at]
    known = held == keys
    open_ = np.flatnonzero(~known & (held >= 0))
    while len(open_):
        at[open_] = (at[open_] + 1) % len(table)
        held = table[at[open_]]
        known[open_] = held == keys[open_]
        open_ = open_[(held != keys[open_]) & (held >= 0)]
    return at, known


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece BPE model.

    Such a model ranks its pieces by the order in which they were merged. By
    Zipf's law the probability of a piece is taken to fall with its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    odd = np.array([model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(len(pieces))])
    byte = np.array([model.is_byte(i) for i in range(len(pieces))])
    rank = np.array([-model.get_score(i) for i in range(len(pieces))])
    rank[odd] = np.inf
    rank[byte] = rank[~odd].max()
    weight = 1 / (rank + 10)
    with np.errstate(divide="ignore"):
        log_p = np.log(weight / weight.sum())
    byte_ids = np.full(256, -1)
    for i in np.flatnonzero(byte):
        byte_ids[int(pieces[i][3:5], 16)] = i
    trie: dict[int, int] = {}
    ends = {}
    for i, piece in enumerate(pieces):
        if odd[i] or byte[i]:
            continue
        state = 0
        for c in piece:
            state = trie.setdefault(state << 21 | ord(c), len(trie) + 1)
        ends[state] = i
    piece_of = np.full(len(trie) + 1, -1)
    piece_of[list(ends)] = list(ends.values())
    return Vocabulary(pieces, log_p, byte_ids, *_hash_table(trie), piece_of)


@dataclass
class Lattice:
    """Edges of the lattices of distinct units; a node is a character of a unit."""

    unit_start: np.ndarray
    first: np.ndarray  # the first edge of each node
    to: np.ndarray  # the node an edge leads to, -1 at the end of the unit
    piece: np.ndarray  # -1: the character's bytes
    log_q: np.ndarray  # log-probability of the edge among all ways to go on
    reach: np.ndarray  # running total of the probabilities of a node's edges, 1 at the last
    chars: np.ndarray


def build_lattice(units: list[str], vocabulary: Vocabulary) -> Lattice:
    text = "".join(units)
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    lengths = np.array([len(u) for u in units])
    end = np.repeat(np.cumsum(lengths), lengths)
    n = len(chars)
    places, state = np.arange(n, dtype=np.int32), np.zeros(n, dtype=np.int64)
    sources, targets, found = [], [], []
    size = 0
    while len(places):
        at, known = _look_up(vocabulary.keys, state << 21 | chars[places + size])
        size += 1
        places, state = places[known], vocabulary.states[at[known]]
        piece = vocabulary.piece_of[state].astype(np.int32)
        whole = piece >= 0
        sources.append(places[whole])
        targets.append(places[whole] + size)
        found.append(piece[whole])
        inside = places + size < end[places]
        places, state = places[inside], state[inside]
    # Characters that are no piece themselves are spelled in bytes.
    spelled = np.ones(n, dtype=bool)
    spelled[sources[0]] = False
    bare = np.flatnonzero(spelled).astype(np.int32)
    # The longest piece of a node comes first: it is the likeliest, so a draw mostly ends there.
    levels = [*zip(sources[::-1], targets[::-1], found[::-1]), (bare, bare + 1, np.full(len(bare), -1, dtype=np.int32))]
    counts = np.zeros(n, dtype=np.int64)
    for places, _, _ in levels:
        counts[places] += 1
    first = np.concatenate([[0], np.cumsum(counts)])
    free = first[:-1].copy()
    source, target, piece = (np.empty(first[-1], dtype=np.int32) for _ in range(3))
    for places, ends, pieces in levels:
        at = free[places]
        source[at], target[at], piece[at] = places, ends, pieces
        free[places] += 1
    log_p = vocabulary.log_p[piece]
    width = 1 + (chars[bare] >= 0x80) + (chars[bare] >= 0x800) + (chars[bare] >= 0x10000)
    log_p[first[bare + 1] - 1] = width * vocabulary.log_p[vocabulary.byte_ids[0]]
    # Log-probability of all ways from a node to the end of its unit, from the last character back.
    ways = np.zeros(n + 1)
    left = end - np.arange(n)
    longest = int(left.max(initial=0))
    closing = target == end[source]
    by_left = np.argsort(left.astype(np.uint16) if longest < 1 << 16 else left, kind="stable")
    bounds = np.cumsum(np.bincount(left, minlength=longest + 1))
    counts = counts[by_left]
    starts = np.concatenate([[0], np.cumsum(counts)])
    edges = np.repeat(first[by_left] - starts[:-1], counts) + np.arange(len(source))
    # Nothing follows the end of a unit: node n, with one way of probability 1.
    following = np.where(closing, n, target)[edges]
    sums = log_p[edges]
    for a, b in zip(bounds, bounds[1:]):
        if a == b:
            continue
        here = sums[starts[a]:starts[b]]
        here += ways[following[starts[a]:starts[b]]]
        begins = starts[a:b] - starts[a]
        top = np.maximum.reduceat(here, begins)
        ways[by_left[a:b]] = top + np.log(np.add.reduceat(np.exp(here - np.repeat(top, counts[a:b])), begins))
    total = np.empty(len(source))
    total[edges] = sums
    log_q = np.minimum(total - ways[source], 0)
    running = np.cumsum(np.exp(log_q))
    before = np.r_[0, running][first[:-1]]
    reach = running - before[source]
    reach[first[1:] - 1] = 1
    return Lattice(np.cumsum(lengths) - lengths, first, np.where(closing, -1, target), piece, log_q, reach, chars)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _uniform(keys: np.ndarray, step: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on ``keys`` and ``step`` only."""
    with np.errstate(over="ignore"):
        return ((_mixed(keys + _ODD * np.uint64(step + 1)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53


def _walk(lattice: Lattice, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled edges from each node to the end of its unit, in order; and the place in ``nodes`` of each."""
    owners, edges = [], []
    active = np.flatnonzero(nodes >= 0)
    at, step = nodes[active], 0
    while len(active):
        edge, aim = lattice.first[at], _uniform(keys[active], step)
        beyond = np.flatnonzero(lattice.reach[edge] <= aim)
        while len(beyond):
            edge[beyond] += 1
            beyond = beyond[lattice.reach[edge[beyond]] <= aim[beyond]]
        owners.append(active)
        edges.append(edge)
        at = lattice.to[edge]
        active, at, step = active[at >= 0], at[at >= 0], step + 1
    if not owners:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    owner, edge = np.concatenate(owners), np.concatenate(edges)
    order = np.argsort(owner, kind="stable")
    return edge[order], owner[order]


@dataclass
class _Path:
    edges: np.ndarray
    units: np.ndarray  # the unit of the text that each edge lies in
    log_q: np.ndarray
    value: float
    start: int  # the first step that was this path's own choice
    passed: list[int]  # edges ruled out at that step
    rest: np.ndarray  # perturbed values of the sets split off at each own step


def _split_off(lattice: Lattice, paths: list[_Path], keys: np.ndarray) -> None:
    """Draw the values of the sets that each path passes by: Gumbel values below the path's own."""
    own = np.concatenate([p.log_q[p.start:] for p in paths])
    with np.errstate(divide="ignore"):
        # Log-probability of the other edges of each node, -inf for an only way out.
        phi = np.where(own > -1e-14, -np.inf, np.log(-np.expm1(own))).astype(np.float32).astype(np.float64)
    sizes = np.array([len(p.edges) - p.start for p in paths])
    ends = np.cumsum(sizes)
    for path, a, b in zip(paths, ends - sizes, ends):
        if path.passed and a < b:
            others = 1 - np.exp(lattice.log_q[[*path.passed, path.edges[path.start]]]).sum()
            phi[a] = np.float32(np.log(others)) if others > 1e-12 else -np.inf
        phi[a:b] += path.log_q[:path.start].sum() + np.cumsum(own[a:b]) - own[a:b]
    place = np.arange(len(own)) + np.repeat([p.start for p in paths] - (ends - sizes), sizes)
    with np.errstate(over="ignore"):
        uniform = _uniform(np.repeat(keys, sizes) + place.astype(np.uint64) * _ODD, 7)
    rest = phi - np.log(np.exp(phi - np.repeat([p.value for p in paths], sizes)) - np.log(uniform))
    for path, a, b in zip(paths, ends - sizes, ends):
        path.rest = rest[a:b]


def _units(text: str) -> list[str]:
    """The words of a text, each with the spaces before it."""
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        return _UNIT.findall(SPACE + text.replace(" ", SPACE))
    return (SPACE + text.replace(" ", " " + SPACE)).split(" ")


def sample_segmentations(texts: list[str], keys: np.ndarray, vocabulary: Vocabulary, k: int, seed: int = 0,
                         at_once: int = 300) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` distinct segmentations: (ids, log-probability, inclusion score).

    They come in order of their perturbed values. The inclusion score is the
    chance of the segmentation to be among those drawn, given the value of the
    best one left out. A text with fewer segmentations yields all, with score 1.
    """
    units = [_units(t) for t in texts]
    codes, distinct = distinct_words([u for text in units for u in text])
    if not len(codes):
        for _ in texts:
            yield [(np.array([], dtype=np.int64), 0.0, 1.0)]
        return
    lattice = build_lattice(distinct.tolist(), vocabulary)
    ends = np.cumsum([len(u) for u in units])
    starts = ends - [len(u) for u in units]
    with np.errstate(over="ignore"):
        roots = _mixed(keys.astype(np.uint64) + np.uint64(seed) * _ODD)
    for low in range(0, len(texts), at_once):
        rows = range(low, min(low + at_once, len(texts)))
        paths: dict[int, list[_Path]] = {i: [] for i in rows}
        # The start of each next path: kept steps of an earlier path, then one forced edge.
        begin: dict[int, tuple | None] = {i: None for i in rows}
        # The value of the best set not drawn from yet; texts without one have no further segmentation.
        bounds: dict[int, float] = {}
        for draw in range(k):
            if not begin:
                break
            nodes = []
            for i, fork in begin.items():
                mine = lattice.unit_start[codes[starts[i]:ends[i]]]
                if fork:
                    _, _, _, unit, edge = fork
                    mine = mine[unit:].copy()
                    mine[0] = lattice.to[edge]
                nodes.append(mine)
            sizes = np.array([len(mine) for mine in nodes])
            offsets = np.cumsum(sizes) - sizes
            with np.errstate(over="ignore"):
                draw_keys = _mixed(roots[list(begin)] + np.uint64(draw) * np.uint64(0xD1B54A32D192ED03))
                place = np.arange(sizes.sum()) - np.repeat(offsets, sizes)
                unit_keys = _mixed(np.repeat(draw_keys, sizes) + place.astype(np.uint64) * _ODD)
            edges, owners = _walk(lattice, np.concatenate(nodes), unit_keys)
            cuts = np.searchsorted(owners, [*offsets, sizes.sum()])
            values = -np.log(-np.log(_uniform(draw_keys, 3)))
            for (i, fork), value, offset, lo, hi in zip(begin.items(), values.tolist(), offsets, cuts, cuts[1:]):
                path_edges, path_units, step, passed = edges[lo:hi], owners[lo:hi] - offset, 0, []
                if fork:
                    parent, step, value, unit, edge = fork
                    path_edges = np.concatenate([parent.edges[:step], [edge], path_edges])
                    path_units = np.concatenate([parent.units[:step], [unit], path_units + unit])
                    passed = [int(parent.edges[step])] + (parent.passed if step == parent.start else [])
                    parent.rest[step - parent.start] = -np.inf
                paths[i].append(_Path(path_edges, path_units, lattice.log_q[path_edges], value, step, passed, np.array([])))
            _split_off(lattice, [paths[i][-1] for i in begin], draw_keys)
            following: dict[int, tuple | None] = {}
            bounds = {}
            for i, chance in zip(begin, _uniform(draw_keys, 5).tolist()):
                tops = [p.rest.max(initial=-np.inf) for p in paths[i]]
                bound = max(tops)
                if bound == -np.inf:
                    continue
                bounds[i] = float(bound)
                if draw + 1 == k:
                    continue
                best = paths[i][tops.index(bound)]
                step = best.start + int(best.rest.argmax())
                barred = {int(best.edges[step])} | (set(best.passed) if step == best.start else set())
                node = int(np.searchsorted(lattice.first, best.edges[step], "right")) - 1
                open_ = [e for e in range(lattice.first[node], lattice.first[node + 1]) if e not in barred]
                weight = np.cumsum(np.exp(lattice.log_q[open_]))
                pick = int(np.searchsorted(weight, chance * weight[-1], "right"))
                following[i] = (best, step, bounds[i], int(best.units[step]), open_[min(pick, len(open_) - 1)])
            begin = following
        for i in rows:
            bound = bounds.get(i, -np.inf)
            yield [(_ids(lattice, vocabulary, p.edges), float(p.log_q.sum()),
                    float(-np.expm1(-np.exp(min(p.log_q.sum() - bound, 50)))) if bound > -np.inf else 1.0) for p in paths[i]]


def _ids(lattice: Lattice, vocabulary: Vocabulary, edges: np.ndarray) -> np.ndarray:
    ids = lattice.piece[edges]
    bare = np.flatnonzero(ids < 0)
    if not len(bare):
        return ids
    chars = lattice.chars[np.searchsorted(lattice.first, edges[bare], "right") - 1]
    sizes = np.ones(len(ids), dtype=np.int64)
    sizes[bare] += (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)
    out = np.repeat(ids, sizes)
    spelled = chars.astype("<u4").tobytes().decode("utf-32-le").encode("utf-8")
    out[out < 0] = vocabulary.byte_ids[np.frombuffer(spelled, dtype=np.uint8)]
    return out


def sampled_segmentations(docs: DataFrame, model_file: str, k: int = 2, seed: int = 0, id_col: str = "doc_id",
                          text_col: str = "text", batch_chars: int = 600_000) -> DataFrame:
    """(id, sample, ids, log_prob, inclusion) with up to ``k`` rows per document, ``sample`` from 0.

    An empty or NULL text has one segmentation, without pieces. Rows with the
    same id and text give the same samples; rows without an id share a key.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Texts of about ``batch_chars`` characters share one lattice, which bounds its memory.
            share = batch["text"].str.len().cumsum() // batch_chars
            for _, part in batch.groupby(share.to_numpy(), sort=False):
                found = sample_segmentations(part["text"].tolist(), part["key"].to_numpy(), shared.value, k, seed)
                rows = [(i, s, ids.astype(np.int32), p, q) for i, some in zip(part["id"], found) for s, (ids, p, q) in enumerate(some)]
                out = pd.DataFrame(rows, columns=["id", "sample", "ids", "log_prob", "inclusion"])
                yield out.assign(id=pd.array([None if pd.isna(i) else int(i) for i in out["id"]], dtype="Int64"))

    return docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.xxhash64(F.col(id_col).cast("bigint")).alias("key"),
        F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(
        draw, "id bigint, sample int, ids array<int>, log_prob double, inclusion double").withColumnRenamed("id", id_col)


def decode_ids(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of a list of piece ids."""
    byte_of = {int(i): b for b, i in enumerate(vocabulary.byte_ids)}
    text = b"".join(bytes([byte_of[i]]) if i in byte_of else vocabulary.pieces[i].encode() for i in ids).decode("utf-8", "replace")
    return text.replace(SPACE, " ")[1:]


def decoded(ids: Column, model_file: str) -> Column:
    """The texts of a column of piece ids; NULL stays NULL."""
    vocabulary = load_vocabulary(model_file)

    @F.pandas_udf("string")
    def decode(part: pd.Series) -> pd.Series:
        return part.map(lambda x: None if x is None else decode_ids(list(x), vocabulary))

    return decode(ids)
