"""Exact duplicates by deterministic naming of text blocks.

White space is deleted and the rest of a text is cut into blocks of a fixed
size. All blocks of the corpus are sorted, and equal blocks get the same
integer name. Then adjacent names of a document are paired, and the pairs are
sorted and named in the same way, until each document has a single name. Names
stand for compared content, never for a hash of it, so two documents share
their last name exactly when their texts are equal.

Blocks are sorted by a hash first, which keeps the sorting keys short, and
then by content. The sorted order is cut into tasks by hash, document and
place, so a block that a third of the corpus repeats is spread over many
tasks. Only the few blocks at the ends of a task can also occur in the next;
they are compared again to agree on one name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.hot_groups import join_groups
from farebox.session import cut_lineage

WHITE_SPACE = b" \t\n\v\f\r"
# A document is told apart by these columns even where ids repeat.
DOCUMENT = ("id", "chars", "digest")
BLOCKS_SCHEMA = "id bigint, chars bigint, digest binary, blocks bigint, place bigint, copies bigint, content binary"
NAMED_SCHEMA = ("id bigint, chars bigint, digest binary, blocks bigint, place bigint, copies bigint, hash bigint, "
                "name bigint, edge binary")


def text_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """The blocks of every text of ``docs`` (id, text); a text without characters has one empty block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("chars", pa.int64()), ("digest", pa.binary()), ("blocks", pa.int64()),
                            ("place", pa.int64()), ("copies", pa.int64()), ("content", pa.binary())])
        for batch in batches:
            rows, size = [], 0
            for i, chars, text in zip(batch["id"].to_pylist(), batch["chars"].to_pylist(), batch["text"].cast(pa.binary())):
                plain = text.as_py().translate(None, WHITE_SPACE)
                digest, blocks = hashlib.sha256(plain).digest(), max(1, -(-len(plain) // block_bytes))
                for place in range(blocks):
                    rows.append((i, chars, digest, blocks, place, 1, plain[place * block_bytes:(place + 1) * block_bytes]))
                    size += len(rows[-1][-1])
                    if size > 1 << 24:
                        yield pa.record_batch(list(zip(*rows)), schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    return docs.mapInArrow(cut, BLOCKS_SCHEMA)


def _name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct contents of a task's sorted rows.

    Contents with the task's first or last hash follow at the end once more,
    in rows with ``edge`` set, because neighbouring tasks may hold them too.
    """
    name = (TaskContext.get().partitionId() << 40) - 1
    before, first_hash = None, None
    edges: dict[int, tuple[int, bytes]] = {}
    schema = None
    for batch in batches:
        if not batch.num_rows:
            continue
        content, hashes = batch["content"], batch["hash"].to_numpy()
        new = np.ones(len(content), dtype=bool)
        new[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        new[0] = content[0].as_py() != before
        names = name + np.cumsum(new)
        first_hash = hashes[0] if first_hash is None else first_hash
        edges = {k: v for k, v in edges.items() if v[0] in (first_hash, hashes[-1])}
        for at in np.flatnonzero(new & ((hashes == first_hash) | (hashes == hashes[-1]))).tolist():
            edges[int(names[at])] = (int(hashes[at]), content[at].as_py())
        name, before = int(names[-1]), content[-1].as_py()
        named = batch.drop_columns(["content"]).append_column("name", pa.array(names)).append_column(
            "edge", pa.nulls(len(names), pa.binary()))
        schema = named.schema
        yield named
    if edges:
        rows = [{"name": k, "hash": h, "edge": c} for k, (h, c) in edges.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def name_contents(rows: DataFrame) -> DataFrame:
    """``rows`` with an integer ``name`` in place of ``content``: equal names, equal contents."""
    hashed = rows.withColumn("hash", F.xxhash64("content"))
    ordered = hashed.repartitionByRange("hash", "id", "place").sortWithinPartitions("hash", "content")
    columns = [c for c in NAMED_SCHEMA.replace(",", "").split()[::2] if c not in ("name", "edge")]
    named = cut_lineage(ordered.select(*columns, "content").mapInArrow(_name_sorted, NAMED_SCHEMA))
    # About two rows for each task.
    agreed = named.where("edge is not null").select(
        "name", F.min("name").over(Window.partitionBy("hash", "edge")).alias("_agreed")).where("name != _agreed")
    return named.where("edge is null").join(F.broadcast(agreed), "name", "left").select(
        *DOCUMENT, "blocks", "place", "copies", F.coalesce("_agreed", "name").alias("name"))


def _pairs(named: DataFrame) -> DataFrame:
    """Adjacent names of each document as new contents; the last one of an odd number stands alone."""
    even = F.col("place") % 2 == 0
    pairs = named.groupBy(*DOCUMENT, "blocks", F.floor(F.col("place") / 2).alias("place")).agg(
        F.sum(F.when(even, F.col("copies"))).alias("copies"),
        F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right"))
    return pairs.select(*DOCUMENT, F.ceil(F.col("blocks") / 2).alias("blocks"), "place", "copies",
                        F.concat_ws(" ", "left", "right").cast("binary").alias("content"))


def document_names(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """(id, chars, digest, copies, level, name) of the texts of ``docs`` (id, text).

    ``level`` and ``name`` together are the identity of a text without its white
    space. Rows that repeat an id and a text may be merged, counted in ``copies``.
    """
    texts = docs.select("id", F.coalesce("text", F.lit("")).alias("text")).withColumn("chars", F.length("text").cast("bigint"))
    contents, finished, level = text_blocks(texts, block_bytes), None, 0
    while True:
        named = name_contents(contents)
        whole = named.where("blocks = 1").select(*DOCUMENT, "copies", F.lit(level).alias("level"), "name")
        finished = whole if finished is None else finished.unionAll(whole)
        rest = named.where("blocks > 1")
        if rest.isEmpty():
            return finished
        contents, level = _pairs(rest), level + 1


def exact_copies(docs: DataFrame, block_bytes: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, digest) for every row of ``docs``.

    Rows are copies when their texts are equal without ASCII white space; NULL
    counts as an empty text. Of each group one row is ``kept``: the one with the
    most characters, then the smallest id; rows without an id come last.
    ``digest`` is the SHA-256 of the text without white space. Other columns of
    ``docs`` are ignored.
    """
    names = document_names(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")), block_bytes)
    rows = cut_lineage(names.groupBy("level", "name", *DOCUMENT).agg(F.sum("copies").alias("copies")))
    best = F.struct((-F.col("chars")).alias("fewer"), F.col("id").isNull().alias("no_id"), "id")
    groups = rows.groupBy("level", "name").agg(F.min(best).alias("best"), F.sum("copies").alias("group_size"))
    joined = join_groups(rows, groups, ["level", "name"], "group_size")
    each = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return each.select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        ((F.col("copy") == 1) & best.eqNullSafe(F.col("best"))).alias("kept"), "digest")
