"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units of measurement turn into
typed placeholders, other words are lower-cased without punctuation. Windows
of five template words are joined by hash. A stretch of a document that
follows a benchmark item counts only if it fills the item's placeholders
consistently: the same value must be replaced by the same value wherever it
recurs. A document leaks an item when such stretches hold at least 80 % of
the item's windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.word_arrays import distinct_words, hash_filter, passes, window_hashes
from farebox.session import cut_lineage

# Units of measurement and currencies that may follow a number.
UNITS = frozenset("""
    mm cm m km in ft yd mi mile miles meter meters metre metres kilometer kilometers kilometre kilometres foot feet inch
    inches yard yards mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml cl l liter
    liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month
    months year years mph kmh percent degree degrees dollar dollars cent cents euro euros eur usd gbp
""".split())
NUMBER = re.compile(r"[+\-$€£]?\d[\d.,:/]*%?")
_EDGE = "\"'`()[]{}<>.,;:!?*_|…“”‘’«»¿¡"
WORDS_SCHEMA = "id bigint, place int, hash bigint, slots array<string>"


def template(words: list[str], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, slot marks, codes and distinct bare words of the templates of several texts.

    ``starts`` holds the place of each text's first word. A capitalised word is
    a name unless it begins a text or a sentence.
    """
    codes, distinct = distinct_words(words)
    bare = np.array([w.strip(_EDGE) for w in distinct], dtype=object)
    number = np.array([NUMBER.fullmatch(w) is not None for w in bare], dtype=bool)
    unit = np.array([w.lower() in UNITS for w in bare], dtype=bool)
    capital = np.array([w[:1].isupper() and not w.isupper() for w in bare], dtype=bool)
    ends = np.array([w.rstrip("\"')]”’»")[-1:] in (".", "!", "?", ":") for w in distinct], dtype=bool)
    plain = np.array([xxhash.xxh3_64_intdigest(w.lower()) for w in bare], dtype=np.uint64)
    if not len(codes):
        return np.array([], dtype=np.uint64), np.array([], dtype=bool), codes, bare
    first = np.zeros(len(codes), dtype=bool)
    first[starts[starts < len(codes)]] = True
    begins = first | np.r_[True, ends[codes[:-1]]]
    is_number = number[codes]
    is_unit = unit[codes] & np.r_[False, is_number[:-1]] & ~first
    is_name = capital[codes] & ~begins & ~is_number & ~is_unit
    hashes = plain[codes]
    hashes[is_number], hashes[is_unit], hashes[is_name] = 1, 2, 3
    return hashes, is_number | is_unit | is_name, codes, bare


def template_windows(texts: DataFrame, size: int = 5, wanted: np.ndarray | None = None) -> DataFrame:
    """Windows (id, place, hash, slots) of the templates of ``texts`` (id, text).

    ``slots`` holds the values behind a window's placeholders. With a hash
    filter ``wanted``, only windows that pass it are returned.
    """
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bitmap = shared.value
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                texts = [t.split() for t in part["text"]]
                lengths = np.array([len(t) for t in texts])
                starts = np.cumsum(lengths) - lengths
                hashes, slot, codes, bare = template([w for t in texts for w in t], starts)
                windows = window_hashes(hashes, size)
                owner = np.repeat(np.arange(len(texts)), lengths)
                inside = owner[:len(windows)] == owner[size - 1:size - 1 + len(windows)]
                found = np.flatnonzero(inside if bitmap is None else inside & passes(bitmap, windows))
                if not len(found):
                    continue
                ids = part["id"].tolist()
                yield pd.DataFrame({
                    "id": pd.array([None if pd.isna(i) else int(i) for i in (ids[owner[k]] for k in found)], dtype="Int64"),
                    "place": (found - starts[owner[found]]).astype(np.int32),
                    "hash": windows[found].view(np.int64),
                    "slots": [[bare[codes[i]] for i in range(k, k + size) if slot[i]] for k in found]})

    return texts.select("id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, WORDS_SCHEMA)


def leaked_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.8, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, share) for every benchmark item that a document contains.

    ``share`` is the part of the item's windows found. Items of fewer
    than ``size`` words have no window and match nothing, nor do NULL or empty
    texts. Rows that share a document id count as one document, items that
    share an id as one item.
    """
    questions = benchmark.select(F.col(item_col).cast("bigint").alias("id"), F.col(item_text_col).alias("text"))
    # Inside a document, an item's first word need not begin a sentence and may then pass for a name.
    inside = template_windows(questions.withColumn("text", F.concat(F.lit("x "), "text")), size)
    items = cut_lineage(template_windows(questions, size).unionAll(
        inside.where("place > 0").withColumn("place", F.col("place") - 1)).distinct())
    sizes = items.groupBy("id").agg(F.count_distinct("place").alias("n_windows"))
    found = template_windows(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")),
                             size, hash_filter(items, "hash"))
    item = items.select(F.col("id").alias("item"), F.col("place").alias("item_place"), "hash",
                        F.col("slots").alias("item_slots"))
    # Windows of one stretch lie at the same distance from their places in the item.
    matches = cut_lineage(found.join(item, "hash").withColumn("shift", F.col("place") - F.col("item_place")))
    stretch = ["id", "item", "shift"]
    values = matches.where(F.size("slots") > 0).select(
        *stretch, F.explode(F.arrays_zip("item_slots", "slots")).alias("s")).groupBy(*stretch, "s.item_slots").agg(
        (F.min("s.slots") != F.max("s.slots")).alias("mixed"))
    mixed = values.where("mixed").select(*(F.col(c).alias(f"_{c}") for c in stretch)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in stretch]
    steady = matches.join(mixed, same, "left_anti").groupBy("id", "item").agg(F.count_distinct("item_place").alias("n"))
    sizes = sizes.withColumnRenamed("id", "_item")
    return steady.join(sizes, F.col("item").eqNullSafe(F.col("_item"))).where(
        F.col("n") >= least * F.col("n_windows")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (F.col("n") / F.col("n_windows")).alias("share"))
