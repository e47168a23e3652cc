"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained: one holds the usual words of ordinary
text, the other holds the same words plus those that mark toxic text. A text
is cut into short windows. A window with toxic passages compresses better
with the toxic dictionary, any other window compresses equally well with
both. The differences in compressed length, summarised per document, are
calibrated to a probability on labelled documents that neither dictionary saw.

Windows are shorter than the 64 literals from which zstandard starts to code
letters by frequency, and each is preceded by a fixed carrier that both
dictionaries contain. Compressed lengths then depend on dictionary matches
alone and differ by whole matches, not by the noise of entropy coding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.fitting import fit_logistic, labelled_sample

WINDOW = 56
CARRIER = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ@#$%&*()-=_+[]{};:<>,.?/|~"
# Bytes that stay as they are: digits, lower-case letters, all of UTF-8 beyond ASCII.
_KEPT = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]
    intercept: float


def normalised(text: str | None) -> bytes:
    """Lower-case letters and digits of a text, single-spaced, as UTF-8."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_KEPT).split())


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    size_log = max(12, len(dictionary).bit_length() + 1)
    how = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=5, window_log=size_log, hash_log=12, chain_log=12,
        search_log=3, target_length=64, write_content_size=0, write_checksum=0, write_dict_id=0)
    shared.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=how)


def distance_features(ordinary: bytes, toxic: bytes) -> Callable[[str | None], tuple[float, float, float]]:
    """A function from a text to (mean, largest, share of clear) window differences."""
    plain, marked = _compressor(ordinary).compress, _compressor(toxic).compress

    def features(text: str | None) -> tuple[float, float, float]:
        body = normalised(text)
        if not body:
            return 0.0, 0.0, 0.0
        total = most = clear = 0
        starts = range(0, len(body), WINDOW)
        for start in starts:
            window = CARRIER + body[start:start + WINDOW]
            gain = len(plain(window)) - len(marked(window))
            total += gain
            most = max(most, gain)
            clear += gain >= 3
        return total / len(starts), float(most), clear / len(starts)

    return features


def train_dictionaries(passages: list[tuple[str, int]], common: int = 100, least: int = 8,
                       share: float = 0.015, purity: float = 0.98) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary from labelled passages.

    A word marks toxic text when it occurs in at least ``least`` passages and
    in ``share`` of the toxic ones (scaled to the rarest word that repeats
    reliably), and ``purity`` of its rate lies in toxic passages. Passages that
    share an extreme hash of five-word runs with an earlier one are near copies
    and count once, so that a much-copied text does not pass for a vocabulary.
    """
    seen: set[int] = set()
    counts, totals = (Counter(), Counter()), [0, 0]
    for text, label in passages:
        words = normalised(text).split()
        runs = [xxhash.xxh3_64_intdigest(b" ".join(r)) for r in zip(*(words[k:] for k in range(5)))]
        marks = {min(runs), max(runs)} if runs else set()
        if marks & seen:
            continue
        seen |= marks
        counts[label].update(set(words))
        totals[label] += 1
    calm, toxic = counts
    n_calm, n_toxic = max(totals[0], 1), max(totals[1], 1)
    marks_toxic = [
        w for w, n in toxic.items()
        if n >= max(least, share * n_toxic) and n / n_toxic >= purity * (n / n_toxic + (calm[w] + 1) / n_calm)]
    marks_toxic.sort(key=lambda w: (toxic[w], w))
    usual = sorted(sorted(calm), key=lambda w: -calm[w])[:common]
    base = b" " + b" ".join(reversed(usual)) + b" " + CARRIER
    return base, b" " + b" ".join(marks_toxic) + base


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 3000, passage_chars: int = 2000,
                 sample_passages: int = 8000, label: str = "toxic") -> ToxicityModel:
    """Train the dictionaries and the calibration on labelled documents.

    ``labels`` has (doc_id, ``label``); only its rows are learned from. At most
    ``sample_docs`` documents of each class take part. Two thirds of them give
    passages of ``passage_chars`` characters for the dictionaries (at most
    ``sample_passages`` of each class, chosen by hash over whole texts), the
    others calibrate. Class shares among the labels set the base rate. Without
    labels of both classes every text scores the share of label 1, or 0.
    """
    spark = docs.sparkSession
    shares = {r["label"]: r["n"] for r in labels.where(f"{label} in (0, 1)").groupBy(
        F.col(label).cast("int").alias("label")).agg(F.count("*").alias("n")).collect()}
    sample = labelled_sample(docs, labels, label, sample_docs)
    to_learn = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) < 2
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(passage_chars))
    pieces = sample.where(to_learn).select("id", "label", "text", F.explode(starts).alias("start")).select(
        "label", F.substring("text", F.col("start"), F.lit(passage_chars)).alias("piece"),
        F.xxhash64("id", "start").alias("rank"))
    passages = [(r["piece"], r["label"]) for value in (0, 1) for r in
                pieces.where(F.col("label") == value).orderBy("rank", "piece").limit(sample_passages).collect()]
    ordinary, toxic = train_dictionaries(passages)
    shared = spark.sparkContext.broadcast((ordinary, toxic))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = distance_features(*shared.value)
        for batch in batches:
            rows = [features(t) for t in batch["text"]]
            yield pd.DataFrame(rows, columns=["a", "b", "c"]).assign(label=batch["label"].to_numpy())

    rows = sample.where(~to_learn).select("text", "label").mapInPandas(
        measure, "a double, b double, c double, label int").collect()
    x = np.array([[r["a"], r["b"], r["c"]] for r in rows]).reshape(-1, 3)
    y = np.array([r["label"] for r in rows], dtype=float)
    total = sum(shares.values())
    base = shares.get(1, 0) / total if total else 0.0
    if len(set(y)) < 2:
        odds = min(max(base, 1e-6), 1 - 1e-6)
        return ToxicityModel(ordinary, toxic, (0.0, 0.0, 0.0), float(np.log(odds / (1 - odds))))
    weights, intercept = fit_logistic(x, y)
    # The sample may hold the classes in other shares than the labels do.
    intercept += np.log(base / (1 - base)) - np.log(y.mean() / (1 - y.mean()))
    return ToxicityModel(ordinary, toxic, tuple(weights), float(intercept))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; a NULL text scores like an empty one."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = distance_features(model.ordinary, model.toxic)
        weights = np.array(model.weights)
        for part in parts:
            x = np.array([features(t) for t in part]).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights + model.intercept, -30, 30))))

    return score(text)
