"""Document quality by positive-unlabelled learning.

Trusted good documents are the positives, all other web text is unlabelled:
no document is ever trusted to be bad. A small network minimises the
non-negative unbiased risk, which corrects the unlabelled part for the good
documents it holds, given the share of good documents. That share (the class
prior) is estimated from the scores of a first classifier that tells
positives from unlabelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.fitting import fit_logistic, hashed_share

# Kinds of bytes: 0 other control, 1 space, 2 line end, 3 lower-case letter, 4 upper-case letter, 5 digit,
# 6 beyond ASCII, 7 sentence punctuation, 8 quotes and brackets, 9 other symbols.
N_KINDS = 10
_KIND = np.zeros(256, dtype=np.int32)
_KIND[33:127] = 9
_KIND[[9, 32]] = 1
_KIND[[10, 13]] = 2
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 3, 4, 5, 6
_KIND[[ord(c) for c in ".,;:?!-"]] = 7
_KIND[[ord(c) for c in "'\"()[]{}"]] = 8
N_FEATURES = N_KINDS * N_KINDS + 7


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    std: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    prior: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        h = np.maximum(np.clip((x - self.mean) / self.std, -8, 8) @ self.hidden + self.hidden_bias, 0)
        return 1 / (1 + np.exp(-np.clip(h @ self.out + self.out_bias, -30, 30)))


def shape_features(text: str | None) -> np.ndarray:
    """How a whole text is built: pairs of neighbouring kinds of characters,
    repetition of words and of lines, lengths. No vocabulary, so it holds for any language."""
    body = (text or "").encode("utf-8", "replace")
    out = np.zeros(N_FEATURES, dtype=np.float32)
    if not body.strip():
        return out
    kinds = _KIND[np.frombuffer(body, dtype=np.uint8)]
    pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS * N_KINDS)
    out[:N_KINDS * N_KINDS] = np.sqrt(pairs / len(kinds))
    words, lines = body.split(), [x for x in body.split(b"\n") if x.strip()]
    n = len(words)
    neighbours = sum(map(bytes.__eq__, words, words[1:]))
    out[-7:] = (
        1, np.log1p(n), len(body) / n, len(set(words)) / n, np.sqrt(neighbours / n),
        1 - len(set(lines)) / len(lines), len(set(zip(words, words[1:]))) / n)
    return out


def feature_table(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row (x: array of floats) for each document."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [shape_features(t) for t in batch["text"]]})

    return docs.select(F.col(text_col).alias("text")).mapInPandas(measure, "x array<float>")


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives in unlabelled data from scores of held-out rows.

    Above any score, the unlabelled rows hold at least the prior times the share
    of positives found there. The smallest such ratio, with a bound for the
    sampling error, is the estimate.
    """
    positive, unlabelled = np.sort(positive), np.sort(unlabelled)
    cuts = np.quantile(positive, np.linspace(0, 0.99, 200))
    q_p = 1 - np.searchsorted(positive, cuts, "left") / len(positive)
    q_u = 1 - np.searchsorted(unlabelled, cuts, "left") / len(unlabelled)
    slack = np.sqrt(np.log(20) / 2 / len(positive)) + np.sqrt(np.log(20) / 2 / len(unlabelled))
    best = np.argmin((q_u + slack) / np.maximum(q_p, 1e-9))
    return float(np.clip(q_u[best] / q_p[best], 0.01, 0.99))


def train_non_negative(p: np.ndarray, u: np.ndarray, prior: float, hidden: int = 24, epochs: int = 60,
                       rate: float = 0.003, seed: int = 7) -> QualityModel:
    """Minimise the non-negative unbiased risk of positives ``p`` and unlabelled ``u``.

    With the loss l, the risk is prior * mean_p l(+) + max(0, mean_u l(-) -
    prior * mean_p l(-)). Where the second part turns negative, the step
    goes back up that part instead of fitting it further.
    """
    rng = np.random.default_rng(seed)
    mean, std = u.mean(0), u.std(0) + 1e-3
    p, u = np.clip((p - mean) / std, -8, 8), np.clip((u - mean) / std, -8, 8)
    params = [rng.normal(0, np.sqrt(2 / p.shape[1]), (p.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in params]
    t, batches = 0, max(1, min(len(p), len(u)) // 256)
    for _ in range(epochs):
        order_p, order_u = rng.permutation(len(p)), rng.permutation(len(u))
        for part_p, part_u in zip(np.array_split(order_p, batches), np.array_split(order_u, batches)):
            x = np.vstack([p[part_p], u[part_u]])
            n_p, n_u = len(part_p), len(part_u)
            h = np.maximum(x @ params[0] + params[1], 0)
            s = 1 / (1 + np.exp(-np.clip(h @ params[2] + params[3], -30, 30)))
            # The loss of calling a row good is 1 - s, of calling it bad is s.
            slope = s * (1 - s)
            bad_part = s[n_p:].mean() - prior * s[:n_p].mean()
            d_bad = np.concatenate([-prior * slope[:n_p] / n_p, slope[n_p:] / n_u])
            if bad_part < 0:
                grad = -d_bad
            else:
                grad = d_bad
                grad[:n_p] -= prior * slope[:n_p] / n_p
            back = np.outer(grad, params[2]) * (h > 0)
            grads = [x.T @ back + 1e-4 * params[0], back.sum(0), h.T @ grad + 1e-4 * params[2], grad.sum(keepdims=True)]
            t += 1
            for w, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return QualityModel(mean, std, params[0], params[1], params[2], float(params[3][0]), prior)


def fit_quality(docs: DataFrame, trusted: DataFrame, sample_positive: int = 8000, sample_unlabelled: int = 16000,
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit the model on ``trusted`` ids (good documents) and unlabelled ``docs``.

    About ``sample_positive`` and ``sample_unlabelled`` documents, chosen by a
    hash of the id, take part; only their features reach the driver. With fewer
    than 20 of either, every text scores 0.5 and counts as good.
    """
    ids = trusted.select(F.col(id_col).alias("_trusted_id")).where("_trusted_id is not null").distinct()
    n_ids, n_docs = ids.count(), docs.count()

    chosen = ids.where(hashed_share("_trusted_id", sample_positive / max(n_ids, 1), 1))
    good = docs.join(chosen, F.col(id_col) == F.col("_trusted_id"), "left_semi")
    web = docs.where(hashed_share(id_col, sample_unlabelled / max(n_docs, 1), 2))
    p, u = (np.array([r["x"] for r in feature_table(part, text_col).collect()], dtype=np.float64).reshape(-1, N_FEATURES)
            for part in (good, web))
    if min(len(p), len(u)) < 20:
        zero = np.zeros(N_FEATURES)
        return QualityModel(zero, zero + 1, np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), 0.0, 0.5)
    rng = np.random.default_rng(7)
    p, u = p[rng.permutation(len(p))], u[rng.permutation(len(u))]
    half_p, half_u = len(p) // 2, len(u) // 2
    weights, intercept = fit_logistic(
        np.vstack([p[:half_p], u[:half_u]]), np.r_[np.ones(half_p), np.zeros(half_u)], l2=1e-2)
    prior = estimate_prior(p[half_p:] @ weights + intercept, u[half_u:] @ weights + intercept)
    return train_non_negative(p, u, prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text is good; a NULL text scores like an empty one."""

    @F.pandas_udf("double")
    def score(part: pd.Series) -> pd.Series:
        if not len(part):
            return pd.Series([], dtype="float64")
        return pd.Series(model.probability(np.vstack([shape_features(t) for t in part])))

    return score(text)
