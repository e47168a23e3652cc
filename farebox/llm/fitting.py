"""Small fitting helpers shared by the text classifiers.

Models are fitted on the driver from samples whose size is a parameter; every
other step (features, statistics, scores) runs in Spark tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, text, label) of at most ``per_class`` labelled documents of each class.

    The choice is by a hash of the id, so it does not depend on partitioning.
    Labels other than 0 and 1 and rows without an id are left out. The labels
    are narrowed to the sample before any text is joined to them.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = part if chosen is None else chosen.unionAll(part)
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return text.join(chosen, "id")


def crc_fold(id_col: Column, folds: int) -> Column:
    """The fold of an id: the CRC-32 of its decimal text modulo ``folds``."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def hashed_share(column: str, share: float, salt: int = 0) -> Column:
    """Whether a row is in a sample of about ``share`` of all rows, by the hash of ``column``.

    The hash has 63 bits, so a sample of some thousand rows is found among any number of rows.
    """
    if share >= 1:
        return F.lit(True)
    return F.shiftrightunsigned(F.xxhash64(column, F.lit(salt)), 1) < F.lit(int(share * (1 << 63)))


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 1e-3, steps: int = 50) -> tuple[np.ndarray, float]:
    """Weights and intercept of an L2-regularised logistic regression (Newton steps)."""
    n, d = x.shape
    mean, std = (x.mean(0), x.std(0) + 1e-9) if n else (np.zeros(d), np.ones(d))
    z = np.hstack([(x - mean) / std, np.ones((n, 1))])
    w = np.zeros(d + 1)
    ridge = l2 * max(n, 1) * np.eye(d + 1)
    ridge[d, d] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + ridge
        step = np.linalg.solve(hessian, z.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-7:
            break
    return w[:d] / std, float(w[d] - (w[:d] * mean / std).sum())
