"""Bounded, repeatable samples of labelled documents and a small logistic trainer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_held_out() -> F.Column:
    """Documents that no model learns from: a fifth, picked by a checksum of the id (null ids too)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, names: list[str], max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents outside the held-out fifth, as text and the named labels.

    Rows are picked by a hash of their id, so reruns learn from the same documents.
    A document labelled more than once takes the mean of its labels, rounded up at a half;
    rows with a null id or label are left out.  Only the ids and labels of the sample,
    at most ``max_rows`` short rows, are broadcast.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & ~is_held_out())
             .groupBy("doc_id").agg(*(F.avg(n).alias(n) for n in names)).dropna()
             .select("doc_id", *((F.col(n) >= 0.5).cast("int").alias(n) for n in names)))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", *names)


def fit_logistic(rows: np.ndarray, cols: np.ndarray, n_rows: int, n_cols: int, dense: np.ndarray,
                 target: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights of a logistic model over 0/1 features given by coordinates, dense columns and a constant.

    Adam on the whole batch; the result holds the weights of the sparse columns, then the
    dense ones, then the constant.
    """
    w = np.zeros(n_cols + dense.shape[1] + 1)
    share = np.clip(target.mean() if len(target) else 0.5, 1e-3, 1 - 1e-3)
    w[-1] = np.log(share / (1 - share))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(rows, w[cols], n_rows) + dense @ w[n_cols:-1] + w[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) / max(n_rows, 1)
        grad = np.concatenate([np.bincount(cols, error[rows], n_cols), dense.T @ error, [error.sum()]])
        grad[:-1] += penalty * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
        w -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w
