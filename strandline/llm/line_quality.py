"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  A line's evidence is its own surface features
and those of the lines before and after it; neighbouring lines prefer equal labels.
Forward-backward gives each line's probability of being good, and a document's score
is the mean of these, weighted by line length.

Surface features only (character classes, word lengths, repetition), so a score never
depends on a document's id, source, language field or label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm.training import is_held_out, labelled_sample

# Junk is rare, so the bins are finest at both ends of a feature.
QUANTILES = (0.01, 0.03, 0.1, 0.25, 0.5, 0.75, 0.9, 0.97, 0.99)
BINS = len(QUANTILES) + 1
DOCS_PER_BLOCK = 256
CLASSES = ("upper", "lower", "digit", "space", "stop", "mark")


def _byte_classes() -> np.ndarray:
    table = np.full(256, len(CLASSES), np.uint8)
    for code in range(128):
        c = chr(code)
        table[code] = (0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else 3 if c.isspace()
                       else 4 if c in ".,;:'\"?-()" else 5)
    return table


BYTE_CLASS = _byte_classes()


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, line lengths in bytes, and the number of lines per text.

    Null counts as empty; an empty text is one empty line.
    """
    docs = [(t or "").encode("utf-8", "replace") for t in texts]
    lines = [line for doc in docs for line in doc.split(b"\n")]
    counts = np.array([doc.count(b"\n") + 1 for doc in docs], np.int64)
    size = np.array([len(line) for line in lines], np.int64)
    # Each line is followed by its line feed, so no slice is empty.
    starts = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    kind = BYTE_CLASS[np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)]
    length = np.maximum(size, 1)
    shares = [np.add.reduceat(kind == c, starts, dtype=np.int64) / length for c in range(len(CLASSES))]
    words = np.empty(len(lines))
    different = np.empty(len(lines))
    repeats = np.empty(len(lines))
    for i, line in enumerate(lines):
        found = line.split()
        words[i] = len(found)
        different[i] = len(set(found))
        repeats[i] = sum(map(eq, found, found[1:]))
    features = np.column_stack([*shares, np.log1p(size), size / (words + 1),
                                different / np.maximum(words, 1), repeats / np.maximum(words, 1)])
    return features.astype(np.float32), size, counts


@dataclass
class LineModel:
    """Bin edges per feature, one weight per (neighbour, feature, bin), a constant and the bonus for equal labels."""

    edges: np.ndarray
    weights: np.ndarray
    constant: float
    bonus: float

    def cells(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Index of the weight that each line takes for itself, the line before and the line after."""
        n, width = features.shape
        own = np.column_stack([np.searchsorted(self.edges[f], features[:, f], side="right") for f in range(width)])
        own += np.arange(width) * (BINS + 1)
        first = np.zeros(n, bool)
        last = np.zeros(n, bool)
        ends = np.cumsum(counts)
        first[ends - counts] = True
        last[ends - 1] = True
        outside = np.arange(width) * (BINS + 1) + BINS
        before = np.where(first[:, None], outside, np.roll(own, 1, axis=0))
        after = np.where(last[:, None], outside, np.roll(own, -1, axis=0))
        table = width * (BINS + 1)
        return np.hstack([own, before + table, after + 2 * table])

    def evidence(self, cells: np.ndarray) -> np.ndarray:
        return self.weights[cells].sum(axis=1) + self.constant


def _pass(odds: np.ndarray, bonus: float) -> np.ndarray:
    """Log odds that a neighbour's belief lends to a line."""
    return np.logaddexp(odds + bonus, 0) - np.logaddexp(odds, bonus)


def forward_backward(evidence: np.ndarray, counts: np.ndarray, bonus: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of each line from the lines up to it, from those after it, and of both together."""
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    sorted_counts = counts[order]
    left = evidence.copy()
    right = np.zeros_like(evidence)
    longest = int(counts.max()) if len(counts) else 0
    active = np.searchsorted(-sorted_counts, -np.arange(1, longest + 1), side="right")
    for t in range(1, longest):
        at = starts[:active[t]] + t
        left[at] += _pass(left[at - 1], bonus)
    for t in range(longest - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        right[at] = _pass(right[at + 1] + evidence[at + 1], bonus)
    return left, right, left + right


def fit(texts: list[np.ndarray], sizes: list[int], labels: np.ndarray, steps: int = 150) -> LineModel:
    """Learn from line features per document and one label per document, which its lines share."""
    counts = np.array(sizes, np.int64)
    features = np.vstack(texts)
    model = LineModel(np.quantile(features, QUANTILES, axis=0).T.copy(),
                      np.zeros(3 * features.shape[1] * (BINS + 1)), 0.0, 0.5)
    cells = model.cells(features, counts)
    y = np.repeat(labels.astype(float), counts)
    starts = np.cumsum(counts) - counts
    inner = np.ones(len(y), bool)
    inner[starts] = False
    inner = np.flatnonzero(inner)
    # A document counts once, however many lines it has.
    weight = np.repeat(1.0 / counts, counts) / len(counts)
    params = np.zeros(len(model.weights) + 2)
    params[-1] = model.bonus
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        model.weights, model.constant, model.bonus = params[:-2], params[-2], params[-1]
        evidence = model.evidence(cells)
        left, right, both = forward_backward(evidence, counts, model.bonus)
        error = (1 / (1 + np.exp(-np.clip(both, -30, 30))) - y) * weight
        a, b = left[inner - 1], right[inner] + evidence[inner]
        same = np.logaddexp(a + b, 0) + model.bonus
        equal = np.exp(same - np.logaddexp(same, np.logaddexp(a, b)))
        grad = np.concatenate([np.bincount(cells.ravel(), np.repeat(error, cells.shape[1]), len(model.weights)),
                               [error.sum(), ((equal - 1) * weight[inner]).sum()]])
        grad[:-2] += 1e-4 * params[:-2]
        grad[-1] += 1e-1 * params[-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
        params = params - 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return LineModel(model.edges, params[:-2], float(params[-2]), float(params[-1]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> LineModel | None:
    """Fit the field on at most ``max_rows`` labelled documents; None if there are none.

    Executors turn the sampled texts into line features; only those reach the driver.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_BLOCK):
                part = batch.slice(at, DOCS_PER_BLOCK)
                features, _, counts = line_features(part.column("text").to_pylist())
                cuts = np.split(features, np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("quality"), pa.array(counts), pa.array([c.tobytes() for c in cuts], pa.binary())],
                    ["quality", "lines", "features"])

    sample = labelled_sample(docs, labels, ["quality"], max_rows)
    rows = sample.mapInArrow(describe, "quality int, lines long, features binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.quality, r.lines, bytes(r.features)))
    blocks = [np.frombuffer(r.features, np.float32).reshape(r.lines, -1) for r in rows]
    return fit(blocks, [r.lines for r in rows], np.array([r.quality for r in rows]))


def score_texts(model: LineModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score per text, and per line its probability of being good, with the line counts."""
    features, size, counts = line_features(texts)
    odds = forward_backward(model.evidence(model.cells(features, counts)), counts, model.bonus)[2]
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    weight = size + 1.0
    starts = np.cumsum(counts) - counts
    return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts), good, counts


def add_quality(docs: DataFrame, model: LineModel | None, column: str = "quality_score") -> DataFrame:
    """Add each document's quality from 0 to 1; 0.5 for all if no label was there to learn from.

    Null and empty texts are scored as one empty line.  Repeated rows get equal scores.
    An existing column of the same name is replaced.
    """
    docs = docs.drop(column)
    if model is None:
        return docs.withColumn(column, F.lit(0.5))

    @F.pandas_udf("double")
    def quality(texts):
        import pandas as pd

        parts = [score_texts(model, texts.iloc[at:at + DOCS_PER_BLOCK].tolist())[0]
                 for at in range(0, len(texts), DOCS_PER_BLOCK)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(column, quality(F.col("text")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with the fifth that the model never saw marked as held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return (add_quality(docs, model, "score")
            .select("doc_id", is_held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
