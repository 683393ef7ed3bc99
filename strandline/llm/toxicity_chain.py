"""Toxicity categories predicted by a chain of linear models.

The categories stand in a fixed order.  Each has a logistic model over the words of a
text, which also takes the probabilities of all earlier categories.  While training,
these come from models that did not see the row (out-of-fold), so that later models
learn how far earlier ones can be trusted on new texts.

A text is a set of words; each word brings itself and its first letters, so inflected
forms share evidence.  Texts are scored whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm.training import fit_logistic, is_held_out, labelled_sample
from strandline.session import stage_table

WORD = re.compile(r"[^\W_]+")
STEMS = (4, 5)
#: The categories in the order of the chain; the last says whether a text is toxic at all.
CATEGORIES = ("toxic_spam", "toxic_prose", "toxic")
MAX_CACHED_WORDS = 500_000


def word_features(word: str) -> tuple[str, ...]:
    """The word itself and its stems, marked as such."""
    return (word, *(f"{word[:n]}*" for n in STEMS if len(word) > n))


def text_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass
class ChainModel:
    """Per category the weights of the known features, of the earlier categories and a constant."""

    features: dict[str, int]
    weights: np.ndarray
    links: list[np.ndarray]
    constants: np.ndarray
    threshold: float = 0.5
    cache: dict[str, int] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}}

    def known(self, words: set[str]) -> list[int]:
        """Features of a text that the model knows, each once."""
        cache = self.cache
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        found: set[int] = set()
        for word in words:
            ids = cache.get(word)
            if ids is None:
                ids = cache[word] = tuple(self.features[f] for f in word_features(word) if f in self.features)
            found.update(ids)
        return sorted(found)

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probability per text and category, computed along the chain."""
        sums = np.array([self.weights[self.known(text_words(t))].sum(axis=0) for t in texts]
                        ).reshape(len(texts), len(self.constants))
        out = np.zeros_like(sums)
        for k, link in enumerate(self.links):
            z = sums[:, k] + out[:, :k] @ link + self.constants[k]
            out[:, k] = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return out


def fit_chain(features: list[str], known: list[list[int]], targets: np.ndarray, folds: int = 3) -> ChainModel:
    """Fit the chain on the features of each text, as indexes, and one 0/1 column per category.

    The threshold on the last category is the one with the best F1 on out-of-fold predictions.
    """
    counts = np.array([len(k) for k in known], np.int64)
    rows = np.repeat(np.arange(len(known)), counts)
    cols = np.array([f for k in known for f in k], np.int64)
    n, width, chain = len(known), len(features), targets.shape[1]
    # Equal texts share a fold, so no prediction comes from a model that saw a copy.
    fold = np.array([zlib.crc32(np.array(k, np.int64)) % folds for k in known])
    guessed = np.zeros((n, chain))
    weights, links, constants = np.zeros((width, chain)), [], np.zeros(chain)

    def fit_on(keep: np.ndarray, k: int) -> np.ndarray:
        place = np.cumsum(keep) - 1
        inside = keep[rows]
        return fit_logistic(place[rows[inside]], cols[inside], int(keep.sum()), width,
                            guessed[keep, :k], targets[keep, k])

    for k in range(chain):
        unseen = np.zeros(n)
        for f in range(folds):
            w = fit_on(fold != f, k)
            z = np.bincount(rows, w[cols], n) + guessed[:, :k] @ w[width:-1] + w[-1]
            unseen = np.where(fold == f, 1 / (1 + np.exp(-np.clip(z, -30, 30))), unseen)
        w = fit_on(np.ones(n, bool), k)
        weights[:, k], constants[k] = w[:width], w[-1]
        links.append(w[width:-1])
        guessed[:, k] = unseen
    order = np.argsort(-guessed[:, -1], kind="stable")
    hits = np.cumsum(targets[order, -1])
    f1 = 2 * hits / (np.arange(1, n + 1) + max(hits[-1], 1))
    best = int(np.argmax(f1))
    edge = guessed[order, -1]
    threshold = float(np.clip((edge[best] + edge[min(best + 1, n - 1)]) / 2, 0.05, 0.95))
    return ChainModel({f: i for i, f in enumerate(features)}, weights, links, constants, threshold)


def telling_features(texts: DataFrame, max_features: int, min_texts: int, min_surprise: float) -> list[str]:
    """Features whose count in some category is far off what chance gives, the most telling first.

    ``texts`` has an array of distinct ``features`` and a 0/1 column per category.
    """
    shares = texts.agg(*(F.avg(c).alias(c) for c in CATEGORIES)).first()
    counts = (texts.select(F.explode("features").alias("feature"), *CATEGORIES)
              .groupBy("feature").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in CATEGORIES))
              .where(F.col("n") >= min_texts))
    surprise = F.greatest(*(F.abs(F.col(c) - F.col("n") * shares[c]) / F.sqrt(F.col("n") * shares[c] + 0.1)
                            for c in CATEGORIES))
    rows = (counts.select("feature", surprise.alias("surprise")).where(F.col("surprise") >= min_surprise)
            .orderBy(F.desc("surprise"), "feature").limit(max_features).collect())
    return [r.feature for r in rows]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_features: int = 4000,
          min_texts: int = 3, min_surprise: float = 3.0) -> ChainModel | None:
    """Fit the chain on at most ``max_rows`` labelled documents; None if there are none.

    The labels say whether a text is toxic and whether it is of good quality; toxic junk,
    toxic prose and toxic at all are the categories.  Spark reduces texts to features and
    picks at most ``max_features`` of them; only these reach the driver.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [sorted({f for w in text_words(t) for f in word_features(w)}) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("quality"), part.column("toxic"), pa.array(found, pa.list_(pa.string()))],
                    ["quality", "toxic", "features"])

    sample = labelled_sample(docs, labels, ["quality", "toxic"], max_rows)
    texts = stage_table(
        sample.mapInArrow(describe, "quality int, toxic int, features array<string>")
        .select("features", (F.col("toxic") * (1 - F.col("quality"))).alias("toxic_spam"),
                (F.col("toxic") * F.col("quality")).alias("toxic_prose"), "toxic"), "toxicity-sample")
    features = telling_features(texts, max_features, min_texts, min_surprise)
    index = {f: i for i, f in enumerate(features)}
    rows = (texts.withColumn("known", F.array_intersect("features", F.lit(features).cast("array<string>")))
            .orderBy(F.xxhash64("features"), *CATEGORIES).select("known", *CATEGORIES).collect())
    if not rows:
        return None
    return fit_chain(features, [[index[f] for f in r.known] for r in rows],
                     np.array([[r[c] for c in CATEGORIES] for r in rows], float))


def add_toxicity(docs: DataFrame, model: ChainModel | None, column: str = "toxicity") -> DataFrame:
    """Add a struct of one probability per category and ``is_toxic``.

    Null and empty texts have no words and get the chain's base rates.  Without a model,
    probabilities are 0.  An existing column of the same name is replaced.
    """
    docs = docs.drop(column)
    kind = ", ".join(f"{c}: double" for c in CATEGORIES)
    if model is None:
        return docs.withColumn(column, F.struct(*(F.lit(0.0).alias(c) for c in CATEGORIES),
                                                F.lit(False).alias("is_toxic")))

    @F.pandas_udf(f"struct<{kind}, is_toxic: boolean>".replace(": ", ":"))
    def judge(texts):
        import pandas as pd

        found = pd.DataFrame(model.predict(texts.tolist()), columns=list(CATEGORIES))
        return found.assign(is_toxic=found[CATEGORIES[-1]] >= model.threshold)

    return docs.withColumn(column, judge(F.col("text")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return (add_toxicity(docs, model)
            .select("doc_id", is_held_out().alias("held_out"), "toxicity.*"))
