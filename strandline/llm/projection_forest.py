"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Trees are fitted on a bounded sample; every vector is then filed under one leaf per tree.
A query opens the leaves on its own side first and then those behind the hyperplanes it
is nearest to, in whichever tree.  All vectors in the opened leaves are candidates and are
ranked by their exact cosine in double precision.

How many leaves that takes depends on the table.  So the true neighbours of some queries
are first looked up among all vectors, and all queries open as many leaves as would have
found the wanted share of these.

Equal vectors are one entry that names its smallest ids, as many as a result can hold, so
copies neither fill leaves nor displace each other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strandline.session import stage_table


#: Complete binary trees: per tree and inner node a unit normal and a threshold, and the depth.
#: A plain tuple, so that workers can read it without this package.
Forest = tuple[np.ndarray, np.ndarray, int]
QUERIES_AT_ONCE = 512
SAMPLE_BYTES = 64 << 20


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """Leaf of every vector in every tree."""
    normals, thresholds, depth = forest
    out = np.zeros((len(vectors), len(normals)), np.int64)
    for tree, (normal, threshold) in enumerate(zip(normals, thresholds)):
        node = np.zeros(len(vectors), np.int64)
        for _ in range(depth):
            side = (vectors * normal[node]).sum(axis=1) > threshold[node]
            node = 2 * node + 1 + side
        out[:, tree] = node - (2 ** depth - 1)
    return out


def leaf_order(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """All leaves, numbered through from tree to tree, in the order in which each vector opens them."""
    normals, thresholds, depth = forest
    margins = (vectors @ normals.reshape(-1, normals.shape[2]).T).reshape(len(vectors), *thresholds.shape) - thresholds
    crossed = np.zeros((len(vectors), len(normals), 1))
    for level in range(depth):
        at = margins[:, :, 2 ** level - 1:2 ** (level + 1) - 1]
        behind = np.stack([np.maximum(at, 0), np.maximum(-at, 0)], axis=-1) ** 2
        crossed = (crossed[..., None] + behind).reshape(len(vectors), len(normals), -1)
    return np.argsort(crossed.reshape(len(vectors), -1), axis=1, kind="stable")


def fit_forest(sample: np.ndarray, trees: int, depth: int, seed: int = 7) -> Forest:
    """Each node splits its part of the sample in halves, across the line between two random members."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    normals = np.zeros((trees, max(2 ** depth - 1, 1), width))
    thresholds = np.zeros((trees, max(2 ** depth - 1, 1)))
    for tree in range(trees):
        parts = {0: np.arange(len(sample))}
        for node in range(2 ** depth - 1):
            rows = parts.pop(node)
            normal = rng.normal(size=width)
            if len(rows) >= 2:
                a, b = sample[rng.choice(rows, 2, replace=False)]
                normal = a - b if np.any(a != b) else normal
            normal /= np.linalg.norm(normal)
            along = sample[rows] @ normal
            threshold = np.median(along) if len(rows) else 0.0
            normals[tree, node], thresholds[tree, node] = normal, threshold
            parts[2 * node + 1], parts[2 * node + 2] = rows[along <= threshold], rows[along > threshold]
    return normals, thresholds, depth


def _matrix(column) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components that are not all zero."""
    value = F.col("embedding")
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & value.isNotNull()
                   & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                   & F.exists(value, lambda x: x != 0)))


def _hits(stored, asked, k: int):
    """The ``k`` best ids among the stored entries for each asked vector, and the row that each is from."""
    import pandas as pd

    columns = ["query_id", "vec_id", "score", "row"]
    if not len(stored) or not len(asked):
        return pd.DataFrame({c: [] for c in columns})
    values = _matrix(stored["embedding"])
    sizes = np.sqrt((values * values).sum(axis=1))
    units = (values / sizes[:, None]).T
    out = []
    for start in range(0, len(asked), QUERIES_AT_ONCE):
        part = asked.iloc[start:start + QUERIES_AT_ONCE]
        wanted = _matrix(part["embedding"])
        for query_id, vector, near in zip(part["query_id"], wanted, _unit(wanted) @ units):
            # The query's own entry may be among them, so one more than k; equal scores all stay in.
            least = np.partition(near, -(k + 1))[-(k + 1)] if len(near) > k else -np.inf
            at = np.flatnonzero(near >= least - 1e-12)
            exact = (values[at] * vector).sum(axis=1) / (sizes[at] * np.sqrt((vector * vector).sum()))
            hits = sorted((-s, i, row) for s, row in zip(exact, at) for i in stored["ids"].iloc[row] if i != query_id)
            out += [(query_id, i, -s, row) for s, i, row in hits[:k]]
    return pd.DataFrame(out, columns=columns)


def leaves_needed(entries: DataFrame, queries: DataFrame, forest, k: int, recall: float, probes: int) -> int:
    """Leaves to open for ``recall`` of the true neighbours of ``probes`` queries, picked by hash."""
    import pandas as pd

    picked = queries.orderBy(F.xxhash64("query_id", "embedding")).limit(probes).collect()
    vectors = {r.query_id: r.embedding for r in picked}
    asked = pd.DataFrame({"query_id": list(vectors), "embedding": [np.array(v) for v in vectors.values()]})

    def scan(frames):
        for pdf in frames:
            hits = _hits(pdf, asked, k)
            if len(hits):
                found = _matrix(pdf["embedding"].iloc[hits.pop("row")])
                yield hits.assign(leaves=list(leaves_of(forest.value, _unit(found))))

    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = (entries.mapInPandas(scan, "query_id long, vec_id long, score double, leaves array<long>")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "leaves").collect())
    trees = np.arange(len(forest.value[0])) * 2 ** forest.value[2]
    opened = {}
    for query_id, vector in vectors.items():
        order = leaf_order(forest.value, _unit(np.array([vector], np.float64)))[0]
        opened[query_id] = np.argsort(order) + 1
    needed = sorted(opened[r.query_id][trees + np.array(r.leaves)].min() for r in true)
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if needed else 0


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 12, leaf_size: int = 256,
            search_leaves: int = 96, sample_rows: int = 32_768, block_rows: int = 8_192,
            recall: float = 0.95, probes: int = 256) -> DataFrame:
    """The ``k`` nearest vectors found for each query, never itself: query_id, rank, vec_id, score.

    Ties go to the smaller id.  Vectors that are null, zero or hold null or non-finite
    components take no part, as query or candidate.  Rows that repeat an id count once; if
    its vectors differ, each is searched.  The trees are fitted on at most ``sample_rows``
    vectors and about ``SAMPLE_BYTES``, picked by hash, and have at least eight of these in a leaf; every vector is
    indexed.  A leaf with more than ``block_rows`` vectors is searched in several tasks.

    Each query opens ``search_leaves`` leaves, or more where ``probes`` of the queries need more
    to find the share ``recall`` of their true neighbours.  If that is as many as one tree has,
    all leaves of one tree are opened instead, which hold every vector once.
    """
    order = W.partitionBy("embedding").orderBy("vec_id")
    entries = stage_table(
        usable(vectors).distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "forest-entries")
    count = entries.count()
    width = entries.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample_rows = min(sample_rows, max(1024, SAMPLE_BYTES // (8 * width)))
    picked = entries.orderBy(F.xxhash64("embedding"), F.col("ids")[0]).limit(sample_rows).select("embedding").collect()
    result = "query_id long, vec_id long, score double"
    spark = vectors.sparkSession
    if not picked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _unit(np.array([r.embedding for r in picked], np.float64))
    depth = max(0, int(np.log2(max(1, min(count / leaf_size, len(sample) / 8)))))
    forest = spark.sparkContext.broadcast(fit_forest(sample, trees, depth))
    wanted = usable(queries).distinct().withColumnRenamed("vec_id", "query_id")
    opened = leaves_needed(entries, wanted, forest, k, recall, probes)
    if opened > search_leaves and opened >= 2 ** depth:
        normals, thresholds, _ = forest.value
        forest = spark.sparkContext.broadcast((normals[:1], thresholds[:1], depth))
    opened = max(opened, search_leaves)
    blocks = max(1, int(count / 2 ** depth // block_rows) + 1)

    def file(frames):
        for pdf in frames:
            for at in range(0, len(pdf), 1024):
                part = pdf.iloc[at:at + 1024]
                leaves = leaves_of(forest.value, _unit(_matrix(part["embedding"])))
                for tree in range(leaves.shape[1]):
                    yield part.assign(tree=tree, leaf=leaves[:, tree])

    def walk(frames):
        import pandas as pd

        for pdf in frames:
            for at in range(0, len(pdf), 32):
                part = pdf.iloc[at:at + 32]
                order = leaf_order(forest.value, _unit(_matrix(part["embedding"])))[:, :opened]
                tree, leaf = np.divmod(order.ravel(), 2 ** depth)
                yield pd.DataFrame({"query_id": np.repeat(part["query_id"].to_numpy(), order.shape[1]),
                                    "embedding": part["embedding"].repeat(order.shape[1]).to_numpy(),
                                    "tree": tree, "leaf": leaf})

    def rank(key, stored, asked):
        return _hits(stored, asked, k).drop(columns="row")

    stored = (entries.mapInPandas(file, "embedding array<double>, ids array<long>, tree int, leaf long")
              .withColumn("block", F.pmod(F.xxhash64("ids"), F.lit(blocks))))
    asked = (wanted.mapInPandas(walk, "query_id long, embedding array<double>, tree int, leaf long")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    keys = ["tree", "leaf", "block"]
    hits = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(rank, result)
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all vectors."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
