"""Contour integration and exact covariances against plain numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandline.llm import embedding_whitening as E


def test_inertia_counts_positive_eigenvalues():
    rng = np.random.default_rng(5)
    for _ in range(200):
        size = rng.integers(1, 10)
        matrix = rng.integers(-2, 3, size=(size, size))
        matrix = matrix + matrix.T
        values = np.linalg.eigvalsh(matrix)
        if (np.abs(values) > 1e-9).all():
            assert E.positive_eigenvalues(matrix) == (values > 0).sum()


@pytest.mark.parametrize("spectrum", [np.linspace(1, 40, 40), [5.0] * 20 + [1.0] * 9 + [0.0] * 4, [1e8, 1.0, 1.0 - 1e-9, 1e-3], [0.0] * 3])
def test_components_are_the_largest_eigenvectors(spectrum):
    width = len(spectrum)
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(width, width)))
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = E.principal_components(matrix, 16)
    want = [v for v in sorted(spectrum, reverse=True) if v > 0][:16]
    top = max(spectrum)
    assert np.allclose(values, want, atol=1e-13 * top * width)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * top * width)


def test_whitened_rows_equal_plain_numpy(spark, tmp_path):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 0.2
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(data)]
    rows += [(300 + i, data[0].tolist(), None) for i in range(150)]  # a third of the rows are one vector
    odd = [(900, None, ""), (901, [None] * 6, ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, ""), (904, [], "")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = E.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    off = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(off.T @ off / len(distinct))
    want = (x - distinct.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    white = got["whitened"].to_numpy().reshape(len(rows), 6)
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-9)
    assert (white[300:] == white[0]).all() and set(got["n"]) == {len(distinct)}
    deviation = ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert got["deviation"].tolist() == np.repeat(deviation, 6).tolist()
    assert np.isclose(got.groupby("component")["explained"].first().sum(), 1) and got["identity_error"].max() < 1e-9


def test_sums_stay_exact_beyond_doubles(spark):
    rows = spark.createDataFrame([([2 ** 40 + i, -i * 2 ** 30],) for i in range(5)], "x array<long>")
    model = E.fit(rows)
    assert model.count == 5 and np.isclose(model.total_variance, 2 + 2 * 2.0 ** 60) and len(model.eigenvalues) == 1
    deviation = E.whiten(rows.withColumn("id", F.lit(1)), model, "id").agg(F.max("deviation")).first()[0]
    assert int(deviation) == 10 ** 2 * (1 + 2 ** 60)


def test_tables_without_vectors_or_variance_give_no_rows(spark, tmp_path):
    for name, rows in {"none": [], "null": [(1, None)], "equal": [(1, [0.5]), (2, [0.5])]}.items():
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert E.whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0
