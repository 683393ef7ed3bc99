"""Neighbours found through the forest, against all pairs of small made-up vectors."""

import os
import subprocess
import sys

import numpy as np
import pytest

from strandline.llm.projection_forest import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    values = (centres[rng.integers(0, 20, 1500)] + 0.4 * rng.normal(size=(1500, 16))).astype(np.float32)
    values[700:1000] = values[700]  # one very common vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)]
    odd = [(5000, None, 0), (5050, [0.0] * 16, 0), (5100, [float("nan")] * 16, 0), (None, values[0].tolist(), 0), rows[3]]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = nearest(table, table.where("vec_id % 50 = 0"), k=5, trees=8, leaf_size=64, search_leaves=40).toPandas()
    x = values.astype(float)
    size = np.sqrt((x * x).sum(axis=1))
    hits = 0
    for q in range(0, 1500, 50):
        cosine = (x * x[q]).sum(axis=1) / (size * size[q])
        cosine[q] = -2
        wanted = np.lexsort((np.arange(1500), -cosine))[:5]
        own = found[found.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own.score, cosine[own.vec_id], atol=1e-14)
        hits += len(set(wanted) & set(own.vec_id))
        if 700 <= q < 1000:
            assert own.vec_id.tolist() == [i for i in range(700, 706) if i != q][:5]
    assert hits / 150 >= 0.9 and set(found.query_id) == set(range(0, 1500, 50))


@pytest.mark.parametrize("width", [6, 24])
def test_recall_holds_where_the_first_leaves_are_a_small_share(spark, width):
    x = np.random.default_rng(5).normal(size=(4000, width))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA.replace("float", "double"))
    found = nearest(table, table.where("vec_id % 40 = 0"), trees=4, leaf_size=16, search_leaves=4).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 4000, 40):
        cosine = unit @ unit[q]
        cosine[q] = -2
        hits += len(set(np.argsort(-cosine)[:5]) & set(found.vec_id[found.query_id == q]))
    assert hits / 500 >= 0.9


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest(table, table.where("vec_id = 0")).collect()] == [(0, 1)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_workers_need_no_copy_of_the_package(tmp_path):
    """The driver finds the package by its own path, which workers do not inherit."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = tmp_path / "job.py"
    script.write_text(f"""
import sys
sys.path.insert(0, {root!r})
from strandline.llm.projection_forest import nearest
from strandline.session import build_session
spark = build_session("local[2]")
table = spark.createDataFrame([(i, [float(i % 7), 1.0, float(i)]) for i in range(200)], "vec_id long, embedding array<double>")
print("rows", nearest(table, table.where("vec_id % 50 = 0"), leaf_size=16).count())
""")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120)
    assert "rows 20" in done.stdout, done.stderr[-2000:]
