"""The hash tree against one built in plain Python, over groups of every awkward size."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strandline.llm import merkle_manifest as M


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Top and, per leaf, what stands before and after it on each level."""
    paths, under, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, under = [sha("".join(nodes[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_every_path_leads_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "ä": 10, "hot": 100}
    rows = [(i, group, f"text {i}", "extra") for group, n in sizes.items() for i in range(n)] + [(7, "hot", "text 7", "extra")]
    docs = spark.createDataFrame(rows, "id long, size string, text string, digest string").repartition(5)
    got = M.manifest(docs, F.col("size"), F.col("id"), M.row_digest(F.col("id"), F.col("text")), ["id", "size"])
    groups = {}
    for i, group, text, _ in rows:
        groups.setdefault(group, []).append((i, sha(f"{len(str(i))}:{i}{len(text)}:{text}")))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf in sorted(groups[g])]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    want = sorted((repr(g), i, leaf, trees[g][0], root, path + above[n]) for n, g in enumerate(names)
                  for (i, leaf), path in zip(sorted(groups[g]), trees[g][1]))
    assert want == sorted((repr(r.size), r.id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path])
                          for r in got.select("id", F.col("size").alias("size"), "leaf", "subroot", "root", "path").collect())
    checked = got.select((M.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("ok"),
                         (M.fold(F.lit("0"), F.col("path")) == F.col("root")).alias("forged"))
    assert {tuple(r) for r in checked.collect()} == {(True, False)}


def test_digests_tell_null_from_empty_and_an_empty_table_has_no_rows(spark):
    digest = M.row_digest(F.col("id"), F.col("text"))
    rows = spark.createDataFrame([(None, None), (None, ""), (1, "é")], "id long, text string")
    assert [r[0] for r in rows.select(digest).collect()] == [sha("--"), sha("-0:"), sha("1:12:é")]
    assert M.manifest(rows.limit(0), F.lit("one"), F.col("id"), digest, ["id"]).count() == 0
    assert M.manifest(rows.limit(1), F.lit("one"), F.col("id"), digest, ["id"]).select("leaf", "root", "path").first() == (
        sha("--"), sha("--"), [])
