"""Worked cases for per-sample calling and joint genotyping, on rows the tests build."""
from strandline.sources.tables import SCHEMAS

GVCF = SCHEMAS["gvcf_records"]


def _g(sample, pos, end, ref, alts, gt, dp, min_dp, gq, pl, ad=None, qual=None):
    return (sample, "B1", "chr1", pos, end, ref, alts, qual, gt, False, dp, min_dp, ad, gq, pl)


def test_release_writer_skips_finished_stages(spark, odd):
    import os
    import tempfile
    from strandline.plans.release import write_release
    from strandline.sources import tables as T
    out = tempfile.mkdtemp(prefix="strandline-release-")
    args = (T.cohort_sites(spark, odd), T.cohort_calls(spark, odd), T.contig_index(spark, odd),
            T.contig_wanted(spark, odd))
    paths = write_release(*args, out)
    stamp = {k: os.path.getmtime(os.path.join(p, "_SUCCESS")) for k, p in paths.items()}
    again = write_release(*args, out)
    assert {k: os.path.getmtime(os.path.join(p, "_SUCCESS")) for k, p in again.items()} == stamp
    assert spark.read.parquet(paths["density"]).count() > 0


def test_site_clusters_do_not_depend_on_bin_size(spark):
    from strandline.operators.common import cluster_spans
    spans = [(1, 10), (5, 20), (20, 25), (30, 31), (31, 60), (95, 130), (101, 102), (150, 150), (299, 420),
             (401, 402), (450, 451)]
    df = spark.createDataFrame([("B1", "chr1", s, e, i) for i, (s, e) in enumerate(spans)],
                               "batch string, contig string, s long, e long, i int")

    def groups(size):
        rows = cluster_spans(df, ["batch", "contig"], "s", "e", ["i"], size).collect()
        by = {}
        for r in rows:
            by.setdefault((r.cluster.bin, r.cluster.n), set()).add(r.i)
        return sorted(sorted(g) for g in by.values())

    expected = [[0, 1, 2], [3, 4], [5, 6], [7], [8, 9], [10]]
    for size in (7, 50, 100, 1000):
        assert groups(size) == expected
