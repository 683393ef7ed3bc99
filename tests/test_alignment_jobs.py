"""Alignment jobs against their reference SQL on two copies of the tables."""

import pytest

from strandline.plans import alignments as P
from strandline.plans import alignments_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("tag_read_group", Q.TAG_READ_GROUP),
    ("sort_alignments", Q.SORT_ALIGNMENTS),
    ("mark_duplicates", Q.MARK_DUPLICATES),
    ("alignment_summary", Q.ALIGNMENT_SUMMARY),
    ("depth_segments", Q.DEPTH_SEGMENTS),
    ("coverage_histogram", Q.COVERAGE_HISTOGRAM),
    ("insert_size_stats", Q.INSERT_SIZE_STATS),
    ("read_histograms", Q.READ_HISTOGRAMS),
    ("alignment_cycle_profile", Q.ALIGNMENT_CYCLE_PROFILE),
    ("alignment_indels", Q.ALIGNMENT_INDELS),
    ("callable_reads", Q.CALLABLE_READS),
    ("alignments_in_region", Q.ALIGNMENTS_IN_REGION),
    ("ingest_alignments", Q.INGEST_ALIGNMENTS),
    ("gc_depth", Q.GC_DEPTH),
    ("pileup", Q.PILEUP),
    ("active_regions", Q.ACTIVE_REGIONS),
    ("load_genome", Q.LOAD_GENOME),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), sql, odd)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sql, sf001)


def test_depth_quantiles_within_rank_tolerance(spark, odd):
    got = {(r.batch, r.sample, r.contig): (r.p50, r.p90)
           for r in P.approx_depth_quantiles(spark, odd).collect()}
    sql = Q.COVERAGE_HISTOGRAM.replace(
        "SELECT batch, sample, least(d, 31)::INT AS depth_bin, count(*)::BIGINT AS positions FROM depth GROUP BY ALL",
        "SELECT batch, sample, contig, d::INT AS d, count(*) AS n FROM depth GROUP BY ALL")
    hist = duck(odd).execute(sql).fetchall()
    lengths = dict(duck(odd).execute("SELECT contig, length FROM contig_index").fetchall())
    per = {}
    for b, s, c, d, n in hist:
        per.setdefault((b, s, c), {})[d] = n
    assert got
    for (b, s, c), (p50, p90) in got.items():
        h = per.get((b, s, c), {})
        length = lengths[c]
        h0 = dict(h)
        h0[0] = length - sum(h.values())
        for value, q in ((p50, 0.5), (p90, 0.9)):
            below = sum(n for d, n in h0.items() if d < value)
            upto = below + h0.get(value, 0)
            exact = q * length
            assert below - 0.01 * length <= exact <= upto + 0.01 * length, (b, s, c, q, value)


def test_seed_candidates_match_sql(spark, odd):
    assert_same(P.seed_candidates(spark, odd), Q.SEED_CANDIDATES, odd)
