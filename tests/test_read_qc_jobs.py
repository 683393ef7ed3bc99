"""Read QC jobs against their reference SQL, plus checks for the jobs without one."""

import pytest
from pyspark.sql import functions as F

from strandline.plans import read_qc as P
from strandline.plans import read_qc_sql as Q
from tests.compare import assert_same

CASES = [
    ("pair_mates", Q.PAIR_MATES),
    ("trim_polyg", Q.TRIM_POLYG),
    ("classify_reads", Q.CLASSIFY_READS),
    ("filter_pairs", Q.FILTER_PAIRS),
    ("read_stats", Q.READ_STATS),
    ("cycle_profile", Q.CYCLE_PROFILE),
    ("kmer_counts", Q.KMER_COUNTS),
    ("duplication_rate", Q.DUPLICATION_RATE),
    ("ingest_fastq", Q.INGEST_FASTQ),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), sql, odd)


def test_approx_duplication_within_five_percent(spark, odd):
    approx = P.approx_duplication_rate(spark, odd)
    exact = P.duplication_rate(spark, odd).select("batch", "sample", F.col("distinct_pairs").alias("x"))
    rows = approx.join(exact, ["batch", "sample"]).collect()
    assert rows
    for r in rows:
        assert abs(r.distinct_pairs - r.x) <= 0.05 * r.x


def test_kmer_counts_sum_to_windows(spark, sf0001):
    counts = P.kmer_counts(spark, sf0001).groupBy("batch", "sample").agg(F.sum("count").alias("n"))
    sql = """WITH r AS (SELECT DISTINCT * FROM fastq_reads WHERE length(qual) = length(seq)),
             w AS (SELECT batch, sample, substr(upper(seq), unnest(range(1, length(seq) - 3)), 5) AS k
                   FROM r WHERE length(seq) >= 5)
             SELECT batch, sample, count(*)::BIGINT AS n FROM w WHERE NOT contains(k, 'N') GROUP BY ALL"""
    assert_same(counts, sql, sf0001)
